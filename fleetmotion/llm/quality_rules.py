"""Document-level quality rules and host-level filtering based on rule failure rates.

Each host's failure rate is shrunk towards the overall mean using a beta prior fitted to all hosts.
A small host is therefore not rejected for a few bad pages, while a large low-quality host is
rejected entirely, including its passing pages.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.llm.columns import PassthroughColumns, index_range, let
from fleetmotion.llm.staging import stage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "kept", "rule_failed", "host_failure_rate", "host_rejected")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    The base rules (length and percentage of words in repeated n-grams) reject a document. The
    symbol and duplicate-line rules are weaker signals and only count towards the host's failure
    rate. A host is rejected above ``max_host_failure_rate``. The prior's effective sample size is
    bounded by ``min_prior_documents`` and ``max_prior_documents``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.03
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 2.0
    max_prior_documents: float = 1000.0


def compute_text_metrics(text: Column, repeat_window: int = 8) -> Column:
    """Compute a struct of ``MEASURES`` over the full text. All metrics are 0 for null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols
    are ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words covered by any n-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            let(lines, _count_duplicates),
            _count_repeated_words(words, repeat_window),
        )
        return F.struct(
            *(v.cast("long").alias(n) for n, v in zip(MEASURES, values, strict=True))
        )

    return let(F.regexp_extract_all(text, F.lit(_WORD), 0), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of length ``width``.

    Equal n-grams have equal hashes, so only texts with a duplicate hash need the exact sort.
    """
    starts = index_range(F.size(words) - width + 1)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, width))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            neighbours = [
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            ]
            return (ngram["words"] == neighbours[0]) | (ngram["words"] == neighbours[1])

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(width)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        starts,
        lambda start: F.struct(get_ngram(start).alias("words"), start.alias("start")),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        let(_window_hashes(words, width), _count_duplicates) > 0, exact_count
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each window of ``width`` words by recursively combining the hashes of its two halves."""
    if width <= 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half_width, offset = (width + 1) // 2, width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.greatest(F.size(half_hashes) - offset, F.lit(0))
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, n_windows) for start in (1, 1 + offset)
        )
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: left.bitwiseXOR(F.shiftleft(right, half_width)),
        )

    return let(_window_hashes(words, half_width), combine_halves)


def fit_beta_prior(host_counts: DataFrame, rules: QualityRules) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to the hosts' ``n_failed / n_docs`` rates by the method of moments.

    Hosts are weighted equally so that the largest cannot dominate the prior. For a prior with mean
    ``m`` and weight ``w``, the rate observed over ``n`` documents has variance
    ``m (1 - m) (1/n + (1 - 1/n) / (w + 1))``, which is solved for ``w``.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling_noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.expr("avg(1/n_docs)")
    ).first()
    if not variance or sampling_noise == 1:
        mean = mean or 0.0
        weight = rules.min_prior_documents
    else:
        overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        fitted_weight = 1 / max(overdispersion, 1 / (rules.max_prior_documents + 1)) - 1
        weight = max(fitted_weight, rules.min_prior_documents)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_failed`` into counts, a smoothed rate and a verdict per non-null ``host``."""
    host_counts = stage(
        rule_results.where(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("rule_failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_counts, rules)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityRules = QualityRules(),
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Add ``MEASURES`` and ``VERDICTS`` for each full ``text``, using only built-in functions.

    A document is ``kept`` unless it fails a base rule or its ``host`` is rejected. Values exactly
    at a threshold pass. Null or empty text has no words and fails. A document with a null host has
    no host failure rate and is evaluated on its own. Rows are not deduplicated. Counts are
    pre-aggregated before the shuffle, and Spark splits skewed hosts when joining the verdicts back.
    ``keep`` lists the input columns to return and defaults to all of them.
    """
    passthrough = PassthroughColumns(docs, [*MEASURES, *VERDICTS], keep)
    rule_results = _with_rule_results(passthrough, host, rules)
    verdicts_df = (
        rule_results.join(evaluate_hosts(rule_results, rules), "host", "left")
        .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )
    return passthrough.restore(verdicts_df)


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``apply_quality_rules`` marks as kept, unchanged."""
    passthrough = PassthroughColumns(docs, [])
    rule_results = _with_rule_results(passthrough, host, rules)
    rejected_hosts = stage(
        evaluate_hosts(rule_results, rules).where("host_rejected").select("host")
    )
    return passthrough.restore(
        rule_results.where(~F.col("base_failed")).join(rejected_hosts, "host", "anti")
    )


def _with_rule_results(
    passthrough: PassthroughColumns, host: str, rules: QualityRules
) -> DataFrame:
    """Add ``host``, the text metrics and the document-level rule results to each document."""
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_dup_lines_per_word * n_words)
    )
    metrics = compute_text_metrics(F.col("text"), rules.repeat_window)
    return stage(
        passthrough.beside(host=F.col(host), measures=metrics)
        .select(*passthrough.names, "host", "measures.*")
        .withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
    )
