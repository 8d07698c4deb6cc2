import re
from collections import Counter

import numpy as np
import pytest

from fleetmotion.llm import plans, plans_sql
from fleetmotion.llm.quality_rules import (
    MEASURES,
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
    fit_beta_prior,
    compute_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    records,
    run_sql,
    with_extra_columns,
    write_data_dir,
)
from tests.support import assert_same_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a\na\n \n \na\r\nA\n\n#*$%&|<> !",
    "x " * 8,
    "x " * 9,
    *(random_text(seed, 20 + 3 * seed, vocabulary=2) for seed in range(30)),
]


def brute_force(text: str | None, width: int = 8) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(width)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_brute_force(spark):
    texts = [*TEXTS, f"{random_text(1, 100_000)} {random_text(1, 500)}", "x " * 50_000]
    docs = with_extra_columns(
        documents(spark, texts), ["n_words", "host", "measures", "n_docs"]
    )
    result = apply_quality_rules(docs).select("doc_id", "host", *MEASURES)
    assert_same_rows(
        result, [(n, "host", *brute_force(text)) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("width", [1, 2, 3, 5, 13])
def test_ngram_repetition_matches_brute_force_across_widths(spark, width):
    docs = documents(spark, TEXTS)
    result = docs.select(
        "doc_id", compute_text_metrics(docs["text"], width)["n_repeat_words"]
    )
    assert_same_rows(
        result, [(n, brute_force(text, width)[-1]) for n, text in enumerate(TEXTS)]
    )


def test_values_at_threshold_pass(spark):
    repeated = f"{random_text(1, 15)} and {random_text(1, 15)}"
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        f"{repeated} {random_text(2, 68)}",
        f"{repeated} {random_text(2, 69)}",
    ]
    result = records(apply_quality_rules(documents(spark, texts)), "doc_id")
    assert [(row["base_failed"], row["kept"]) for row in result] == [(1, 0), (0, 1)] * 2


def test_drops_large_low_quality_host_but_keeps_small_sample_host(spark):
    failures = {f"host{n}": (4 + n % 5, 50) for n in range(60)}
    failures |= {"junk": (160, 200), "unlucky": (2, 3), None: (40, 41)}
    rows = [
        (None, "too short" if n < failed else random_text(n, 30), "en", host)
        for host, (failed, total) in failures.items()
        for n in range(total)
    ]
    docs = make_dataframe(spark, "documents", rows)
    result = records(apply_quality_rules(docs), "source")
    retained_counts = Counter(row["source"] for row in result if row["kept"])
    assert_same_rows(
        drop_low_quality(docs).groupBy("source").count(), retained_counts.items()
    )
    assert [retained_counts[host] for host in ("junk", "unlucky", None, "host0")] == [
        0,
        1,
        1,
        46,
    ]
    rates = {row["source"]: row["host_failure_rate"] for row in result}
    assert 0.13 < rates["unlucky"] < 0.4 < 0.7 < rates["junk"] < 0.8
    assert rates[None] is None


def test_recovers_beta_prior_from_hosts_of_varying_sizes(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5_000)
    counts = np.column_stack([sizes, rng.binomial(sizes, rng.beta(3, 12, 5_000))])
    hosts = spark.createDataFrame(counts.tolist(), "n_docs long, n_failed long")
    assert fit_beta_prior(hosts, QualityRules()) == pytest.approx((3, 12), rel=0.15)


@pytest.mark.parametrize("texts", [TEXTS, [], None], ids=["odd", "empty", "sample"])
def test_plan_matches_reference_sql(spark, tmp_path, sample_dir, texts):
    rows = [
        (n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts or [])
    ]
    data_dir = (
        sample_dir if texts is None else write_data_dir(tmp_path, documents=rows * 2)
    )
    expected = run_sql(data_dir, plans_sql.QUALITY_VERDICTS)
    assert_same_rows(plans.quality_verdicts(spark, data_dir), expected)
