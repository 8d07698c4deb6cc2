"""A text quality classifier that requires no negative examples.

The model is trained with positive-unlabelled learning on a bounded sample of trusted texts against
the full raw corpus. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.learning.statistics import to_matrix, sum_statistics
from fleetmotion.llm.batches import iter_batch_slices
from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.pu_learning import (
    UnlabelledDataset,
    estimate_prior,
    fit_non_negative_pu,
    sigmoid,
)
from fleetmotion.llm.ragged import Ragged
from fleetmotion.llm.staging import stage
from fleetmotion.llm.text_features import (
    N_FEATURES,
    N_STATISTICS,
    extract_text_features,
)
from fleetmotion.workspace import passing_scratch

# L2 penalties, before dividing by the number of positives. Word features need more regularisation.
_STATISTIC_PENALTY, _WORD_PENALTY = 0.1, 3.0
_MIN_SCALE = 0.01
# Terms are rounded to multiples of this step so that results do not depend on summation order.
_QUANTISATION_STEP = 2.0**-20


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the output of ``extract_text_features``.

    ``prior`` is the estimated fraction of high-quality text.
    """

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Scores depend only on the full ``text``, so identical texts get the same score. Null text
        is treated as empty.
        """
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (_extract_features_in_batches(texts) * weights).sum(axis=1) + bias
                )
            )

        passthrough = PassthroughColumns(docs, ["score", "predicted"])
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        scored_df = passthrough.beside(score=score_texts.asNondeterministic()("text"))
        return passthrough.restore(
            scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))
        )


def fit_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a model to identify ``text`` in ``unlabelled_df`` that resembles ``trusted_df``.

    At most ``max_examples`` trusted texts are sampled by text hash. The class prior and unlabelled
    risk are computed on the full corpus, with up to ``max_examples`` of its texts as a local
    sample. Texts are deduplicated, and row order does not affect the result. If either input is
    empty, the returned model scores every document 0.5.
    """
    with passing_scratch():
        corpus = stage(_featurise(_with_sampling_hash(unlabelled_df)))
        trusted_sample_df = _downsample(_with_sampling_hash(trusted_df), max_examples)
        positive = _first(stage(_featurise(trusted_sample_df)), max_examples)
        sample = _first(_downsample(corpus, max_examples), max_examples)
        if not len(positive) or not len(sample):
            return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
        return _fit(positive, sample, corpus)


def _fit(positive: np.ndarray, sample: np.ndarray, corpus: DataFrame) -> QualityModel:
    is_statistic = np.arange(N_FEATURES) < N_STATISTICS
    mean, mean_square = np.split(
        _corpus_mean(corpus, lambda rows: np.hstack([rows, rows**2])), 2
    )
    scale = np.where(
        is_statistic, np.sqrt(np.maximum(mean_square - mean**2, _MIN_SCALE**2)), 1
    )

    def standardise(rows: np.ndarray) -> np.ndarray:
        return np.insert((rows - mean) / scale, N_FEATURES, 1, axis=1).astype(
            np.float32
        )

    unlabelled = UnlabelledDataset(
        lambda fn: _corpus_mean(corpus, lambda x: fn(standardise(x))),
        standardise(sample),
    )
    penalty = np.append(np.where(is_statistic, _STATISTIC_PENALTY, _WORD_PENALTY), 0)
    penalty = (penalty / len(positive)).astype(np.float32)
    prior = estimate_prior(standardise(positive), unlabelled, penalty)
    coefficients = fit_non_negative_pu(
        standardise(positive), unlabelled, prior, penalty
    )
    weights = coefficients[:-1] / scale
    return QualityModel(weights, float(coefficients[-1] - mean @ weights), prior)


def _extract_features_in_batches(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            extract_text_features(texts[batch_slice])
            for batch_slice in iter_batch_slices(texts)
        ]
    )


def _with_sampling_hash(docs: DataFrame) -> DataFrame:
    """Select ``text`` and ``draw``, a deterministic hash of the text scaled to [0, 1)."""
    sampling_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    return docs.select(F.col("text").alias("text"), sampling_hash.alias("draw"))


def _featurise(hashed_df: DataFrame) -> DataFrame:
    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return Ragged(
            _extract_features_in_batches(texts).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        ).to_arrow()

    return hashed_df.select(
        "draw", extract_features("text").alias("features")
    ).dropDuplicates(["draw"])


def _downsample(hashed_df: DataFrame, limit: int) -> DataFrame:
    """Sample approximately ``limit`` rows, or return all rows if there are fewer."""
    return hashed_df.where(F.col("draw") * hashed_df.count() < limit)


def _first(features_df: DataFrame, limit: int) -> np.ndarray:
    rows = features_df.orderBy("draw").limit(limit).toArrow()
    return to_matrix(rows["features"].combine_chunks(), N_FEATURES)


def _corpus_mean(
    corpus: DataFrame, terms_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Average ``terms_fn``, which maps feature rows to numeric rows, over the full corpus."""

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        rounded = np.rint(
            terms_fn(to_matrix(batch["features"], N_FEATURES)) / _QUANTISATION_STEP
        )
        return np.append(
            len(batch), rounded.sum(axis=0, dtype=np.float64) * _QUANTISATION_STEP
        )

    n_terms = terms_fn(np.zeros((1, N_FEATURES), np.float32)).size
    totals = sum_statistics(corpus.select("features"), count_and_sum, (1 + n_terms,))
    return totals[1:] / totals[0]
