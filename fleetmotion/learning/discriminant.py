"""Linear discriminant analysis with covariance shrinkage.

The closed-form fit needs only class means and one Gram matrix, and works with few examples per
class. Spark ML does not provide this model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.learning.statistics import to_matrix, sum_statistics
from fleetmotion.workspace import materialise

# Maximum number of class scores that a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LinearDiscriminantModel:
    """Gaussian classifier with shared covariance. Imputes missing features with training means."""

    classes: list[str]
    centre: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def likeliest(self, features: pa.Array) -> pa.Array:
        """Predict the most probable class for each example."""
        class_indices = [probs.argmax(axis=1) for probs in self._chances(features)]
        return pa.array(self.classes).take(np.concatenate(class_indices))

    def chance_of(self, features: pa.Array, class_mask: np.ndarray) -> np.ndarray:
        """Return each example's total probability over the classes selected by ``class_mask``."""
        return np.concatenate(
            [probs @ class_mask for probs in self._chances(features)]
        ).clip(0, 1)

    def _chances(self, features: pa.Array) -> Iterator[np.ndarray]:
        centred = _centre_features(features, self.centre)
        for batch in np.array_split(
            centred, 1 + len(centred) * len(self.classes) // _MAX_SCORES_PER_BATCH
        ):
            scores = batch @ self.weights + self.offsets
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            yield exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_discriminant(
    train_df: DataFrame, label_col: str, max_examples: int, shrinkage: float = 0.5
) -> LinearDiscriminantModel | None:
    """Fit a model on the array column ``features``, or return None if there are no examples.

    Training uses at most ``max_examples`` rows, sampled by a hash of their features, and every class
    in that sample. This bounds the model size. ``shrinkage`` shrinks correlations towards 0.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("features"), 11) / 2.0**53
    sampled_df = train_df.select(label_col, "features").where(
        sample_key * train_df.count() <= 2 * max_examples
    )
    train_df = materialise(
        sampled_df.orderBy(sample_key, label_col).limit(max_examples)
    )
    class_counts = (
        train_df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .collect()
    )
    if not class_counts:
        return None
    classes = [name for name, _ in class_counts]
    counts = np.array([count for _, count in class_counts])
    mean_rows = (
        train_df.select(F.posexplode("features")).groupBy("pos").avg("col").collect()
    )
    feature_means = np.array([mean or 0.0 for _, mean in sorted(mean_rows)])

    def compute_sums_and_gram(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centre_features(batch["features"], feature_means)
        class_sums = np.zeros((len(classes), len(feature_means)))
        np.add.at(
            class_sums,
            pc.index_in(batch[label_col], pa.array(classes)).to_numpy(),
            centred,
        )
        return np.vstack([class_sums, centred.T @ centred])

    totals = sum_statistics(
        train_df,
        compute_sums_and_gram,
        (len(classes) + len(feature_means), len(feature_means)),
    )
    class_sums, gram = np.split(totals, [len(classes)])
    class_means = class_sums / counts[:, None]
    within_class_cov = (gram - class_means.T @ class_sums) / max(
        counts.sum() - len(classes), 1
    )
    covariance = (1 - shrinkage) * within_class_cov + np.diag(
        shrinkage * np.diag(within_class_cov) + 1e-6
    )
    weights = np.linalg.solve(covariance, class_means.T)
    return LinearDiscriminantModel(
        classes,
        feature_means,
        weights,
        np.log(counts) - (class_means.T * weights).sum(0) / 2,
    )


def _centre_features(features: pa.Array, feature_means: np.ndarray) -> np.ndarray:
    return np.nan_to_num(
        to_matrix(features, len(feature_means)) - feature_means, posinf=0.0, neginf=0.0
    )
