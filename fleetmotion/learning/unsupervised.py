"""Unsupervised regime clustering and anomaly detection on bucket means."""

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.operators.joins import null_safe_join
from fleetmotion.schemas import BUCKET_KEY, CHANNELS
from fleetmotion.workspace import materialise

# Below this determinant the channel correlation matrix is too close to singular to invert.
MIN_DETERMINANT = 1e-9

_LOWER_TRIANGLE = np.tril_indices(len(CHANNELS))


def _drop_incomplete_buckets(buckets: DataFrame) -> DataFrame:
    return materialise(
        buckets.select(*BUCKET_KEY, *CHANNELS).dropna(subset=list(CHANNELS))
    )


def cluster_regimes(
    buckets: DataFrame, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each bucket that has all six means to a k-means cluster of the standardised means."""
    complete_df = _drop_incomplete_buckets(buckets)
    scaling_exprs = [
        f"array(avg({name}), IF(min({name}) < max({name}), try_divide(1, stddev_samp({name})), 0))"
        for name in CHANNELS
    ]
    scaling_params = complete_df.agg(*map(F.expr, scaling_exprs)).first()
    z_scores = [
        (F.col(name) - mean) * scale
        for name, (mean, scale) in zip(CHANNELS, scaling_params, strict=True)
        if scale and math.isfinite(mean * scale)
    ]
    if not z_scores:
        return complete_df.select(*BUCKET_KEY, F.lit(0).alias("regime"))
    features_df = complete_df.select(
        *BUCKET_KEY, array_to_vector(F.array(*z_scores)).alias("features")
    )
    estimator = KMeans(
        k=n_clusters, seed=seed, maxIter=30, tol=0.02, predictionCol="regime"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def score_anomalies(buckets: DataFrame, min_buckets: int = 30) -> DataFrame:
    """Score each complete bucket by its squared Mahalanobis distance from its event type's mean.

    The score is null for a type with too few buckets, a constant channel or collinear channels.
    """

    @F.pandas_udf("array<double>")
    def compute_whitening(covariances: pd.Series) -> pd.Series:
        return covariances.map(_compute_whitening_matrix)

    complete_df = _drop_incomplete_buckets(buckets)
    index_pairs = list(zip(*_LOWER_TRIANGLE, strict=True))
    covariances = ", ".join(
        f"covar_samp({CHANNELS[i]}, {CHANNELS[j]})" for i, j in index_pairs
    )
    all_channels_vary = " AND ".join(f"min({name}) < max({name})" for name in CHANNELS)
    params_df = materialise(
        complete_df.groupBy("event_type")
        .agg(
            F.array(*map(F.avg, CHANNELS)).alias("mean"),
            F.expr(f"array({covariances}) AS covariance"),
            F.expr(f"count(*) >= {min_buckets} AND {all_channels_vary} AS usable"),
        )
        .where("usable")
        .select(
            "event_type", "mean", compute_whitening("covariance").alias("whitening")
        )
    )
    whitened_exprs = [
        " + ".join(
            f"whitening[{flat_index}] * ({CHANNELS[j]} - mean[{j}])"
            for flat_index, (i, j) in enumerate(index_pairs)
            if i == row
        )
        for row in range(len(CHANNELS))
    ]
    score = " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
    joined_df = null_safe_join(complete_df, params_df, ["event_type"], "left")
    return joined_df.selectExpr(*BUCKET_KEY, f"{score} AS score")


def _compute_whitening_matrix(lower_covariance: np.ndarray) -> np.ndarray | None:
    """Return the inverse Cholesky factor of the covariance matrix, or None if it is near-singular.

    Both the input and the result are flattened lower triangles.
    """
    covariance = np.zeros((len(CHANNELS), len(CHANNELS)))
    covariance[_LOWER_TRIANGLE] = covariance.T[_LOWER_TRIANGLE] = lower_covariance
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    if not np.linalg.det(correlation) >= MIN_DETERMINANT:
        return None
    return (np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs)[_LOWER_TRIANGLE]
