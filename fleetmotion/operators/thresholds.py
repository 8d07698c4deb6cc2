"""Alternatives to the fleet-wide turn threshold."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.values import stddev_or_zero
from fleetmotion.operators.classify import fleet_threshold
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.workspace import IterationCheckpoint, materialise

# Keeps rounding error from clipping values that are all equal.
CLIP_TOLERANCE = 1e-12
# An event type with more buckets than this is never collected into a single task.
MAX_VALUES_PER_TASK = 1_000_000

_CLIP_RESULT_SCHEMA = "n_kept long, n_rounds int, centre double, threshold double"


def threshold_sweep(
    buckets: DataFrame, percentages: Sequence[int] = (50, 100, 150, 200, 300)
) -> DataFrame:
    """Count turns per event type at each percentage of the fleet-wide and per-type thresholds."""
    stddevs = buckets.groupBy("event_type").agg(stddev_or_zero("gyro_yaw").alias("own"))
    thresholds = materialise(stddevs.withColumn("fleet", fleet_threshold(buckets)))
    sweep_exprs = [
        F.expr(f"""
            struct('{scope}' AS scope, {percent} AS percent,
                   max({scope} * {percent} / 100) AS threshold,
                   count_if(gyro_yaw <= -({scope} * {percent} / 100)) AS n_left,
                   count_if(gyro_yaw >= {scope} * {percent} / 100) AS n_right)""")
        for scope in ("fleet", "own")
        for percent in percentages
    ]
    return (
        null_safe_join(buckets, thresholds, ["event_type"])
        .groupBy("event_type")
        .agg(F.array(*sweep_exprs).alias("trials"))
        .select("event_type", F.inline("trials"))
    )


def clipped_thresholds(
    buckets: DataFrame,
    deviations: float = 2.5,
    max_passes: int = 30,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Estimate each event type's yaw noise using iterative sigma clipping.

    Sharp turns inflate the standard deviation; clipping them leaves only straight driving. Small
    event types are each processed in a single task, while large ones use one aggregation per pass.
    """
    if deviations < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    yaw_df = buckets.where(F.isnotnull("gyro_yaw")).select("event_type", "gyro_yaw")
    group_sizes = materialise(
        yaw_df.groupBy("event_type").agg(F.count("*").alias("n_start"))
    )
    fits_in_task = F.col("n_start") <= max_values_per_task
    small_group_stats = _clip_in_tasks(
        yaw_df, group_sizes.where(fits_in_task), deviations, max_passes
    )
    if group_sizes.where(~fits_in_task).isEmpty():
        return small_group_stats
    return small_group_stats.unionByName(
        _clip_iteratively(
            yaw_df, group_sizes.where(~fits_in_task), deviations, max_passes
        )
    )


def _clip(
    values: np.ndarray, deviations: float, max_passes: int
) -> tuple[int, int, float, float]:
    passes = 0
    while True:
        mean = values.mean()
        stddev = values.std(ddof=1) if len(values) > 1 else 0.0
        inliers = values[np.abs(values - mean) <= deviations * stddev + CLIP_TOLERANCE]
        if passes == max_passes or len(inliers) == len(values):
            return len(values), passes, mean, stddev
        values, passes = inliers, passes + 1


def _clip_in_tasks(
    yaw_df: DataFrame, group_sizes: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip(values, deviations, max_passes) for values in groups]
        )

    return (
        null_safe_join(yaw_df, group_sizes, ["event_type"])
        .groupBy("event_type", "n_start")
        .agg(clip_udf(F.collect_list("gyro_yaw")).alias("clipped"))
        .select("event_type", "n_start", "clipped.*")
    )


def _clip_iteratively(
    yaw_df: DataFrame, group_sizes: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """Run sigma clipping with one distributed aggregation per pass.

    The inliers always form an interval, so each pass only needs to tighten its two bounds.
    """
    bounds = group_sizes.withColumns(
        {
            "low": F.lit(-math.inf),
            "high": F.lit(math.inf),
            "n_before": F.col("n_start"),
            "n_rounds": F.lit(0),
        }
    )
    clip_radius = F.col("threshold") * deviations + CLIP_TOLERANCE
    checkpoint = IterationCheckpoint()
    for _ in range(max_passes + 1):
        inlier_stats = checkpoint.replace(
            null_safe_join(yaw_df, bounds, ["event_type"])
            .where("gyro_yaw BETWEEN low AND high")
            .groupBy("event_type", "n_start")
            .agg(
                F.count("*").alias("n_kept"),
                F.expr("max(n_rounds) + int(count(*) < max(n_before)) AS n_rounds"),
                F.avg("gyro_yaw").alias("centre"),
                stddev_or_zero("gyro_yaw").alias("threshold"),
                F.min("gyro_yaw").alias("least"),
                F.max("gyro_yaw").alias("greatest"),
            )
        )
        bounds = inlier_stats.withColumns(
            {
                "low": F.greatest("least", F.col("centre") - clip_radius),
                "high": F.least("greatest", F.col("centre") + clip_radius),
                "n_before": F.col("n_kept"),
            }
        )
        if bounds.where("low > least OR high < greatest").isEmpty():
            break
    return inlier_stats.drop("least", "greatest")
