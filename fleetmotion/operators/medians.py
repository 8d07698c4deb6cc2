"""Exact medians per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.values import sorted_array_median
from fleetmotion.workspace import (
    IterationCheckpoint,
    materialise_and_clean_up,
    materialise,
)

# Groups with more rows than this are never collected into a single task.
MAX_ROWS_PER_TASK = 100_000
HISTOGRAM_BINS = 16_384


def group_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute each column's median per ``key``, ignoring null values.

    Expects non-null keys and no NaN or infinite values.
    """
    group_sizes = df.groupBy(key).count()
    large_keys = materialise(
        group_sizes.where(F.col("count") > max_rows_per_task).select(key)
    )
    if large_keys.isEmpty():
        return _medians_by_sorting(df, key, columns)
    large_group_medians = materialise_and_clean_up(
        lambda: _medians_by_histogram(df.join(large_keys, key), key, columns)
    )
    small_group_medians = _medians_by_sorting(
        df.join(large_keys, key, "anti"), key, columns
    )
    return small_group_medians.unionByName(
        large_keys.join(large_group_medians, key, "left")
    )


def _medians_by_sorting(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    sorted_arrays = [F.sort_array(F.collect_list(name)).alias(name) for name in columns]
    return (
        df.groupBy(key)
        .agg(*sorted_arrays)
        .withColumns({name: sorted_array_median(name) for name in columns})
    )


def _medians_by_histogram(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute medians by iteratively refining the histogram bins containing the two middle ranks.

    Each pass narrows the range by a factor of ``HISTOGRAM_BINS``, so sensor data converges in a
    few passes.
    """
    value_counts = materialise(
        df.unpivot(key, list(columns), "name", "value")
        .where(F.isnotnull("value"))
        .groupBy(key, "name", "value")
        .agg(F.count("*").alias("weight"))
    )
    checkpoint = IterationCheckpoint()
    search_ranges = checkpoint.replace(
        value_counts.groupBy(key, "name")
        .agg(
            F.sum("weight").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .selectExpr(
            "*", "posexplode(array((n + 1) DIV 2, n DIV 2 + 1)) AS (middle, rank)"
        )
    )
    bin_window = Window.partitionBy(key, "name", "middle").orderBy("low")
    preceding_count = F.sum("weight").over(bin_window) - F.col("weight")
    bin_idx = F.width_bucket("value", "low", "high", HISTOGRAM_BINS)
    while True:
        search_ranges = checkpoint.replace(
            value_counts.join(search_ranges, [key, "name"])
            .where("value BETWEEN low AND high")
            .groupBy(key, "name", "middle", "rank", bin_idx)
            .agg(
                F.sum("weight").alias("weight"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .withColumn("rank", F.col("rank") - preceding_count)
            .where("rank BETWEEN 1 AND weight")
            .select(key, "name", "middle", "rank", "low", "high")
        )
        if search_ranges.where("low < high").isEmpty():
            return search_ranges.groupBy(key).pivot("name", list(columns)).avg("low")
