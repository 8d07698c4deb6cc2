"""Materialise intermediate tables for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.session import unless_set
from fleetmotion.workspace import (
    IterationCheckpoint,
    materialise_and_clean_up,
    materialise,
)

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch folder and clean up its upstream shuffle files.

    The staged table survives executor loss and freezes any nondeterministic results.
    """
    with unless_set(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialise(df)


def restage(checkpoint: IterationCheckpoint, df: DataFrame) -> DataFrame:
    """Stage ``df`` for the current iteration and delete the previous iteration's table."""
    with unless_set(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return checkpoint.replace(df)


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute()``, then delete the intermediate tables it staged."""
    with unless_set(spark, _LOW_DISK_USAGE_CONF):
        return materialise_and_clean_up(compute)


def aggregate_for_skew_join(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by ``keys`` so that Spark can still split hot keys in a downstream join.

    Skew join optimisation requires both sides to come directly from a shuffle. Adding a hash to
    the grouping keys forces the join to reshuffle this small side.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )
