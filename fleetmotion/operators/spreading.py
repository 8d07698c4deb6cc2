"""Shuffle sizing that scales the partition count with the input to keep task sizes stable.

Spark sizes tasks by compressed bytes, but a reading takes over ten times as much space in a sort
or hash table as in Parquet. These helpers size shuffles by row count instead. Results do not
depend on the partitioning.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
# Above this limit, shuffle overhead costs more than larger tasks, which can spill to disk.
MOST_TASKS = 50_000
# Rows sampled per full task to estimate the size of the input and its largest group.
DRAWS_PER_TASK = 200


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the partition count needed for ``rows``, at least one per core. Runs a count job."""
    return _clamp_partition_count(rows.sparkSession, rows.count() / ROWS_PER_TASK)


def partitions_for_row_count(rows: int) -> int:
    """Return the partition count needed for a given row count, regardless of the core count."""
    return min(math.ceil(rows / ROWS_PER_TASK), MOST_TASKS)


def repartition_for_grouping(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` for a high-cardinality group-by whose columns include ``keys``.

    By default, Spark runs a partial aggregation in the scan stage, where each task would hold its
    whole input with almost no reduction. A job samples the keys to size the shuffle. If a skewed
    group is too large for one task (e.g. from a stalled clock), the keys are salted with the source
    partition ID, and the group-by merges the partial aggregates.
    """
    sampled_keys = rows.select(*keys).sample(
        fraction=DRAWS_PER_TASK / ROWS_PER_TASK, seed=0
    )
    sample_size, max_group_size = (
        sampled_keys.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    n_partitions = _clamp_partition_count(
        rows.sparkSession, (sample_size or 0) / DRAWS_PER_TASK
    )
    salt_cols = (
        [F.spark_partition_id()] if (max_group_size or 0) > DRAWS_PER_TASK else []
    )
    return rows.repartition(n_partitions, *keys, *salt_cols)


def _clamp_partition_count(spark: SparkSession, needed: float) -> int:
    return max(
        spark.sparkContext.defaultParallelism, min(math.ceil(needed), MOST_TASKS)
    )
