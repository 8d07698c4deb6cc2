"""``lag`` over groups that are too large to sort in one task.

A window partitioned by series sends a whole series to one task, and there are few series. This
module range-partitions each large group into slices, using a small random sample as cut points,
and runs the window per slice. Each cut point is the last row of its slice, so the next slice only
needs a copy of that row. The data is shuffled once, and the result does not depend on the sample.

Cut points follow the data distribution, so they handle skew that fixed time intervals cannot:
bursts, stuck clocks or millions of null timestamps. For rows with distinct timestamps,
``timeline`` is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.values import computed_once
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.operators.timeline import lag_columns

MIN_SLICE_ROWS = 2_048
# Random cut points produce uneven slices; many slices per task balance the load.
SLICES_PER_TASK = 64
# Limits the collected and broadcast sample to a few tens of megabytes.
MAX_CUTS = 250_000
COPIES_PER_BUNDLE = 100_000


def with_previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``last_<column>`` for each of ``value_cols``: its value in the group's previous row.

    Each group of ``keys`` is ordered by all other columns, left to right, nulls first. ``rows`` is
    counted and sampled eagerly, so it should be cheap to scan and must not change afterwards.
    """
    spark = rows.sparkSession
    sort_cols = [name for name in rows.columns if name not in keys]
    row_count = rows.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_cuts = min(row_count // min_slice_rows, tasks * SLICES_PER_TASK, MAX_CUTS)
    if not target_cuts:
        return rows.withColumns(
            lag_columns(value_cols, Window.partitionBy(*keys).orderBy(*sort_cols))
        )

    sample = (
        rows.sample(target_cuts / row_count, seed=0)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set(F.struct(*sort_cols))).alias("_cuts"),
            F.count("*").alias("_drawn"),
        )
        .withColumn("_distinct", F.size("_cuts").cast("long"))
        .toArrow()
    )
    cut_points = spark.createDataFrame(sample).select(*keys, "_cuts")
    cut_rows = cut_points.selectExpr(
        *keys, "posexplode(_cuts) AS (_slice, _cut)"
    ).select(*keys, "_cut.*", "_slice")
    sliced_df = _assign_slices(
        rows,
        keys,
        sort_cols,
        cut_points,
        max(sample["_distinct"].to_pylist(), default=0),
    )

    def lag_within_slices(df: DataFrame) -> DataFrame:
        halo_rows = cut_rows.withColumns(
            {"_slice": F.col("_slice") + 1, "_opener": F.lit(True)}
        )
        return (
            df.unionByName(halo_rows, allowMissingColumns=True)
            .withColumns(
                lag_columns(
                    value_cols, Window.partitionBy(*keys, "_slice").orderBy(*sort_cols)
                )
            )
            .where("_opener IS NULL")
            .drop("_slice", "_is_cut", "_opener")
        )

    if sample["_drawn"].equals(sample["_distinct"]):
        return lag_within_slices(sliced_df)

    # A row sampled twice probably has many duplicates, which no cut point can separate. Sort only
    # one copy of each cut row; count the rest and use their own values as the lagged values.
    rows_to_sort = sliced_df.where("NOT _is_cut").drop("_is_cut").unionByName(cut_rows)
    copy_counts = (
        sliced_df.where("_is_cut")
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
    )
    duplicates = _expand_duplicates(copy_counts, tasks).withColumns(
        {f"last_{c}": F.col(c) for c in value_cols}
    )
    return lag_within_slices(rows_to_sort).unionByName(duplicates)


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    cut_points: DataFrame,
    max_group_cuts: int,
) -> DataFrame:
    """Add ``_slice`` (how many of the group's cut points sort before the row) and ``_is_cut``."""
    sliced_df = null_safe_join(rows, F.broadcast(cut_points), keys, "left").withColumns(
        {"_place": F.struct(*sort_cols), "_slice": F.lit(0)}
    )
    # Unroll the binary search so that Spark's code generation can compile it.
    for power in reversed(range(max_group_cuts.bit_length())):
        step = 1 << power
        slice_sql = (
            f"IF(get(_cuts, _slice + {step - 1}) < _place, _slice + {step}, _slice)"
        )
        sliced_df = sliced_df.withColumn("_slice", F.expr(slice_sql))
    is_cut = computed_once(F.expr("get(_cuts, _slice) <=> _place"))
    return sliced_df.select(*rows.columns, "_slice", is_cut.alias("_is_cut"))


def _expand_duplicates(copy_counts: DataFrame, tasks: int) -> DataFrame:
    """Emit each row ``_copies - 1`` times, exploding in batches to spread the work across tasks."""
    batches = (
        copy_counts.where("_copies > 1")
        .withColumn(
            "_done", F.expr(f"explode(sequence(1, _copies - 1, {COPIES_PER_BUNDLE}))")
        )
        .repartition(tasks, *copy_counts.columns, "_done")
    )
    copy_index = F.expr(
        f"explode(sequence(1, least(_copies - _done, {COPIES_PER_BUNDLE})))"
    )
    return batches.withColumn("_copy", copy_index).drop("_copies", "_done", "_copy")
