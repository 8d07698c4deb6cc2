"""Gaps-and-islands detection of constant-value runs of any length along a timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.operators.timeline import CHUNK_COL, Timeline


def find_constant_runs(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    min_length: int = 1,
    max_gap: int | None = None,
) -> DataFrame:
    """Return one row per column and maximal run of at least ``min_length`` equal non-null values.

    A time gap greater than ``max_gap`` also ends a run. The result has the timeline's keys,
    the column's ``name``, its ``value``, the ``first`` and ``last`` time, and the ``length``.
    """
    partial_runs = _runs_within_chunks(df, timeline, columns, min_length, max_gap)

    # Only runs at a chunk boundary can merge, so only those share a partition across chunks.
    interior_chunk = F.when(~(F.col("_opens") | F.col("_closes")), F.col(CHUNK_COL))
    partition_cols = [*timeline.keys, "name", "_lane"]
    window = Window.partitionBy(*partition_cols).orderBy("first")
    continues_run = (
        F.col("_opens")
        & (F.col("value") == F.lag("value").over(window))
        & _is_within_gap(F.lag("last").over(window), F.col("first"), max_gap)
    )
    return (
        partial_runs.withColumn("_lane", interior_chunk)
        .withColumn("_new", F.when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(window))
        .where(F.isnotnull("value"))
        .groupBy(*partition_cols, "_run")
        .agg(
            F.min("value").alias("value"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .where(F.col("length") >= min_length)
        .drop("_lane", "_run")
    )


def _is_within_gap(earlier: Column, later: Column, max_gap: int | None) -> Column:
    """Check that both times are non-null and within ``max_gap``, if set. Never returns null."""
    both_present = earlier.isNotNull() & later.isNotNull()
    return (
        both_present if max_gap is None else both_present & (later - earlier <= max_gap)
    )


def _runs_within_chunks(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    min_length: int,
    max_gap: int | None,
) -> DataFrame:
    """Find the runs in each chunk that reach ``min_length`` or touch a chunk boundary.

    All columns share a single sort.
    """
    window = timeline.in_chunk
    time_col = timeline.time
    marker_exprs = {
        "_row": F.row_number().over(window),
        "_closes": F.lead(time_col).over(window).isNull(),
        "_follows": _is_within_gap(
            F.lag(time_col).over(window), F.col(time_col), max_gap
        ),
        "_precedes": _is_within_gap(
            F.col(time_col), F.lead(time_col).over(window), max_gap
        ),
    }
    run_start_exprs, run_structs = {}, []
    for name in columns:
        marker_exprs[f"_same_before_{name}"] = F.equal_null(
            name, F.lag(name).over(window)
        )
        marker_exprs[f"_same_after_{name}"] = F.equal_null(
            name, F.lead(name).over(window)
        )
        for start_col, source_col in (
            (f"_from_{name}", "_row"),
            (f"_since_{name}", time_col),
        ):
            run_start = F.expr(
                f"max(IF(_follows AND _same_before_{name}, NULL, {source_col}))"
            )
            run_start_exprs[start_col] = run_start.over(timeline.so_far_in_chunk)
        length_sql = f"_row - _from_{name} + 1"
        run_structs.append(F.expr(f"""
                CASE WHEN NOT (_precedes AND _same_after_{name})
                      AND ({length_sql} >= {min_length} OR _from_{name} = 1 OR _closes)
                THEN struct('{name}' AS name, {name} AS value, _since_{name} AS first,
                            {time_col} AS last, {length_sql} AS length,
                            _from_{name} = 1 AS _opens, _closes)
                END"""))
    return (
        timeline.chunked(df)
        .withColumns(marker_exprs)
        .withColumns(run_start_exprs)
        .select(*timeline.keys, CHUNK_COL, F.inline(F.array(*run_structs)))
        .where(F.isnotnull("name"))
    )
