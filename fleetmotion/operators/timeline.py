"""Scalable window operations over time series of any length.

A timeline is the rows of one key in time order, with at most one row per timestamp: the buckets
of a series, or the samples of a recording. It is split into fixed-duration chunks, which bounds
the size of each window partition. Dependencies across chunk boundaries are handled in two ways:

* for a bounded time range, a *halo* (overlap) copies rows near a boundary into the adjacent chunk;
* for an unbounded time range, a second, small window runs over a few rows per chunk.

In both cases the result equals that of a single window over the whole timeline.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmotion.functions.clock import floor_div
from fleetmotion.operators.spreading import estimate_partition_count

CHUNK_COL = "_chunk"
IS_OWN_COL = "_own"
OFFSET_COL = "_time_in_chunk"


@dataclass(frozen=True)
class Timeline:
    """Time series keyed by ``keys``, ordered by integer column ``time``, in chunks of ``width``.

    ``with_halo`` and ``with_neighbours`` use ``tasks`` partitions if set; otherwise Spark decides.
    """

    keys: Sequence[str]
    time: str
    width: int
    tasks: int | None = None

    def sized_for(self, df: DataFrame) -> "Timeline":
        """Return a copy with the partition count estimated from the size of ``df``."""
        return replace(self, tasks=estimate_partition_count(df))

    @property
    def in_chunk(self) -> WindowSpec:
        """Window partitioned by chunk and keys, ordered by time."""
        return Window.partitionBy(CHUNK_COL, *self.keys).orderBy(self.time)

    @property
    def so_far_in_chunk(self) -> WindowSpec:
        """Cumulative window from the start of the chunk through the current row."""
        return self.in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def across_chunks(self) -> WindowSpec:
        """Window over a timeline's chunks in order, for DataFrames with one row per chunk."""
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COL)

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk index as ``CHUNK_COL``."""
        return df.withColumn(CHUNK_COL, floor_div(self.time, self.width))

    def with_halo(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Extend each chunk with rows within ``before`` of its start and ``after`` of its end.

        ``IS_OWN_COL`` is false for halo rows; remove them with ``drop_halo_rows`` after windowing.
        ``OFFSET_COL`` is the time relative to the chunk start, so arithmetic on it cannot overflow.
        """
        if max(before, after) > self.width:
            raise ValueError("a halo cannot be wider than a chunk")
        offset = F.pmod(self.time, F.lit(self.width))
        min_shift = F.when(offset < after, -1).otherwise(0)
        max_shift = F.when(offset >= self.width - before, 1).otherwise(0)
        return self._dealt(
            self.chunked(df)
            .withColumn("_shift", F.explode(F.sequence(min_shift, max_shift)))
            .withColumns(
                {
                    CHUNK_COL: F.expr(f"{CHUNK_COL} + _shift"),
                    IS_OWN_COL: F.expr("_shift = 0"),
                    OFFSET_COL: offset - F.expr(f"_shift * {self.width}L"),
                }
            )
            .drop("_shift")
        )

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 1,
        after: int = 0,
    ) -> DataFrame:
        """Add ``build_columns(window)``, which may lag ``before`` rows and lead ``after`` rows.

        Offsets are row-based, regardless of time gaps. Rows whose neighbours are all in the same
        chunk are computed there; the rest use a second window over the chunk boundary rows.
        """

        def has_neighbours(preceding: int, following: int) -> Column:
            has_preceding = F.lag(F.lit(True), preceding, False).over(self.in_chunk)
            return has_preceding & F.lead(F.lit(True), following, False).over(
                self.in_chunk
            )

        margin = before + after
        flagged = self._dealt(self.chunked(df)).withColumns(
            {
                "_finished": has_neighbours(before, after),
                "_core": has_neighbours(margin, margin),
            }
        )
        interior = flagged.withColumns(build_columns(self.in_chunk)).where("_finished")
        window = Window.partitionBy(*self.keys).orderBy(self.time)
        edges = (
            flagged.where("NOT _core")
            .withColumns(build_columns(window))
            .where("NOT _finished")
        )
        return interior.unionByName(edges).drop(CHUNK_COL, "_finished", "_core")

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``last_<column>`` for each of ``columns``: its value in the previous row, or null."""
        return self.with_neighbours(df, lambda window: lag_columns(columns, window))

    def with_running_totals(
        self, chunked_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Replace ``columns`` with their running totals along each timeline.

        The input must already have ``CHUNK_COL``. Neither the keys nor the columns may be null.
        """
        chunk_keys = [CHUNK_COL, *self.keys]
        chunked_df = self._joinable(chunked_df)
        preceding = self.across_chunks.rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            chunked_df.groupBy(*chunk_keys)
            .agg(*[F.sum(name).alias(name) for name in columns])
            .select(
                *chunk_keys,
                *[F.sum(c).over(preceding).alias(f"_before_{c}") for c in columns],
            )
        )
        totals = {
            name: F.zeroifnull(f"_before_{name}")
            + F.sum(name).over(self.so_far_in_chunk)
            for name in columns
        }
        return (
            chunked_df.join(offsets, chunk_keys)
            .withColumns(totals)
            .select(*chunked_df.columns)
        )

    def with_stretches(self, df: DataFrame, column: str, max_gap: float) -> DataFrame:
        """Split each timeline into segments wherever ``column`` changes by more than ``max_gap``.

        Adds ``stretch``, the timeline row index at which the row's segment starts, and
        ``position``, the row's index within it; both are zero-based. Neither the keys nor
        ``column`` may be null.
        """
        chunk_keys = [CHUNK_COL, *self.keys]
        is_gap = F.abs(F.col(column) - F.lag(column).over(self.in_chunk)) > max_gap
        last_gap_index = F.expr("max(IF(_jumps, _index, NULL))")
        indexed = (
            self._joinable(self.chunked(df))
            .withColumns(
                {"_index": F.row_number().over(self.in_chunk) - 1, "_jumps": is_gap}
            )
            .withColumn("_start", last_gap_index.over(self.so_far_in_chunk))
        )
        chunk_summaries = indexed.groupBy(*chunk_keys).agg(
            F.count("*").alias("_rows"),
            F.min_by(column, "_index").alias("_first"),
            F.max_by(column, "_index").alias("_last"),
            F.max("_start").alias("_last_start"),
        )
        preceding = self.across_chunks.rowsBetween(Window.unboundedPreceding, -1)
        is_contiguous = (
            F.abs(F.col("_first") - F.lag("_last").over(self.across_chunks)) <= max_gap
        )
        latest_start = F.expr(
            "coalesce(_offset + _last_start, IF(_continues, NULL, _offset))"
        )
        prior_start = F.when(F.col("_continues"), F.max(latest_start).over(preceding))
        chunk_offsets = chunk_summaries.withColumns(
            {
                "_offset": F.zeroifnull(F.sum("_rows").over(preceding)),
                "_continues": is_contiguous,
            }
        ).select(
            *chunk_keys,
            "_offset",
            F.coalesce(prior_start, "_offset").alias("_inherited"),
        )
        return (
            indexed.join(chunk_offsets, chunk_keys)
            .withColumn("stretch", F.expr("coalesce(_offset + _start, _inherited)"))
            .select(
                *df.columns, "stretch", F.expr("_offset + _index - stretch AS position")
            )
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, CHUNK_COL, *self.keys) if self.tasks else df

    def _joinable(self, df: DataFrame) -> DataFrame:
        """Pre-apply the null filters a join would add to one side, so both sides share a scan."""
        return df.where(
            " AND ".join(f"{name} IS NOT NULL" for name in (CHUNK_COL, *self.keys))
        )


def lag_columns(columns: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    """Build a ``last_<column>`` lag expression over ``window`` for each of ``columns``."""
    return {f"last_{name}": F.lag(name).over(window) for name in columns}


def drop_halo_rows(df: DataFrame) -> DataFrame:
    """Drop the halo rows added by ``Timeline.with_halo``."""
    return df.where(IS_OWN_COL).drop(IS_OWN_COL, OFFSET_COL)
