"""Incrementally maintained running totals for every bucket.

Recordings arrive days late, so bucket state can never be evicted. That state is too large to keep
in a streaming state store and re-emit on every trigger. The ledger stores it in a table instead, in
ten-minute chunks per series. Each load appends a new version of only the chunks it has readings
for, so its write volume is independent of the other series.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from fleetmotion.functions.clock import DAY_US, MINUTE_US
from fleetmotion.incremental.moments import MOMENTS_TYPE, Moments
from fleetmotion.operators.buckets import (
    merge_totals,
    bucket_totals,
    with_epoch_second,
    with_means,
)
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.operators.timeline import lag_columns
from fleetmotion.schemas import (
    ACCELERATIONS,
    BUCKET_KEY,
    CHANNELS,
    LAST_ACCELERATIONS,
    SECOND,
    SERIES_KEY,
    TOTALS_SCHEMA,
    extend_schema,
    build_schema,
)
from fleetmotion.sinks.history import CELL, HistoryTable
from fleetmotion.workspace import materialise, passing_scratch

# "last_*" hold values from the previous bucket in the same chunk. "on_border" flags a chunk's first
# and last buckets, the only ones needed to compute lag columns across chunks. "opens" flags the
# first, which also stores the "moments" of the chunk's bucket means. "revised" flags the buckets
# changed by the load in "load_no".
LEDGER_SCHEMA = extend_schema(
    TOTALS_SCHEMA,
    gyro_yaw=DoubleType(),
    last_second=LongType(),
    **dict.fromkeys(LAST_ACCELERATIONS, DoubleType()),
    **dict.fromkeys(("on_border", "opens", "revised"), BooleanType()),
    load_no=LongType(),
    moments=build_schema((CHANNELS, MOMENTS_TYPE)),
)

PROFILE_SCHEMA = build_schema(
    (["channel"], StringType()),
    (["n"], LongType()),
    (["mean", "stddev", "min_value", "max_value"], DoubleType()),
)

_CHUNK_KEY = (CELL, *SERIES_KEY)
_LAG_COLUMNS = ("second", *ACCELERATIONS)


class BucketLedger:
    """Versioned bucket totals at ``path``, with per-period moments in each version's metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        # This sort order lets revised_buckets skip most of each file using Parquet statistics.
        sort_cols = ["on_border", F.floor(F.log2(F.abs("gyro_yaw")))]
        time_us = F.unix_micros(SECOND)
        chunk_us = 10 * MINUTE_US
        period_us = 16 * DAY_US
        self.history = HistoryTable(
            spark,
            path,
            LEDGER_SCHEMA,
            time_us,
            chunk_us,
            period_us,
            sort_cols,
            _get_latest_chunks,
        )

    @property
    def last_load(self) -> int | None:
        return self.history.log.current().notes.get("load_no")

    def add(self, readings: DataFrame, load_no: int) -> None:
        """Merge a load's readings into the totals, skipping loads that were already applied."""
        if self.history.log.current().has_load(load_no):
            return
        with passing_scratch():
            new_totals = materialise(self.history.with_cell(bucket_totals(readings)))
            merged = _merge_chunks(
                self.history.look_up(new_totals), new_totals, load_no
            )
            self.history.append(merged, load_no, self._moments_by_period)

    def moments(self) -> dict[str, Moments]:
        """Return the moments of each channel over all bucket means."""
        period_moments = self.history.log.current().notes.get("moments", {}).values()
        return {
            channel: reduce(
                Moments.merge,
                (Moments(*period[i]) for period in period_moments),
                Moments(),
            )
            for i, channel in enumerate(CHANNELS)
        }

    def profile(self) -> DataFrame:
        """Return summary statistics from ``moments``, one row for each of the six channels."""
        rows = [
            (c, m.n, m.mean, m.deviation, m.low, m.high)
            for c, m in self.moments().items()
        ]
        arrow_table = pa.table(
            list(map(list, zip(*rows, strict=True))), PROFILE_SCHEMA.names
        )
        return self._spark.createDataFrame(arrow_table, PROFILE_SCHEMA).coalesce(1)

    def revised_buckets(self, include_condition: Column | None) -> DataFrame:
        """Return buckets revised by the last load, plus any matching ``include_condition``.

        A bucket is revised if its means or its predecessor changed. The result includes the means,
        ``second``, ``last_second`` and ``last_accel_*``. Lag columns are computed across chunk
        boundaries only for series that have a revised or matching bucket.
        """
        stored = self.history.scan(self.history.log.current().folders).drop("moments")
        is_revised = F.col("revised") & (F.col("load_no") == self.last_load)
        is_selected = (
            is_revised if include_condition is None else is_revised | include_condition
        )
        # In both branches Spark knows the selection is small, so it can avoid shuffling the
        # boundary buckets of the other series.
        if include_condition is None:
            selected = self.history.last_written().drop("moments").where(is_revised)
        else:
            selected = materialise(stored.where(is_selected))
        boundary_buckets = null_safe_join(
            stored.where("on_border"), selected, SERIES_KEY, "semi"
        )
        non_first_buckets = selected.where("NOT opens")
        if include_condition is not None:
            alias_exprs = [f"{name} AS _{name}" for name in (*_CHUNK_KEY, "load_no")]
            chunk_versions = boundary_buckets.where("opens").selectExpr(*alias_exprs)
            is_superseded = [
                *(F.equal_null(c, f"_{c}") for c in _CHUNK_KEY),
                F.expr("load_no < _load_no"),
            ]
            non_first_buckets = non_first_buckets.join(
                chunk_versions, is_superseded, "anti"
            )

        series_window = Window.partitionBy(*SERIES_KEY).orderBy(SECOND)
        first_buckets = (
            with_epoch_second(
                with_means(
                    _get_latest_chunks(boundary_buckets.repartition(*SERIES_KEY))
                )
            )
            .withColumn(
                "wanted",
                F.col("opens") & (is_selected | F.lag(is_revised).over(series_window)),
            )
            .withColumns(lag_columns(_LAG_COLUMNS, series_window))
            .where("wanted")
            .drop("wanted")
        )
        return with_epoch_second(with_means(non_first_buckets)).unionByName(
            first_buckets
        )

    def _moments_by_period(self, changed_periods: DataFrame) -> dict[str, dict]:
        """Aggregate per-chunk moments for changed periods; other periods keep their moments."""
        chunk_moments = _get_latest_chunks(changed_periods.where("opens")).select(
            CELL, "moments.*"
        )
        pooled = (
            chunk_moments.groupBy(self.history.period)
            .agg(*map(Moments.pooled, CHANNELS))
            .collect()
        )
        existing = self.history.log.current().notes.get("moments", {})
        return {
            "moments": existing
            | {str(period): channels for period, *channels in pooled}
        }


def _get_latest_chunks(rows: DataFrame) -> DataFrame:
    """Return the rows of each chunk's latest version, plus new rows with a null ``load_no``."""
    latest_load_no = F.max("load_no").over(Window.partitionBy(*_CHUNK_KEY))
    is_outdated = F.coalesce(F.col("load_no") < latest_load_no, F.lit(False))
    return (
        rows.withColumn("outdated", is_outdated).where("NOT outdated").drop("outdated")
    )


def _merge_chunks(stored: DataFrame, new_totals: DataFrame, load_no: int) -> DataFrame:
    """Merge new totals into complete stored chunks and recompute lag columns, flags and moments.

    The aggregation and the windows share a single shuffle, which also clusters rows for writing.
    """
    stored_totals = stored.select(*new_totals.columns, "load_no")
    combined = new_totals.unionByName(
        stored_totals, allowMissingColumns=True
    ).repartitionByRange(CELL)
    merged = (
        _get_latest_chunks(combined)
        .groupBy(CELL, *BUCKET_KEY)
        .agg(*merge_totals(), F.bool_or(F.isnull("load_no")).alias("fresh"))
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy(SECOND)
    prev_fresh = F.lag("fresh").over(chunk_window)
    next_fresh = F.lead("fresh").over(chunk_window)
    moments = F.struct(*[Moments.over(channel, _CHUNK_KEY) for channel in CHANNELS])
    return with_epoch_second(with_means(merged)).withColumns(
        {
            **lag_columns(_LAG_COLUMNS, chunk_window),
            "on_border": prev_fresh.isNull() | next_fresh.isNull(),
            "opens": prev_fresh.isNull(),
            "revised": F.col("fresh") | prev_fresh,
            "load_no": F.lit(load_no).cast("long"),
            "moments": F.when(prev_fresh.isNull(), moments),
        }
    )
