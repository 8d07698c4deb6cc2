"""Mean acceleration and peak jerk per series, updated incrementally from out-of-order readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from fleetmotion.functions.clock import MINUTE_US, floor_div
from fleetmotion.functions.values import rate_of_change
from fleetmotion.operators.buckets import (
    merge_totals,
    channel_totals,
    drop_null_timestamps,
    nullify_non_finite,
    with_means,
)
from fleetmotion.operators.jerk import with_jerk
from fleetmotion.schemas import (
    ACCELERATIONS,
    JERKS,
    SERIES_KEY,
    TIME_COL,
    build_schema,
    build_totals_schema,
)
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sinks.history import HistoryTable
from fleetmotion.streaming.job import MicroBatchJob
from fleetmotion.workspace import materialised

_PEAK_COLUMNS = tuple(f"max_{jerk}" for jerk in JERKS)
_POINT_SCHEMA = build_schema(([TIME_COL], LongType()), (ACCELERATIONS, DoubleType()))
_MINUTE_KEY = (*SERIES_KEY, "minute", "timeless_in")

HISTORY_SCHEMA = StructType([*build_schema((SERIES_KEY, StringType())), *_POINT_SCHEMA])

MINUTE_SCHEMA = StructType(
    [
        *build_schema(
            (SERIES_KEY, StringType()), (["minute", "timeless_in"], LongType())
        ),
        *build_totals_schema(ACCELERATIONS),
        *build_schema(
            (_PEAK_COLUMNS, DoubleType()), (["first", "last"], _POINT_SCHEMA)
        ),
    ]
)

REPORT_SCHEMA = build_schema(
    (SERIES_KEY, StringType()),
    (["n_readings"], LongType()),
    ([*(f"avg_{channel}" for channel in ACCELERATIONS), *_PEAK_COLUMNS], DoubleType()),
)


class LiveReportStream(MicroBatchJob):
    """Publishes the report after every micro-batch.

    A late reading can lower a peak, so a running maximum would be incorrect. Each series is
    summarised per minute instead. A micro-batch recomputes only the affected minutes from the
    stored history, then rebuilds the report rows for those series from their summaries.
    """

    columns = HISTORY_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = HistoryTable(
            spark, f"{folder}/history", HISTORY_SCHEMA, F.col(TIME_COL), MINUTE_US
        )
        self._minutes = FileTable(
            spark, f"{folder}/minutes", MINUTE_SCHEMA, _MINUTE_KEY
        )
        self._report = FileTable(spark, f"{folder}/report", REPORT_SCHEMA, SERIES_KEY)

    def absorb(self, readings: DataFrame, batch_id: int) -> None:
        history = self._history
        incoming_df = history.with_cell(
            nullify_non_finite(readings.select(*self.columns), ACCELERATIONS)
        )
        history.append(history.clustered(drop_null_timestamps(incoming_df)), batch_id)
        # Readings with null timestamps do not affect jerk, so summarise them once and skip the history.
        null_timestamp_df = incoming_df.where(F.isnull(TIME_COL))
        affected_df = history.look_up(history.last_written()).unionByName(
            null_timestamp_df
        )
        with materialised(
            affected_df.withColumn("minute", floor_div(TIME_COL, MINUTE_US))
        ) as staged_df:
            null_timestamp_batch_id = F.when(
                F.isnull("minute"), F.lit(batch_id).cast("long")
            )
            self._minutes.upsert(
                _summarise_minutes(staged_df).withColumn(
                    "timeless_in", null_timestamp_batch_id
                )
            )
            with materialised(
                staged_df.select(*SERIES_KEY).distinct()
            ) as affected_series:
                self._report.upsert(
                    _report(self._minutes.read(matching=affected_series))
                )

    def read(self) -> DataFrame:
        return self._report.read()


def _summarise_minutes(readings: DataFrame) -> DataFrame:
    point = F.struct(*_POINT_SCHEMA.names)
    return (
        with_jerk(readings, keys=["minute", *SERIES_KEY])
        .groupBy("minute", *SERIES_KEY)
        .agg(
            *channel_totals(ACCELERATIONS),
            *[
                F.max(jerk_col).alias(peak_col)
                for jerk_col, peak_col in zip(JERKS, _PEAK_COLUMNS, strict=True)
            ],
            F.min(point).alias("first"),
            F.max(point).alias("last"),
        )
    )


def _report(minute_summaries: DataFrame) -> DataFrame:
    """Roll up minute summaries per series, including jerk across minute boundaries in the peaks."""
    previous_point = F.lag("last").over(
        Window.partitionBy(*SERIES_KEY).orderBy("minute")
    )
    peak_aggs = []
    for channel, peak_col in zip(ACCELERATIONS, _PEAK_COLUMNS, strict=True):
        boundary_jerk = rate_of_change(
            f"first.{channel}",
            f"previous.{channel}",
            f"first.{TIME_COL}",
            f"previous.{TIME_COL}",
        )
        peak_aggs.append(F.max(F.greatest(peak_col, boundary_jerk)).alias(peak_col))
    totals = (
        minute_summaries.withColumn("previous", previous_point)
        .groupBy(*SERIES_KEY)
        .agg(*merge_totals(ACCELERATIONS), *peak_aggs)
    )
    return with_means(totals, ACCELERATIONS).withColumnsRenamed(
        {channel: f"avg_{channel}" for channel in ACCELERATIONS}
    )
