"""Gap-based sessionisation of readings.

Readings are pre-aggregated into *cells*: time buckets as wide as the session gap. A cell cannot
span two sessions, so only the cells need sorting. With the default gap, there is at most one cell
per key and minute, regardless of data density.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.clock import MINUTE_US, floor_div
from fleetmotion.operators.buckets import drop_null_timestamps
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.schemas import RECORDING_COL, SERIES_KEY, TIME_COL
from fleetmotion.workspace import materialise


def aggregate_activity_cells(
    readings: DataFrame, keys: Sequence[str], gap_us: int, *extra_aggs: Column
) -> DataFrame:
    """Compute the time range, count and ``extra_aggs`` per key and cell. Supports streaming."""
    return (
        drop_null_timestamps(readings)
        .groupBy(*keys, floor_div(TIME_COL, gap_us).alias("cell"))
        .agg(
            F.min(TIME_COL).alias("start_us"),
            F.max(TIME_COL).alias("end_us"),
            F.count("*").alias("n_readings"),
            *extra_aggs,
        )
    )


def session_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the time ranges and reading counts of cells."""
    return [
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n_readings").alias("n_readings"),
    ]


def with_session_no(cells: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Number each key's sessions from 1; a new one starts after a gap of more than ``gap_us``."""
    window = Window.partitionBy(*keys).orderBy("cell")
    continues_session = (
        F.try_subtract("start_us", F.lag("end_us").over(window)) <= gap_us
    )
    return cells.withColumn(
        "session_no", F.when(continues_session, 0).otherwise(1)
    ).withColumn("session_no", F.sum("session_no").over(window))


def activity_sessions(readings: DataFrame, gap_us: int = MINUTE_US) -> DataFrame:
    """Return the time range, reading count and recording count per series and session."""
    recording_cells = materialise(
        aggregate_activity_cells(readings, [*SERIES_KEY, RECORDING_COL], gap_us)
    )
    series_cells = recording_cells.groupBy(*SERIES_KEY, "cell").agg(
        *session_aggregates()
    )
    session_numbers = with_session_no(series_cells, SERIES_KEY, gap_us).select(
        *SERIES_KEY, "cell", "session_no"
    )
    return (
        null_safe_join(recording_cells, session_numbers, [*SERIES_KEY, "cell"])
        .groupBy(*SERIES_KEY, "session_no")
        .agg(
            *session_aggregates(), F.count_distinct(RECORDING_COL).alias("n_recordings")
        )
    )
