"""Exploratory jobs on the archive: row counts, summary statistics and extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.functions.clock import epoch_micros
from fleetmotion.operators import profiles, sketches
from fleetmotion.operators.buckets import nullify_non_finite
from fleetmotion.plans.jerk import SLICE_END, SLICE_START
from fleetmotion.schemas import CHANNELS, SERIES_KEY, TIME_COL
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sources.archive import read_readings
from fleetmotion.workspace import scratch_folder


def mean_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean acceleration on each axis per event type and label."""
    return profiles.mean_acceleration(read_readings(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's earliest and latest reading times and its size."""
    return profiles.activity_span(read_readings(spark, data_dir))


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max per column."""
    readings = nullify_non_finite(read_readings(spark, data_dir))
    numeric_stats = profiles.profile(readings, [TIME_COL, *CHANNELS], "column_name")
    string_stats = profiles.profile_text(readings, SERIES_KEY, "column_name")
    return numeric_stats.unionByName(string_stats, allowMissingColumns=True)


def filter_event_type(
    spark: SparkSession, data_dir: str, event_type: str = "harsh_corner"
) -> DataFrame:
    """Return all readings of the given event type."""
    return profiles.filter_by_event_type(read_readings(spark, data_dir), event_type)


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SLICE_START,
    end: datetime = SLICE_END,
) -> DataFrame:
    """Return all readings between ``start`` and ``end``, inclusive."""
    readings = read_readings(spark, data_dir)
    return profiles.filter_by_time_range(
        readings, epoch_micros(start), epoch_micros(end)
    )


def preview_readings(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a deterministic preview of the earliest ``size`` readings."""
    return profiles.preview(read_readings(spark, data_dir), size)


def channel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the six channels within each event type."""
    return profiles.channel_correlations(read_readings(spark, data_dir))


def approx_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows and series that the classified table will contain."""
    return sketches.estimate_bucket_counts(read_readings(spark, data_dir))


def approx_daily_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and all-time percentiles of every channel from persisted daily sketches."""
    daily = sketches.daily_sketches(read_readings(spark, data_dir))
    table = FileTable(
        spark, scratch_folder(spark, "days"), daily.schema, ["utc_day", "channel"]
    )
    table.upsert(daily)
    return sketches.sketch_quantiles(table.read())
