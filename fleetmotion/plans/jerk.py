"""Jobs on the jerk of the archive's raw readings, measured per microsecond."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.functions.clock import epoch_micros
from fleetmotion.operators import jerk
from fleetmotion.operators.profiles import profile
from fleetmotion.schemas import AXES, CHANNELS, JERKS, TIME_COL
from fleetmotion.sources.archive import read_readings

# Default one-minute range for time slices.
SLICE_START = datetime(2019, 2, 14, 16, 52, tzinfo=UTC)
SLICE_END = datetime(2019, 2, 14, 16, 53, tzinfo=UTC)


def _load_jerks(spark: SparkSession, data_dir: str) -> DataFrame:
    return jerk.with_jerk(read_readings(spark, data_dir))


def jerk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its jerk and the previous reading's acceleration and timestamp."""
    jerk_df = jerk.with_jerk(read_readings(spark, data_dir), CHANNELS)
    return jerk_df.withColumnsRenamed(
        {TIME_COL: "timestamp", f"last_{TIME_COL}": "last_timestamp"}
    )


def peak_jerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum jerk on each axis, with its timestamp and series."""
    return jerk.overall_peaks(jerk.series_peaks(_load_jerks(spark, data_dir)))


def top_jerks(spark: SparkSession, data_dir: str, places: int = 100) -> DataFrame:
    """Return the top ``places`` jerk values on each axis, ranked."""
    return jerk.sharpest_jerks(_load_jerks(spark, data_dir), places)


def peak_jerk_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum jerk and its timestamp for each series and axis."""
    return jerk.series_peaks(_load_jerks(spark, data_dir))


def jerk_time_slice(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SLICE_START,
    end: datetime = SLICE_END,
) -> DataFrame:
    """Return the jerk of every reading in a time range, for plotting."""
    return jerk.jerk_slice(
        read_readings(spark, data_dir), epoch_micros(start), epoch_micros(end)
    )


def profile_jerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of jerk on each axis."""
    jerk_by_axis = _load_jerks(spark, data_dir).select(*JERKS).toDF(*AXES)
    return profile(jerk_by_axis, AXES, "axis")


def jerk_plot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample jerk to its min and max per ten seconds, so the full history can be plotted."""
    return jerk.jerk_envelope(_load_jerks(spark, data_dir))


def peak_jerk_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings near each series' peak longitudinal jerk, to tell events from glitches."""
    return jerk.get_readings_near_peaks(read_readings(spark, data_dir))


def approx_jerk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate jerk magnitude percentiles per event type and axis, as outlier-robust thresholds."""
    return jerk.jerk_quantiles(_load_jerks(spark, data_dir))
