"""Signal processing jobs over the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.operators import filters, kinematics, segments, shapes, spectrum
from fleetmotion.sources.archive import read_readings

# Yaw rate of a fast right turn, one value per second.
RIGHT_TURN = (0.0, 0.2, 0.3, 0.2, 0.0)


def lowpass_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute motion flags after low-pass filtering, to reduce false positives from vibration."""
    return filters.lowpass_classify(read_readings(spark, data_dir))


def despike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single-sample spikes, which would otherwise dominate peak jerk."""
    return filters.despike(read_readings(spark, data_dir))


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each series' acceleration, accounting for irregular sampling."""
    return filters.smooth_exponentially(read_readings(spark, data_dir))


def resample_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every recording onto a shared 20 Hz grid, interpolating across short gaps."""
    return kinematics.resample(read_readings(spark, data_dir))


def integrate_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative change in heading and speed over each recording."""
    return kinematics.integrate(read_readings(spark, data_dir))


def recording_jerk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ride harshness per recording, without computing jerk across vehicles or gaps."""
    return kinematics.compute_ride_scores(read_readings(spark, data_dir))


def attitude_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll, pitch and gravity-compensated motion flags per recording and second."""
    fused = kinematics.fuse_attitude(read_readings(spark, data_dir))
    return kinematics.classify_without_gravity(fused)


def vibration_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean power spectrum of vertical vibration per event type."""
    return spectrum.mean_spectrum(read_readings(spark, data_dir))


def segment_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recording into segments of steady longitudinal acceleration."""
    return segments.segment_acceleration(read_readings(spark, data_dir))


def similar_manoeuvre_search(
    spark: SparkSession, data_dir: str, pattern: Sequence[float] = RIGHT_TURN
) -> DataFrame:
    """Find the recordings whose yaw best matches ``pattern``, allowing for time warping."""
    return shapes.search_pattern(read_readings(spark, data_dir), pattern)


def discover_manoeuvre_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring five-second motifs, ranking those found in the most recordings first."""
    return shapes.discover_motifs(read_readings(spark, data_dir))
