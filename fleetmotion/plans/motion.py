"""Jobs on the archive's one-second buckets and their motion flags."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.operators import buckets, classify, manoeuvres, thresholds
from fleetmotion.operators.profiles import profile
from fleetmotion.schemas import ROTATIONS
from fleetmotion.sinks.file_table import publish
from fleetmotion.sources.archive import read_readings, read_uploads
from fleetmotion.workspace import materialise, scratch_folder

# Default cutoff between the initial load and later uploads.
FIRST_LOAD_END = datetime(2019, 2, 15, tzinfo=UTC)


def _load_flagged_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.flag_readings(read_readings(spark, data_dir))


def _load_yaw_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return buckets.bucket_means(read_readings(spark, data_dir)).select(
        "event_type", "gyro_yaw"
    )


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every channel per series and second."""
    return buckets.bucket_means(read_readings(spark, data_dir))


def classify_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all one-second buckets, returning means, lagged values, jerk and four flags."""
    return classify.classify_readings(read_readings(spark, data_dir))


def turn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide yaw threshold for classifying a bucket as a turn."""
    return classify.turn_threshold(_load_yaw_buckets(spark, data_dir))


def turn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turns detected with stricter, looser and per-event-type thresholds."""
    return thresholds.threshold_sweep(materialise(_load_yaw_buckets(spark, data_dir)))


def clipped_turn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a turn threshold per event type, sigma-clipped so that turns do not inflate it."""
    return thresholds.clipped_thresholds(
        materialise(_load_yaw_buckets(spark, data_dir))
    )


def profile_gyro_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the per-second gyroscope means for each event type."""
    return profile(
        bucket_means(spark, data_dir), ROTATIONS, "channel", by=["event_type"]
    )


def manoeuvre_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive seconds of accelerating, braking or turning into episodes."""
    return manoeuvres.episodes(_load_flagged_buckets(spark, data_dir))


def dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flag counts per minute, hour and day as a dashboard table."""
    rollups = manoeuvres.period_rollups(_load_flagged_buckets(spark, data_dir))
    return publish(rollups, scratch_folder(spark, "rollups"))


def flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time spent in each manoeuvre type."""
    return manoeuvres.flag_shares(_load_flagged_buckets(spark, data_dir))


def motion_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between motion states, which also reveal unstable flags."""
    return manoeuvres.state_transitions(_load_flagged_buckets(spark, data_dir))


def braking_before_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each turn to any preceding braking, to find corners taken without slowing."""
    return manoeuvres.braking_before_turns(_load_flagged_buckets(spark, data_dir))


def late_upload_revisions(
    spark: SparkSession, data_dir: str, published_at: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return the buckets published as of ``published_at`` that late-arriving uploads changed."""
    readings = read_readings(spark, data_dir)
    return manoeuvres.revisions(readings, read_uploads(spark, data_dir), published_at)
