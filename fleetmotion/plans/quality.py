"""Jobs that catalogue archived recordings and run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.functions.file_names import file_name
from fleetmotion.operators import overlaps, quality, sessions, uploads
from fleetmotion.schemas import CHANNELS, RECORDING_COL, TIME_COL
from fleetmotion.sinks.constraints import violations_per_upload
from fleetmotion.sources.archive import (
    read_manifest,
    read_readings,
    read_table,
    read_uploads,
)
from fleetmotion.workspace import materialise


def recording_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each recording's size, completeness, time span, sampling interval and upload delay."""
    readings = read_readings(spark, data_dir)
    return quality.summarise_recordings(readings, read_uploads(spark, data_dir))


def sampling_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sampling gaps, stalled clocks and backward clock jumps, all of which distort jerk."""
    return quality.detect_sampling_faults(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive samples in which a channel is stuck at a constant value."""
    return quality.detect_stuck_runs(read_readings(spark, data_dir))


def mount_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recording's sensor tilt and gyroscope bias."""
    return quality.calibrate_mounts(read_readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by series and timestamp to avoid division by zero when computing jerk."""
    return quality.deduplicate_readings(
        read_readings(spark, data_dir), read_uploads(spark, data_dir)
    )


def overlapping_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of uploads whose readings are averaged into the same one-second buckets."""
    readings = read_readings(spark, data_dir)
    return overlaps.find_overlapping_recordings(readings, read_uploads(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each series into periods of continuous activity, ignoring file boundaries."""
    return sessions.activity_sessions(read_readings(spark, data_dir))


def check_sink_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets that would violate the classified table's constraints if uploads were appended."""
    return violations_per_upload(read_readings(spark, data_dir))


def tag_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag archived readings with their file's event type from the manifest."""
    file_names = read_uploads(spark, data_dir).select(RECORDING_COL, "file_name")
    event_types = materialise(
        file_names.join(read_manifest(spark, data_dir), "file_name")
    )
    return uploads.retag_from_manifest(
        read_readings(spark, data_dir), event_types, RECORDING_COL
    ).select(
        RECORDING_COL,
        "file_name",
        "event_type",
        "old_event_type",
        "label",
        TIME_COL,
        *CHANNELS
    )


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest against the delivered files."""
    landing_files = read_table(spark, data_dir, "landing_files").where(
        F.col("file_path").endswith(".csv")
    )
    archived_names = read_uploads(spark, data_dir).select("file_name")
    delivered_names = archived_names.union(landing_files.select(file_name("file_path")))
    return uploads.reconcile_manifest(delivered_names, read_manifest(spark, data_dir))
