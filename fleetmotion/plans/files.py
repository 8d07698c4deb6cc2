"""Jobs over CSV directories. Each first unpacks the archived files to the file system."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.functions.clock import epoch_micros
from fleetmotion.operators import reports
from fleetmotion.plans.jerk import SLICE_END, SLICE_START
from fleetmotion.schemas import TIME_COL, UNIFIED_SCHEMA
from fleetmotion.sinks import csv_files
from fleetmotion.sinks.file_table import publish
from fleetmotion.sources.archive import read_manifest
from fleetmotion.sources.listing import list_recordings
from fleetmotion.sources.recordings import audit_headers, read_recordings
from fleetmotion.sources.unified import read_unified
from fleetmotion.sources.unpack import unpacked, unpack_to_scratch
from fleetmotion.workspace import scratch_folder


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean acceleration per series and peak jerk per axis from the CSV recordings."""
    with unpacked(spark, data_dir, "landing_files") as landing_dir:
        return reports.build_batch_report(read_recordings(spark, landing_dir))


def explore_unified_csv(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SLICE_START,
    end: datetime = SLICE_END,
) -> DataFrame:
    """Report means, jerk statistics, peaks, a jerk slice and the time span of unified CSV files."""
    with unpacked(spark, data_dir, "unified_files") as unified_dir:
        readings = read_unified(spark, unified_dir)
        return reports.build_exploration_report(
            readings, epoch_micros(start), epoch_micros(end)
        )


def discover_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed recordings with the event type and timestamp parsed from their file names."""
    landing_dir = unpack_to_scratch(spark, data_dir, "landing_files")
    return list_recordings(spark, landing_dir).drop("modified_at")


def scan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recordings of any header layout into one typed table, with each row's source file."""
    with unpacked(spark, data_dir, "landing_files") as landing_dir:
        readings = read_recordings(spark, landing_dir).withColumnRenamed(
            TIME_COL, "timestamp"
        )
        return publish(readings, scratch_folder(spark, "scan"))


def scan_unified_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unified CSV files as typed rows, converting malformed values to null."""
    readings = read_unified(spark, unpack_to_scratch(spark, data_dir, "unified_files"))
    return readings.withColumnRenamed(TIME_COL, "timestamp")


def audit_recording_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each recording's header and the standard header."""
    return audit_headers(spark, unpack_to_scratch(spark, data_dir, "landing_files"))


def repair_recording_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise recordings to the streaming layout; return each file's action and any new text."""
    output_dir = scratch_folder(spark, "repaired")
    with unpacked(spark, data_dir, "landing_files") as landing_dir:
        actions = csv_files.repair_layouts(spark, landing_dir, output_dir)
    rewritten = csv_files.with_file_text(
        actions.where("action = 'rewritten'"), output_dir, "new_text"
    )
    return rewritten.unionByName(
        actions.where("action <> 'rewritten'"), allowMissingColumns=True
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines that match the recording schema and return the rest with a rejection reason."""
    with unpacked(spark, data_dir, "landing_files") as landing_dir:
        _, rejected = csv_files.quarantine_lines(
            spark, landing_dir, scratch_folder(spark, "checked")
        )
    return rejected


def export_unified_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recordings listed in the manifest into one CSV dataset and read it back."""
    output_dir = scratch_folder(spark, "export")
    with unpacked(spark, data_dir, "landing_files") as landing_dir:
        path = csv_files.export_unified(
            spark, landing_dir, read_manifest(spark, data_dir), output_dir
        )
    return (
        read_unified(spark, path)
        .withColumnRenamed(TIME_COL, "timestamp")
        .to(UNIFIED_SCHEMA)
    )
