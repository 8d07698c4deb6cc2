"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.schemas import CHANNELS

_FILE_TABLE_SCHEMA = "file_path string, modified_at timestamp, csv_text string"

SCHEMAS = {
    "readings": "recording_id long, row_index long, event_type string, label string, "
    + "timestamp_us long, "
    + ", ".join(f"{name} double" for name in CHANNELS),
    "recordings": "recording_id long, file_name string, uploaded_at timestamp",
    "file_manifest": "file_name string, event_type string",
    "landing_files": _FILE_TABLE_SCHEMA,
    "unified_files": _FILE_TABLE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``{data_dir}/{table}.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived sensor reading, typed but not cleaned."""
    return read_table(spark, data_dir, "readings")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uploaded recording, with its file name and upload time."""
    return read_table(spark, data_dir, "recordings")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually assigned event type for each file name."""
    return read_table(spark, data_dir, "file_manifest")
