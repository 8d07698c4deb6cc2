"""An archive of readings that retains only the latest delivery of each file name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from fleetmotion.operators.uploads import latest_uploads
from fleetmotion.schemas import READING_SCHEMA, RECORDING_COL, build_schema
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sources.listing import list_recordings
from fleetmotion.sources.recordings import read_recordings
from fleetmotion.workspace import materialised

ARCHIVE_SCHEMA = StructType(
    [*build_schema((["file_name", "origin"], StringType())), *READING_SCHEMA]
)

# Archived uploads have a null file_path, so a landed file with the same timestamp takes precedence.
DELIVERY_SCHEMA = build_schema(
    (["file_name"], StringType()),
    (["delivered_at"], TimestampType()),
    (["file_path"], StringType()),
)


class RecordingArchive:
    """Stores readings under ``folder`` and tracks the archived delivery of each file name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._readings = FileTable(
            spark, f"{folder}/readings", ARCHIVE_SCHEMA, ["file_name"]
        )
        self._deliveries = FileTable(
            spark, f"{folder}/deliveries", DELIVERY_SCHEMA, ["file_name"]
        )

    def read(self) -> DataFrame:
        return self._readings.read()

    def store(self, readings_df: DataFrame, recordings_df: DataFrame) -> None:
        """Rebuild the archive from uploads. Unmatched readings are kept with a null file name."""
        latest_df = latest_uploads(recordings_df).selectExpr(
            RECORDING_COL, "uploaded_at AS delivered_at"
        )
        with materialised(
            recordings_df.join(latest_df, RECORDING_COL, "left")
        ) as uploads_df:
            self._readings.replace(
                readings_df.join(uploads_df, RECORDING_COL, "left")
                .where("delivered_at IS NOT NULL OR file_name IS NULL")
                .withColumn("origin", F.lit("archive"))
            )
            delivered_df = uploads_df.where("delivered_at IS NOT NULL")
            self._deliveries.replace(
                delivered_df.withColumn("file_path", F.expr("string(NULL)"))
            )

    def merge(self, folder: str, file_times_df: DataFrame | None = None) -> None:
        """Upsert recordings in ``folder`` that are new or newer than their archived version.

        A newer file fully replaces the one of the same name, even if it is empty. Files are ordered
        by modification time; if the directory is a copy, ``file_times_df`` supplies the
        ``modified_at`` of each ``file_path``. The deliveries table is updated last, so the merge is
        idempotent and safe to retry after an interruption.
        """
        files_df = list_recordings(self._spark, folder)
        if file_times_df is not None:
            files_df = files_df.drop("modified_at").join(file_times_df, "file_path")
        landed_df = (
            files_df.withColumnRenamed("modified_at", "delivered_at")
            .groupBy("file_name")
            .agg(F.max(_delivery_sort_key()).alias("landed"))
        )
        stored_df = self._deliveries.read().select(
            "file_name", _delivery_sort_key().alias("stored")
        )
        newer_df = landed_df.join(stored_df, "file_name", "left").where(
            "stored IS NULL OR landed > stored"
        )
        with materialised(newer_df.select("file_name", "landed.*")) as updates_df:
            readings_df = read_recordings(self._spark, folder).join(
                updates_df, "file_path"
            )
            self._readings.upsert(
                readings_df.withColumn("origin", F.lit("landing")), deleted=updates_df
            )
            self._deliveries.upsert(updates_df)


def _delivery_sort_key() -> Column:
    return F.struct("delivered_at", "file_path")
