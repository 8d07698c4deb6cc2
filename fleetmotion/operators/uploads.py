"""Join readings with the upload listing and the manually maintained event type manifest.

Both grow with the archive, so no join here forces a broadcast; Spark decides from their actual size.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import epoch_micros
from fleetmotion.functions.file_names import event_type_from_path
from fleetmotion.operators.buckets import merge_totals, bucket_totals
from fleetmotion.schemas import BUCKET_KEY, CHANNELS, RECORDING_COL
from fleetmotion.workspace import materialise


def with_upload_time(readings: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``uploaded_at``, which is null for readings whose recording is not listed."""
    return readings.join(
        recordings.select(RECORDING_COL, "uploaded_at"), RECORDING_COL, "left"
    )


def uploaded_before(cutoff: datetime) -> Column:
    """Return whether ``uploaded_at`` is earlier than ``cutoff``, or false if it is null."""
    return F.coalesce(F.unix_micros("uploaded_at") < epoch_micros(cutoff), F.lit(False))


def split_totals_by_upload_time(
    readings: DataFrame,
    recordings: DataFrame,
    cutoff: datetime,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Compute bucket totals, split by whether the upload was before ``cutoff`` (``early``).

    The readings are scanned once and pre-aggregated before the join with the upload listing.
    """
    return materialise(
        with_upload_time(bucket_totals(readings, RECORDING_COL), recordings)
        .groupBy(*BUCKET_KEY, uploaded_before(cutoff).alias("early"))
        .agg(*merge_totals(channels))
    )


def latest_uploads(recordings: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, breaking ties by highest recording id."""
    latest = F.max(F.struct("uploaded_at", RECORDING_COL)).alias("latest")
    return recordings.groupBy("file_name").agg(latest).select("file_name", "latest.*")


def superseded_uploads(recordings: DataFrame) -> DataFrame:
    """Return the ids of recordings superseded by a later upload of the same file name."""
    superseded = recordings.join(latest_uploads(recordings), RECORDING_COL, "anti")
    return materialise(superseded.select(RECORDING_COL))


def retag_from_manifest(
    df: DataFrame, manifest: DataFrame, join_key: str = "file_name"
) -> DataFrame:
    """Replace each row's event type with the manifest's, matching on ``join_key``.

    The original value is kept as ``old_event_type``. Unmatched rows are dropped.
    """
    return df.withColumnRenamed("event_type", "old_event_type").join(manifest, join_key)


def reconcile_manifest(delivered_files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile delivered files with the manifest, returning a status per file name in either."""
    status = F.expr("""
        CASE WHEN n_deliveries = 0 THEN 'missing'
             WHEN manifest_type IS NULL THEN 'unlisted'
             WHEN manifest_type <> name_type THEN 'mismatch'
             ELSE 'ok' END""")
    return (
        delivered_files.groupBy("file_name")
        .count()
        .join(manifest, "file_name", "full")
        .select(
            "file_name",
            F.zeroifnull("count").alias("n_deliveries"),
            event_type_from_path("file_name").alias("name_type"),
            F.col("event_type").alias("manifest_type"),
        )
        .withColumn("status", status)
    )
