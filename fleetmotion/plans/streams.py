"""Streaming jobs, each run over multiple micro-batches until the whole archive is processed."""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from fleetmotion.operators.uploads import uploaded_before, with_upload_time
from fleetmotion.plans.motion import FIRST_LOAD_END
from fleetmotion.schemas import CLASSIFIED_SCHEMA, extend_schema
from fleetmotion.sinks.classified import ClassifiedStore
from fleetmotion.sources.archive import (
    read_manifest,
    read_readings,
    read_table,
    read_uploads,
)
from fleetmotion.sources.replay import Replay
from fleetmotion.sources.unpack import unpacked
from fleetmotion.streaming.aggregates import (
    BoundedLatenessStream,
    BucketMeansStream,
    RoughnessStream,
    SessionStream,
)
from fleetmotion.streaming.classification import ClassificationStream
from fleetmotion.streaming.dedupe import DedupedMeansStream
from fleetmotion.streaming.job import Pace, StreamJob
from fleetmotion.streaming.landing import RecordingIngest
from fleetmotion.streaming.live_report import LiveReportStream
from fleetmotion.streaming.monitors import AlertStream, ProfileStream
from fleetmotion.workspace import materialise, scratch_folder


def _drain_file_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    watch: Callable[[str, Pace], StreamingQuery],
) -> None:
    """Unpack a file table and run the query started by ``watch`` until all files are processed.

    The default files-per-trigger limit is lowered if needed to give at least two micro-batches.
    """
    half_file_count = math.ceil(read_table(spark, data_dir, table).count() / 2)
    trigger = Pace(
        files_per_trigger=min(max(half_file_count, 1), Pace.files_per_trigger),
        drain=True,
    )
    with unpacked(spark, data_dir, table) as folder:
        watch(folder, trigger).awaitTermination()


def _backfill(spark: SparkSession, data_dir: str, kind: type[StreamJob]) -> DataFrame:
    job = kind(spark, scratch_folder(spark, "stream"))
    with Replay.scattered(read_readings(spark, data_dir), job.columns) as replay:
        return job.backfill(replay)


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the landing folder and upsert classified buckets into the keyed table."""
    stream = ClassificationStream(spark, scratch_folder(spark, "stream"))
    _drain_file_table(spark, data_dir, "landing_files", stream.watch_recordings)
    return stream.read()


def stream_classify_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming classification on unified CSV files, where the event type is a column."""
    stream = ClassificationStream(spark, scratch_folder(spark, "stream"))
    _drain_file_table(spark, data_dir, "unified_files", stream.watch_unified)
    return stream.read()


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify half the recordings, stop, then resume from the checkpoint for the rest.

    Each reading is counted exactly once.
    """
    folder = scratch_folder(spark, "stream")
    schema = extend_schema(CLASSIFIED_SCHEMA, n_readings=LongType())
    stream = ClassificationStream(
        spark, folder, ClassifiedStore.open(spark, folder, schema=schema)
    )
    with Replay.scattered(
        read_readings(spark, data_dir), stream.columns, loads=2
    ) as replay:
        return stream.backfill(replay)


def rebuild_classified_table(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Return the classified table's counts after an initial load, a reset and a full backfill."""
    readings = with_upload_time(
        read_readings(spark, data_dir), read_uploads(spark, data_dir)
    )
    stream = ClassificationStream(spark, scratch_folder(spark, "stream"))
    load_no = F.when(uploaded_before(first_load_end), 0).otherwise(1)

    def snapshot_counts(stage: str) -> DataFrame:
        return materialise(
            stream.store.counts().select(F.lit(stage).alias("stage"), "*")
        )

    with Replay.computed_once(readings, stream.columns, load_no, loads=2) as replay:
        replay.deliver_next()
        stream.run(replay.stream())
        counts_after_load = snapshot_counts("loaded")
        stream.reset()
        counts_after_reset = snapshot_counts("reset")
        stream.backfill(replay)
    return counts_after_load.union(counts_after_reset).union(snapshot_counts("rebuilt"))


def stream_ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming recordings to a typed table exactly once, tagged with file and event type."""
    ingest = RecordingIngest(
        spark, scratch_folder(spark, "stream"), read_manifest(spark, data_dir)
    )
    _drain_file_table(spark, data_dir, "landing_files", ingest.watch)
    return ingest.read()


def stream_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second means per series, accepting arbitrarily late readings."""
    return _backfill(spark, data_dir, BucketMeansStream)


def stream_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second means that are finalised after a day, excluding later arrivals."""
    job = BoundedLatenessStream(spark, scratch_folder(spark, "stream"))
    readings = read_readings(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    with Replay.in_upload_order(readings, uploads, job.columns) as replay:
        return job.backfill(replay)


def stream_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative summary statistics for all buckets as of the last micro-batch."""
    return _backfill(spark, data_dir, ProfileStream)


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-second means after deduplicating repeated lines and redelivered files."""
    return _backfill(spark, data_dir, DedupedMeansStream)


def stream_sliding_roughness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road roughness per event type over ten-second sliding windows."""
    return _backfill(spark, data_dir, RoughnessStream)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build driving sessions per event type, merging them when a late file fills a gap."""
    return _backfill(spark, data_dir, SessionStream)


def stream_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean acceleration and peak jerk per series as of the last micro-batch."""
    return _backfill(spark, data_dir, LiveReportStream)


def stream_harsh_braking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per harsh braking event, with a five-second cooldown after each."""
    return _backfill(spark, data_dir, AlertStream)
