"""Streaming jobs built on a single stateful aggregation: means, roughness and sessions."""

from dataclasses import replace
from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from fleetmotion.filesystem import SharedPath
from fleetmotion.functions.clock import MINUTE_US, SECOND_US, second_start
from fleetmotion.functions.values import finite
from fleetmotion.operators.buckets import bucket_means, channel_totals, with_means
from fleetmotion.operators.sessions import (
    aggregate_activity_cells,
    session_aggregates,
    with_session_no,
)
from fleetmotion.operators.spreading import partitions_for_row_count
from fleetmotion.schemas import (
    BUCKET_KEY,
    BUCKET_SCHEMA,
    SECOND,
    TIME_COL,
    build_schema,
    build_totals_schema,
)
from fleetmotion.session import overridden, unless_set
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sources.replay import Replay
from fleetmotion.streaming.job import DRAIN_TRIGGER, Pace, StreamJob
from fleetmotion.workspace import empty_dataframe

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Prevents a starting query from reading another query's temporary overrides as session config.
_QUERY_START_LOCK = Lock()

ROUGHNESS_SCHEMA = build_schema(
    (["event_type"], StringType()),
    (["period_start"], TimestampType()),
    (["n"], LongType()),
    (["roughness", "peak_to_peak"], DoubleType()),
)

SESSION_SCHEMA = build_schema(
    (["event_type"], StringType()),
    (["start_us", "end_us", "n_readings"], LongType()),
    (["max_abs_yaw"], DoubleType()),
)


def _start_stateful(
    spark: SparkSession, writer: DataStreamWriter, trigger_config: Pace
) -> StreamingQuery:
    """Start a query, applying state store defaults for any config the session has not set.

    State is kept off-heap, with one partition per core. Unlike batch shuffle partitions, these are
    never coalesced, so Spark's default of 200 suits neither a laptop nor a large cluster.

    A task holds all of a micro-batch's groups for its partition, so the partition count scales with
    the expected batch size, even beyond the session's setting. Each core then has several stores.
    These share one memory budget and disable the changelog, so each frees its buffer on commit.
    """
    conf_prefix = "spark.sql.streaming.stateStore"
    changelog_key = f"{conf_prefix}.rocksdb.changelogCheckpointing.enabled"
    cores = spark.sparkContext.defaultParallelism
    min_partitions = partitions_for_row_count(trigger_config.expected_rows)
    with _QUERY_START_LOCK:
        num_partitions = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or cores), min_partitions
        )
        defaults = {
            f"{conf_prefix}.providerClass": _ROCKSDB_PROVIDER,
            changelog_key: True,
        }
        if (
            min_partitions > cores
            and spark.conf.get(changelog_key, "false").lower() == "false"
        ):
            defaults |= {
                changelog_key: False,
                f"{conf_prefix}.rocksdb.boundedMemoryUsage": True,
            }
        with unless_set(spark, defaults), overridden(
            spark, _SHUFFLE_PARTITIONS_KEY, num_partitions
        ):
            return writer.start()


def _upsert_changes(
    aggregated_df: DataFrame, table: FileTable, trigger_config: Pace, checkpoint: str
) -> StreamingQuery:
    """Upsert only the groups updated by each micro-batch. Upserts are idempotent on replay."""
    writer = trigger_config.writer(aggregated_df, checkpoint).outputMode("update")
    upsert_writer = writer.foreachBatch(lambda updates_df, _: table.upsert(updates_df))
    return _start_stateful(aggregated_df.sparkSession, upsert_writer, trigger_config)


class StatefulJob(StreamJob):
    """A job backed by Spark's state store. A backfill sizes the store for its largest batch."""

    def backfill(
        self, replay: Replay, trigger_config: Pace = DRAIN_TRIGGER
    ) -> DataFrame:
        max_batch_rows = max(
            [
                trigger_config.expected_rows,
                *(batch_df.count() for batch_df in replay.batches()),
            ]
        )
        return super().backfill(
            replay, replace(trigger_config, expected_rows=max_batch_rows)
        )


class BucketMeansStream(StatefulJob):
    """Computes one-second means per series. There is no watermark, so late data is never dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = FileTable(spark, f"{folder}/means", BUCKET_SCHEMA, BUCKET_KEY)

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        return _upsert_changes(
            bucket_means(readings), self._table, trigger_config, self.checkpoint
        )

    def read(self) -> DataFrame:
        return self._table.read()


class RoughnessStream(StatefulJob):
    """Computes the stddev and range of vertical acceleration per event type and sliding window.

    A faulty clock can report a time so early that the window start underflows a 64-bit timestamp,
    which makes Spark's ``window`` fail. Such readings are counted once under a null ``period_start``.
    """

    columns = ("event_type", TIME_COL, "accel_z")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide_us: int = 2 * SECOND_US,
        slides_per_period: int = 5,
    ):
        super().__init__(spark, folder)
        slide_offset = F.pmod(TIME_COL, F.lit(slide_us))
        starts = [
            F.try_subtract(TIME_COL, slide_offset + n * slide_us)
            for n in range(slides_per_period)
        ]
        self._period_starts = F.array_distinct(
            F.array(*map(F.timestamp_micros, starts))
        )
        keys = ["event_type", "period_start"]
        self._table = FileTable(spark, f"{folder}/roughness", ROUGHNESS_SCHEMA, keys)

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        roughness_df = (
            readings.where(F.isnotnull(TIME_COL) & finite("accel_z").isNotNull())
            .withColumn("period_start", F.explode(self._period_starts))
            .groupBy("event_type", "period_start")
            .agg(
                F.count("*").alias("n"),
                F.stddev_samp("accel_z").alias("roughness"),
                (F.max("accel_z") - F.min("accel_z")).alias("peak_to_peak"),
            )
        )
        return _upsert_changes(
            roughness_df, self._table, trigger_config, self.checkpoint
        )

    def read(self) -> DataFrame:
        return self._table.read()


class SessionStream(StatefulJob):
    """Sessionises readings per event type. A late reading may extend or merge sessions.

    Spark's ``session_window`` would shuffle all readings of an event type to one task. Instead, the
    state holds one row per event type and active minute, from which each trigger rebuilds sessions.
    """

    columns = ("event_type", TIME_COL, "gyro_yaw")

    def __init__(self, spark: SparkSession, folder: str, gap_us: int = MINUTE_US):
        super().__init__(spark, folder)
        self._gap_us = gap_us
        self._table = FileTable(spark, f"{folder}/sessions", SESSION_SCHEMA)

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        max_abs_yaw = F.max(F.abs(finite("gyro_yaw"))).alias("max_abs_yaw")
        cells = aggregate_activity_cells(
            readings, ["event_type"], self._gap_us, max_abs_yaw
        )
        writer = trigger_config.writer(cells, self.checkpoint).outputMode("complete")
        return _start_stateful(
            self.spark, writer.foreachBatch(self._publish), trigger_config
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _publish(self, cells: DataFrame, _: int) -> None:
        self._table.replace(
            with_session_no(cells, ["event_type"], self._gap_us)
            .groupBy("event_type", "session_no")
            .agg(*session_aggregates(), F.max("max_abs_yaw").alias("max_abs_yaw"))
        )


class BoundedLatenessStream(StatefulJob):
    """Computes one-second means and finalises them after ``lateness`` to keep state bounded.

    Readings must include ``uploaded_at`` and arrive in that order. A reading is on time if its
    upload delay is between zero and ``lateness``. All others are quarantined before the watermark
    is applied, so a faulty clock cannot advance the watermark, and it never drops a reading.
    """

    columns = (*StreamJob.columns, "uploaded_at")

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = timedelta(days=1)
    ):
        super().__init__(spark, folder)
        self._seconds = lateness // timedelta(seconds=1)
        self._final = f"{folder}/final"
        self._set_aside = f"{folder}/set_aside"

    def _on_time(self) -> Column:
        delay_us = F.try_subtract(F.unix_micros("uploaded_at"), TIME_COL)
        return F.coalesce(delay_us.between(0, self._seconds * SECOND_US), F.lit(False))

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        """Start the query that writes finalised buckets. Run ``start_set_aside`` alongside it."""
        totals = (
            readings.where(self._on_time())
            .withColumn(SECOND, second_start(TIME_COL))
            .withWatermark(SECOND, f"{self._seconds + 1} seconds")
            .groupBy(*BUCKET_KEY)
            .agg(*channel_totals())
        )
        # open_buckets relies on the state storing the totals in the order they are declared.
        writer = trigger_config.writer(with_means(totals), self.checkpoint).format(
            "parquet"
        )
        return _start_stateful(
            self.spark, writer.option("path", self._final), trigger_config
        )

    def start_set_aside(
        self, readings: DataFrame, trigger_config: Pace
    ) -> StreamingQuery:
        writer = trigger_config.writer(
            readings.where(~self._on_time()), f"{self.checkpoint}_set_aside"
        )
        return writer.start(self._set_aside, "parquet")

    def run(self, readings: DataFrame, trigger_config: Pace = DRAIN_TRIGGER) -> None:
        quarantine_query = self.start_set_aside(readings, trigger_config)
        try:
            super().run(readings, trigger_config)
            quarantine_query.awaitTermination()
        finally:
            quarantine_query.stop()

    def final_buckets(self) -> DataFrame:
        return self.spark.read.schema(BUCKET_SCHEMA).parquet(self._final)

    def open_buckets(self) -> DataFrame:
        """Read the buckets that are not yet finalised from the state store."""
        if not SharedPath(self.spark, f"{self.checkpoint}/commits").last_match(
            "[0-9]*"
        ):
            return empty_dataframe(self.spark, BUCKET_SCHEMA)
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        renamed_df = state_df.withColumn(
            "value", F.col("value").cast(build_totals_schema())
        )
        return with_means(renamed_df.select("key.*", "value.*")).select(
            *BUCKET_SCHEMA.names
        )

    def set_aside(self) -> DataFrame:
        return self.spark.read.parquet(self._set_aside)

    def read(self) -> DataFrame:
        return self.final_buckets().union(self.open_buckets())
