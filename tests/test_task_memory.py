"""Use Spark's event log to verify that per-task memory does not grow with input size."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmotion.functions.clock import SECOND_US
from fleetmotion.operators import filters, spreading
from fleetmotion.plans import signals, signals_sql, streams, streams_sql
from fleetmotion.sources.archive import read_readings
from fleetmotion.sources.replay import Replay
from fleetmotion.streaming.aggregates import (
    BoundedLatenessStream,
    BucketMeansStream,
    RoughnessStream,
    SessionStream,
)
from tests.awkward import write_empty_tables
from tests.support import (
    READINGS_ARROW_SCHEMA,
    assert_same_rows,
    reading,
    rows_of,
    run_sql,
)

ROWS = 24_000
ROWS_PER_TASK = 500


class Task(NamedTuple):
    """A task's input, shuffle read, shuffle write and output row counts, and peak memory in bytes."""

    scanned: int
    fetched: int
    shuffled: int
    stored: int
    held: int


@contextmanager
def logged_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of the tasks run in the block."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    tasks = []
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield tasks
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            task = Task(
                metrics["Input Metrics"]["Records Read"],
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                metrics["Output Metrics"]["Records Written"],
                metrics["Peak Execution Memory"],
            )
            tasks.append(task)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(spreading, "DRAWS_PER_TASK", 10)


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """An archive with a single readings file in which each reading falls in a distinct second."""
    folder = tmp_path_factory.mktemp("archive")
    write_empty_tables(folder)
    rows = [
        reading(
            2 * n * SECOND_US, recording_id=n // 100, accel_x=n % 7, gyro_yaw=n % 5 - 2
        )
        for n in range(ROWS)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, READINGS_ARROW_SCHEMA), folder / "readings.parquet"
    )
    return str(folder)


@pytest.fixture
def tasks_of(spark, archive, tmp_path):
    """Run a plan, check its result against the reference SQL, and return its task metrics."""

    def run_plan(plan, sql: str) -> list[Task]:
        with logged_tasks(spark, tmp_path) as tasks:
            actual = rows_of(plan(spark, archive))
        assert_same_rows(actual, run_sql(archive, sql))
        return tasks

    return run_plan


@pytest.mark.parametrize("loads", [1, 3])
def test_replay_stages_batches_without_buffering(
    spark, archive, tmp_path, monkeypatch, loads
):
    # Other threads share the session, so staging must not change its config even temporarily.
    monkeypatch.delattr(type(spark.conf), "set")
    readings = read_readings(spark, archive)
    with logged_tasks(spark, tmp_path) as tasks:
        replay = Replay.scattered(readings, readings.columns, loads)
    assert [task.held for task in tasks if task.stored] == [0] * loads
    assert_same_rows(
        [row for batch in replay.batches() for row in rows_of(batch)], readings
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_dedupe_stream_does_not_buffer_batch_in_scan_task(tasks_of):
    tasks = tasks_of(streams.stream_dedupe_readings, streams_sql.STREAM_DEDUPE_READINGS)
    first_scan_task = next(
        task for task in tasks if task.scanned and task.shuffled > ROWS / 5
    )
    assert first_scan_task.held == 0


@pytest.mark.parametrize(
    "key", ["id", "IF(id % 2 = 0, id, NULL)"], ids=["tiny", "huge"]
)
def test_repartitioning_bounds_partition_size_for_any_group_size(spark, key):
    df = spark.range(ROWS, numPartitions=60).selectExpr(f"{key} AS key")
    repartitioned_df = spreading.repartition_for_grouping(df, "key")
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in rows_of(partition_sizes)) < 4 * ROWS_PER_TASK
    assert_same_rows(repartitioned_df.groupBy("key").count(), df.groupBy("key").count())


def get_scan_task_memory(tasks: list[Task]) -> list[int]:
    """Return the peak memory in bytes of each task that scanned and shuffled all readings."""
    return [task.held for task in tasks if task.scanned == task.shuffled == ROWS]


def test_despiking_buffers_readings_only_in_small_tasks(tasks_of):
    tasks = tasks_of(signals.despike_readings, signals_sql.DESPIKE_READINGS)
    assert get_scan_task_memory(tasks) == [0]
    # Chunk boundary rows (8 of each chunk's 30 here) may all be shuffled to the same task.
    assert max(task.fetched for task in tasks) < ROWS / 3


def test_resampling_buffers_readings_only_in_small_tasks(tasks_of):
    tasks = tasks_of(signals.resample_uniform, signals_sql.RESAMPLE_UNIFORM)
    assert get_scan_task_memory(tasks) == [0]
    assert max(task.fetched for task in tasks) < 3 * ROWS_PER_TASK


def test_lowpass_filter_buffers_readings_only_in_small_tasks(spark, archive, tmp_path):
    with logged_tasks(spark, tmp_path) as tasks:
        buckets = filters.lowpass_buckets(read_readings(spark, archive))
        actual = rows_of(
            buckets.selectExpr("unix_seconds(date_timestamp)", "accel_x", "gyro_yaw")
        )
    assert_same_rows(actual, [(2 * n, n % 7.0, n % 5 - 2.0) for n in range(ROWS)])
    assert get_scan_task_memory(tasks) == [0]
    assert max(task.fetched for task in tasks if task.shuffled) < 3 * ROWS_PER_TASK


def test_bucket_means_stream_does_not_buffer_archive_in_scan_tasks(tasks_of):
    tasks = tasks_of(streams.stream_bucket_means, streams_sql.STREAM_BUCKET_MEANS)
    assert [task.held for task in tasks if task.scanned == ROWS and task.stored] == [
        0
    ] * 3


def test_bucket_means_stream_updates_state_in_small_tasks(tasks_of):
    tasks = tasks_of(streams.stream_bucket_means, streams_sql.STREAM_BUCKET_MEANS)
    updates_per_task = [task.fetched for task in tasks if task.fetched and task.stored]
    assert sum(updates_per_task) == ROWS
    assert max(updates_per_task) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize(
    ("kind", "chosen"),
    [
        (BucketMeansStream, None),
        (RoughnessStream, "2"),
        (SessionStream, "2"),
        (BoundedLatenessStream, "2"),
    ],
)
def test_backfill_sizes_state_partitions_and_stream_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch, kind, chosen
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    original_conf = session.conf.getAll
    expected_partitions = spark.sparkContext.defaultParallelism + 2
    rows = [
        reading(n * SECOND_US, accel_z=n % 7)
        for n in range(1, 10 * expected_partitions + 1)
    ]

    def make_replay(spark_session, n_batches: int) -> Replay:
        uploaded_at_expr = "timestamp_micros(timestamp_us) AS uploaded_at"
        readings = spark_session.createDataFrame(
            pa.Table.from_pylist(rows, READINGS_ARROW_SCHEMA)
        )
        duplicated_df = readings.selectExpr("*", uploaded_at_expr).crossJoin(
            spark_session.range(2)
        )
        return Replay(
            duplicated_df, kind.columns, duplicated_df["id"] % n_batches, n_batches
        )

    job = kind(session, str(tmp_path / "sized"))
    replay = make_replay(session, 2)
    first_batch_only = iter([replay.deliver_next(), False])
    with monkeypatch.context() as patch:
        patch.setattr(replay, "deliver_next", lambda: next(first_batch_only))
        job.backfill(replay)
    assert len(list(Path(job.checkpoint).glob("state/0/[0-9]*"))) == expected_partitions
    assert not list(Path(job.checkpoint).rglob("*.changelog"))
    assert session.conf.getAll == original_conf

    replay.deliver_next()
    job.run(replay.stream())
    baseline_job = kind(spark, str(tmp_path / "plain"))
    baseline_replay = make_replay(spark, 1)
    baseline_replay.deliver_next()
    baseline_job.run(baseline_replay.stream())
    assert_same_rows(job.read(), baseline_job.read())
