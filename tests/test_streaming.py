"""Tests for streaming jobs with restarts, replayed micro-batches and late-arriving files."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pytest

from fleetmotion.functions.clock import DAY_SECONDS, SECOND_US
from fleetmotion.operators.classify import classify_readings
from fleetmotion.plans import streams_sql, tables_sql
from fleetmotion.schemas import STANDARD_HEADER
from fleetmotion.sources import lines
from fleetmotion.sources.archive import read_readings, read_uploads
from fleetmotion.sources.recordings import read_recordings
from fleetmotion.sources.replay import Replay
from fleetmotion.streaming.aggregates import (
    BoundedLatenessStream,
    BucketMeansStream,
    RoughnessStream,
    SessionStream,
)
from fleetmotion.streaming.classification import ClassificationStream
from fleetmotion.streaming.dedupe import DedupedMeansStream
from fleetmotion.streaming.job import DRAIN_TRIGGER, Pace
from fleetmotion.streaming.landing import RecordingIngest
from fleetmotion.streaming.live_report import LiveReportStream
from fleetmotion.streaming.monitors import AlertStream, ProfileStream
from tests.awkward import UNIFIED_HEADER, EDGE_CASE_PATHS, csv_text, make_recording
from tests.support import (
    assert_same_rows,
    reading,
    make_readings_df,
    rows_of,
    run_sql,
    write_files,
)


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the last commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(checkpoint_dir.removeprefix("file:")) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ClassificationStream, tables_sql.SINK_DATABASE_APPEND),
        (BucketMeansStream, streams_sql.STREAM_BUCKET_MEANS),
        (DedupedMeansStream, streams_sql.STREAM_DEDUPE_READINGS),
        (LiveReportStream, streams_sql.STREAM_LIVE_REPORT),
        (AlertStream, streams_sql.STREAM_HARSH_BRAKING_ALERTS),
        (BoundedLatenessStream, streams_sql.STREAM_BOUNDED_LATENESS),
        (SessionStream, streams_sql.STREAM_ACTIVITY_SESSIONS),
        (RoughnessStream, streams_sql.STREAM_SLIDING_ROUGHNESS),
        (ProfileStream, streams_sql.STREAM_BATCH_PROFILE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, data_dirs, tmp_path, kind, sql
):
    data_dir = data_dirs["awkward"]
    readings = read_readings(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    if kind is BoundedLatenessStream:
        replay = Replay.in_upload_order(readings, uploads, kind.columns, loads=2)
    else:
        replay = Replay.scattered(readings, kind.columns, loads=2)
    while replay.deliver_next():
        crashed_job = kind(spark, str(tmp_path))
        crashed_job.run(replay.stream())
        remove_last_commit(crashed_job.checkpoint)
    resumed_job = kind(spark, str(tmp_path))
    resumed_job.run(replay.stream())
    assert_same_rows(resumed_job.read(), run_sql(data_dir, sql))


def test_running_stream_ingests_late_files_and_reports_schema_drift(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"stop_2.csv": csv_text(make_recording(1, 2_500_000, 60))}
    )
    stream = ClassificationStream(spark, str(tmp_path / "state"))
    query = stream.watch_recordings(landing_dir, Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        assert stream.read().count() == 4
        late_files = {
            "stop_1.csv": csv_text(
                make_recording(2, 0, 50) + make_recording(3, 0, 1, label=None)
            ),
            "stop_3.csv": csv_text(make_recording(4, 0, 9), ("seq", *STANDARD_HEADER)),
        }
        write_files(tmp_path / "late", late_files)
        os.utime(tmp_path / "late/stop_1.csv", (time.time() - 30 * DAY_SECONDS,) * 2)
        (tmp_path / "late").rename(tmp_path / "in/late")
        # The first call may return after a trigger that listed the directory before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    standard_readings = read_recordings(spark, landing_dir).where(
        "file_path <> 'late/stop_3.csv'"
    )
    expected = classify_readings(standard_readings)
    assert_same_rows(stream.read(), expected.where("label IS NOT NULL"))
    assert_same_rows(stream.store.rejected.read(), expected.where("label IS NULL"))
    assert rows_of(stream.refused_files()) == [
        ("late/stop_3.csv", ["seq", *STANDARD_HEADER])
    ]


def test_ingest_processes_each_file_exactly_once(spark, tmp_path):
    manifest = spark.createDataFrame(
        pa.table({"file_name": ["a_1.csv"], "event_type": ["listed"]})
    )

    def ingest(files: dict[str, str], trigger: Pace = DRAIN_TRIGGER):
        job = RecordingIngest(spark, str(tmp_path / "state"), manifest)
        query = job.watch(write_files(tmp_path / "in", files), trigger)
        query.awaitTermination()
        return job, len(query.recentProgress)

    files = {
        "a_1.csv": csv_text(make_recording(1, 0, 3)),
        "b_1.csv": csv_text(make_recording(2, 0, 4)),
    }
    assert ingest(files, Pace(files_per_trigger=1, drain=True))[1] == 2
    ingest(
        {
            "a_1.csv": csv_text(make_recording(1, 0, 50)),
            "c_1.csv": csv_text(make_recording(3, 0, 5)),
        }
    )
    remove_last_commit(str(tmp_path / "state/checkpoint"))
    job, _ = ingest({})
    counts = job.read().groupBy("event_type", "manifest_type").count()
    assert_same_rows(counts, [("a", "listed", 3), ("b", None, 4), ("c", None, 5)])


@pytest.mark.parametrize("whole_file_bytes", [300, 10_000])
def test_edge_case_files_are_ingested_once_across_restarts(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(lines, "WHOLE_FILE_BYTES", whole_file_bytes)
    manifest = spark.sql("SELECT '' AS file_name, '' AS event_type")
    row_counts = {
        path: n for n, path in enumerate([*EDGE_CASE_PATHS, "plain [1].csv"], start=1)
    }
    files = [
        (path, "\ufeff" + csv_text(make_recording(n, 0, n)))
        for path, n in row_counts.items()
    ]
    for new_files in (files[:3], files[3:], []):
        job = RecordingIngest(spark, str(tmp_path / "state"), manifest)
        job.watch(
            write_files(tmp_path / "in", dict(new_files)), DRAIN_TRIGGER
        ).awaitTermination()
        remove_last_commit(str(tmp_path / "state/checkpoint"))
    assert_same_rows(
        job.read().groupBy("file_path").agg({"row_index": "count"}), row_counts.items()
    )


def test_running_stream_discovers_file_in_underscore_prefixed_directory(
    spark, tmp_path
):
    manifest = spark.sql("SELECT '' AS file_name, '' AS event_type")
    job = RecordingIngest(spark, str(tmp_path / "state"), manifest)
    query = job.watch(
        write_files(tmp_path / "in", {}), Pace(interval="200 milliseconds")
    )
    try:
        write_files(tmp_path / "new", {"a_1.csv": csv_text(make_recording(1, 0, 3))})
        (tmp_path / "new").rename(tmp_path / "in/_depot")
        deadline = time.time() + 120
        while job.read().isEmpty() and time.time() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert_same_rows(job.read().select("file_path"), [("_depot/a_1.csv",)] * 3)


def test_unified_stream_applies_line_parsing_rules_and_replays_idempotently(
    spark, tmp_path
):
    header = ",".join(UNIFIED_HEADER)
    initial_files = {"_1": f"{header}\n3000000000,stop,a\rb,5000000,1\n   \n"}
    for files in (
        initial_files,
        {"2.csv": f"{header}\n,stop,a\rb,5000001,2\n,stop,a\rb,3000000,0.5"},
        {},
    ):
        stream = ClassificationStream(spark, str(tmp_path / "state"))
        stream.watch_unified(
            write_files(tmp_path / "in", files), DRAIN_TRIGGER
        ).awaitTermination()
        remove_last_commit(stream.checkpoint)
    actual = stream.read().selectExpr(
        "unix_seconds(date_timestamp)", "label", "accel_x", "jerk_x"
    )
    assert_same_rows(actual, [(3, "a\rb", 0.5, 0.0), (5, "a\rb", 1.5, 0.5)])
    assert stream.store.rejected.read().isEmpty()


def test_roughness_retains_readings_with_extreme_timestamps(spark, tmp_path):
    readings = make_readings_df(
        spark, map(reading, [2**63 - 1, 11 * SECOND_US - 2**63, -(2**63)])
    )
    job = RoughnessStream(spark, str(tmp_path))
    periods = job.backfill(Replay.scattered(readings, job.columns, loads=1))
    counts = periods.selectExpr("signum(unix_micros(period_start))", "n")
    assert_same_rows(counts, [(1.0, 1)] * 5 + [(-1.0, 1)] * 5 + [(None, 1)])


def test_live_report_rewrites_only_series_in_current_batch(spark, tmp_path):
    report = LiveReportStream(spark, str(tmp_path))
    report.absorb(
        make_readings_df(spark, [reading(0, label=str(n)) for n in range(9)]), 0
    )
    existing_dirs = set(tmp_path.glob("*/data-*"))
    report.absorb(make_readings_df(spark, [reading(1, label="3")]), 1)
    written_dfs = [
        spark.read.parquet(str(path))
        for path in set(tmp_path.glob("*/data-*")) - existing_dirs
    ]
    assert [rows_of(df.select("label")) for df in written_dfs] == [[("3",)]] * 3
    assert report.read().count() == 9


def test_late_reading_can_lower_live_report_max_jerk(spark, tmp_path):
    report = LiveReportStream(spark, str(tmp_path))
    report.absorb(make_readings_df(spark, [reading(0), reading(2, accel_x=8.0)]), 0)
    assert report.read().first().max_jerk_x == 4
    report.absorb(make_readings_df(spark, [reading(1, accel_x=None)]), 1)
    assert report.read().first().max_jerk_x == 0


def test_each_batch_emits_cumulative_bucket_profile(spark, tmp_path):
    monitor = ProfileStream(spark, str(tmp_path))
    monitor.absorb(make_readings_df(spark, [reading(0, accel_x=1.0)]), 0)
    monitor.absorb(
        make_readings_df(spark, [reading(1, accel_x=3.0), reading(SECOND_US)]), 1
    )
    profiles = monitor.profiles.read().where("channel = 'accel_x'")
    assert_same_rows(
        profiles.select("batch_no", "n", "max_value"), [(0, 1, 1.0), (1, 2, 2.0)]
    )


def test_bounded_lateness_accounts_for_all_readings_and_evicts_state(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["sf0.01"]
    job = BoundedLatenessStream(spark, str(tmp_path))
    readings = read_readings(spark, data_dir)
    buckets = job.backfill(
        Replay.in_upload_order(readings, read_uploads(spark, data_dir), job.columns)
    )
    n_aggregated = buckets.groupBy().sum("n_readings").first()[0]
    assert n_aggregated + job.set_aside().count() == readings.count()
    assert 0 < job.open_buckets().count() < job.final_buckets().count() / 10
