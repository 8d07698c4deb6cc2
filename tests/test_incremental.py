"""Tests that incrementally updated tables match a full recompute while doing less work."""

import random
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from fleetmotion.functions.clock import DAY_US, SECOND_US
from fleetmotion.incremental.archive import RecordingArchive
from fleetmotion.incremental.classifier import IncrementalClassifier
from fleetmotion.incremental.retraction import RetractableMeans
from fleetmotion.operators.classify import classify_readings
from fleetmotion.plans import tables_sql
from fleetmotion.schemas import CLASSIFIED_SCHEMA
from fleetmotion.sinks import history
from fleetmotion.sources.archive import read_readings, read_uploads
from fleetmotion.sources.unpack import unpack_to_scratch
from tests.support import assert_same_rows, reading, make_readings_df, rows_of, run_sql


class SpyTable:
    """Test double for a keyed table that records the seconds included in the last upsert."""

    def __init__(self):
        self.rows = {}
        self.last_seconds = None
        self.broken = False

    def upsert(self, changes):
        if self.broken:
            raise ConnectionError
        rows = rows_of(changes.select(*CLASSIFIED_SCHEMA.names, "second"))
        self.rows |= {row[:3]: row[:-1] for row in rows}
        self.last_seconds = sorted(row[-1] for row in rows)


def seconds(spark, yaw_by_second: dict[int, float]):
    rows = [
        reading(s * SECOND_US, accel_x=float(s % 7), gyro_yaw=yaw)
        for s, yaw in yaw_by_second.items()
    ]
    return make_readings_df(spark, rows)


def test_late_reading_updates_only_its_bucket_and_the_next(spark, tmp_path):
    day = DAY_US // SECOND_US
    initial_load = seconds(
        spark, dict.fromkeys([1, 5, 6, 9, 5 * day, 5 * day + 1, 9 * day], 0.0)
    )
    late_load = seconds(spark, {3: 1.0, 2 * day: 1.0})
    table = SpyTable()
    IncrementalClassifier(spark, str(tmp_path), table.upsert, 0.5).apply(
        initial_load, 0
    )
    resumed = IncrementalClassifier(spark, str(tmp_path), table.upsert, 0.5)
    for load_no, load in ((1, late_load), (1, late_load), (0, initial_load)):
        resumed.apply(load, load_no)
    assert table.last_seconds == [3, 5, 2 * day, 5 * day]
    assert_same_rows(
        table.rows.values(), classify_readings(initial_load.union(late_load), 0.5)
    )
    assert resumed.ledger.history.last_written().count() == 6


@pytest.mark.parametrize("other_series", [2, 20])
def test_late_load_write_volume_is_independent_of_series_count(
    spark, tmp_path, other_series
):
    rows = [
        reading(s * SECOND_US, label=str(n))
        for n in range(other_series)
        for s in range(30)
    ]
    table = SpyTable()
    classifier = IncrementalClassifier(spark, str(tmp_path), table.upsert, 0.5)
    classifier.apply(make_readings_df(spark, rows), 0)
    existing_files = set(tmp_path.rglob("*.parquet"))
    classifier.apply(make_readings_df(spark, [reading(10 * SECOND_US, label="0")]), 1)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 30
    assert table.last_seconds == [10, 11]


def test_repeated_chunk_updates_match_full_recompute(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "FOLDERS_PER_MERGE", 2)
    rng = random.Random(3)
    times = [0, 1, 2, 598, 599, 600, 601, 1_300, 10**7]
    loads = [
        {s: rng.randint(-9, 9) * 0.5**n for s in rng.sample(times, 4)} for n in range(6)
    ]
    table = SpyTable()
    classifier = IncrementalClassifier(spark, str(tmp_path), table.upsert)
    for load_no, load in enumerate(loads):
        classifier.apply(seconds(spark, load), load_no)
    all_readings = reduce(DataFrame.union, [seconds(spark, load) for load in loads])
    assert_same_rows(table.rows.values(), classify_readings(all_readings))


def test_threshold_change_updates_only_affected_flags(spark, tmp_path):
    initial_load = seconds(spark, {1: 1.0, 2: 0.0, 3: -1.0, 4: 0.125, 5: 0.0})
    outlier_load = seconds(spark, {10**6: 8.0})
    table = SpyTable()
    classifier = IncrementalClassifier(spark, str(tmp_path), table.upsert)
    classifier.apply(initial_load, 0)
    classifier.apply(outlier_load, 1)
    assert table.last_seconds == [1, 3, 10**6]
    assert_same_rows(
        table.rows.values(), classify_readings(initial_load.union(outlier_load))
    )


def test_next_load_recovers_from_failed_upsert(spark, tmp_path):
    loads = [seconds(spark, {1: 1.0, 2: 0.0}), seconds(spark, {10**6: 0.5})]
    table = SpyTable()
    classifier = IncrementalClassifier(spark, str(tmp_path), table.upsert)
    table.broken = True
    with pytest.raises(ConnectionError):
        classifier.apply(loads[0], 0)
    table.broken = False
    classifier.apply(loads[1], 1)
    assert_same_rows(table.rows.values(), classify_readings(loads[0].union(loads[1])))


def test_retraction_is_exact_and_idempotent(spark, tmp_path):
    rows = [
        reading(0, recording_id=1, accel_x=0.1, accel_y=None),
        reading(1, recording_id=2, accel_x=1e20),
        reading(SECOND_US, recording_id=2),
    ]
    means = RetractableMeans(spark, str(tmp_path))
    means.store(make_readings_df(spark, rows))
    for _ in range(2):
        means.withdraw(spark.sql("SELECT 2L AS recording_id"))
        assert rows_of(means.read().select("accel_x", "accel_y", "n_readings")) == [
            (0.1, None, 1)
        ]


def test_merge_by_file_timestamp_is_idempotent(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    archive = RecordingArchive(spark, str(tmp_path))
    archive.store(read_readings(spark, data_dir), read_uploads(spark, data_dir))
    landing = unpack_to_scratch(spark, data_dir, "landing_files")
    for _ in range(2):
        archive.merge(landing)
        assert_same_rows(
            archive.read(), run_sql(data_dir, tables_sql.MERGE_LANDING_INTO_ARCHIVE)
        )
