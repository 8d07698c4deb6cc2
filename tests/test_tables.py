"""Tests for file and database tables: atomic commits, upserts and cleanup."""

import random
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmotion.functions.clock import DAY_US, MINUTE_US
from fleetmotion.schemas import BUCKET_KEY, CLASSIFIED_SCHEMA, READING_SCHEMA, TIME_COL
from fleetmotion.sinks import file_table, history
from fleetmotion.sinks.file_table import FileTable, publish
from fleetmotion.sinks.snapshots import SnapshotLog
from fleetmotion.workspace import (
    IterationCheckpoint,
    materialise_and_clean_up,
    materialise,
)
from tests.support import assert_same_rows, reading, make_readings_df, rows_of

SCHEMA = StructType([CLASSIFIED_SCHEMA[name] for name in (*BUCKET_KEY, "accel_x")])


def create_classified_df(spark, accel_by_label: dict[str | None, float | None]):
    columns = {
        "date_timestamp": [datetime(2019, 2, 1, tzinfo=UTC)] * len(accel_by_label),
        "event_type": ["calm_stop"] * len(accel_by_label),
        "label": list(accel_by_label),
        "accel_x": list(accel_by_label.values()),
    }
    return spark.createDataFrame(pa.table(columns), SCHEMA).coalesce(1)


def stored(table) -> dict:
    rows = rows_of(table.read().select("label", "accel_x"))
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_table, "LAYERS_PER_MERGE", 2)
    rng = random.Random(9)
    table = FileTable(spark, str(tmp_path), SCHEMA, BUCKET_KEY)
    expected = dict.fromkeys([*"abcdef", None], 0.0)
    table.replace(create_classified_df(spark, expected))
    for step in range(7):
        upsert_label, delete_label = rng.sample([*"abcdef", None], 2)
        table.upsert(
            create_classified_df(spark, {upsert_label: step + 1.0}),
            create_classified_df(spark, {delete_label: None}),
        )
        expected.pop(delete_label, None)
        expected[upsert_label] = step + 1.0
        assert stored(table) == expected
    assert len(SnapshotLog(spark, str(tmp_path)).current().folders) == 4


def test_append_is_idempotent_and_enforces_batch_order(spark, tmp_path):
    table = FileTable(spark, str(tmp_path), SCHEMA)
    for batch_id, label in ((0, "a"), (1, "b"), (1, "b"), (0, "a")):
        table.append(create_classified_df(spark, {label: 1.0}), batch_id)
    assert stored(table) == {"a": 1.0, "b": 1.0}
    with pytest.raises(ValueError, match="before load 2"):
        table.append(create_classified_df(spark, {"d": 1.0}), 3)


def test_republishing_replaces_table(spark, tmp_path):
    previous_df = publish(spark.range(3), str(tmp_path))
    assert rows_of(publish(spark.range(1), str(tmp_path))) == [(0,)]
    assert previous_df.count() == 3


def test_concurrent_commit_conflict_raises(spark, tmp_path):
    first_writer = SnapshotLog(spark, str(tmp_path))
    second_writer = SnapshotLog(spark, str(tmp_path))
    base_snapshot = first_writer.current()
    second_writer.commit(base_snapshot, [], {})
    with pytest.raises(FileExistsError):
        first_writer.commit(base_snapshot, [], {})


def test_cleanup_deletes_only_data_from_current_run(spark, tmp_path):
    def commit_new_data(log: SnapshotLog) -> str:
        folder = log.new_folder()
        (tmp_path / folder).mkdir()
        log.commit(log.current(), [folder], {})
        return folder

    previous_run_folder = commit_new_data(SnapshotLog(spark, str(tmp_path)))
    log = SnapshotLog(spark, str(tmp_path), retained=1)
    log.commit(log.current(), [previous_run_folder], {})
    current_run_folders = [commit_new_data(log) for _ in range(4)]
    assert {path.name for path in tmp_path.glob("data-*")} == {
        previous_run_folder,
        *current_run_folders[-2:],
    }


def test_obsolete_folders_from_previous_runs_are_listed(spark, tmp_path):
    folders = []
    for _ in range(50):
        log = SnapshotLog(spark, str(tmp_path), retained=2)
        folders.append(log.new_folder())
        (tmp_path / folders[-1]).mkdir()
        log.commit(log.current(), [folders[0], folders[-1]], {})
    assert log.obsolete_folders() == sorted(map(log.locate, folders[1:-3]))


@pytest.mark.parametrize("listed_cells", [0, 10])
def test_history_lookup_returns_only_requested_cells(
    spark, tmp_path, monkeypatch, listed_cells
):
    monkeypatch.setattr(history, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(history, "LISTED_CELLS", listed_cells)
    table = history.HistoryTable(
        spark, str(tmp_path), READING_SCHEMA, F.col(TIME_COL), MINUTE_US
    )
    starts = (-DAY_US, DAY_US, DAY_US + MINUTE_US, DAY_US + 2 * MINUTE_US)
    for batch_id in range(5):
        rows = [
            reading(start + batch_id, label=label)
            for start in starts
            for label in ("a", None)
        ]
        table.append(
            table.clustered(table.with_cell(make_readings_df(spark, rows))), batch_id
        )
    lookup_df = make_readings_df(
        spark, [reading(start, label=None) for start in starts[1::2]]
    )
    actual = table.look_up(table.with_cell(lookup_df))
    expected = [(None, start + offset) for start in starts[1::2] for offset in range(5)]
    assert_same_rows(actual.select("label", TIME_COL), expected)
    scanned_partitions = [
        path.split("/")[-2] for path in actual.inputFiles() if "period=" in path
    ]
    assert scanned_partitions == ["period=1"] * 2


def test_intermediate_staging_tables_are_deleted(spark):
    def list_staging_tables() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*stage*"))

    existing_tables = list_staging_tables()
    checkpoint = IterationCheckpoint()
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.replace(df)
    df = materialise_and_clean_up(lambda: materialise(materialise(df)))
    assert (df.count(), len(list_staging_tables() - existing_tables)) == (3, 2)
