"""Tests for reading, repairing and exporting CSV folders. All malformed data is synthetic."""

import csv
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fleetmotion.filesystem import TEMP_SUFFIX, TaskStorage
from fleetmotion.operators import reports
from fleetmotion.sinks import csv_files
from fleetmotion.sources.lines import read_lines
from fleetmotion.sources.listing import list_files, list_recordings
from fleetmotion.sources.recordings import audit_headers, read_recordings
from fleetmotion.sources.unified import read_unified
from fleetmotion.sources.unpack import unpack_files, unpack_to_scratch
from tests.awkward import (
    FILE_TABLE_SCHEMA,
    UNIFIED_HEADER,
    EDGE_CASE_PATHS,
    csv_text,
    make_recording,
)
from tests.support import HEADER, assert_same_rows, write_files


@pytest.fixture(scope="module")
def landing(spark, data_dirs):
    return unpack_to_scratch(spark, data_dirs["awkward"], "landing_files").removeprefix(
        "file:"
    )


def read_folder_contents(folder) -> dict[str, bytes]:
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def test_labels_match_python_csv_reader(spark, landing):
    expected = []
    for name, content in read_folder_contents(landing).items():
        # Python's csv module treats a bare CR as a line ending, so substitute a placeholder.
        escaped = re.sub("\r(?!\n)", "␍", content.decode("utf-8-sig"))
        header, *lines = [row for row in csv.reader(escaped.splitlines()) if row] or [
            []
        ]
        lines = [[field.replace("␍", "\r") for field in line] for line in lines]
        if name.endswith(".csv"):
            records = [dict(zip(header, line, strict=False)) for line in lines]
            expected += [(name, record.get("label") or None) for record in records]
    assert_same_rows(
        read_recordings(spark, landing).select("file_path", "label"), expected
    )


def test_split_file_reads_match_whole_file_reads(spark, landing):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    split_df = read_lines(session, landing, whole_file_bytes=300)
    assert split_df.rdd.getNumPartitions() > 30
    assert_same_rows(split_df, read_lines(spark, landing))


def test_discovers_all_csv_files_with_optional_recursion(spark, tmp_path):
    names = ("a_1.csv", "deep/er/b_2.csv", "c._COPYING_/d_3.csv", *EDGE_CASE_PATHS)
    files = dict.fromkeys(
        [*names, "e_5.csv.bak", "_f.txt"], csv_text(make_recording(1, 0, 1))
    )
    folder = write_files(tmp_path / "_in box", files)
    for recursive in (True, False):
        for read in (list_recordings, read_recordings):
            actual = read(spark, folder, recursive).select("file_path")
            assert_same_rows(
                actual, [(name,) for name in names if recursive or "/" not in name]
            )


def test_lists_tree_with_single_top_level_folder_in_parallel(spark, tmp_path):
    names = [
        f"top/depot_{depot}/week_{week}/a_1.csv"
        for depot in range(6)
        for week in range(3)
    ]
    listing = list_files(
        spark, write_files(tmp_path, dict.fromkeys(names, "")), budget=150
    )
    assert_same_rows(listing.select("file_path"), zip(names))
    assert listing.selectExpr("input_file_name()").distinct().count() > 3


def test_listing_skips_checksum_and_orphan_temp_files(spark, tmp_path):
    names = ("a", ".b.crc", ".a.crc", f".c{TEMP_SUFFIX}")
    listing = list_files(spark, write_files(tmp_path, dict.fromkeys(names, "")))
    assert_same_rows(listing.select("file_path"), zip(names[:2]))


@pytest.mark.parametrize("whole_file_bytes", [10, 10_000])
def test_strips_leading_bom_regardless_of_file_size(spark, tmp_path, whole_file_bytes):
    folder = write_files(tmp_path, {"a_1.csv": f"\ufeff{HEADER}\n\ufeff7\n"})
    lines = read_lines(spark, folder, whole_file_bytes=whole_file_bytes)
    assert_same_rows(
        lines.select("is_standard", "line"), [(True, HEADER), (True, "\ufeff7")]
    )


def test_unified_reader_uses_same_parsing_rules_as_recordings(spark, tmp_path):
    text = ",".join(UNIFIED_HEADER) + "\n3000000000,stop,a\rb,5,1,2,3,4,5,6\n   \n\r\n"
    folder = write_files(tmp_path, {"_one": text, "other_one": ""})
    expected = [
        (3_000_000_000, "stop", "a\rb", 5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
        (None,) * 10,
    ]
    for path in (folder, f"{folder}/_one"):
        assert_same_rows(read_unified(spark, path), expected)


def test_export_preserves_bare_carriage_returns_and_whitespace_only_lines(
    spark, tmp_path
):
    files = {"a_1.csv": f"{HEADER}\n3000000000,5,1,2,3,4,5,6,a\rb\n   \n"}
    manifest = spark.sql("SELECT 'a_1.csv' AS file_name, 'stop' AS event_type")
    landing = write_files(tmp_path / "in", files)
    target = str(tmp_path / "out")
    export = read_unified(
        spark, csv_files.export_unified(spark, landing, manifest, target)
    )
    expected = [
        (0, "stop", "a\rb", 5, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
        (1, "stop", *[None] * 8),
    ]
    assert_same_rows(export, expected)


def test_with_file_text_limits_batch_size(spark, tmp_path, monkeypatch):
    files = {f"{n}.csv": str(n) * 60 for n in range(5)}
    paths = pa.record_batch({"file_path": list(files)})
    listing = spark.createDataFrame(pa.table(paths))
    monkeypatch.setattr(csv_files, "TEXT_BATCH_BYTES", 100)
    monkeypatch.setattr(
        listing, "mapInArrow", lambda read, _: list(read(iter([paths])))
    )
    batches = csv_files.with_file_text(listing, write_files(tmp_path, files), "text")
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert_same_rows(pa.Table.from_batches(batches), files.items())


def test_task_storage_inherits_session_s3_config(spark):
    # The endpoints and secret key are dummy values.
    settings = {
        "endpoint": "s3.example",
        "bucket.own.endpoint": "own.example",
        "secret.key": "k",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in settings.items():
        hadoop_conf.set(f"fs.s3a.{name}", value)
    storage = TaskStorage.of(spark)
    for name in settings:
        hadoop_conf.unset(f"fs.s3a.{name}")
    defaults = {"secret_key": "k", "endpoint_override": "s3.example", "scheme": "https"}
    assert storage.s3_options("other") == defaults
    assert storage.s3_options("own") == defaults | {"endpoint_override": "own.example"}
    assert "secret" not in repr(storage)


def test_report_is_sorted_and_registers_views(spark, landing):
    report = reports.build_batch_report(read_recordings(spark, landing))
    means = [row for row in report.collect() if row.section == "mean"]
    keys = [(row.event_type, row.label or "") for row in means]
    assert keys == sorted(keys)
    counts = [
        spark.table(view).count() for view in (reports.READINGS_VIEW, reports.JERK_VIEW)
    ]
    assert counts == [read_recordings(spark, landing).count()] * 2


def test_repair_preserves_readings_and_is_idempotent(spark, landing, tmp_path):
    original = read_folder_contents(landing)
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    usable_files = csv_files.repair_layouts(spark, landing, first_dir).where(
        "action <> 'refused'"
    )
    assert read_folder_contents(landing) == original
    expected = read_recordings(spark, landing).join(usable_files, "file_path", "semi")
    assert_same_rows(read_recordings(spark, first_dir), expected)
    rerun_report = csv_files.repair_layouts(spark, first_dir, second_dir)
    assert {row.action for row in rerun_report.collect()} == {"kept"}
    assert read_folder_contents(second_dir) == read_folder_contents(first_dir)


def test_repair_rejects_target_inside_source(spark, landing):
    with pytest.raises(ValueError, match="contain each other"):
        csv_files.repair_layouts(spark, landing, f"{landing}/repaired")


def test_repair_does_not_overwrite_existing_files(spark, landing, tmp_path):
    target = write_files(tmp_path, {"plain.csv": "keep me"})
    with pytest.raises(FileExistsError):
        csv_files.repair_layouts(spark, landing, target)
    assert read_folder_contents(target) == {"plain.csv": b"keep me"}


def test_valid_and_quarantined_counts_reconcile_with_audit(spark, landing, tmp_path):
    valid, quarantined = csv_files.quarantine_lines(spark, landing, str(tmp_path))
    counts = (
        valid.select("file_path")
        .union(quarantined.select("file_path"))
        .groupBy("file_path")
        .count()
    )
    expected = (
        audit_headers(spark, landing)
        .where("n_lines > 0")
        .select("file_path", "n_lines")
    )
    assert_same_rows(counts, expected)
    assert valid.drop("row_index").dropna().count() == valid.count()


def test_second_export_replaces_first(spark, landing, tmp_path):
    for name in ("plain.csv", "run_3.csv"):
        manifest = spark.createDataFrame(
            pa.table({"file_name": [name], "event_type": [name]})
        )
        csv_files.export_unified(spark, landing, manifest, str(tmp_path))
    export = read_unified(spark, csv_files.latest_export_path(spark, str(tmp_path)))
    assert_same_rows(
        export.select("c0", "event_type"), [(n, "run_3.csv") for n in range(9)]
    )


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files = pa.table([["../outside.csv"], [0], ["text"]], schema=FILE_TABLE_SCHEMA)
    with pytest.raises(PythonException, match="outside the folder"):
        unpack_files(spark.createDataFrame(files), str(tmp_path / "landing"))
    assert not read_folder_contents(tmp_path)
