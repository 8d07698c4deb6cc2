import gzip
import hashlib
import io
import shutil
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetmotion.llm import plans, plans_sql
from fleetmotion.llm.warc import WarcArchive
from fleetmotion.llm.warc_records import (
    ByteRange,
    coalesce,
    decode_record,
    encode_record,
    scan_records,
)
from tests.llm.support import (
    make_dataframe,
    random_text,
    records,
    run_sql,
    with_extra_columns,
    write_data_dir,
)
from tests.support import assert_same_rows

COPIED, SHORT = "é" * 50, "x" * 99
# Synthetic test data, including a URL and a page body that attempt WARC header injection.
PAGES = [
    (5, "https://a.example/5", COPIED),
    (3, "https://a.example/3", COPIED),
    (3, "https://a.example/3", COPIED),
    (9, None, COPIED),
    (1, "", SHORT),
    (2, "https://ü.example/ a\r\nWARC-Type: revisit", SHORT),
    (0, "https://b.example/", None),
    (-4, "https://b.example/", ""),
    (
        6,
        "https://c.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\r\n\r\n",
    ),
    (7, "https://c.example/long", random_text(7, 600_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = with_extra_columns(
        make_dataframe(spark, "pages", [*PAGES, (None, "u", COPIED)]),
        ["digest", "size"],
    )
    return WarcArchive.write(
        pages, str(tmp_path_factory.mktemp("warc")), file_bytes=900
    )


def test_round_trip_preserves_urls_and_payloads(archive):
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    actual = archive.read(max_gap=0, max_read=700).select("page_id", "url", "payload")
    assert_same_rows(actual, [*expected, (None, "u", COPIED.encode())])


def test_revisit_resolves_when_response_is_filtered_out(archive):
    actual = archive.read("page_id = 9 OR page_id IS NULL").select(
        "refers_to", "payload"
    )
    assert_same_rows(actual, [(3, COPIED.encode())] * 2)


def test_revisits_of_same_payload_do_not_skew_partitions(spark, tmp_path):
    pages = make_dataframe(
        spark, "pages", [(0, "first", COPIED), *[(1, "again", COPIED)] * 3_000]
    )
    revisits = WarcArchive.write(pages, str(tmp_path)).read("record_type = 'revisit'")
    partitions = (
        revisits.groupBy(F.spark_partition_id(), "url", "refers_to", "payload")
        .count()
        .collect()
    )
    assert {row[1:4] for row in partitions} == {("again", 0, COPIED.encode())}
    partition_sizes = [row["count"] for row in partitions]
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) <= 2 * 3_000 / spark.sparkContext.defaultParallelism


def test_revisit_of_page_outside_archive_has_null_payload(spark, tmp_path):
    headers = {
        "WARC-Type": "revisit",
        "WARC-Target-URI": "u",
        "WARC-Payload-Digest": "sha1:A",
    }
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "one.warc.gz").write_bytes(
        encode_record(headers, b"", 7, 1)
    )
    actual = (
        WarcArchive.adopt(spark, str(tmp_path))
        .read()
        .select("url", "record_type", "payload")
    )
    assert_same_rows(actual, [("u", "revisit", None)])


def test_index_covers_files_with_contiguous_valid_records(archive):
    folder = Path(archive.folder.removeprefix("file:"), "records")
    end_offsets = {}
    for entry in records(archive.index(), "file", "offset"):
        assert entry["offset"] == end_offsets.get(entry["file"], 0)
        end_offsets[entry["file"]] = end = entry["offset"] + entry["length"]
        record = gzip.decompress(
            (folder / entry["file"]).read_bytes()[entry["offset"] : end]
        )
        header, _, payload = record[:-4].split(b"\r\n\r\n", 2)
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry['record_type']}\r\n".encode()
        )
        if entry["record_type"] == "revisit":
            assert payload == b""
        else:
            assert hashlib.sha256(payload).hexdigest() == entry["digest"]
    assert len(end_offsets) > 2
    assert end_offsets == {path.name: path.stat().st_size for path in folder.iterdir()}


def test_index_rebuilt_from_files_matches_original(spark, archive, tmp_path):
    shutil.copytree(
        Path(archive.folder.removeprefix("file:"), "records"), tmp_path / "records"
    )
    warcinfo = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    )
    (tmp_path / "records" / "info.warc.gz").write_bytes(gzip.compress(warcinfo))
    reindexed = WarcArchive.adopt(spark, str(tmp_path))
    assert_same_rows(reindexed.index().drop("url"), archive.index().drop("url"))
    actual = reindexed.read("url = 'https://a.example/5'").select(
        "record_type", "payload"
    )
    assert_same_rows(actual, [("revisit", COPIED.encode())])


def test_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    warc_archive = WarcArchive.write(
        make_dataframe(spark, "pages", PAGES[:1]), str(tmp_path)
    )
    (warc_file,) = (tmp_path / "records").iterdir()
    (tmp_path / "records" / "lost.warc.gz").write_bytes(warc_file.read_bytes())
    assert warc_archive.read().count() == 1


def test_coalesces_nearby_byte_ranges():
    spans = [("a", 0, 10), ("a", 15, 10), ("a", 31, 10), ("a", 41, 99), ("b", 141, 5)]
    reads = coalesce((ByteRange(*span) for span in spans), max_gap=5, max_read=50)
    assert list(reads) == [spans[:2], spans[2:3], spans[3:4], spans[4:]]


def test_corrupt_record_raises():
    with pytest.raises(zlib.error):
        decode_record(encode_record({}, b"payload", 7, 1)[:-3])
    with pytest.raises(ValueError, match="ends inside"):
        list(scan_records(io.BytesIO(encode_record({}, b"payload", 7, 1)[:-3])))
    with pytest.raises(ValueError, match="WARC record"):
        decode_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
        )


@pytest.mark.parametrize("pages", [PAGES, [], None], ids=["odd", "empty", "sample"])
def test_plan_matches_reference_sql(spark, tmp_path, sample_dir, pages):
    data_dir = sample_dir if pages is None else write_data_dir(tmp_path, pages=pages)
    expected = run_sql(data_dir, plans_sql.WARC_ROUND_TRIP)
    assert_same_rows(plans.warc_round_trip(spark, data_dir), expected)
