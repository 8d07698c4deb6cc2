"""Store web pages in WARC files, with an index for efficient selective reads.

Writes store each record's file, offset, length, URL and digest in a Parquet index. Reads never
scan the archive: they filter the index, sort the matches by position, and coalesce neighbouring
records into a single byte-range read.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmotion.filesystem import SharedPath, TaskStorage, replacing
from fleetmotion.llm.batches import MAX_SLICE_BYTES, iter_batch_slices
from fleetmotion.llm.staging import stage, aggregate_for_skew_join
from fleetmotion.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    ByteRange,
    WarcRecord,
    coalesce,
    decode_record,
    encode_record,
    scan_records,
    target_uri,
)
from fleetmotion.sources.listing import list_files

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "digest": pa.string(),
        "payload": pa.binary(),
    }
)
_INDEX_ROWS_PER_BATCH = 10_000
_READ_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class WarcArchive:
    """A folder with WARC files in ``records`` and their index in ``index``.

    Each task attempt writes uniquely named files, and only the attempt that Spark commits appears
    in the index. Executor loss can therefore leave orphaned files, but never an invalid entry.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        compression_level: int = 4,
        captured_at: datetime | None = None,
    ) -> "WarcArchive":
        """Write one record per ``(page_id, url, html)`` row to a new archive in ``folder``.

        The payload is the full HTML in UTF-8, or empty if null. Payloads of at least
        ``min_revisit_bytes`` are deduplicated: the smallest page id gets a response record, and
        the rest get revisit records with no payload. Null ids sort last, and rows tied for the
        smallest id are all responses. Other columns are ignored. Files roll over at ``file_bytes``.
        """
        output_path = SharedPath(pages.sparkSession, folder)
        output_path.make_empty_folder()
        root = output_path.qualified
        storage = TaskStorage.of(pages.sparkSession)
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_files(rows: Iterator[dict]) -> Iterator[dict]:
            fs, base = storage.open(root)
            for first_row in rows:
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with replacing(fs, f"{base}/records/{name}") as stream:
                    for row in chain([first_row], rows):
                        payload, fields = row.pop("payload") or b"", _fields(row, date)
                        gzip_member = encode_record(
                            fields, payload, row["size"], compression_level
                        )
                        stream.write(gzip_member)
                        yield row | ByteRange(name, offset, len(gzip_member))._asdict()
                        if (offset := offset + len(gzip_member)) >= file_bytes:
                            break

        def write_and_index(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for b in batches
                for s in iter_batch_slices(b["payload"])
                for row in b[s].to_pylist()
            )
            return _iter_index_batches(write_files(rows))

        records_df = _plan_records(pages, min_revisit_bytes)
        index_df = records_df.mapInArrow(
            write_and_index, from_arrow_schema(INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{root}/index")
        return cls(pages.sparkSession, root)

    @classmethod
    def adopt(cls, spark: SparkSession, folder: str) -> "WarcArchive":
        """Index externally written ``*.warc.gz`` files in the ``records`` subfolder of ``folder``.

        Each file is scanned once, by a single task. Only response and revisit records are indexed.
        """
        root = SharedPath(spark, folder).qualified
        storage = TaskStorage.of(spark)

        def index_file(name: str) -> Iterator[dict]:
            fs, base = storage.open(root)
            with fs.open_input_stream(
                f"{base}/records/{name}", None, 1 << 23
            ) as stream:
                for offset, length, record in scan_records(stream):
                    if record.fields["WARC-Type"] in ("response", "revisit"):
                        row = _record_to_row(record)
                        yield row | ByteRange(name, offset, length)._asdict() | {
                            "payload": None
                        }

        def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = (
                name for batch in batches for name in batch["file_path"].to_pylist()
            )
            return _iter_index_batches(chain.from_iterable(map(index_file, names)))

        files_df = list_files(spark, f"{root}/records").where(
            "endswith(file_path, '.warc.gz')"
        )
        partitioned_df = files_df.repartition(
            4 * spark.sparkContext.defaultParallelism, "file_path"
        )
        partitioned_df.mapInArrow(
            scan_files, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{root}/index")
        return cls(spark, root)

    def index(self) -> DataFrame:
        """Read the index, which has one ``INDEX_SCHEMA`` row per record.

        ``digest`` is the payload's hex SHA-256, or the digest declared by an external record.
        """
        reader = self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
        return reader.parquet(f"{self.folder}/index")

    def read(
        self,
        condition: Column | str = "true",
        max_gap: int = 1 << 18,
        max_read: int = 1 << 23,
    ) -> DataFrame:
        """Read the records whose index row matches ``condition``, each with its full ``payload``.

        Also returns ``page_id``, ``url``, ``record_type``, ``digest`` and, for revisits, the
        original response's page id in ``refers_to``. A revisit's payload is read from that
        response's byte range, even if the response was not selected, and is null if it is missing
        from the archive. This avoids shuffling payloads and spreads heavily duplicated ones across
        tasks. Records up to ``max_gap`` bytes apart are coalesced into reads of up to ``max_read``
        bytes.
        """
        fetch = partial(self._fetch, max_gap=max_gap, max_read=max_read)
        selected_df = self.index().where(condition)
        range_cols = ByteRange._fields
        is_revisit = F.col("record_type") == "revisit"
        responses_df = fetch(selected_df.where(~is_revisit).select("url", *range_cols))
        revisits_df = fetch(
            selected_df.where(is_revisit).select("url", *range_cols)
        ).drop("payload")

        revisit_digests_df = selected_df.where(is_revisit).select("digest").distinct()
        referenced_df = (
            self.index().where(~is_revisit).join(revisit_digests_df, "digest", "semi")
        )
        originals_df = aggregate_for_skew_join(
            referenced_df, ["digest"], F.min(F.struct(*range_cols)).alias("place")
        )
        # Stage so that retried tasks see the same tie-breaker values for duplicate rows.
        resolved_df = stage(
            revisits_df.join(originals_df, "digest", "left").select(
                F.monotonically_increasing_id().alias("tie"),
                *revisits_df.columns,
                "place.*",
            )
        )
        fetched_df = fetch(resolved_df.where(F.isnotnull("file")))
        unmatched_df = resolved_df.where(F.isnull("file")).select(*revisits_df.columns)
        return responses_df.union(fetched_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def _fetch(self, entries_df: DataFrame, max_gap: int, max_read: int) -> DataFrame:
        """Fetch the record at each entry's byte range, range-partitioning the reads by position.

        An entry's other columns override the record's and break ties between identical ranges.
        """
        root = SharedPath(self.spark, self.folder).qualified
        storage = TaskStorage.of(self.spark)
        extra_cols = [
            name for name in entries_df.columns if name not in ByteRange._fields
        ]

        def read_records(spans: Iterator[ByteRange]) -> Iterator[dict]:
            fs, base = storage.open(root)
            for name, reads in groupby(
                coalesce(spans, max_gap, max_read), lambda r: r[0].file
            ):
                with fs.open_input_file(f"{base}/records/{name}") as file:
                    for read in reads:
                        start = read[0].offset
                        data = memoryview(file.read_at(read[-1].end - start, start))
                        for span, duplicates in groupby(read):
                            gzip_member = data[span.offset - start : span.end - start]
                            yield from repeat(
                                _record_to_row(decode_record(gzip_member)),
                                len([*duplicates]),
                            )

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans = map(
                    ByteRange, *(batch[name].to_pylist() for name in ByteRange._fields)
                )
                rows = []
                buffer_size = 0
                entries = batch.select(extra_cols).to_pylist()
                for entry, record in zip(entries, read_records(spans), strict=True):
                    rows.append(record | entry)
                    if (
                        buffer_size := buffer_size + len(record["payload"])
                    ) >= MAX_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffer_size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

        # Size partitions by record bytes; Spark would only consider the size of the index rows.
        total_bytes = entries_df.agg(F.sum("length")).first()[0] or 0
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // _READ_BYTES_PER_TASK,
        )
        return (
            entries_df.repartitionByRange(
                n_partitions, "file", "offset", F.xxhash64(*extra_cols)
            )
            .sortWithinPartitions("file", "offset")
            .mapInArrow(fetch, from_arrow_schema(_RECORD_SCHEMA))
        )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``record_type`` and, for revisits, the ``original`` page's id and URL."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    original = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))).alias(
        "original"
    )
    # Stage so that Spark knows the size and can broadcast it when small, avoiding a payload shuffle.
    duplicates_df = stage(
        hashed_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    return hashed_df.join(duplicates_df, "digest", "left").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _iter_index_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _INDEX_ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, INDEX_SCHEMA)


def _fields(row: dict, date: str) -> dict[str, object]:
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
    }
    if row["record_type"] == "revisit":
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": target_uri(row["original"]["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": row["original"]["page_id"],
        }
    return fields


def _record_to_row(record: WarcRecord) -> dict:
    """Convert a record to a row. Its URL is percent-encoded; only the index keeps the original."""
    fields, payload = record
    digest = fields.get("WARC-Payload-Digest") or hashlib.sha256(payload).hexdigest()
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "digest": digest.removeprefix("sha256:"),
        "payload": payload,
    }
