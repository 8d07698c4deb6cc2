"""Export, repair and quarantine jobs that read a folder of recordings and write new files."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetmotion.filesystem import (
    SharedPath,
    TaskStorage,
    for_each_partition,
    replacing,
)
from fleetmotion.functions.csv_fields import quote
from fleetmotion.functions.file_names import file_name
from fleetmotion.operators.uploads import retag_from_manifest
from fleetmotion.schemas import STANDARD_HEADER, TIME_COL, UNIFIED_SCHEMA, extend_schema
from fleetmotion.sinks.file_table import publish
from fleetmotion.sinks.snapshots import SnapshotLog
from fleetmotion.sources.lines import read_lines
from fleetmotion.sources.recordings import (
    FIELD_PARSERS,
    audit_headers,
    missing_names,
    parse_lines,
    with_rejection_reason,
    with_raw_fields,
)
from fleetmotion.workspace import materialise

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A task emits a batch of whole files once their buffered contents reach this many bytes.
TEXT_BATCH_BYTES = 16 * 1024 * 1024


def export_unified(
    spark: SparkSession, folder: str, manifest: DataFrame, target: str
) -> str:
    """Merge the files listed in ``manifest``, regardless of extension, into one CSV dataset.

    Each run commits a new version under ``target``, superseding the previous one, and returns
    the new version's path.
    """
    parsed = parse_lines(read_lines(spark, folder, suffix=""))
    tagged = retag_from_manifest(
        parsed.withColumn("file_name", file_name("file_path")), manifest
    )
    unified = tagged.withColumns(
        {"c0": F.expr("int(line_no - 1)"), "timestamp": F.col(TIME_COL)}
    )
    log = SnapshotLog(spark, target)
    base_snapshot = log.current()
    version_folder = log.new_folder()
    unified.select(*UNIFIED_SCHEMA.names).write.options(**CSV_DIALECT).csv(
        log.locate(version_folder)
    )
    log.commit(base_snapshot, [version_folder], {})
    return log.locate(version_folder)


def latest_export_path(spark: SparkSession, target: str) -> str:
    """Return the path of the latest export under ``target``, or ``target`` if there is none."""
    log = SnapshotLog(spark, target)
    folders = log.current().folders
    return log.locate(folders[0]) if folders else target


def quarantine_lines(
    spark: SparkSession, folder: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into ``good`` and ``quarantine`` tables under ``target`` and return both.

    The files are parsed only once, so every data line ends up in exactly one of the tables.
    """
    validated = materialise(
        with_rejection_reason(parse_lines(read_lines(spark, folder)))
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line")))
        .select(
            "file_path", "line_no", "reason", "line_text", "event_type", *FIELD_PARSERS
        )
    )
    valid_rows = validated.where("reason IS NULL").drop("reason", "line_text")
    rejected_rows = validated.where("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )
    return publish(valid_rows, f"{target}/good"), publish(
        rejected_rows, f"{target}/quarantine"
    )


def repair_layouts(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the recordings in ``folder`` to the new folder ``target`` in the standard layout.

    Returns each recording's ``action``: ``kept`` files are copied, ``rewritten`` files have their
    columns reordered, and ``refused`` files are skipped because they are missing a column.
    """
    source, destination = (
        SharedPath(spark, path).qualified for path in (folder, target)
    )
    if f"{destination}/".startswith(f"{source}/") or source.startswith(
        f"{destination}/"
    ):
        raise ValueError("the source and the target folder must not contain each other")
    SharedPath(spark, destination).make_empty_folder()
    action_sql = (
        "CASE status WHEN 'standard' THEN 'kept' WHEN 'drifted' THEN 'rewritten' END"
    )
    actions = materialise(
        audit_headers(spark, source).selectExpr(
            "file_path", f"nvl({action_sql}, 'refused') AS action"
        )
    )
    _copy_files(actions.where("action = 'kept'"), source, destination)
    is_repairable = ~F.col("is_standard") & (
        F.size(missing_names(F.col("header"))) == 0
    )
    lines = with_raw_fields(read_lines(spark, source).where(is_repairable))
    standard_line = F.when(F.col("line_no") == 0, ",".join(STANDARD_HEADER)).otherwise(
        F.concat_ws(",", *map(quote, FIELD_PARSERS))
    )
    _write_files(lines.withColumn("line", standard_line), destination)
    return actions


def with_file_text(files: DataFrame, folder: str, output_col: str) -> DataFrame:
    """Read the full text of each row's ``file_path``, relative to ``folder``, into ``output_col``."""
    location = SharedPath(files.sparkSession, folder).qualified
    storage = TaskStorage.of(files.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.open(location)
        for batch in batches:
            texts, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
                with fs.open_input_file(f"{root}/{path}") as stream:
                    texts.append(stream.read())
                if (
                    buffered_bytes := buffered_bytes + len(texts[-1])
                ) >= TEXT_BATCH_BYTES or end == len(batch):
                    batch_slice = batch[end - len(texts) : end]
                    yield batch_slice.append_column(
                        output_col, pa.array(texts, pa.string())
                    )
                    texts, buffered_bytes = [], 0

    return files.mapInArrow(
        read_partition, extend_schema(files.schema, **{output_col: StringType()})
    )


def _copy_files(files: DataFrame, source: str, destination: str) -> None:
    storage = TaskStorage.of(files.sparkSession)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> None:
        (src_fs, src_root), (dst_fs, dst_root) = storage.open(source), storage.open(
            destination
        )
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with (
                    src_fs.open_input_file(f"{src_root}/{path}") as src_stream,
                    replacing(dst_fs, f"{dst_root}/{path}") as dst_stream,
                ):
                    copyfileobj(src_stream, dst_stream)

    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    for_each_partition(files.repartition(num_partitions, "file_path"), copy_partition)


def _write_files(lines: DataFrame, destination: str) -> None:
    """Stream sorted lines to their output files without buffering whole files in memory."""
    storage = TaskStorage.of(lines.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, root = storage.open(destination)
        chunks = (chunk for batch in batches for chunk in _text_by_file(batch))
        for path, group in groupby(chunks, itemgetter(0)):
            with replacing(fs, f"{root}/{path}") as stream:
                stream.writelines(text for _, text in group)

    terminated_lines = lines.select(
        "file_path", "line_no", F.concat("line", F.lit("\n")).alias("line")
    )
    sorted_lines = terminated_lines.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    for_each_partition(sorted_lines, write_partition)


def _text_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate consecutive lines from the same file and return (path, buffer) pairs."""
    runs = pc.run_end_encode(batch["file_path"])
    grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
    texts = pc.binary_join(grouped, pa.scalar("", batch["line"].type))
    return zip(
        runs.values.to_pylist(), (text.as_buffer() for text in texts), strict=True
    )
