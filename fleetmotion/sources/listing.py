"""Distributed file listing that includes hidden and empty files.

Spark's file sources skip empty files and names starting with ``.`` or ``_``, all of which are
needed here, so the listing runs in Spark tasks instead. Each task traverses subfolders until it
exhausts its budget, and unvisited folders are repartitioned for the next pass. A small tree takes
one pass, while a large one is listed in parallel.
"""

from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmotion.filesystem import TEMP_SUFFIX, SharedPath, TaskStorage
from fleetmotion.functions.file_names import event_type_from_path, file_name, name_stamp
from fleetmotion.workspace import materialise

# A task stops recursing after this many entries. Listing a folder costs an extra _FOLDER_COST.
ENTRIES_PER_TASK = 10_000
_FOLDER_COST = 100

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    budget: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return one row per file: its relative ``file_path``, ``size_bytes`` and ``modified_at``."""
    unvisited = spark.sql("SELECT '' AS file_path")
    passes = []
    while True:
        passes.append(materialise(_walk_folders(unvisited, folder, recursive, budget)))
        if passes[-1].where("is_folder").isEmpty():
            return (
                reduce(DataFrame.union, passes).where("NOT is_folder").drop("is_folder")
            )
        unvisited = (
            passes[-1]
            .where("is_folder")
            .repartition(spark.sparkContext.defaultParallelism)
        )


def find_matching_files(
    spark: SparkSession, folder: str, condition: Column, recursive: bool = True
) -> DataFrame | None:
    """Return the ``list_files`` rows that match ``condition``, or None if there are none.

    A small tree with no matches takes a single task and materialises nothing.
    """
    first_pass = _walk_folders(
        spark.sql("SELECT '' AS file_path"), folder, recursive, ENTRIES_PER_TASK
    )
    if first_pass.where(F.col("is_folder") | condition).isEmpty():
        return None
    matches = list_files(spark, folder, recursive).where(condition)
    return None if matches.isEmpty() else matches


def list_recordings(
    spark: SparkSession, folder: str, recursive: bool = True
) -> DataFrame:
    """List ``*.csv`` files with relative path, path-derived fields, size and modification time."""
    return (
        list_files(spark, folder, recursive)
        .where(F.col("file_path").endswith(".csv"))
        .select(
            "file_path",
            file_name("file_path").alias("file_name"),
            event_type_from_path("file_path").alias("event_type"),
            name_stamp("file_path").alias("name_stamp"),
            "size_bytes",
            "modified_at",
        )
    )


def _walk_folders(
    folders: DataFrame, root_folder: str, recursive: bool, budget: int
) -> DataFrame:
    """Run one listing pass over ``folders``, returning the files found and unvisited subfolders."""
    root = SharedPath(folders.sparkSession, root_folder).qualified
    storage = TaskStorage.of(folders.sparkSession)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = storage.open(root)
        cost = 0
        for start_path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            pending = deque(
                [FileInfo(f"{base_path}/{start_path}".rstrip("/"), FileType.Directory)]
            )
            while pending:
                entries = _exclude_auxiliary_files(
                    fs.get_file_info(FileSelector(pending.pop().path))
                )
                yield from _rows(
                    [entry for entry in entries if entry.is_file], base_path
                )
                pending.extendleft(
                    e for e in entries if recursive and e.type == FileType.Directory
                )
                if (cost := cost + _FOLDER_COST + len(entries)) >= budget:
                    break
            yield from _rows(list(pending), base_path)

    return folders.mapInArrow(walk_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _exclude_auxiliary_files(entries: list[FileInfo]) -> list[FileInfo]:
    """Exclude Hadoop checksum files for other entries and temp files left by our failed tasks."""
    checksum_names = {f".{entry.base_name}.crc" for entry in entries}
    completed = [entry for entry in entries if not entry.path.endswith(TEMP_SUFFIX)]
    return [entry for entry in completed if entry.base_name not in checksum_names]


def _rows(entries: list[FileInfo], base_path: str) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, ENTRIES_PER_TASK):
        columns = [
            [entry.path[len(base_path) + 1 :] for entry in batch],
            [not entry.is_file for entry in batch],
            [entry.size or 0 for entry in batch],
            [(entry.mtime_ns or 0) // 1000 for entry in batch],
        ]
        yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)
