"""Extract a table of archived files into a folder."""

import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmotion.filesystem import (
    SharedPath,
    TaskStorage,
    for_each_partition,
    replacing,
)
from fleetmotion.session import tuned_for_small_files
from fleetmotion.sources.archive import read_table
from fleetmotion.workspace import scratch_folder


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` to its ``file_path`` under a new ``folder``, on the executors.

    Where the file system supports it, each file's modification time is set to ``modified_at``,
    which determines its arrival order in a stream.
    """
    output_path = SharedPath(files.sparkSession, folder)
    output_path.make_empty_folder()
    target = output_path.qualified
    storage = TaskStorage.of(files.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, root = storage.open(target)
        for batch in batches:
            for file_path, modified_at, csv_text in zip(*batch.columns, strict=True):
                path = posixpath.normpath(f"{root}/{file_path.as_py()}")
                if not path.startswith(f"{root}/"):
                    raise ValueError(f"{file_path.as_py()!r} points outside the folder")
                with replacing(fs, path) as stream:
                    stream.write(csv_text.as_buffer())
                if fs.type_name == "local":
                    os.utime(path, ns=(modified_at.value * 1000,) * 2)

    for_each_partition(
        files.select("file_path", "modified_at", "csv_text"), write_partition
    )


def unpack_to_scratch(spark: SparkSession, data_dir: str, table: str) -> str:
    """Unpack a file table from ``data_dir`` into a scratch folder and return the folder's path."""
    folder = scratch_folder(spark, table)
    unpack_files(read_table(spark, data_dir, table), folder)
    return folder


@contextmanager
def unpacked(spark: SparkSession, data_dir: str, table: str) -> Iterator[str]:
    """Yield the folder created by ``unpack_to_scratch`` and delete it on exit."""
    folder = unpack_to_scratch(spark, data_dir, table)
    try:
        with tuned_for_small_files(spark):
            yield folder
    finally:
        SharedPath(spark, folder).remove()
