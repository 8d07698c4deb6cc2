"""Scan every file in a folder tree with Spark's built-in readers.

These readers skip names starting with ``.`` or ``_`` and fail on names containing a colon. Tasks
therefore copy such files to a *mirror* folder under hex-encoded paths, and scans cover both
locations. All files then use the same parser, and a stream's source log records each exactly once.
"""

import math
import textwrap
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from shutil import copyfileobj

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetmotion.filesystem import (
    SharedPath,
    TaskStorage,
    for_each_partition,
    replacing,
)
from fleetmotion.functions.file_names import relative_path
from fleetmotion.sources.listing import find_matching_files

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]

_FILE_URL_COL = "_metadata.file_path"


def _needs_mirror(path: Column) -> Column:
    """Return whether Spark's readers would skip or fail on the file at a relative path."""
    return path.rlike(r"(\A|/)[._]|:|\._COPYING_(/|\z)")


class FileTree:
    """The files under ``folder`` whose names end in ``suffix``."""

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str, recursive: bool = True
    ):
        self.spark = spark
        self.root = SharedPath(spark, folder).qualified
        self._suffix, self._recursive = suffix, recursive
        self._mirror: str | None = None

    def unusual_files(self, larger_than: float = math.inf) -> DataFrame | None:
        """Return the ``list_files`` rows for files that are large or need mirroring, or None."""
        path = F.col("file_path")
        is_large = F.col("size_bytes") > larger_than
        condition = path.endswith(self._suffix) & (_needs_mirror(path) | is_large)
        return find_matching_files(self.spark, self.root, condition, self._recursive)

    def mirror_to(self, folder: str, files: DataFrame | None) -> None:
        """Copy the ``files`` that need mirroring to ``folder``, skipping existing copies."""
        target = SharedPath(self.spark, folder)
        target.make_folder()
        self._mirror = mirror = target.qualified
        root = self.root
        storage = TaskStorage.of(self.spark)

        def copy_partition(batches: Iterator[pa.RecordBatch]) -> None:
            (src_fs, src_root), (dst_fs, dst_root) = storage.open(root), storage.open(
                mirror
            )
            for path in (
                path for batch in batches for path in batch["file_path"].to_pylist()
            ):
                # File systems limit the length of each path component.
                dst_path = f"{dst_root}/{'/'.join(textwrap.wrap(path.encode().hex(), 200))}.copy"
                if dst_fs.get_file_info(dst_path).is_file:
                    continue
                with src_fs.open_input_file(f"{src_root}/{path}") as src, replacing(
                    dst_fs, dst_path
                ) as dst:
                    copyfileobj(src, dst)

        if files is not None:
            to_copy = files.where(_needs_mirror(F.col("file_path")))
            num_partitions = self.spark.sparkContext.defaultParallelism
            for_each_partition(
                to_copy.repartition(num_partitions, "file_path"), copy_partition
            )

    def scan(self, reader_factory: ReaderFactory) -> DataFrame:
        """Read all files, adding ``url``, ``file_size`` and ``block`` to each row."""
        pattern = "*" + "".join(
            f"\\{c}" if c in "\\*?[]{}" else c for c in self._suffix
        )
        originals = reader_factory().load(
            self.root, pathGlobFilter=pattern, recursiveFileLookup=self._recursive
        )
        df = self._located(
            originals.where(~_needs_mirror(relative_path(_FILE_URL_COL, self.root))),
            False,
        )
        if self._mirror is None:
            return df
        copies = reader_factory().load(self._mirror, recursiveFileLookup=True)
        return df.unionByName(self._located(copies, True), allowMissingColumns=True)

    def scan_again(
        self, reader_factory: ReaderFactory, paths: Sequence[str]
    ) -> DataFrame:
        """Like ``scan``, but re-read one or more full paths reported by an earlier scan."""
        groups: dict[bool, list[str]] = {}
        for path in paths:
            groups.setdefault(path.startswith(f"{self._mirror}/"), []).append(path)
        scans = [
            self._located(
                reader_factory().option("__globPaths__", False).load(group), is_mirrored
            )
            for is_mirrored, group in groups.items()
        ]
        return reduce(DataFrame.union, scans)

    def _located(self, df: DataFrame, is_mirrored: bool) -> DataFrame:
        url = F.col(_FILE_URL_COL)
        if is_mirrored:
            hex_path = F.regexp_replace(
                relative_path(url, self._mirror), r"/|\.copy", ""
            )
            url = F.concat(
                F.lit(f"{self.root}/"), F.regexp_replace(hex_path, "(..)", "%$1")
            )
        block = F.col("_metadata.file_block_start").alias("block")
        return df.select("*", url.alias("url"), "_metadata.file_size", block)
