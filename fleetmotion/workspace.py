"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmotion.filesystem import SharedPath

# Cleanup callbacks for scratch directories created in the current ``passing_scratch`` block.
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_root = SharedPath(spark, f"file:{tempfile.mkdtemp(prefix='fleetmotion-')}")
    temp_root.remove_on_exit()
    sc.setCheckpointDir(temp_root.qualified)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory, deleted when the application or ``passing_scratch`` exits."""
    folder = _new_scratch_path(spark, purpose)
    folder.make_folder()
    if (cleanup := _cleanup.get()) is None:
        folder.remove_on_exit()
    else:
        cleanup.callback(folder.remove)
    return folder.qualified


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch Parquet table and return that table.

    Unlike a cache, the table survives executor loss and preserves column pruning. Spark also knows
    its actual size, so joins broadcast it only if it is under the broadcast threshold.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` and delete the table on exit, so long-running jobs do not leak storage."""
    folder = _new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder.qualified)
    finally:
        folder.remove()


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialise_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``compute()``, then delete its intermediate scratch directories."""
    outer_context = copy_context()
    with passing_scratch():
        return outer_context.run(materialise, compute())


class IterationCheckpoint:
    """A scratch table replaced on every loop iteration, so only the latest version uses storage."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows``, then delete the previous table, which ``rows`` may be derived from."""
        previous_folder, self._folder = self._folder, scratch_folder(
            rows.sparkSession, "stage"
        )
        materialised_df = _write_and_read_back(rows, self._folder)
        if previous_folder:
            SharedPath(rows.sparkSession, previous_folder).remove()
        return materialised_df


def _new_scratch_path(spark: SparkSession, purpose: str) -> SharedPath:
    return SharedPath(
        spark, f"{shared_root(spark)}/fleetmotion-{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimiser can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
