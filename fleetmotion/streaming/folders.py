"""Stream CSV files of any name or size from a directory tree."""

import logging
from collections.abc import Callable
from threading import Thread
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetmotion.sources import lines
from fleetmotion.sources.tree import FileTree
from fleetmotion.streaming.job import Pace
from fleetmotion.workspace import passing_scratch

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_lines(
    tree: FileTree,
    progress_dir: str,
    trigger_config: Pace,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass the lines of each micro-batch's new files to ``batch_handler``, in ``read_lines`` format.

    The checkpoint and the tree's mirror are stored under ``progress_dir``. After a restart,
    ``batch_handler`` may be called again with the last batch ID.
    """

    def update_mirror() -> None:
        with passing_scratch():
            tree.mirror_to(f"{progress_dir}/mirror", tree.unusual_files())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with passing_scratch():
                batch_handler(_read_batch_lines(batch_df, tree), batch_id)
        finally:
            batch_df.unpersist()

    update_mirror()
    files = tree.scan(
        lambda: trigger_config.reader(tree.spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    is_small = F.col("file_size") <= lines.WHOLE_FILE_BYTES
    small_files = files.where(is_small).select("url", "content")
    large_files = files.where(~is_small)
    stream_df = small_files.unionByName(
        large_files.select("path"), allowMissingColumns=True
    )
    query = (
        trigger_config.writer(stream_df, f"{progress_dir}/checkpoint")
        .foreachBatch(process_batch)
        .start()
    )
    if not trigger_config.drain:
        poll_seconds = (
            tree.spark.sql(f"SELECT INTERVAL '{trigger_config.interval}'")
            .first()[0]
            .total_seconds()
        )
        Thread(
            target=_repeat_while_active,
            args=(update_mirror, poll_seconds, query),
            daemon=True,
        ).start()
    return query


def _read_batch_lines(batch_df: DataFrame, tree: FileTree) -> DataFrame:
    """Read lines from the inline content of small files and from the paths of large files.

    At most one micro-batch's paths are collected to the driver.
    """
    small_file_lines = lines.lines_from_whole_files(
        batch_df.where(F.isnull("path")), tree.root
    )
    paths = [path for (path,) in batch_df.select("path").dropna().collect()]
    if not paths:
        return small_file_lines
    large_file_text = tree.scan_again(
        lambda: lines.text_reader(batch_df.sparkSession), paths
    )
    return small_file_lines.unionByName(
        lines.lines_from_split_files(large_file_text, tree.root)
    )


def _repeat_while_active(
    action: Callable[[], None], pause: float, query: StreamingQuery
) -> None:
    """Run ``action`` every ``pause`` seconds while ``query`` is active, logging and retrying failures."""
    sleep(pause)
    while query.isActive:
        try:
            action()
        except Exception:
            log.exception("could not look for files with unusual names; trying again")
        sleep(pause)
