"""Streaming job that classifies incoming readings and upserts the results into a per-second table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmotion.incremental.classifier import IncrementalClassifier
from fleetmotion.sinks.classified import ClassifiedStore
from fleetmotion.sinks.snapshots import SnapshotLog
from fleetmotion.sources.tree import FileTree
from fleetmotion.sources.unified import parse_unified
from fleetmotion.streaming.folders import watch_lines
from fleetmotion.streaming.job import Pace, StreamJob
from fleetmotion.streaming.landing import LandingWatcher

log = logging.getLogger(__name__)


class ClassificationStream(StreamJob):
    """Updates ``store`` on every trigger to match a batch classification of all readings so far.

    There is no watermark, so an arbitrarily late file updates the means, jerk and flags it affects.
    If no ``store`` is given, the table is stored as files under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: ClassifiedStore | None = None,
        threshold: float | None = None,
    ):
        super().__init__(spark, folder)
        self.store = store or ClassifiedStore.open(spark, folder)
        self._threshold = threshold
        self._resets = SnapshotLog(spark, f"{folder}/progress")

    @property
    def _progress(self) -> str:
        """The directory holding the checkpoint and ledger. Each reset switches to a new one."""
        return self._resets.locate(f"generation-{self._resets.current().version}")

    @property
    def checkpoint(self) -> str:
        return f"{self._progress}/checkpoint"

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        return (
            trigger_config.writer(readings, self.checkpoint)
            .foreachBatch(self._classifier())
            .start()
        )

    def watch_recordings(
        self, landing_dir: str, trigger_config: Pace
    ) -> StreamingQuery:
        """Stream from a directory tree of recordings, deriving event types from the file names."""
        return LandingWatcher(self.spark, self._progress).start(
            landing_dir, trigger_config, self._classifier()
        )

    def watch_unified(self, folder: str, trigger_config: Pace) -> StreamingQuery:
        """Stream from a directory of unified CSV files."""
        classify = self._classifier()

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            classify(parse_unified(lines), batch_id)

        return watch_lines(
            FileTree(self.spark, folder, ""),
            self._progress,
            trigger_config,
            process_batch,
        )

    def read(self) -> DataFrame:
        return self.store.table.read()

    def refused_files(self) -> DataFrame:
        """Return the recordings rejected for having a non-standard header."""
        return LandingWatcher(self.spark, self._progress).refused.read()

    def reset(self) -> None:
        """Truncate the table and discard all progress, so the next start reprocesses all input."""
        self._resets.commit(self._resets.current(), [], {})
        self.store.reset()

    def _classifier(self) -> Callable[[DataFrame, int], None]:
        classifier = IncrementalClassifier(
            self.spark, self._progress, self.store.upsert, self._threshold
        )

        def process_batch(readings: DataFrame, batch_id: int) -> None:
            classifier.apply(readings, batch_id)
            for channel, moments in classifier.ledger.moments().items():
                log.info(
                    "after trigger %d, %s per second: %s", batch_id, channel, moments
                )

        return process_batch
