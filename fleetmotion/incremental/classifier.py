"""Incremental updates that keep the classified table equivalent to a full recomputation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmotion.incremental.ledger import BucketLedger
from fleetmotion.operators.classify import with_flags
from fleetmotion.sinks.snapshots import SnapshotLog
from fleetmotion.workspace import passing_scratch


class IncrementalClassifier:
    """Applies loads to a table through its ``upsert`` callback, storing state under ``folder``.

    Only the rows affected by a load are upserted: the buckets it has readings for, their
    successors, and, unless ``threshold`` is fixed, the buckets whose absolute yaw lies between the
    old and new fleet thresholds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upsert: Callable[[DataFrame], None],
        threshold: float | None = None,
    ):
        self.ledger = BucketLedger(spark, f"{folder}/ledger")
        self._published = SnapshotLog(spark, f"{folder}/published")
        self._upsert = upsert
        self._threshold = threshold

    def apply(self, readings_df: DataFrame, load_no: int) -> None:
        """Apply load ``load_no`` (zero-based) idempotently.

        If an earlier call added its load to the ledger but stopped before publishing it, that load
        is published first.
        """
        self._publish_pending()
        self.ledger.add(readings_df, load_no)
        self._publish_pending()

    def _publish_pending(self) -> None:
        snapshot = self._published.current()
        load_no = self.ledger.last_load
        if snapshot.notes.get("load_no") == load_no:
            return
        threshold = self._threshold
        if threshold is None:
            threshold = self.ledger.moments()["gyro_yaw"].deviation or 0.0
        yaw_condition = _yaw_between_thresholds(
            snapshot.notes.get("threshold", threshold), threshold
        )
        with passing_scratch():
            self._upsert(
                with_flags(self.ledger.revised_buckets(yaw_condition), F.lit(threshold))
            )
        self._published.commit(
            snapshot, [], {"load_no": load_no, "threshold": threshold}
        )


def _yaw_between_thresholds(
    old_threshold: float, new_threshold: float
) -> Column | None:
    """Return a filter for buckets whose turn flags may change, or None for equal thresholds."""
    if old_threshold == new_threshold:
        return None
    low, high = sorted((old_threshold, new_threshold))
    return F.col("gyro_yaw").between(low, high) | F.col("gyro_yaw").between(-high, -low)
