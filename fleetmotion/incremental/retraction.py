"""Stored bucket means that support retracting individual recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from fleetmotion.operators.buckets import bucket_totals, means_from_totals
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.schemas import (
    BUCKET_KEY,
    BUCKET_SCHEMA,
    RECORDING_COL,
    TOTALS_SCHEMA,
    extend_schema,
)
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.workspace import materialised

SHARE_SCHEMA = extend_schema(TOTALS_SCHEMA, **{RECORDING_COL: LongType()})


class RetractableMeans:
    """Stores bucket means and their per-recording partial aggregates under ``folder``.

    Affected buckets are recomputed from the remaining partial aggregates. This avoids scanning raw
    readings and, unlike subtraction, leaves no rounding error from the retracted values.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._means = FileTable(spark, f"{folder}/means", BUCKET_SCHEMA, BUCKET_KEY)
        self._shares = FileTable(
            spark, f"{folder}/shares", SHARE_SCHEMA, [RECORDING_COL]
        )

    def read(self) -> DataFrame:
        return self._means.read()

    def store(self, readings_df: DataFrame) -> None:
        """Overwrite the table with the buckets computed from ``readings_df``."""
        self._shares.replace(bucket_totals(readings_df, RECORDING_COL))
        self._means.replace(means_from_totals(self._shares.read()))

    def withdraw(self, recordings_df: DataFrame) -> None:
        """Retract recordings, updating the affected buckets and deleting those left empty.

        Partial aggregates are deleted last, so this is idempotent and safe to retry if interrupted.
        """
        partials_df = self._shares.read()
        retracted_df = partials_df.join(recordings_df, RECORDING_COL, "semi").select(
            RECORDING_COL, *BUCKET_KEY
        )
        with materialised(retracted_df) as affected_df:
            remaining_df = null_safe_join(
                partials_df, affected_df, BUCKET_KEY, "semi"
            ).join(recordings_df, RECORDING_COL, "anti")
            self._means.upsert(means_from_totals(remaining_df), deleted=affected_df)
            self._shares.upsert(
                partials_df.limit(0),
                deleted=affected_df.select(RECORDING_COL).distinct(),
            )
