"""Per-second means over deduplicated readings, regardless of how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetmotion.functions.clock import MINUTE_US
from fleetmotion.operators.buckets import (
    bucket_totals,
    means_from_totals,
    drop_null_timestamps,
    nullify_non_finite,
)
from fleetmotion.operators.spreading import repartition_for_grouping
from fleetmotion.schemas import READING_SCHEMA, TIME_COL, TOTALS_SCHEMA, extend_schema
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sinks.history import CELL, HistoryTable
from fleetmotion.streaming.job import MicroBatchJob


class DedupedMeansStream(MicroBatchJob):
    """Deduplicates readings against a history table and aggregates only the new ones.

    ``dropDuplicates`` would keep the full history in the state store and shuffle all copies of a
    reading to one task. Instead, each micro-batch looks up only the series and minutes it has
    readings for, and deduplicates them with a task count that scales with the data volume.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = extend_schema(READING_SCHEMA, batch_no=LongType())
        self._seen = HistoryTable(
            spark, f"{folder}/seen", schema, F.col(TIME_COL), MINUTE_US
        )
        self._totals = FileTable(spark, f"{folder}/totals", TOTALS_SCHEMA)

    def absorb(self, readings: DataFrame, batch_id: int) -> None:
        incoming_df = self._seen.with_cell(
            nullify_non_finite(drop_null_timestamps(readings))
        ).select(
            *READING_SCHEMA.names, CELL, F.lit(batch_id).cast("long").alias("batch_no")
        )
        new_readings = (
            repartition_for_grouping(
                incoming_df.unionByName(self._seen.look_up(incoming_df)), CELL, TIME_COL
            )
            .groupBy(CELL, *READING_SCHEMA.names)
            .agg(F.min("batch_no").alias("batch_no"))
            .where(F.col("batch_no") == batch_id)
        )
        self._seen.append(self._seen.clustered(new_readings), batch_id)
        self._totals.append(bucket_totals(self._seen.last_written()), batch_id)

    def read(self) -> DataFrame:
        return means_from_totals(self._totals.read())
