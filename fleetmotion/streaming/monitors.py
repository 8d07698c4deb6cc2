"""Fleet monitoring streams: a running profile and harsh braking alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from fleetmotion.incremental.ledger import PROFILE_SCHEMA, BucketLedger
from fleetmotion.operators.alerts import detect_braking_alerts
from fleetmotion.schemas import RECORDING_COL, TIME_COL, extend_schema, build_schema
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.streaming.job import MicroBatchJob

ALERT_SCHEMA = build_schema(
    ([RECORDING_COL, TIME_COL], LongType()),
    (["alert_no"], IntegerType()),
    (["accel_x"], DoubleType()),
)


class ProfileStream(MicroBatchJob):
    """Appends summary statistics of all bucket means so far to ``profiles`` after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = extend_schema(PROFILE_SCHEMA, batch_no=LongType())
        self.profiles = FileTable(spark, f"{folder}/profiles", schema)
        self._ledger = BucketLedger(spark, f"{folder}/ledger")

    def absorb(self, readings: DataFrame, batch_id: int) -> None:
        self._ledger.add(readings, batch_id)
        profile_df = self.read().withColumn("batch_no", F.lit(batch_id).cast("long"))
        self.profiles.append(profile_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest profile."""
        return self._ledger.profile()


class AlertStream(MicroBatchJob):
    """Appends each harsh braking alert to a table exactly once.

    Each recording arrives in a single micro-batch, so no state is needed between batches.
    """

    columns = (RECORDING_COL, TIME_COL, "accel_x")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alerts = FileTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def absorb(self, readings: DataFrame, batch_id: int) -> None:
        self._alerts.append(detect_braking_alerts(readings), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()
