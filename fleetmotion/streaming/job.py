"""Base classes and trigger configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from fleetmotion.schemas import READING_SCHEMA
from fleetmotion.sources.replay import Replay
from fleetmotion.workspace import passing_scratch


@dataclass(frozen=True)
class Pace:
    """Trigger and file source settings for a streaming query.

    The query triggers every ``interval`` until stopped or, with ``drain``, processes the backlog
    and terminates. ``max_file_age`` defaults to a century because Spark would otherwise silently
    skip files over a week older than the newest one; lower it to bound the list of seen files.

    ``expected_rows`` is the row count of the largest micro-batch, and is not a limit. It sizes the
    state store on the first start; the checkpoint then fixes that partition count.
    """

    interval: str = "10 seconds"
    files_per_trigger: int = 10_000
    drain: bool = False
    max_file_age: str = "36500d"
    expected_rows: int = 0

    def reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_trigger, maxFileAge=self.max_file_age
        )

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


DRAIN_TRIGGER = Pace(drain=True)


class StreamJob(ABC):
    """Base class for jobs over a stream of readings. A new instance on the same ``folder`` resumes."""

    # Required input columns.
    columns: Sequence[str] = READING_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @abstractmethod
    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results stored so far."""

    def run(self, readings: DataFrame, trigger_config: Pace = DRAIN_TRIGGER) -> None:
        """Start the query and block until it terminates."""
        self.start(readings, trigger_config).awaitTermination()

    def backfill(
        self, replay: Replay, trigger_config: Pace = DRAIN_TRIGGER
    ) -> DataFrame:
        """Process a replay batch by batch, restarting the query for each, and return the result."""
        while replay.deliver_next():
            self.run(replay.stream(), trigger_config)
        return self.read()


class MicroBatchJob(StreamJob):
    """A job that keeps its state in tables and merges each micro-batch into them."""

    @abstractmethod
    def absorb(self, readings: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as the last batch is replayed after a failure."""

    def start(self, readings: DataFrame, trigger_config: Pace) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_scratch():
                self.absorb(batch_df, batch_id)

        # Select explicitly, because Spark does not prune columns across foreachBatch.
        projected_df = readings.select(*self.columns)
        return (
            trigger_config.writer(projected_df, self.checkpoint)
            .foreachBatch(process_batch)
            .start()
        )
