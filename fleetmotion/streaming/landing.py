"""Streaming ingestion from the landing directory where vehicles upload their recordings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from fleetmotion.functions.file_names import file_name
from fleetmotion.schemas import CHANNELS, TIME_COL, build_schema
from fleetmotion.session import meanwhile
from fleetmotion.sinks.file_table import FileTable
from fleetmotion.sources.recordings import parse_lines
from fleetmotion.sources.tree import FileTree
from fleetmotion.streaming.folders import watch_lines
from fleetmotion.streaming.job import Pace

REJECTED_SCHEMA = build_schema(
    (["file_path"], StringType()), (["header"], ArrayType(StringType()))
)

INGESTED_SCHEMA = build_schema(
    (["file_path", "event_type", "manifest_type"], StringType()),
    (["row_index"], LongType()),
    (["label"], StringType()),
    (["timestamp"], LongType()),
    (CHANNELS, DoubleType()),
)


class LandingWatcher:
    """Parses new recordings into typed readings for a handler, tracking progress under ``folder``.

    Only files that match the standard header exactly are parsed. The rest are recorded in ``refused``
    to be fixed and re-uploaded, so schema drift cannot misalign columns or fail the stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.refused = FileTable(spark, f"{folder}/refused_files", REJECTED_SCHEMA)
        self._spark = spark
        self._folder = folder

    def start(
        self,
        landing_dir: str,
        trigger_config: Pace,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Watch ``landing_dir``. After a restart, ``batch_handler`` may receive the last batch ID again."""

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            rejected_headers = lines.where("NOT is_standard AND line_no = 0")
            with meanwhile(
                lines.sparkSession,
                lambda: self.refused.append(rejected_headers, batch_id),
            ):
                batch_handler(parse_lines(lines.where("is_standard")), batch_id)

        return watch_lines(
            FileTree(self._spark, landing_dir, ".csv"),
            self._folder,
            trigger_config,
            process_batch,
        )


class RecordingIngest:
    """Appends each incoming recording exactly once to a typed table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, manifest: DataFrame):
        self.watcher = LandingWatcher(spark, folder)
        self._table = FileTable(spark, f"{folder}/readings", INGESTED_SCHEMA)
        self._types = manifest.selectExpr("file_name", "event_type AS manifest_type")

    def watch(self, landing_dir: str, trigger_config: Pace) -> StreamingQuery:
        return self.watcher.start(landing_dir, trigger_config, self._append)

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, readings: DataFrame, batch_id: int) -> None:
        keyed_df = readings.withColumn("file_name", file_name("file_path"))
        enriched_df = keyed_df.join(self._types, "file_name", "left")
        self._table.append(
            enriched_df.withColumnRenamed(TIME_COL, "timestamp"), batch_id
        )
