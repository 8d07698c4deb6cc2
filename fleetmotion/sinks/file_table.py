"""A Parquet table with atomic replace, exactly-once append and upsert."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from fleetmotion.operators.joins import null_safe_join
from fleetmotion.schemas import extend_schema
from fleetmotion.sinks.snapshots import Snapshot, SnapshotLog
from fleetmotion.workspace import empty_dataframe

# Number of same-tier layers compacted into one of the next tier. Keeps the layer count logarithmic.
LAYERS_PER_MERGE = 8


class FileTable:
    """A merge-on-read Parquet table stored at ``path``. Upserts require ``keys``.

    Each change is written as a new layer without rewriting existing data, so its cost depends on
    the size of the change rather than the size of the table. Newer layers take precedence on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.schema = schema.toNullable()
        self._spark = spark
        self._keys = list(keys)
        self._log = SnapshotLog(spark, path)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written.

        ``matching`` holds a subset of the key columns and filters each layer before the merge.
        """
        folders = self._log.current().folders
        if not folders:
            return empty_dataframe(self._spark, self.schema)
        return (
            self._combine(folders, matching).where("_deleted IS NULL").drop("_deleted")
        )

    def reset(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(empty_dataframe(self._spark, self.schema))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. ``replace(read())`` compacts all layers into one."""
        base = self._log.current()
        self._log.commit(base, [self._write(rows.to(self.schema))], {})

    def append(self, rows: DataFrame, load_no: int) -> None:
        """Append a load's rows idempotently, skipping a load that is already committed."""
        base = self._log.current()
        if not base.has_load(load_no):
            self._add_layer(base, rows.to(self.schema), {"load_no": load_no})

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Insert ``rows``, replacing all existing rows with the same key.

        Existing rows whose key appears in ``deleted`` are removed in the same atomic commit.
        """
        if not self._keys:
            raise ValueError("only a table with keys can be upserted")
        layer = rows.to(self.schema)
        if deleted is not None:
            tombstones = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            layer = layer.unionByName(tombstones, allowMissingColumns=True)
        self._add_layer(self._log.current(), layer, {})

    def _write(self, rows: DataFrame) -> str:
        folder = self._log.new_folder()
        rows.write.parquet(self._log.locate(folder))
        return folder

    def _add_layer(
        self, base: Snapshot, rows: DataFrame, metadata: dict[str, Any]
    ) -> None:
        folders = [*base.folders, self._write(rows)]
        change_count = base.notes.get("changes", 0) + 1
        # Tiered compaction: merge once for each power of LAYERS_PER_MERGE that divides the count.
        tier_layer_count = change_count
        while tier_layer_count % LAYERS_PER_MERGE == 0:
            merged = self._combine(folders[-LAYERS_PER_MERGE:]).hint("rebalance")
            folders[-LAYERS_PER_MERGE:] = [self._write(merged)]
            tier_layer_count //= LAYERS_PER_MERGE
        self._log.commit(
            base, folders, {**base.notes, **metadata, "changes": change_count}
        )

    def _combine(
        self, folders: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``folders``, keeping the rows and tombstones not superseded by a later layer."""

        def read_layers(*layer_folders: str) -> DataFrame:
            reader = self._spark.read.schema(
                extend_schema(self.schema, _deleted=BooleanType())
            )
            df = reader.parquet(*map(self._log.locate, layer_folders))
            return (
                df
                if matching is None
                else null_safe_join(df, matching, matching.columns, "semi")
            )

        if not self._keys or len(folders) == 1:
            return read_layers(*folders)
        base_folder, *delta_folders = folders
        changes = reduce(
            DataFrame.union,
            [
                read_layers(f).withColumn("_layer", F.lit(i))
                for i, f in enumerate(delta_folders)
            ],
        )
        # The base layer holds most of the data and is not shuffled as long as the deltas are small.
        unchanged = null_safe_join(
            read_layers(base_folder), read_layers(*delta_folders), self._keys, "anti"
        )
        if len(delta_folders) > 1:
            latest_layers = changes.groupBy(*self._keys).agg(
                F.max("_layer").alias("_layer")
            )
            changes = null_safe_join(changes, latest_layers, [*self._keys, "_layer"])
        return unchanged.union(changes.drop("_layer"))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the written table."""
    table = FileTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
