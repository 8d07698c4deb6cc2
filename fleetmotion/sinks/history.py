"""An append-only Parquet table for state that each load reads through selective lookups."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fleetmotion.filesystem import SharedPath
from fleetmotion.functions.clock import DAY_US, floor_div
from fleetmotion.schemas import SERIES_KEY, extend_schema
from fleetmotion.sinks.snapshots import SnapshotLog
from fleetmotion.workspace import empty_dataframe, materialise

# A cell is one series in one time chunk, packed into a long: chunk index, then series hash.
CELL = "cell"
_HASH_BITS = 24
# Maximum number of cells to push down as an IN filter; larger lookups use a semi join.
LISTED_CELLS = 20_000
# Periods wrap modulo this value, so bad timestamps cannot create unlimited partitions.
PERIOD_SLOTS = 1_024
# Number of folders in the same period and tier that triggers compaction into the next tier.
FOLDERS_PER_MERGE = 8


class HistoryTable:
    """A time series table stored at ``path``, with timestamps given by the ``time_us`` expression.

    Rows are partitioned by ``period_us`` and sorted by ``order``, then by cell, so lookups can skip
    data using Parquet statistics. Each load writes only its own rows, and compaction rewrites each
    row a logarithmic number of times. ``compact`` can drop outdated rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_us: Column,
        chunk_us: int,
        period_us: int = DAY_US,
        order: Sequence[Column | str] = (),
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.log = SnapshotLog(spark, path)
        period = floor_div(F.shiftright(CELL, _HASH_BITS), period_us // chunk_us)
        self.period = F.pmod(period, F.lit(PERIOD_SLOTS))
        chunk_index = floor_div(F.coalesce(time_us, F.lit(-(2**63))), chunk_us)
        series_hash = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(1 << _HASH_BITS))
        self._cell = F.shiftleft(chunk_index, _HASH_BITS) + series_hash
        self._spark = spark
        self._time = time_us
        self._order = order
        self._compact = compact
        self._schema = extend_schema(schema, **{CELL: LongType()}).toNullable()

    def with_cell(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(CELL, self._cell)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows`` by cell and time so each task writes few periods and cells."""
        return rows.repartitionByRange(CELL, self._time)

    def scan(
        self, folders: Sequence[str], periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``folders``, pruning to the partitions in ``periods`` if given."""
        paths = [
            self.log.locate(f)
            for f in folders
            if periods is None or _parse_partition_period(f) in periods
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return all stored rows in the cells of ``rows``. Multiple series can hash to one cell."""
        folders = self.log.current().folders
        if not folders:
            return self.scan([])
        cells = rows.select(CELL).distinct()
        period_by_cell = dict(cells.select(CELL, self.period).take(LISTED_CELLS + 1))
        if len(period_by_cell) <= LISTED_CELLS:
            predicate = f"{CELL} IN ({', '.join(f'{cell}L' for cell in period_by_cell) or 'NULL'})"
            return self.scan(folders, set(period_by_cell.values())).where(predicate)
        cells = materialise(cells)
        periods = cells.agg(F.collect_set(self.period)).first()[0]
        return (
            self.scan(folders, periods)
            .join(cells, CELL, "semi")
            .select(*self._schema.names)
        )

    def append(
        self,
        rows: DataFrame,
        load_no: int,
        metadata_fn: Callable[[DataFrame], dict[str, Any]] | None = None,
    ) -> None:
        """Append a load's clustered rows idempotently, skipping a load that is already committed.

        ``metadata_fn`` receives all rows in the affected periods and returns snapshot metadata.
        """
        if self.log.current().has_load(load_no):
            return
        self._merge_crowded()
        base = self.log.current()
        new_folders = self._write(rows)
        folders = [*base.folders, *new_folders]
        metadata = (
            metadata_fn(
                self.scan(folders, set(map(_parse_partition_period, new_folders)))
            )
            if metadata_fn
            else {}
        )
        self.log.commit(
            base,
            folders,
            base.notes | metadata | {"load_no": load_no, "last": new_folders},
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the most recent load."""
        return self.scan(self.log.current().notes.get("last", []))

    def _write(self, rows: DataFrame) -> list[str]:
        folder = self.log.new_folder()
        (
            rows.to(self._schema)
            .withColumn("period", self.period)
            .sortWithinPartitions("period", *self._order, CELL, self._time)
            .write.partitionBy("period")
            .parquet(self.log.locate(folder))
        )
        names = SharedPath(self._spark, self.log.locate(folder)).child_names()
        return [f"{folder}/{name}" for name in names if name.startswith("period=")]

    def _merge_crowded(self) -> None:
        for tier in count():
            base, folders_by_period = self.log.current(), defaultdict(list)
            tiers = dict.fromkeys(base.folders, 0) | base.notes.get("tiers", {})
            for folder in (folder for folder in base.folders if tiers[folder] == tier):
                folders_by_period[_parse_partition_period(folder)].append(folder)
            to_merge = [
                f
                for group in folders_by_period.values()
                if len(group) >= FOLDERS_PER_MERGE
                for f in group
            ]
            if not to_merge:
                return
            merged_folders = self._write(
                self.clustered(self._compact(self.scan(to_merge)))
            )
            tiers = {
                folder: tiers[folder]
                for folder in base.folders
                if folder not in to_merge
            }
            tiers |= dict.fromkeys(merged_folders, tier + 1)
            self.log.commit(base, list(tiers), base.notes | {"tiers": tiers})


def _parse_partition_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])
