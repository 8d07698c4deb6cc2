"""Replay archived readings into incremental and streaming jobs load by load, like a backfill."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.filesystem import SharedPath
from fleetmotion.operators.uploads import with_upload_time
from fleetmotion.schemas import RECORDING_COL
from fleetmotion.workspace import materialised, scratch_folder

DEFAULT_LOADS = 3


class Replay:
    """Stages the selected ``columns`` of ``rows`` as ``loads`` numbered loads.

    ``rows`` is scanned per load because a partitioned write would sort each task's entire input.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], load_no: Column, loads: int
    ):
        self.loads = loads
        self._spark = rows.sparkSession
        self._schema = rows.select(*columns).schema
        self._folder = scratch_folder(self._spark, "replay")
        self._delivered = 0
        for load_index in range(loads):
            load_df = rows.where(load_no == load_index).select(*columns)
            if not load_df.isEmpty():
                load_df.write.parquet(self._staged(load_index))
        for path in (self._inbox, *map(self._staged, range(loads))):
            SharedPath(self._spark, path).make_folder()

    @classmethod
    def computed_once(
        cls, rows: DataFrame, columns: Sequence[str], load_no: Column, loads: int
    ) -> "Replay":
        """Create a replay, materialising ``rows`` so expensive work such as a join runs once."""
        with materialised(
            rows.select(*columns, load_no.alias("load"))
        ) as materialised_df:
            return cls(materialised_df, columns, F.col("load"), loads)

    @classmethod
    def scattered(
        cls, readings: DataFrame, columns: Sequence[str], loads: int = DEFAULT_LOADS
    ) -> "Replay":
        """Assign whole recordings to loads by hash, so later loads contain late-arriving data."""
        return cls(
            readings, columns, F.pmod(F.xxhash64(RECORDING_COL), F.lit(loads)), loads
        )

    @classmethod
    def in_upload_order(
        cls,
        readings: DataFrame,
        recordings: DataFrame,
        columns: Sequence[str],
        loads: int = DEFAULT_LOADS,
    ) -> "Replay":
        """Assign readings to loads in ``uploaded_at`` order.

        ``columns`` may include ``uploaded_at``. Readings with no matching recording go in the
        last load.
        """
        uploaded_us = F.unix_micros("uploaded_at")
        quantiles = [load / loads for load in range(1, loads + 1)]
        cutoffs = (
            recordings.agg(F.percentile_approx(uploaded_us, quantiles)).first()[0] or []
        )
        load_cases = [
            F.when(uploaded_us <= cutoff, load) for load, cutoff in enumerate(cutoffs)
        ]
        load_no = F.coalesce(*load_cases, F.lit(loads - 1))
        return cls.computed_once(
            with_upload_time(readings, recordings), columns, load_no, loads
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_: object) -> None:
        """Remove the staged copy, which is as large as the input."""
        SharedPath(self._spark, self._folder).remove()

    @property
    def _inbox(self) -> str:
        return f"{self._folder}/inbox"

    def _staged(self, load_no: int) -> str:
        return f"{self._folder}/staged/load={load_no}"

    def batches(self) -> Iterator[DataFrame]:
        """Yield each load as a batch DataFrame, whether or not it has been delivered."""
        for load_no in range(self.loads):
            is_delivered = load_no < self._delivered
            path = f"{self._inbox}/{load_no}" if is_delivered else self._staged(load_no)
            yield self._spark.read.schema(self._schema).parquet(path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the loads delivered so far and any delivered later."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver_next(self) -> bool:
        """Move the next load into the stream's input folder. Return False if none remain."""
        if self._delivered == self.loads:
            return False
        staged_path = SharedPath(self._spark, self._staged(self._delivered))
        staged_path.move_to(f"{self._inbox}/{self._delivered}")
        self._delivered += 1
        return True
