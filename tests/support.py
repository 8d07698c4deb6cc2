"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmotion.schemas import CHANNELS, STANDARD_HEADER
from fleetmotion.sources.archive import SCHEMAS

HEADER = ",".join(STANDARD_HEADER)

READINGS_ARROW_SCHEMA = pa.schema(
    [
        ("recording_id", pa.int64()),
        ("row_index", pa.int64()),
        ("event_type", pa.string()),
        ("label", pa.string()),
        ("timestamp_us", pa.int64()),
        *[(name, pa.float64()) for name in CHANNELS],
    ]
)


def reading(timestamp_us: int | None, **values: object) -> dict[str, object]:
    """Build a reading for a stationary vehicle, with ``values`` overriding the defaults."""
    at_rest = dict.fromkeys(CHANNELS, 0.0) | {"accel_z": 1.0}
    metadata = {
        "recording_id": 1,
        "row_index": 0,
        "event_type": "calm_stop",
        "label": "0",
    }
    return {**metadata, "timestamp_us": timestamp_us, **at_rest, **values}


def make_readings_df(
    spark: SparkSession, rows: Iterable[dict[str, object]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), READINGS_ARROW_SCHEMA)
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(map(_normalize_value, row)) for row in result]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so rounding cannot reorder otherwise distinct rows."""
    exact_key = tuple("" if v is None or isinstance(v, float) else repr(v) for v in row)
    return exact_key, tuple(
        f"{v + 0.0:.7e}" if isinstance(v, float) else "" for v in row
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: object, expected: object, tolerance: float = 1e-15
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats must match within a relative tolerance of 1e-9 or the absolute ``tolerance``.
    """
    left, right = (sorted(rows_of(side), key=_sort_key) for side in (actual, expected))
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
        assert rows_match, f"\n   got {actual_row}\nwanted {expected_row}"
