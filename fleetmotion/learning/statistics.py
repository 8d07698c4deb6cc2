"""Distributed aggregation of a model's sufficient statistics."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix; null elements become NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_statistics(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``compute_stats`` to each batch of ``df`` and sum the resulting arrays of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(compute_stats, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = np.zeros(shape)
    for flat_index, value in sums_df.collect():
        total.flat[flat_index] = value
    return total
