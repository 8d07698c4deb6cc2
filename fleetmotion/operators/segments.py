"""Change point detection on acceleration, minimising the penalised squared error."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import from_epoch_second
from fleetmotion.operators.buckets import RECORDING_SECONDS, recording_means_per_second
from fleetmotion.schemas import RECORDING_COL

_PRUNING_INTERVAL = 32


def segment_acceleration(readings: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Optimally segment each recording's per-second ``accel_x``, with ``penalty`` per segment.

    If a segment spans a jump of ``d``, isolating the two values costs three more penalties and
    reduces the error by at least ``d**2 / 2``. No optimal segment therefore spans a jump above
    ``sqrt(6 * penalty)``, and the stretches between such jumps are solved independently. A
    stretch has one value per second, regardless of the number of readings.
    """

    @F.pandas_udf("array<int>")
    def find_boundaries_udf(stretches: pd.Series) -> pd.Series:
        return stretches.map(
            lambda values: find_optimal_boundaries(
                (values - values[0]).tolist(), penalty
            )
        )

    per_second = recording_means_per_second(readings, ["accel_x"]).where(
        F.isnotnull("accel_x")
    )
    segments_sql = """
        transform(sequence(1, size(borders) - 1),
                  i -> slice(points, borders[i - 1] + 1, borders[i] - borders[i - 1]))"""
    segment_sum = F.aggregate("segment.accel_x", F.lit(0.0), lambda acc, x: acc + x)
    return (
        RECORDING_SECONDS.with_stretches(per_second, "accel_x", math.sqrt(6 * penalty))
        .groupBy(RECORDING_COL, "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("second", "accel_x"))).alias("points")
        )
        .withColumn("borders", find_boundaries_udf("points.accel_x"))
        .selectExpr(RECORDING_COL, f"explode({segments_sql}) AS segment")
        .select(
            RECORDING_COL,
            from_epoch_second(F.array_min("segment.second")).alias("start_second"),
            from_epoch_second(F.array_max("segment.second")).alias("end_second"),
            F.size("segment").cast("long").alias("n_seconds"),
            (segment_sum / F.size("segment")).alias("mean_accel_x"),
        )
    )


def find_optimal_boundaries(values: Sequence[float], penalty: float) -> list[int]:
    """Return the segment boundaries, from 0 to ``len(values)``, that minimise the total cost.

    Uses optimal partitioning with functional pruning (Maidstone et al., 2017): a candidate start
    for the last segment is kept only while it costs less than every later start for some segment
    mean. Each value takes one vectorised step over the remaining candidates. Noisy signals leave
    few candidates. A noise-free drift leaves about one per value in the segment, so the worst case
    is the number of values times the length of the longest segment.
    """
    # One column per candidate start; low and high bound the means where it can still be optimal.
    candidates = np.empty((6, len(values) + 1))
    candidates[:, 0] = penalty, 0, 0, 0, -math.inf, math.inf
    n_candidates, best_starts = 1, []
    for end, value in enumerate(values, start=1):
        cost, start, length, mean, low, high = candidates[:, :n_candidates]
        length += 1
        delta = value - mean
        mean += delta / length
        cost += delta * (value - mean)
        best_index = cost.argmin()
        best_starts.append(int(start[best_index]))
        split_cost = cost[best_index] + penalty
        if end % _PRUNING_INTERVAL == 0:
            radius = np.sqrt(np.maximum(split_cost - cost, 0) / length)
            np.maximum(low, mean - radius, out=low)
            np.minimum(high, mean + radius, out=high)
            retained_indices = np.flatnonzero((cost < split_cost) & (low <= high))
            n_candidates = len(retained_indices)
            candidates[:, :n_candidates] = candidates[:, retained_indices]
        candidates[:, n_candidates] = split_cost, end, 0, 0, -math.inf, math.inf
        n_candidates += 1

    boundaries = [len(values)]
    while boundaries[-1]:
        boundaries.append(best_starts[boundaries[-1] - 1])
    return boundaries[::-1]
