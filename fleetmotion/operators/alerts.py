"""Harsh-braking alerts with a cooldown after each alert.

Whether a threshold breach (a hit) raises an alert depends on the previous alert, which would
normally require a sequential scan of each recording. However, the first alert in a time chunk can
only be one of its first few hits. Each chunk therefore precomputes, in parallel, its end state for
every candidate entry point. A sequential scan of these small transition tables resolves the actual
entry points, and the chunks then emit their alerts in parallel.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import SECOND_US, floor_div
from fleetmotion.functions.values import finite
from fleetmotion.operators.buckets import drop_null_timestamps
from fleetmotion.schemas import RECORDING_COL, TIME_COL

PAUSES_PER_CHUNK = 120


def detect_braking_alerts(
    readings: DataFrame, limit: float = -0.3, pause_us: int = 5 * SECOND_US
) -> DataFrame:
    """Return numbered alerts per recording where ``accel_x <= limit``, at least ``pause_us`` apart."""

    @F.pandas_udf("entries array<long>, last_alerts array<long>, counts array<long>")
    def compute_transitions(chunk_times: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_chunk_transitions(times, pause_us) for times in chunk_times]
        )

    chunks = (
        drop_null_timestamps(readings)
        .where((F.col("accel_x") <= limit) & finite("accel_x").isNotNull())
        .groupBy(RECORDING_COL, TIME_COL)
        .agg(F.min("accel_x").alias("accel_x"))
        .groupBy(
            RECORDING_COL,
            floor_div(TIME_COL, PAUSES_PER_CHUNK * pause_us).alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(TIME_COL, "accel_x"))).alias("hits"))
    )
    entry_points = (
        chunks.select(
            RECORDING_COL,
            "chunk",
            compute_transitions(f"hits.{TIME_COL}").alias("outcomes"),
        )
        .select(RECORDING_COL, "chunk", "outcomes.*")
        .repartition(RECORDING_COL)
        .sortWithinPartitions(RECORDING_COL, "chunk")
        .mapInPandas(
            lambda batches: _resolve_chunk_entries(batches, pause_us),
            f"{RECORDING_COL} long, chunk long, entry int, alerts_before int",
        )
    )
    alerts_sql = f"""
        aggregate(slice(hits, entry + 2, size(hits)), slice(hits, entry + 1, 1),
                  (raised, hit) -> IF(hit.{TIME_COL} - element_at(raised, -1).{TIME_COL} >= {pause_us},
                                      concat(raised, array(hit)), raised))"""
    return (
        chunks.join(entry_points, [RECORDING_COL, "chunk"])
        .selectExpr(
            RECORDING_COL,
            "alerts_before",
            f"posexplode({alerts_sql}) AS (index, alert)",
        )
        .selectExpr(
            RECORDING_COL,
            f"alert.{TIME_COL}",
            "alerts_before + index + 1 AS alert_no",
            "alert.accel_x",
        )
    )


def _compute_chunk_transitions(
    times: np.ndarray, pause_us: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry time, last alert time and alert count for each candidate entry point."""
    offsets = times - times[0]
    next_idx = np.searchsorted(offsets, offsets + pause_us)
    entry_idx = np.arange(min(next_idx[0] + 1, len(times)))
    last_idx = entry_idx.copy()
    counts = np.ones_like(entry_idx)
    while (has_next := next_idx[last_idx] < len(times)).any():
        last_idx[has_next] = next_idx[last_idx[has_next]]
        counts[has_next] += 1
    return times[entry_idx], times[last_idx], counts


def _resolve_chunk_entries(
    batches: Iterator[pd.DataFrame], pause_us: int
) -> Iterator[pd.DataFrame]:
    """Resolve each chunk's entry point. Input must be sorted by recording and time."""
    current_recording = None
    last_alert = None
    alert_count = 0
    for batch in batches:
        rows = []
        for recording, chunk, entry_times, last_alerts, counts in batch.itertuples(
            index=False
        ):
            if recording != current_recording:
                current_recording = recording
                last_alert = None
                alert_count = 0
            entry_idx = (
                0
                if last_alert is None
                else bisect_left(entry_times, last_alert + pause_us)
            )
            rows.append((recording, chunk, entry_idx, alert_count))
            if entry_idx < len(entry_times):
                last_alert = int(last_alerts[entry_idx])
                alert_count = alert_count + int(counts[entry_idx])
        yield pd.DataFrame(
            rows, columns=[RECORDING_COL, "chunk", "entry", "alerts_before"]
        )
