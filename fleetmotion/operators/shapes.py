"""Time series pattern search and motif discovery across recordings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.clock import epoch_second, from_epoch_second
from fleetmotion.operators.buckets import (
    RECORDING_SECONDS,
    recording_means_per_second,
    drop_null_timestamps,
    nullify_non_finite,
)
from fleetmotion.operators.joins import with_group_aggregates
from fleetmotion.operators.timeline import drop_halo_rows
from fleetmotion.schemas import RECORDING_COL, TIME_COL
from fleetmotion.workspace import materialise

# Distances that are equal when rounded to this many decimal places are treated as ties.
DISTANCE_DECIMALS = 12

# Per-second motif features: forward acceleration, yaw rate and vertical vibration.
MOTIF_SIGNALS = {
    "accel_x": "avg(accel_x)",
    "gyro_yaw": "avg(gyro_yaw)",
    "roughness": "stddev_pop(accel_z)",
}
# The combined z-score magnitude that a motif's middle second must exceed.
MOTIF_SALIENCE_THRESHOLD = 2


def sliding_windows(
    per_second: DataFrame, channels: Sequence[str], length: int
) -> DataFrame:
    """Return each recording's windows of ``length`` consecutive seconds.

    Each window is one row, with its values in ``<channel>_<offset>`` columns.
    """
    lead_cols = {
        f"{name}_{offset}": F.lead(name, offset).over(RECORDING_SECONDS.in_chunk)
        for name in channels
        for offset in range(length)
    }
    end = F.lead("second", length - 1).over(RECORDING_SECONDS.in_chunk)
    df = RECORDING_SECONDS.with_halo(per_second, after=length - 1).withColumns(
        {**lead_cols, "end": end}
    )
    return (
        drop_halo_rows(df)
        .where(f"end - second = {length - 1}")
        .select(RECORDING_COL, "second", *lead_cols)
    )


def with_dtw_distance(
    df: DataFrame, columns: Sequence[str], pattern: Sequence[float]
) -> DataFrame:
    """Add ``distance``: the dynamic time warping cost between ``columns`` and ``pattern``.

    The cost matrix is filled one anti-diagonal per projection, so it compiles to plain arithmetic.
    """
    cost_cols = {
        (i, j): f"_cost_{i}_{j}"
        for i in range(len(columns))
        for j in range(len(pattern))
    }
    for diagonal in range(len(columns) + len(pattern) - 1):
        costs = {}
        for i, j in (cell for cell in cost_cols if sum(cell) == diagonal):
            prev_cols = [
                cost_cols[prev]
                for prev in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
                if prev in cost_cols
            ]
            min_cost = (
                f"least({', '.join(prev_cols)})"
                if len(prev_cols) > 1
                else "".join(prev_cols) or "0"
            )
            costs[cost_cols[i, j]] = F.expr(
                f"pow({columns[i]} - {pattern[j]!r}D, 2) + {min_cost}"
            )
        df = df.withColumns(costs)
    return df.withColumn("distance", F.col(cost_cols[max(cost_cols)])).drop(
        *cost_cols.values()
    )


def search_pattern(
    readings: DataFrame,
    pattern: Sequence[float],
    channel: str = "gyro_yaw",
    top_k: int = 100,
) -> DataFrame:
    """Return the ``top_k`` recordings closest to a per-second ``pattern``, with match times."""
    per_second = recording_means_per_second(readings, [channel]).where(
        F.isnotnull(channel)
    )
    candidates = sliding_windows(per_second, [channel], len(pattern))
    value_cols = [f"{channel}_{offset}" for offset in range(len(pattern))]
    rounded_distance = F.round("distance", DISTANCE_DECIMALS).alias("rounded")
    sort_cols = ["best.rounded", RECORDING_COL]
    return (
        with_dtw_distance(candidates, value_cols, [float(value) for value in pattern])
        .select(
            RECORDING_COL,
            F.struct(rounded_distance, "second", "distance").alias("candidate"),
        )
        .groupBy(RECORDING_COL)
        .agg(F.min("candidate").alias("best"))
        .orderBy(*sort_cols)
        .limit(top_k)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("place"),
            RECORDING_COL,
            from_epoch_second("best.second").alias("start_second"),
            "best.distance",
        )
    )


def discover_motifs(
    readings: DataFrame, length: int = 5, min_recordings: int = 2
) -> DataFrame:
    """Find motifs of ``length`` seconds that occur in at least ``min_recordings`` recordings.

    Signals are centred per recording to remove sensor tilt and bias, then scaled by the fleet-wide
    standard deviation. A window is a candidate only if its energy peaks at the middle second and
    passes the salience threshold. This excludes idling and avoids counting a manoeuvre at every
    offset. Each signal is encoded as one symbol per second (``-`` low, ``.`` normal, ``+`` high),
    and windows with the same encoding form a motif, so a group-by replaces pairwise comparison.
    Motifs are ranked by recording count and include their mean shape and highest-energy example.
    """
    centred = _centred_signals(readings)
    stddevs = centred.agg(
        *[F.stddev_pop(name).alias(name) for name in MOTIF_SIGNALS]
    ).first()
    z_scores = {
        name: [
            f"({name}_{offset} / {stddevs[name] or 1.0!r}D)" for offset in range(length)
        ]
        for name in MOTIF_SIGNALS
    }
    middle = length // 2
    energies = [
        " + ".join(f"pow({z}, 2)" for z in scores)
        for scores in zip(*z_scores.values(), strict=True)
    ]
    windows = (
        sliding_windows(centred, list(MOTIF_SIGNALS), length)
        .withColumn("energies", F.array(*map(F.expr, energies)))
        .where(f"energies[{middle}] > {MOTIF_SALIENCE_THRESHOLD**2}")
        .where(f"array_position(energies, array_max(energies)) = {middle + 1}")
        .withColumn(
            "motif",
            F.concat_ws(
                " ", *[_encode_symbols(*signal) for signal in z_scores.items()]
            ),
        )
    )
    mean_shapes = [
        F.array(*[F.avg(f"{name}_{offset}") for offset in range(length)]).alias(
            f"mean_{name}"
        )
        for name in MOTIF_SIGNALS
    ]
    example = F.max(F.struct(F.array_max("energies"), RECORDING_COL, "second"))
    return (
        windows.groupBy("motif")
        .agg(
            F.count_distinct(RECORDING_COL).alias("n_recordings"),
            F.count("*").alias("n_occurrences"),
            *mean_shapes,
            example[RECORDING_COL].alias("example_recording_id"),
            from_epoch_second(example["second"]).alias("example_start"),
        )
        .where(F.col("n_recordings") >= min_recordings)
        .orderBy(F.desc("n_recordings"), F.desc("n_occurrences"), "motif")
    )


def _encode_symbols(name: str, z_scores: Sequence[str]) -> Column:
    symbols = [
        f"CASE WHEN {z} > 1 THEN '+' WHEN {z} < -1 THEN '-' ELSE '.' END"
        for z in z_scores
    ]
    return F.expr(f"concat('{name}:', {', '.join(symbols)})")


def _centred_signals(readings: DataFrame) -> DataFrame:
    """Compute per-second ``MOTIF_SIGNALS``, drop incomplete rows and mean-centre per recording."""
    per_second = materialise(
        nullify_non_finite(drop_null_timestamps(readings))
        .groupBy(RECORDING_COL, epoch_second(TIME_COL).alias("second"))
        .agg(
            *[F.expr(f"{agg_sql} AS {name}") for name, agg_sql in MOTIF_SIGNALS.items()]
        )
        .dropna(subset=list(MOTIF_SIGNALS))
    )
    means = [F.avg(name).alias(f"level_{name}") for name in MOTIF_SIGNALS]
    return with_group_aggregates(per_second, RECORDING_COL, *means).selectExpr(
        RECORDING_COL,
        "second",
        *(f"{name} - level_{name} AS {name}" for name in MOTIF_SIGNALS),
    )
