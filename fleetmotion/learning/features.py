"""Per-second and per-recording feature extraction for the supervised models.

Features come from channel values alone, never from names, labels, ids or dates. Magnitudes are
log-transformed, because vehicles and roads scale the whole signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import epoch_second
from fleetmotion.operators.buckets import drop_null_timestamps, nullify_non_finite
from fleetmotion.operators.joins import with_group_aggregates
from fleetmotion.schemas import CHANNELS, RECORDING_COL, ROTATIONS, TIME_COL

# Approximate sensor noise level; keeps the logarithm finite for an idle or stuck channel.
NOISE_FLOOR = 0.003


def _log(expr: str) -> str:
    return f"ln(abs({expr}) + {NOISE_FLOOR}D)"


def compute_per_second_statistics(
    readings: DataFrame, *target_aggs: Column
) -> DataFrame:
    """Aggregate readings by recording and second.

    Returns each channel's mean (``level_*``) and log standard deviation (``shake_*``), followed by
    ``target_aggs``.
    """
    means = [F.expr(f"avg({name}) AS level_{name}") for name in CHANNELS]
    log_stddevs = [
        F.expr(f"{_log(f'stddev_samp({name})')} AS shake_{name}") for name in CHANNELS
    ]
    return (
        nullify_non_finite(drop_null_timestamps(readings))
        .groupBy(epoch_second(TIME_COL).alias("second"), RECORDING_COL)
        .agg(*means, *log_stddevs, *target_aggs)
    )


def extract_recording_features(readings: DataFrame) -> DataFrame:
    """Return each recording's minimum ``event_type``, ``last_second`` and ``features`` array."""
    feature_exprs = [
        *(f"avg(shake_{name})" for name in CHANNELS),
        *(f"stddev_pop(shake_{name})" for name in CHANNELS),
        *(f"max(shake_{name})" for name in ROTATIONS),
        *(_log(f"stddev_pop(level_{name})") for name in CHANNELS),
        "avg(level_accel_x)",
        _log("max(level_accel_x) - avg(level_accel_x)"),
        _log("min(level_accel_x) - avg(level_accel_x)"),
        _log("avg(level_gyro_yaw)"),
        _log("max(abs(level_gyro_yaw))"),
    ]
    features_df = (
        compute_per_second_statistics(readings)
        .groupBy(RECORDING_COL)
        .agg(
            F.max("second").alias("last_second"),
            F.array(*map(F.expr, feature_exprs)).alias("features"),
        )
    )
    # Aggregate separately: min() on a string would turn the hash aggregations above into sorts.
    event_types = readings.select(RECORDING_COL, "event_type").distinct()
    min_event_types = event_types.groupBy(RECORDING_COL).agg(
        F.min("event_type").alias("event_type")
    )
    return features_df.join(min_event_types, RECORDING_COL)


def extract_per_second_features(stats_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Derive features from ``compute_per_second_statistics`` output and its per-recording averages.

    Returns the extended DataFrame and the feature column names.
    """
    stat_cols = [f"{stat}_{name}" for stat in ("level", "shake") for name in CHANNELS]
    baselines = [F.expr(f"avg({name}) AS usual_{name}") for name in stat_cols]
    derived = {
        f"swing_{c}": F.expr(_log(f"level_{c} - usual_level_{c}")) for c in CHANNELS
    }
    derived |= {
        f"size_{c}": F.expr(_log(f"level_{c}")) for c in ("accel_x", "gyro_yaw")
    }
    feature_cols = [
        *derived,
        *(f"{prefix}shake_{name}" for prefix in ("", "usual_") for name in CHANNELS),
    ]
    return (
        with_group_aggregates(stats_df, RECORDING_COL, *baselines).withColumns(derived),
        feature_cols,
    )
