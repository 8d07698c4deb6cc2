"""Data quality checks: completeness, clock faults, stuck channels, calibration and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.clock import MAX_STEP_US
from fleetmotion.operators.buckets import (
    RECORDING_SAMPLES,
    means_by_timestamp,
    drop_null_timestamps,
    nullify_non_finite,
)
from fleetmotion.operators.medians import group_medians
from fleetmotion.operators.runs import find_constant_runs
from fleetmotion.operators.slices import with_previous_values
from fleetmotion.schemas import CHANNELS, RECORDING_COL, SERIES_KEY, TIME_COL


def summarise_recordings(readings: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return counts, time span, sampling step and upload delay per recording in either table."""
    return (
        _summarise_steps(readings)
        .join(recordings, RECORDING_COL, "full")
        .select(
            RECORDING_COL,
            "file_name",
            F.zeroifnull("n_readings").alias("n_readings"),
            F.zeroifnull("n_incomplete").alias("n_incomplete"),
            "first_us",
            "last_us",
            "median_step_us",
            F.try_subtract(F.unix_micros("uploaded_at"), "last_us").alias(
                "upload_delay_us"
            ),
        )
    )


def _summarise_steps(readings: DataFrame) -> DataFrame:
    """Compute each recording's counts, time span and median step between distinct timestamps.

    The median comes from a histogram of steps. Distinct steps sum to at most the recording's
    span, so the histogram has fewer than sqrt(2 * span) bins.
    """
    is_incomplete = F.expr(
        " OR ".join(f"{name} IS NULL" for name in ("label", TIME_COL, *CHANNELS))
    )
    timestamp_counts = (
        nullify_non_finite(readings)
        .groupBy(RECORDING_COL, TIME_COL)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_incomplete).alias("n_incomplete"),
        )
        .withColumns(dict.fromkeys(("first_us", "last_us"), F.col(TIME_COL)))
    )
    agg_funcs = {
        "n_readings": F.sum,
        "n_incomplete": F.sum,
        "first_us": F.min,
        "last_us": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    window = Window.partitionBy(RECORDING_COL).orderBy("step")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = F.expr(
        "avg(step) FILTER (WHERE total BETWEEN 2 * (so_far - n) AND 2 * so_far)"
    )
    return (
        RECORDING_SAMPLES.with_previous(timestamp_counts, [TIME_COL])
        .groupBy(
            RECORDING_COL, F.try_subtract(TIME_COL, f"last_{TIME_COL}").alias("step")
        )
        .agg(F.count(f"last_{TIME_COL}").alias("n"), *agg_exprs)
        .withColumns(
            {"so_far": F.sum("n").over(window), "total": F.sum("n").over(full_window)}
        )
        .groupBy(RECORDING_COL)
        .agg(*agg_exprs, median.alias("median_step_us"))
    )


def detect_sampling_faults(
    readings: DataFrame, max_step_us: int = MAX_STEP_US
) -> DataFrame:
    """Find backward jumps, stalls and gaps in each recording's timestamps, in logged row order."""
    indexed = (
        drop_null_timestamps(readings)
        .where(F.isnotnull("row_index"))
        .select(RECORDING_COL, "row_index", TIME_COL)
    )
    fault = F.expr(f"""
        CASE WHEN step_us < 0 THEN 'backward'
             WHEN step_us = 0 AND row_index <> last_row_index THEN 'stalled'
             WHEN step_us > {max_step_us} THEN 'gap' END""")
    return (
        with_previous_values(indexed, [RECORDING_COL], ["row_index", TIME_COL])
        .withColumn("step_us", F.try_subtract(TIME_COL, f"last_{TIME_COL}"))
        .select(RECORDING_COL, "row_index", TIME_COL, "step_us", fault.alias("fault"))
        .where(F.isnotnull("fault"))
    )


def detect_stuck_runs(
    readings: DataFrame, min_samples: int = 20, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Find runs of at least ``min_samples`` samples in which a channel's value is constant."""
    samples = means_by_timestamp(readings, channels)
    return find_constant_runs(
        samples, RECORDING_SAMPLES, channels, min_samples
    ).selectExpr(
        RECORDING_COL,
        "name AS channel",
        "first AS start_us",
        "last AS end_us",
        "length AS n_samples",
        "value AS stuck_value",
    )


def calibrate_mounts(readings: DataFrame) -> DataFrame:
    """Estimate each recording's sensor tilt and gyroscope bias.

    Manoeuvres are transient, so the median acceleration estimates gravity and the median angular
    rate estimates the bias.
    """
    return group_medians(
        nullify_non_finite(readings), RECORDING_COL, CHANNELS
    ).selectExpr(
        RECORDING_COL,
        "hypot(hypot(accel_x, accel_y), accel_z) AS gravity",
        "degrees(asin(try_divide(-accel_x, gravity))) AS pitch_deg",
        "IF(gravity > 0, degrees(atan2(accel_y, accel_z)), NULL) AS roll_deg",
        "gyro_roll AS bias_roll",
        "gyro_pitch AS bias_pitch",
        "gyro_yaw AS bias_yaw",
    )


def deduplicate_readings(readings: DataFrame, recordings: DataFrame) -> DataFrame:
    """Keep the latest uploaded reading per series and timestamp, with its number of copies."""
    channel_values = F.struct(*CHANNELS)
    return (
        nullify_non_finite(drop_null_timestamps(readings))
        .join(recordings.select(RECORDING_COL, "uploaded_at"), RECORDING_COL, "left")
        .groupBy(TIME_COL, *SERIES_KEY)
        .agg(
            F.max(F.struct("uploaded_at", RECORDING_COL, "row_index", *CHANNELS)).alias(
                "winner"
            ),
            F.count("*").alias("n_copies"),
            (F.min(channel_values) != F.max(channel_values)).alias("conflicting"),
        )
        .select(
            *SERIES_KEY,
            TIME_COL,
            *(f"winner.{name}" for name in (RECORDING_COL, *CHANNELS)),
            "n_copies",
            "conflicting",
        )
    )
