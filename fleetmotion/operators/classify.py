"""Classify each second as accelerating, braking, turning left or turning right."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.values import stddev_or_zero, as_flag, rate_of_change
from fleetmotion.operators.buckets import (
    SERIES_SECONDS,
    bucket_means,
    with_epoch_second,
)
from fleetmotion.schemas import ACCELERATIONS, AXES, CLASSIFIED_SCHEMA
from fleetmotion.workspace import materialise

# Channels required to compute the four flags.
FLAG_CHANNELS = ("accel_x", "gyro_yaw")


def turn_threshold(buckets: DataFrame) -> DataFrame:
    """Return one row with the non-null yaw count and the yaw standard deviation as ``threshold``."""
    return buckets.agg(
        F.count("gyro_yaw").alias("n_buckets"),
        stddev_or_zero("gyro_yaw").alias("threshold"),
    )


def with_previous_bucket(buckets: DataFrame) -> DataFrame:
    """Add ``second``, and the previous bucket's ``last_second`` and ``last_accel_*``."""
    lag_cols = ["second", *(name for name in ACCELERATIONS if name in buckets.columns)]
    return SERIES_SECONDS.with_previous(with_epoch_second(buckets), lag_cols)


def with_bucket_jerk(lagged_buckets: DataFrame) -> DataFrame:
    """Add ``jerk_*`` per second and ``last_timestamp``, which is 0 on a series' first bucket."""
    jerk_exprs = {
        f"jerk_{axis}": rate_of_change(name, f"last_{name}", "second", "last_second")
        for axis, name in zip(AXES, ACCELERATIONS, strict=True)
        if name in lagged_buckets.columns
    }
    return lagged_buckets.withColumns(
        {"last_timestamp": F.zeroifnull("last_second"), **jerk_exprs}
    )


def speed_flags(change: Column, dead_band: float = 0.0) -> dict[str, Column]:
    """Flag accelerating or braking from the sign of the change in longitudinal acceleration."""
    return {
        "is_accelerating": as_flag(change > dead_band),
        "is_breaking": as_flag(change < -dead_band),
    }


def turn_flags(threshold: Column) -> dict[str, Column]:
    """Flag turns where the yaw magnitude reaches ``threshold``. Negative yaw is a left turn."""
    yaw = F.col("gyro_yaw")
    return {
        "is_turning_left": as_flag(yaw <= -threshold),
        "is_turning_right": as_flag(yaw >= threshold),
    }


def with_flags(lagged_buckets: DataFrame, threshold: Column) -> DataFrame:
    """Add jerk and the four flags to buckets that already have the ``last_*`` lag columns."""
    return with_bucket_jerk(lagged_buckets).withColumns(
        {**speed_flags(F.col("jerk_x")), **turn_flags(threshold)}
    )


def fleet_threshold(buckets: DataFrame) -> Column:
    """Return the turn threshold across all ``buckets`` as a scalar subquery."""
    return turn_threshold(buckets).select("threshold").scalar()


def classify_buckets(buckets: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add lag columns, jerk and flags. ``threshold`` defaults to the fleet-wide turn threshold."""
    threshold_expr = fleet_threshold(buckets) if threshold is None else F.lit(threshold)
    return with_flags(with_previous_bucket(buckets), threshold_expr)


def classify_readings(readings: DataFrame, threshold: float | None = None) -> DataFrame:
    """Build the classified table in a single pass over the raw readings."""
    buckets = materialise(bucket_means(readings))
    return classify_buckets(buckets, threshold).select(*CLASSIFIED_SCHEMA.names)


def flag_readings(readings: DataFrame, threshold: float | None = None) -> DataFrame:
    """Compute the same flags as ``classify_readings``, reading only two of the six channels."""
    return classify_buckets(
        materialise(bucket_means(readings, FLAG_CHANNELS)), threshold
    )
