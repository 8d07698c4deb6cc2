"""Per-recording kinematics: integration, ride harshness, resampling and attitude estimation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import (
    MAX_STEP_US,
    NOMINAL_STEP_US,
    SECOND_US,
    floor_div,
    second_start,
)
from fleetmotion.operators.buckets import RECORDING_SAMPLES, means_by_timestamp
from fleetmotion.operators.classify import fleet_threshold, speed_flags, turn_flags
from fleetmotion.operators.filters import ExponentialDecay
from fleetmotion.operators.timeline import CHUNK_COL, lag_columns, drop_halo_rows
from fleetmotion.schemas import ACCELERATIONS, CHANNELS, RECORDING_COL, SECOND, TIME_COL
from fleetmotion.workspace import materialise


def with_previous_sample(
    readings: DataFrame, channels: Sequence[str], max_step_us: int
) -> DataFrame:
    """Return samples with ``last_<channel>`` and ``step_us``, the time since the previous sample.

    If the gap exceeds ``max_step_us``, ``step_us`` is null and the lagged values must be ignored.
    """
    timeline = RECORDING_SAMPLES.sized_for(readings)
    samples = timeline.with_halo(
        means_by_timestamp(readings, channels), before=max_step_us
    )
    lagged = drop_halo_rows(
        samples.withColumns(lag_columns([TIME_COL, *channels], timeline.in_chunk))
    )
    step = F.expr(f"{TIME_COL} - last_{TIME_COL}")
    return lagged.withColumn("step_us", F.when(step <= max_step_us, step))


def compute_ride_scores(
    readings: DataFrame, max_step_us: int = MAX_STEP_US
) -> DataFrame:
    """Compute each recording's RMS and peak jerk magnitude in per-second units, skipping dropouts."""
    sum_of_squares = " + ".join(
        f"pow({name} - last_{name}, 2)" for name in ACCELERATIONS
    )
    return (
        with_previous_sample(readings, ACCELERATIONS, max_step_us)
        .withColumn("jerk", F.expr(f"sqrt({sum_of_squares}) / (step_us / {SECOND_US})"))
        .groupBy(RECORDING_COL)
        .agg(
            F.count("jerk").alias("n_steps"),
            F.expr("sqrt(avg(jerk * jerk)) AS rms_jerk"),
            F.max("jerk").alias("peak_jerk"),
        )
        .where("n_steps > 0")
    )


def _trapezoid(channel: str) -> str:
    """Return SQL for a channel's trapezoidal integral over the last step; 0 if any input is null."""
    return f"coalesce(({channel} + last_{channel}) / 2 * (step_us / {SECOND_US}), 0)"


def integrate(readings: DataFrame, max_step_us: int = SECOND_US) -> DataFrame:
    """Compute the cumulative change in heading and speed since each recording's first sample."""
    integrals = {"heading_change": "gyro_yaw", "speed_change": "accel_x"}
    increments = with_previous_sample(
        readings, list(integrals.values()), max_step_us
    ).selectExpr(
        CHUNK_COL,
        RECORDING_COL,
        TIME_COL,
        *(f"{_trapezoid(channel)} AS {name}" for name, channel in integrals.items()),
    )
    return RECORDING_SAMPLES.with_running_totals(increments, list(integrals)).drop(
        CHUNK_COL
    )


def resample(
    readings: DataFrame,
    interval_us: int = NOMINAL_STEP_US,
    max_step_us: int = SECOND_US,
) -> DataFrame:
    """Resample recordings to a common time grid, linearly interpolating gaps up to ``max_step_us``."""
    # Each sample covers grid times in (previous, current], or just its own time if step_us is null.
    tick_bounds = {
        "first_tick": floor_div(
            F.expr(f"try_subtract({TIME_COL}, coalesce(step_us, 1))"), interval_us
        )
        + 1,
        "last_tick": floor_div(TIME_COL, interval_us),
    }
    fraction = f"((grid_us - last_{TIME_COL}) / step_us)"
    interpolated = [
        f"IF(grid_us = {TIME_COL}, {name}, last_{name} + ({name} - last_{name}) * {fraction}) AS {name}"
        for name in CHANNELS
    ]
    ticks_sql = "IF(first_tick <= last_tick, sequence(first_tick, last_tick), NULL)"
    return (
        with_previous_sample(readings, CHANNELS, max_step_us)
        .withColumns(tick_bounds)
        .withColumn("tick", F.explode(F.expr(ticks_sql)))
        .withColumn("grid_us", F.col("tick") * interval_us)
        .selectExpr(RECORDING_COL, "grid_us", *interpolated)
    )


def fuse_attitude(
    readings: DataFrame, time_constant_us: int = 5 * SECOND_US, gravity: float = 1.0
) -> DataFrame:
    """Estimate each sample's roll and pitch in radians, and its gravity-compensated acceleration.

    Uses a complementary filter: the integrated gyroscope tracks fast motion but drifts, while the
    accelerometer tilt is accurate on average but noisy. The attitude is the gyroscope integral plus
    the exponentially weighted mean of its error against the accelerometer. Samples taken during a
    turn or jolt, when acceleration is not just gravity, are down-weighted. Angular rates are
    assumed to be in radians per second.
    """
    decay = ExponentialDecay((RECORDING_COL,), time_constant_us, span=30)
    window = decay.timeline.in_chunk
    cumulative_window = decay.timeline.so_far_in_chunk
    tilts = {
        "roll": "atan2(accel_y, accel_z)",
        "pitch": "atan2(-accel_x, hypot(accel_y, accel_z))",
    }
    gravity_deviation = f"(sqrt(accel_x * accel_x + accel_y * accel_y + accel_z * accel_z) / {gravity} - 1)"
    weight = f"1 / (1 + pow({gravity_deviation} / 0.05, 2) + pow(coalesce(gyro_yaw, 0) / 0.05, 2))"

    gyro_integrals, attitude = {}, {}
    for angle, tilt in tilts.items():
        gyro_integrals[f"turned_{angle}"] = F.expr(
            f"sum({_trapezoid(f'gyro_{angle}')})"
        ).over(cumulative_window)
        # Use a circular mean to handle wraparound near +-180 degrees (an upside-down sensor).
        sin_sum, cos_sum = (
            decay.total(F.expr(f"trust * {trig_fn}({tilt} - turned_{angle})"))
            for trig_fn in ("sin", "cos")
        )
        attitude[angle] = F.col(f"turned_{angle}") + F.atan2(sin_sum, cos_sum)

    step = F.expr(f"{TIME_COL} - last_{TIME_COL}")
    fused = (
        decay.with_history(means_by_timestamp(readings))
        .withColumns(lag_columns([TIME_COL, "gyro_roll", "gyro_pitch"], window))
        .withColumns(
            {"step_us": F.when(step <= SECOND_US, step), "trust": F.expr(weight)}
        )
        .withColumns(gyro_integrals)
        .withColumns(attitude)
    )
    return drop_halo_rows(fused).selectExpr(
        RECORDING_COL,
        TIME_COL,
        "roll",
        "pitch",
        f"accel_x + {gravity} * sin(pitch) AS linear_x",
        f"accel_y - {gravity} * cos(pitch) * sin(roll) AS linear_y",
        f"accel_z - {gravity} * cos(pitch) * cos(roll) AS linear_z",
        "gyro_yaw",
    )


def classify_without_gravity(fused: DataFrame, dead_band: float = 0.03) -> DataFrame:
    """Compute attitude in degrees, linear acceleration and the four flags per recording and second.

    After gravity compensation, sensor tilt no longer registers as acceleration, so the speed flags
    compare the acceleration itself to ``dead_band`` instead of using the sign of its change.
    """
    per_second = materialise(
        fused.groupBy(RECORDING_COL, second_start(TIME_COL).alias(SECOND)).agg(
            *[
                F.expr(
                    f"degrees(atan2(avg(sin({angle})), avg(cos({angle})))) AS {angle}_deg"
                )
                for angle in ("roll", "pitch")
            ],
            *[
                F.avg(name).alias(name)
                for name in ("linear_x", "linear_y", "linear_z", "gyro_yaw")
            ],
        )
    )
    flags = speed_flags(F.col("linear_x"), dead_band) | turn_flags(
        fleet_threshold(per_second)
    )
    return per_second.withColumns(flags)
