"""Noise filters: rolling median, moving average and exponential smoothing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetmotion.functions.clock import SECOND_US, second_start
from fleetmotion.functions.values import sorted_array_median
from fleetmotion.operators.buckets import (
    RECORDING_SAMPLES,
    group_by_timestamp,
    channel_totals,
    means_by_timestamp,
    with_means,
)
from fleetmotion.operators.classify import (
    FLAG_CHANNELS,
    fleet_threshold,
    speed_flags,
    turn_flags,
    with_previous_bucket,
)
from fleetmotion.operators.timeline import (
    CHUNK_COL,
    OFFSET_COL,
    Timeline,
    drop_halo_rows,
)
from fleetmotion.schemas import (
    ACCELERATIONS,
    AXES,
    BUCKET_KEY,
    CHANNELS,
    FLAGS,
    RECORDING_COL,
    SECOND,
    SERIES_KEY,
    TIME_COL,
    build_totals_schema,
)
from fleetmotion.workspace import materialise

# Differences between smoothed means below this tolerance are ignored as rounding error.
ROUNDING_TOLERANCE = 1e-9


def despike(
    readings: DataFrame, radius: int = 2, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Apply a centred rolling median with ``radius`` samples on either side."""

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-radius, radius)
        return {f"around_{name}": F.collect_list(name).over(frame) for name in channels}

    samples = means_by_timestamp(readings, channels)
    return (
        RECORDING_SAMPLES.sized_for(readings)
        .with_neighbours(samples, collect_window_values, radius, radius)
        .withColumns({name: F.sort_array(f"around_{name}") for name in channels})
        .select(
            RECORDING_COL,
            TIME_COL,
            *[sorted_array_median(name).alias(name) for name in channels],
        )
    )


def lowpass_buckets(
    readings: DataFrame,
    radius_us: int = SECOND_US // 2,
    channels: Sequence[str] = FLAG_CHANNELS,
) -> DataFrame:
    """Compute bucket means after smoothing each series with a moving average over +/- ``radius_us``.

    A sliding window frame would recompute its sum for every row, and subtracting two cumulative
    sums would let one outlier degrade the precision of all later means. Instead, anchor points are
    spaced one window width apart. Each window contains one anchor, so its total is a backward
    cumulative sum plus a forward cumulative sum, both starting at that anchor.
    """
    width = 2 * radius_us + 1
    timeline = Timeline(SERIES_KEY, TIME_COL, max(40 * radius_us, SECOND_US)).sized_for(
        readings
    )
    timestamp_totals = group_by_timestamp(readings, SERIES_KEY).agg(
        *channel_totals(channels)
    )
    since_anchor = F.pmod(OFFSET_COL, F.lit(width))
    anchor_offset = F.col("lead")
    anchored = (
        timeline.with_halo(timestamp_totals, radius_us, radius_us)
        .withColumn("lead", F.explode(F.array(since_anchor, since_anchor - width)))
        .withColumn("anchor", F.col(OFFSET_COL) - anchor_offset)
    )

    def sum_from_anchor(name: str, condition: Column, order: Column) -> Column:
        window = Window.partitionBy(CHUNK_COL, *SERIES_KEY, "anchor").orderBy(order)
        frame = window.rangeBetween(Window.unboundedPreceding, radius_us)
        return F.zeroifnull(F.sum(F.when(condition, F.col(name))).over(frame))

    totals = {
        name: sum_from_anchor(name, anchor_offset < 0, anchor_offset.desc())
        + sum_from_anchor(name, anchor_offset >= 0, anchor_offset.asc())
        for name in build_totals_schema(channels).names
        if name != "n_readings"
    }
    window_totals = anchored.withColumns(totals).where(
        anchor_offset.between(-radius_us - 1, radius_us - 1)
    )
    weighted_means = [
        F.expr(
            f"try_divide(sum(n_readings * {name}), sum(nvl2({name}, n_readings, 0))) AS {name}"
        )
        for name in channels
    ]
    return (
        with_means(drop_halo_rows(window_totals), channels)
        .groupBy(second_start(TIME_COL).alias(SECOND), *SERIES_KEY)
        .agg(*weighted_means)
    )


def lowpass_classify(readings: DataFrame, radius_us: int = SECOND_US // 2) -> DataFrame:
    """Compute the four flags per bucket after filtering out high-frequency noise."""
    buckets = materialise(lowpass_buckets(readings, radius_us))
    flags = speed_flags(F.expr("accel_x - last_accel_x"), ROUNDING_TOLERANCE)
    flags |= turn_flags(fleet_threshold(buckets))
    flagged = with_previous_bucket(buckets).withColumns(flags)
    return flagged.select(*BUCKET_KEY, *FLAG_CHANNELS, *FLAGS.values())


@dataclass(frozen=True)
class ExponentialDecay:
    """Exponentially weighted sums for recursive filters, using ``exp(-age / time_constant_us)``.

    Scaling each term by a time-based growth factor turns the recursion into a cumulative sum. Each
    chunk has a lookback of ``span`` time constants. At the default of 120, older terms have decayed
    to about 1e-52 of their original value, far below double precision.
    """

    keys: Sequence[str]
    time_constant_us: int
    span: int = 120

    @property
    def timeline(self) -> Timeline:
        return Timeline(self.keys, TIME_COL, 4 * self.span * self.time_constant_us)

    def with_history(self, df: DataFrame) -> DataFrame:
        """Add the lookback rows ``total`` needs. Remove them afterwards with ``drop_halo_rows``."""
        return self.timeline.with_halo(df, before=self.span * self.time_constant_us)

    def total(self, term: Column) -> Column:
        """Return the exponentially weighted sum of ``term`` up to and including the current row."""
        midpoint = self.timeline.width // 2
        growth = F.expr(f"exp(({OFFSET_COL} - {midpoint}) / {self.time_constant_us})")
        return F.sum(term * growth).over(self.timeline.so_far_in_chunk) / growth


def smooth_exponentially(
    readings: DataFrame, time_constant_us: int = SECOND_US // 4
) -> DataFrame:
    """Low-pass filter each series' acceleration, weighting values by the time since the previous one.

    A null input produces a null output and leaves the filter state unchanged.
    """
    decay = ExponentialDecay(SERIES_KEY, time_constant_us)
    preceding_window = decay.timeline.in_chunk.rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_seen, smoothed = {}, {}
    for axis, name in zip(AXES, ACCELERATIONS, strict=True):
        last_seen[f"seen_{axis}"] = F.expr(f"max(nvl2({name}, {TIME_COL}, NULL))").over(
            preceding_window
        )
        weight = f"coalesce(-expm1((seen_{axis} - {TIME_COL}) / {time_constant_us}), 1)"
        total = decay.total(F.expr(f"{name} * {weight}"))
        smoothed[f"smooth_{axis}"] = F.when(F.isnotnull(name), total)
    samples = decay.with_history(
        means_by_timestamp(readings, ACCELERATIONS, SERIES_KEY)
    )
    return drop_halo_rows(samples.withColumns(last_seen).withColumns(smoothed)).select(
        *SERIES_KEY, TIME_COL, *smoothed
    )
