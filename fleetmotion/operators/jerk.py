"""Jerk of raw readings: the change of acceleration per microsecond along a series."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.clock import SECOND_US, floor_div, period_start, second_text
from fleetmotion.functions.values import rate_of_change
from fleetmotion.operators.buckets import drop_null_timestamps, nullify_non_finite
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.operators.slices import with_previous_values
from fleetmotion.schemas import ACCELERATIONS, AXES, JERKS, SERIES_KEY, TIME_COL
from fleetmotion.workspace import materialise


def with_jerk(
    readings: DataFrame,
    channels: Sequence[str] = ACCELERATIONS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``last_accel_*``, ``last_timestamp_us`` and ``jerk_*`` to each reading.

    Each series is ordered by timestamp, then by ``channels``; other non-key columns are dropped.
    Gyroscope channels do not affect jerk, so by default they are neither read nor shuffled.
    """
    cleaned = nullify_non_finite(readings.select(*keys, TIME_COL, *channels), channels)
    jerk_exprs = {
        jerk_col: rate_of_change(name, f"last_{name}", TIME_COL, f"last_{TIME_COL}")
        for jerk_col, name in zip(JERKS, ACCELERATIONS, strict=True)
    }
    return with_previous_values(cleaned, keys, [*ACCELERATIONS, TIME_COL]).withColumns(
        jerk_exprs
    )


def jerk_between(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Apply ``with_jerk`` to readings between ``start_us`` and ``end_us``, inclusive.

    Earlier readings are reduced to the latest one per series to minimise the shuffle.
    """
    cleaned = nullify_non_finite(
        readings.select(*SERIES_KEY, TIME_COL, *ACCELERATIONS), ACCELERATIONS
    )
    previous_readings = (
        cleaned.where(F.col(TIME_COL) < start_us)
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.struct(TIME_COL, *ACCELERATIONS)).alias("last"))
        .select(*SERIES_KEY, "last.*")
    )
    jerk_input = cleaned.where(F.col(TIME_COL).between(start_us, end_us)).unionByName(
        previous_readings
    )
    return with_jerk(materialise(jerk_input)).where(F.col(TIME_COL) >= start_us)


def jerk_slice(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Return the jerk of each reading in a time range, sorted by timestamp for plotting."""
    return (
        jerk_between(readings, start_us, end_us)
        .orderBy(TIME_COL, *SERIES_KEY)
        .select(second_text(TIME_COL).alias("timestamp"), *SERIES_KEY, *JERKS)
    )


def unpivot_axes(df: DataFrame, id_cols: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot columns ``x``, ``y`` and ``z`` into three rows of ``axis`` and ``value_col``."""
    pairs = [
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias(value_col))
        for axis in AXES
    ]
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def peak(jerk_col: str) -> Column:
    """Return an aggregate expression for the maximum signed jerk and its timestamp.

    Ties are broken by earliest timestamp, nulls first.
    """
    sort_key = F.struct(
        F.negative(jerk_col), F.col(TIME_COL), F.col(jerk_col).alias("jerk")
    )
    return F.min(F.when(F.isnotnull(jerk_col), sort_key))


def series_peaks(jerks: DataFrame) -> DataFrame:
    """Return the maximum signed jerk and its timestamp per series and axis."""
    peaks = jerks.groupBy(*SERIES_KEY).agg(
        *[peak(f"jerk_{axis}").alias(axis) for axis in AXES]
    )
    return unpivot_axes(peaks, SERIES_KEY, "peak").select(
        *SERIES_KEY,
        "axis",
        f"peak.{TIME_COL}",
        second_text(f"peak.{TIME_COL}").alias("timestamp"),
        "peak.jerk",
    )


def overall_peaks(peaks: DataFrame) -> DataFrame:
    """Return the highest peak per axis across all series, breaking ties by lowest series key."""
    return (
        peaks.groupBy("axis")
        .agg(
            F.min(F.struct(F.negative("jerk"), *SERIES_KEY, TIME_COL, "jerk")).alias(
                "peak"
            )
        )
        .select("axis", "peak.*")
        .select(
            "axis",
            *SERIES_KEY,
            TIME_COL,
            second_text(TIME_COL).alias("timestamp"),
            "jerk",
        )
    )


def sharpest_jerks(jerks: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest signed jerks per axis, breaking ties by series key, then time.

    A separate sort and limit per axis would compute every jerk three times. Instead, a single pass
    keeps the rows in their batch's top N on any axis, and only those candidates are ranked.
    """

    def filter_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack(
                [batch[axis].fill_null(-np.inf).to_numpy() for axis in AXES]
            )
            cutoff_idx = max(batch.num_rows - top_n, 0)
            cutoffs = np.partition(values, cutoff_idx)[:, [cutoff_idx]]
            yield batch.filter((values >= cutoffs).any(axis=0))

    axis_jerks = jerks.select(*SERIES_KEY, TIME_COL, *JERKS).toDF(
        *SERIES_KEY, TIME_COL, *AXES
    )
    rank_window = Window.partitionBy("axis").orderBy(
        F.desc("jerk"), *SERIES_KEY, TIME_COL
    )
    return (
        unpivot_axes(
            axis_jerks.mapInArrow(filter_top_candidates, axis_jerks.schema),
            [*SERIES_KEY, TIME_COL],
            "jerk",
        )
        .where(F.isnotnull("jerk"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "axis",
            "place",
            *SERIES_KEY,
            TIME_COL,
            second_text(TIME_COL).alias("timestamp"),
            "jerk",
        )
    )


def jerk_envelope(jerks: DataFrame, period_us: int = 10 * SECOND_US) -> DataFrame:
    """Compute the jerk count, minimum and maximum per series, axis and period."""
    agg_exprs = [
        F.struct(
            F.count(jerk_col).alias("n"),
            F.min(jerk_col).alias("min_jerk"),
            F.max(jerk_col).alias("max_jerk"),
        ).alias(axis)
        for axis, jerk_col in zip(AXES, JERKS, strict=True)
    ]
    period_stats = (
        drop_null_timestamps(jerks)
        .groupBy(*SERIES_KEY, period_start(TIME_COL, period_us).alias("period_start"))
        .agg(*agg_exprs)
    )
    return (
        unpivot_axes(period_stats, [*SERIES_KEY, "period_start"], "extremes")
        .select(*SERIES_KEY, "axis", "period_start", "extremes.*")
        .where("n > 0")
    )


def jerk_quantiles(
    jerks: DataFrame, permilles: Sequence[int] = (500, 900, 990), accuracy: int = 2_000
) -> DataFrame:
    """Estimate absolute jerk quantiles per event type and axis, with rank error ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    agg_exprs = [
        F.struct(
            F.count(jerk_col).alias("n"),
            F.percentile_approx(F.abs(jerk_col), probabilities, accuracy).alias(
                "quantiles"
            ),
        ).alias(axis)
        for axis, jerk_col in zip(AXES, JERKS, strict=True)
    ]
    return (
        unpivot_axes(
            jerks.groupBy("event_type").agg(*agg_exprs), ["event_type"], "summary"
        )
        .select("*", F.posexplode(F.lit(list(permilles))).alias("index", "permille"))
        .withColumn("abs_jerk", F.get("summary.quantiles", "index"))
        .select("event_type", "axis", "permille", "summary.n", "abs_jerk")
    )


def get_readings_near_peaks(
    readings: DataFrame, radius_us: int = SECOND_US
) -> DataFrame:
    """Return readings of the same event type within ``radius_us`` of each series' peak x jerk.

    The range join is implemented as an equi-join on time bins of width ``radius_us``: a peak can
    only match readings in its own bin or the two adjacent bins.
    """
    peaks = (
        drop_null_timestamps(with_jerk(readings))
        .groupBy(*SERIES_KEY)
        .agg(peak("jerk_x")[TIME_COL].alias("peak_us"))
        .withColumnRenamed("label", "peak_label")
        .withColumn("period", floor_div("peak_us", radius_us))
        .withColumn("period", F.expr("explode(sequence(period - 1, period + 1))"))
    )
    binned_readings = nullify_non_finite(
        drop_null_timestamps(readings), ACCELERATIONS
    ).withColumn("period", floor_div(TIME_COL, radius_us))
    return (
        null_safe_join(binned_readings, materialise(peaks), ["event_type", "period"])
        .withColumn("offset_us", F.col(TIME_COL) - F.col("peak_us"))
        .where(F.abs("offset_us") <= radius_us)
        .select(
            "event_type", "peak_label", "peak_us", "offset_us", "label", *ACCELERATIONS
        )
    )
