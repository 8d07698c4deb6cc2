"""Batch and exploration reports, each a long-format table with a ``section`` column."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import second_text
from fleetmotion.operators.jerk import unpivot_axes, overall_peaks, peak, with_jerk
from fleetmotion.operators.profiles import filter_by_time_range, profile
from fleetmotion.schemas import AXES, CHANNELS, READING_SCHEMA, SERIES_KEY, TIME_COL
from fleetmotion.workspace import materialise

READINGS_VIEW = "sensor_readings"
JERK_VIEW = "sensor_jerk"

_REPORT_COLUMNS = ("section", "axis", *SERIES_KEY, "timestamp", "value")


def register_views(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register temp views for the readings and their jerk values, and return both DataFrames.

    The readings are materialised as a typed table, so later queries do not parse the source again.
    """
    readings_df = materialise(readings.select(*READING_SCHEMA.names))
    readings_df.createOrReplaceTempView(READINGS_VIEW)
    jerk_df = with_jerk(readings_df, CHANNELS)
    jerk_df.createOrReplaceTempView(JERK_VIEW)
    return readings_df, jerk_df


def build_batch_report(readings: DataFrame) -> DataFrame:
    """Report the ``mean`` acceleration per series and axis, and the ``peak`` jerk per axis."""
    _, jerk_df = register_views(readings)
    return _combine(*_compute_means_and_peaks(jerk_df)).orderBy(
        "section", *SERIES_KEY, "axis"
    )


def build_exploration_report(
    readings: DataFrame, start_us: int, end_us: int
) -> DataFrame:
    """Build the batch report's sections plus jerk statistics, a time slice and the activity span.

    ``count``, ``avg``, ``stddev``, ``min`` and ``max`` summarise jerk per axis, ``slice`` lists its
    values from ``start_us`` to ``end_us``, and ``first`` and ``last`` give the activity span.
    """
    readings_df, jerk_df = register_views(readings)
    jerk_df = materialise(
        jerk_df.select(*SERIES_KEY, TIME_COL, jerk_df.colRegex("`(accel|jerk)_.`"))
    )
    axes_df = jerk_df.withColumnsRenamed({f"jerk_{axis}": axis for axis in AXES})
    statistics = profile(axes_df, AXES, "axis").selectExpr(
        "axis",
        """stack(5, 'count', double(n), 'avg', mean, 'stddev', stddev,
                    'min', min_value, 'max', max_value) AS (section, value)""",
    )
    in_range = unpivot_axes(
        filter_by_time_range(axes_df, start_us, end_us),
        [*SERIES_KEY, TIME_COL],
        "value",
    )
    span = readings_df.agg(
        F.min(TIME_COL).alias("first"), F.max(TIME_COL).alias("last")
    ).unpivot([], ["first", "last"], "section", TIME_COL)
    return _combine(
        *_compute_means_and_peaks(jerk_df),
        statistics,
        in_range.withColumn("section", F.lit("slice")),
        span,
    )


def _compute_means_and_peaks(jerk_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the ``mean`` and ``peak`` sections from a single aggregation of the jerk rows."""
    agg_exprs = [
        F.struct(
            F.avg(f"accel_{a}").alias("mean"), peak(f"jerk_{a}").alias("peak")
        ).alias(a)
        for a in AXES
    ]
    per_series = materialise(
        unpivot_axes(
            jerk_df.groupBy(*SERIES_KEY).agg(*agg_exprs), SERIES_KEY, "figures"
        ).select(
            *SERIES_KEY,
            "axis",
            "figures.mean",
            f"figures.peak.{TIME_COL}",
            "figures.peak.jerk",
        )
    )
    means = per_series.selectExpr(
        "'mean' AS section", "axis", *SERIES_KEY, "mean AS value"
    )
    return means, overall_peaks(per_series).selectExpr(
        "*", "'peak' AS section", "jerk AS value"
    )


def _combine(*sections: DataFrame) -> DataFrame:
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sections
    )
    return df.withColumn("timestamp", second_text(TIME_COL)).select(*_REPORT_COLUMNS)
