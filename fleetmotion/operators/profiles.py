"""Descriptive statistics and basic filters for sensor readings."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.functions.clock import second_text
from fleetmotion.functions.values import finite
from fleetmotion.operators.buckets import drop_null_timestamps, nullify_non_finite
from fleetmotion.schemas import ACCELERATIONS, CHANNELS, SERIES_KEY, TIME_COL


def mean_acceleration(readings: DataFrame) -> DataFrame:
    """Compute ``avg_accel_*`` per series, ordered by event type and label."""
    means = [F.avg(finite(name)).alias(f"avg_{name}") for name in ACCELERATIONS]
    return readings.groupBy(*SERIES_KEY).agg(*means).orderBy(*SERIES_KEY)


def activity_span(readings: DataFrame) -> DataFrame:
    """Return one row with the formatted min and max timestamps and the reading count."""
    return readings.agg(
        second_text(F.min(TIME_COL)).alias("min_timestamp"),
        second_text(F.max(TIME_COL)).alias("max_timestamp"),
        F.count("*").alias("n_readings"),
    )


def filter_by_event_type(readings: DataFrame, event_type: str) -> DataFrame:
    """Return the readings that match ``event_type`` exactly."""
    return readings.where(F.col("event_type") == event_type)


def filter_by_time_range(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Return the readings between ``start_us`` and ``end_us``, inclusive."""
    return readings.where(F.col(TIME_COL).between(start_us, end_us))


def preview(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest readings, ranked in ``place``. The other output columns break ties."""
    sort_cols = [TIME_COL, *SERIES_KEY, *CHANNELS]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    earliest = drop_null_timestamps(readings).orderBy(*sort_cols).limit(limit)
    return earliest.select(row_number.alias("place"), *SERIES_KEY, TIME_COL, *CHANNELS)


def profile(
    df: DataFrame, columns: Sequence[str], name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of numeric columns in one pass.

    Returns one row per ``by`` group and profiled column, with the column's name in ``name_col``.
    """
    statistics = {
        "n": "count",
        "mean": "avg",
        "stddev": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    numeric_df = df.selectExpr(
        *by, *(f"double({column}) AS {column}" for column in columns)
    )
    return _summarise_columns(numeric_df, columns, statistics, name_col, by)


def profile_text(df: DataFrame, columns: Sequence[str], name_col: str) -> DataFrame:
    """Compute the count, min and max of string columns, which would slow down ``profile``."""
    statistics = {"n": "count", "min_text": "min", "max_text": "max"}
    return _summarise_columns(df, columns, statistics, name_col, by=())


def _summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    name_col: str,
    by: Sequence[str],
) -> DataFrame:
    def build_summary(column: str) -> Column:
        fields = [
            f"{agg_func}({column}) AS {alias}" for alias, agg_func in statistics.items()
        ]
        return F.expr(f"struct('{column}' AS {name_col}, {', '.join(fields)})")

    summaries = F.array(*map(build_summary, columns)).alias("summaries")
    return df.groupBy(*by).agg(summaries).select(*by, F.inline("summaries"))


def channel_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per event type and channel pair, using complete pairs."""
    pairs = list(combinations(CHANNELS, 2))
    pair_structs = [
        F.expr(f"struct(nvl2({b}, {a}, NULL) AS a, nvl2({a}, {b}, NULL) AS b)")
        for a, b in pairs
    ]
    # Detect constant channels with min and max: merged partial variances may not be exactly 0.
    correlation = F.expr("""
        CASE WHEN min(a) < max(a) AND min(b) < max(b)
        THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END""")
    return (
        nullify_non_finite(readings)
        .select(
            "event_type", F.posexplode(F.array(*pair_structs)).alias("pair", "values")
        )
        .select("event_type", "pair", "values.*")
        .groupBy("event_type", "pair")
        .agg(F.count("a").alias("n"), correlation.alias("correlation"))
        .select(
            "event_type",
            F.get(F.lit([a for a, _ in pairs]), "pair").alias("channel_a"),
            F.get(F.lit([b for _, b in pairs]), "pair").alias("channel_b"),
            "n",
            "correlation",
        )
    )
