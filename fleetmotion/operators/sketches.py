"""Approximate distinct counts and percentiles using mergeable HLL and KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import DAY_US, epoch_second, floor_div
from fleetmotion.operators.buckets import drop_null_timestamps, nullify_non_finite
from fleetmotion.schemas import CHANNELS, TIME_COL

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# About 20 kB per sketch, with a rank error below 0.4%.
KLL_SIZE = 800


def estimate_bucket_counts(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct buckets and series, per event type and overall."""

    def estimate_distinct(*columns: Column | str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), HLL_PRECISION)
        )

    counts = {
        "n_readings": F.count("*"),
        "n_buckets": estimate_distinct(epoch_second(TIME_COL), "label"),
        "n_series": estimate_distinct("label"),
    }
    per_type = (
        drop_null_timestamps(readings)
        .groupBy("event_type")
        .agg(*[expr.alias(name) for name, expr in counts.items()])
    )
    # Buckets and series are disjoint across event types, so the estimates can be summed.
    overall = per_type.agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in counts])
    return per_type.select(F.lit("event_type").alias("scope"), "*").unionByName(
        overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
    )


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Return the value count and a KLL quantile sketch per UTC day and channel."""
    summaries = [
        F.struct(
            F.lit(name).alias("channel"),
            F.count(name).alias("n"),
            F.kll_sketch_agg_double(name, KLL_SIZE).alias("sketch"),
        )
        for name in CHANNELS
    ]
    return (
        nullify_non_finite(drop_null_timestamps(readings))
        .groupBy(
            F.date_from_unix_date(floor_div(TIME_COL, DAY_US).cast("int")).alias(
                "utc_day"
            )
        )
        .agg(F.array(*summaries).alias("summaries"))
        .select("utc_day", F.inline("summaries"))
        .where("n > 0")
    )


def sketch_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate percentiles per day and channel from the output of ``daily_sketches``.

    Rows with a null ``utc_day`` hold the rollup across all days.
    """
    all_time = sketches.groupBy("channel").agg(
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    return (
        sketches.unionByName(all_time, allowMissingColumns=True)
        .select(
            "utc_day",
            "channel",
            "n",
            F.posexplode(quantiles).alias("index", "quantile"),
        )
        .withColumn("percent", F.get(F.lit(list(percentiles)), "index"))
        .select("utc_day", "channel", "percent", "n", "quantile")
    )
