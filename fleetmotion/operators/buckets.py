"""Averaging raw readings to a grain: per-second buckets, instants or seconds of a recording."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetmotion.functions.clock import (
    HOUR_SECONDS,
    MINUTE_US,
    epoch_second,
    second_start,
)
from fleetmotion.functions.values import finite
from fleetmotion.operators.spreading import repartition_for_grouping
from fleetmotion.operators.timeline import Timeline
from fleetmotion.schemas import (
    BUCKET_KEY,
    BUCKET_SCHEMA,
    CHANNELS,
    RECORDING_COL,
    SECOND,
    SERIES_KEY,
    TIME_COL,
    build_totals_schema,
)

SERIES_SECONDS = Timeline(SERIES_KEY, "second", HOUR_SECONDS)
RECORDING_SECONDS = Timeline((RECORDING_COL,), "second", HOUR_SECONDS)
RECORDING_SAMPLES = Timeline((RECORDING_COL,), TIME_COL, MINUTE_US)


def drop_null_timestamps(readings: DataFrame) -> DataFrame:
    """The readings that have a time."""
    return readings.where(F.isnotnull(TIME_COL))


def nullify_non_finite(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Turn NaN and infinite channel values into null."""
    return readings.withColumns({name: finite(name) for name in channels})


def channel_means(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Aggregates: each channel's mean over its finite values, under the channel's own name."""
    return [F.avg(finite(name)).alias(name) for name in channels]


def bucket_means(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per series and UTC second, with the channel means and ``n_readings``.

    Works on static and streaming readings alike.
    """
    return (
        drop_null_timestamps(readings)
        .groupBy(second_start(TIME_COL).alias(SECOND), *SERIES_KEY)
        .agg(*channel_means(channels), F.count("*").alias("n_readings"))
    )


def channel_totals(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Aggregates: the totals of raw readings, over each channel's finite values."""
    values = [finite(name) for name in channels]
    totals = [F.count("*"), *map(F.count, values), *map(F.sum, values)]
    names = build_totals_schema(channels).names
    return [total.alias(name) for total, name in zip(totals, names, strict=True)]


def merge_totals(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Aggregates: the totals of several totals."""
    return [
        F.expr(f"sum({name}) AS {name}") for name in build_totals_schema(channels).names
    ]


def with_means(totals: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add each channel's mean, under its own name, to rows of totals."""
    return totals.withColumns(
        {c: F.expr(f"try_divide(sum_{c}, n_{c})") for c in channels}
    )


def bucket_totals(readings: DataFrame, *more_keys: str) -> DataFrame:
    """The totals of every bucket, optionally split by ``more_keys``."""
    return (
        drop_null_timestamps(readings)
        .groupBy(second_start(TIME_COL).alias(SECOND), *SERIES_KEY, *more_keys)
        .agg(*channel_totals())
    )


def means_from_totals(totals: DataFrame) -> DataFrame:
    """``bucket_means`` from any number of partial totals per bucket."""
    merged = totals.groupBy(*BUCKET_KEY).agg(*merge_totals())
    return with_means(merged).select(*BUCKET_SCHEMA.names)


def with_epoch_second(buckets: DataFrame) -> DataFrame:
    """Add ``second``, the bucket's time in epoch seconds."""
    return buckets.withColumn("second", F.unix_seconds(SECOND))


def group_by_timestamp(readings: DataFrame, keys: Sequence[str]) -> GroupedData:
    """The timed readings, grouped by key and time. Runs a job that sizes the grouping's tasks."""
    return repartition_for_grouping(
        drop_null_timestamps(readings), *keys, TIME_COL
    ).groupBy(*keys, TIME_COL)


def means_by_timestamp(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    keys: Sequence[str] = (RECORDING_COL,),
) -> DataFrame:
    """One row per key and distinct time, with the channel means. By default these are samples."""
    return group_by_timestamp(readings, keys).agg(*channel_means(channels))


def recording_means_per_second(
    readings: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """One row per recording and epoch ``second``, with the channel means."""
    return (
        drop_null_timestamps(readings)
        .groupBy(RECORDING_COL, epoch_second(TIME_COL).alias("second"))
        .agg(*channel_means(channels))
    )
