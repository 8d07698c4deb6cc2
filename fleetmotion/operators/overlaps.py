"""Detect overlapping recordings, whose readings fall in the same bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.functions.clock import (
    MINUTE_US,
    epoch_second,
    floor_div,
    from_epoch_second,
)
from fleetmotion.operators.buckets import drop_null_timestamps
from fleetmotion.operators.joins import null_safe_join
from fleetmotion.schemas import RECORDING_COL, SERIES_KEY, TIME_COL
from fleetmotion.workspace import materialise

STARTS_PER_LANE = 64


def find_overlapping_recordings(
    readings: DataFrame, recordings: DataFrame, starts_per_lane: int = STARTS_PER_LANE
) -> DataFrame:
    """Return one row per pair of recordings that share a bucket, with the extent of the overlap.

    Avoids a full self-join on buckets. Two runs of consecutive seconds overlap if and only if one
    starts inside the other, so only run starts are joined to the buckets, and each match represents
    a whole overlap. To limit skew, seconds with many run starts are salted, with about
    ``starts_per_lane`` starts per salt value (``lane``).
    """
    join_keys = [*SERIES_KEY, "second"]
    recording_seconds = _occupied_seconds(readings)
    hot_keys = materialise(
        recording_seconds.where("starts")
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / starts_per_lane).alias("lanes"))
        .where("lanes > 1")
    )
    with_salt_counts = null_safe_join(
        recording_seconds, hot_keys, join_keys, "left"
    ).fillna({"lanes": 1})
    replicated_seconds = with_salt_counts.withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    salted_starts = with_salt_counts.where("starts").selectExpr(
        *join_keys,
        f"pmod(xxhash64({RECORDING_COL}), lanes) AS lane",
        f"{RECORDING_COL} AS newcomer",
        "remaining AS newcomer_remaining",
    )
    pairs = (
        null_safe_join(replicated_seconds, salted_starts, [*join_keys, "lane"])
        .where(f"NOT starts OR newcomer < {RECORDING_COL}")
        .withColumn("shared", F.least("remaining", "newcomer_remaining"))
        .groupBy(
            F.least(RECORDING_COL, "newcomer").alias("recording_a"),
            F.greatest(RECORDING_COL, "newcomer").alias("recording_b"),
        )
        .agg(
            F.sum("shared").alias("n_shared"),
            from_epoch_second(F.min("second")).alias("first_second"),
            from_epoch_second(F.expr("max(second + shared - 1)")).alias("last_second"),
        )
    )
    pairs_with_names = pairs
    for side in "ab":
        file_names = recordings.selectExpr(
            f"{RECORDING_COL} AS recording_{side}", f"file_name AS {side}"
        )
        pairs_with_names = pairs_with_names.join(
            file_names, f"recording_{side}", "left"
        )
    return pairs_with_names.selectExpr(*pairs.columns, "(a = b) IS TRUE AS same_name")


def _occupied_seconds(readings: DataFrame) -> DataFrame:
    """Return each recording's buckets with a run ``starts`` flag and the ``remaining`` run length.

    Each minute's seconds are encoded as a bitmask, so runs are found without sorting. Runs are
    split at minute boundaries, which is harmless because the partial overlaps are summed later.
    """
    minute_bitmasks = materialise(
        drop_null_timestamps(readings)
        .withColumn("bit", F.pmod(epoch_second(TIME_COL), F.lit(60)).cast("int"))
        .groupBy(
            RECORDING_COL, *SERIES_KEY, floor_div(TIME_COL, MINUTE_US).alias("minute")
        )
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    return (
        minute_bitmasks.withColumn("bit", F.explode(F.lit(list(range(60)))))
        .where("bit_get(bits, bit) = 1")
        .selectExpr(
            RECORDING_COL,
            *SERIES_KEY,
            "minute * 60 + bit AS second",
            "bit_get(shiftleft(bits, 1), bit) = 0 AS starts",
            "bit_count(shiftright(bits, bit) ^ (shiftright(bits, bit) + 1)) - 1 AS remaining",
        )
    )
