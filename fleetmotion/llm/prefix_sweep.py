"""Match keys to their prefixes with a sort-merge range join.

Each prefix defines an interval from the prefix itself to the prefix followed by the maximum byte.
Any two such intervals are disjoint or nested, so in a sorted sweep over keys and interval
endpoints, the open intervals form a stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.llm.columns import let

# Neither byte occurs in UTF-8. The first delimits key parts; the second marks an interval's end.
SEPARATOR, _GREATEST = b"\xfe", b"\xff"

_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 8
_MAX_BOUNDARY_BYTES = 128


def with_prefix_stack(
    keys_df: DataFrame, prefixes_df: DataFrame, n_ranges: int | None
) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every prefix matching ``key``, shortest first.

    ``prefixes_df`` holds distinct binary ``prefix`` values and their ``entry``. Keys are
    partitioned into about ``n_ranges`` equal-sized ranges (by default four per shuffle partition),
    which are swept independently. Each interval is replicated to every range it overlaps. Nothing
    is broadcast, so both sides can be large.
    """
    if n_ranges is None:
        n_ranges = 4 * int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
    boundaries = _sample_range_boundaries(keys_df, min(n_ranges, _MAX_RANGES))
    low = F.col("prefix")
    high = F.concat("prefix", F.lit(_GREATEST))
    overlapping_ranges = F.sequence(
        _find_range_index(low, boundaries), _find_range_index(high, boundaries)
    )
    start_event = [low, F.lit(1), F.col("entry")]
    end_event = [high, F.lit(-1), F.lit(None)]
    interval_events = prefixes_df.withColumn(
        "key_range", F.explode(overlapping_ranges)
    ).select(
        "key_range",
        F.stack(F.lit(2), *start_event, *end_event).alias("key", "step", "entry"),
    )
    key_events = keys_df.withColumns(
        {"key_range": _find_range_index(F.col("key"), boundaries), "step": F.lit(0)}
    )

    running_window = (
        Window.partitionBy("key_range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window)
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack slot holds the last entry pushed at its depth; popping only decrements the depth.
    slots = [
        F.last(F.when(F.col("depth") == slot, F.col("entry")), ignorenulls=True).over(
            running_window
        )
        for slot in range(1, max_depth + 1)
    ]
    return (
        key_events.unionByName(interval_events, allowMissingColumns=True)
        .withColumn("depth", depth.cast("int"))
        .withColumn("stack", F.slice(F.array(*slots), 1, F.col("depth")))
        .where("step = 0")
        .select(*keys_df.columns, "stack")
    )


def _sample_range_boundaries(keys_df: DataFrame, n_ranges: int) -> list[str]:
    """Sample up to ``n_ranges`` sorted hex boundaries. They affect skew, never the result."""
    hex_keys_df = keys_df.select(F.hex(F.substring("key", 1, _MAX_BOUNDARY_BYTES)))
    sample_size = n_ranges * _SAMPLES_PER_RANGE
    sample_df = hex_keys_df.sample(
        min(1.0, sample_size / max(1, keys_df.count())), seed=0
    )
    sampled_keys = sorted(
        hex_key for (hex_key,) in sample_df.limit(2 * sample_size).collect()
    )
    return sorted(
        {
            sampled_keys[len(sampled_keys) * i // n_ranges]
            for i in range(n_ranges)
            if sampled_keys
        }
    )


def _find_range_index(key: Column, boundaries: list[str]) -> Column:
    """Count the ``boundaries`` less than or equal to ``key`` using binary search."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(hex_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(boundary_array, index + stride - 1) <= hex_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return let(F.hex(F.substring(key, 1, _MAX_BOUNDARY_BYTES)), binary_search)
