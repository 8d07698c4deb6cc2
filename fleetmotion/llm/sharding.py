"""Assign records to weighted shards by rendezvous hashing."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmotion.llm.columns import PassthroughColumns, let
from fleetmotion.llm.staging import stage, stage_and_clean_up


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``, distributing keys in proportion to the shard weights.

    Each shard scores ``weight / -ln u``, where ``u`` is a uniform hash of the key and shard id, and
    the highest score wins. Scores are independent, so adding a shard only moves keys to it, and
    removing one only moves its own keys. Keys are hashed as strings, so integer width does not
    matter; null is treated as a regular key. Ties go to the higher shard id.
    """
    if not weights or not all(weight > 0 for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    shard_exprs = [
        f"struct({int(s)} AS shard, {float(w)}D AS weight)" for s, w in weights.items()
    ]

    def score_shard(key_hash: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard["shard"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            shard["weight"] / -F.log(uniform), shard["shard"].alias("shard")
        )

    def select_shard(key_hash: Column) -> Column:
        shards = F.expr(f"array({', '.join(shard_exprs)})")
        return F.array_max(
            F.transform(shards, lambda shard: score_shard(key_hash, shard))
        )["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Mapping[int, float],
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with
    equal keys, including nulls, get adjacent slots in arbitrary order. Numbering uses a range sort
    and cumulative partition counts, so no task has to hold an entire shard or hot key.
    ``keep`` lists the input columns to return (default: all).
    """
    passthrough = PassthroughColumns(df, ["shard", "slot"], keep)
    keyed_df = passthrough.beside(
        shard=rendezvous_shard(F.col(key), weights),
        key=F.col(key).cast("string"),
        tie=F.monotonically_increasing_id(),
    )
    sort_keys = ["shard", F.xxhash64("key"), "key", "tie"]

    def sort_and_number_rows() -> DataFrame:
        # Stage first so that retried tasks break ties the same way.
        sorted_df = (
            stage(keyed_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        position_cols = {
            "part": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
        return sorted_df.withColumns(position_cols).drop("key", "tie")

    ranked_df = stage_and_clean_up(df.sparkSession, sort_and_number_rows)
    first_slot = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("n_rows")
    offsets_df = (
        ranked_df.groupBy("shard", "part")
        .agg(F.count("*").alias("n_rows"), F.min("serial").alias("first_serial"))
        .select("shard", "part", (first_slot - F.col("first_serial")).alias("shift"))
    )
    assigned_df = ranked_df.join(offsets_df, ["shard", "part"]).withColumn(
        "slot", F.expr("serial + shift")
    )
    return passthrough.restore(assigned_df)


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new ``folder``, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
