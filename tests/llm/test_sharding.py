import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetmotion.llm import plans
from fleetmotion.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    records,
    with_extra_columns,
    write_data_dir,
)
from tests.support import assert_same_rows


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = sorted(
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    )
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_shard_sizes_match_weights_and_resharding_moves_few_keys(spark):
    weights = {0: 1.0, 1: 1.0, 2: 2.0, 7: 4.0}
    variants = (weights, weights | {9: 2.0}, {0: 1.0, 2: 2.0, 7: 4.0})
    shards = [rendezvous_shard(F.col("id"), variant) for variant in variants]
    rows = spark.range(20_000).select(*shards).collect()
    sizes = Counter(before for before, _, _ in rows)
    assert sizes == pytest.approx(
        {shard: 2_500 * w for shard, w in weights.items()}, rel=0.06
    )
    moved = Counter(after_add for before, after_add, _ in rows if after_add != before)
    assert moved == pytest.approx({9: 4_000}, rel=0.06)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_slots_do_not_depend_on_partitions_or_integer_width(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    int32_keys = session.range(999, -1, -1, 7).select(F.col("id").cast("int"))
    expected = assign_shards(spark.range(1_000), "id", uniform_shard_weights(3))
    assert_same_rows(
        assign_shards(int32_keys, "id", uniform_shard_weights(3)), expected
    )


def test_skewed_null_key_gets_contiguous_slots_and_files_preserve_order(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = session.range(900).selectExpr("IF(id < 600, NULL, id) AS id")
    assigned = assign_shards(
        with_extra_columns(keys, ["slot", "key", "part"]),
        "id",
        uniform_shard_weights(2),
    )
    assert assigned.columns == ["id", "key", "part", "shard", "slot"]
    assert_contiguous_slots(records(assigned, "slot"))
    write_shards(assigned, str(tmp_path / "out"))
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS * 30, "long " * 10**6], []], ids=["odd", "empty"]
)
def test_plan_returns_shard_metadata_for_every_row(spark, tmp_path, texts):
    rows = sorted([*enumerate(texts), *enumerate(texts[:9])], key=lambda row: row[0])
    data_dir = write_data_dir(tmp_path, documents=rows)
    result = records(plans.shard_assignments(spark, data_dir), "doc_id")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert [tuple(row.values())[:4] for row in result] == expected
    assert all(
        r["shard"] in range(24) and r["grown_shard"] in (r["shard"], 24) for r in result
    )
    assert_contiguous_slots(result)
