"""Chunked window operators must match a single window over the whole group."""

import random
import statistics
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetmotion.operators import slices
from fleetmotion.operators.medians import group_medians
from fleetmotion.operators.runs import find_constant_runs
from fleetmotion.operators.timeline import CHUNK_COL, Timeline, drop_halo_rows
from tests.support import assert_same_rows, rows_of


def unchunked_window():
    return Window.partitionBy("key").orderBy("t")


@pytest.fixture(scope="module")
def points(spark):
    """Time series with dense ranges, long gaps and negative times, plus a single-row series."""
    rng = random.Random(1)
    rows = [{"key": "single", "t": 5, "v": 1.0}]
    for key in ("a", "b"):
        t, v = -40, 0.0
        for _ in range(150):
            t += rng.choice([1, 1, 1, 1, 2, 9, 45])
            v = rng.choice([v, v, v, v, 0.0, 1.0, 5.0])
            rows.append({"key": key, "t": t, "v": v})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(params=[3, 16])
def timeline(request):
    return Timeline(["key"], "t", request.param)


@pytest.mark.parametrize("copies", [0, 400])
def test_previous_values_match_lag_over_whole_group(spark, monkeypatch, copies):
    monkeypatch.setattr(slices, "COPIES_PER_BUNDLE", 57)
    rng = random.Random(2)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "b", None]),
            "t": rng.choice([None, 1, 2, n]),
            "v": n,
        }
        for n in range(600)
    ]
    rows += [{"key": "hot", "t": 2, "v": None}] * copies
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    window = Window.partitionBy("key").orderBy("t", "v")
    expected = df.select("*", F.lag("t").over(window), F.lag("v").over(window))
    actual = slices.with_previous_values(df, ["key"], ["t", "v"], min_slice_rows=8)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "time", ["id", "bigint(NULL)"], ids=["one long series", "no times at all"]
)
def test_previous_values_distribute_skewed_key_across_partitions(spark, time):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).selectExpr(
        "'hot' AS key", f"{time} AS t", "hash(id) AS v"
    )
    lagged_df = slices.with_previous_values(df, ["key"], ["v"], min_slice_rows=100)
    partition_sizes = lagged_df.groupBy(F.spark_partition_id()).agg(F.count("last_v"))
    assert max(size for _, size in rows_of(partition_sizes)) < 16_000


@pytest.mark.parametrize(("before", "after"), [(1, 0), (2, 2), (0, 3)])
def test_neighbours_span_chunks_and_gaps(points, timeline, before, after):
    def collect_neighbours(window):
        return {"around": F.collect_list("t").over(window.rowsBetween(-before, after))}

    actual = timeline.with_neighbours(points, collect_neighbours, before, after)
    assert_same_rows(actual, points.withColumns(collect_neighbours(unchunked_window())))


def test_halo_includes_all_rows_in_window_range(points, timeline):
    rolling_sum = F.sum("t").over(timeline.in_chunk.rangeBetween(-3, 2))
    actual = drop_halo_rows(
        timeline.with_halo(points, 3, 2).withColumn("sum", rolling_sum)
    ).drop(CHUNK_COL)
    expected = points.withColumn(
        "sum", F.sum("t").over(unchunked_window().rangeBetween(-3, 2))
    )
    assert_same_rows(actual, expected)


def test_halo_wider_than_chunk_raises(points, timeline):
    with pytest.raises(ValueError, match="wider"):
        timeline.with_halo(points, before=17)


def test_running_totals_carry_across_chunks(points, timeline):
    actual = timeline.with_running_totals(timeline.chunked(points), ["v"]).drop(
        CHUNK_COL
    )
    assert_same_rows(
        actual, points.withColumn("v", F.sum("v").over(unchunked_window()))
    )


@pytest.mark.parametrize(("column", "max_jump"), [("t", 2), ("v", 1)])
def test_contiguous_segments_are_indexed_across_chunks(
    points, timeline, column, max_jump
):
    expected = []
    column_index = points.columns.index(column)
    for _, group in groupby(sorted(rows_of(points)), lambda row: row[0]):
        rows, start = list(group), 0
        for index, row in enumerate(rows):
            if (
                index
                and abs(row[column_index] - rows[index - 1][column_index]) > max_jump
            ):
                start = index
            expected.append((*row, start, index - start))
    assert_same_rows(timeline.with_stretches(points, column, max_jump), expected)


@pytest.mark.parametrize(("min_length", "max_gap"), [(1, 1), (4, None)])
def test_constant_runs_are_merged_across_chunks(points, timeline, min_length, max_gap):
    points_with_nulls = points.withColumn("v", F.nullifzero("v"))
    runs = []
    for key, t, v in sorted(rows_of(points_with_nulls)):
        if (
            runs
            and runs[-1][:3] == [key, "v", v]
            and t - runs[-1][4] <= (max_gap or 99)
        ):
            runs[-1][4:] = t, runs[-1][5] + 1
        else:
            runs.append([key, "v", v, t, t, 1])
    expected = [run for run in runs if run[2] is not None and run[5] >= min_length]
    assert_same_rows(
        find_constant_runs(points_with_nulls, timeline, ["v"], min_length, max_gap),
        expected,
    )


@pytest.mark.parametrize("max_rows_per_task", [3, 1_000])
def test_medians_are_exact_for_small_and_large_groups(spark, max_rows_per_task):
    rng = random.Random(3)
    groups = {
        1: [rng.gauss(0, 1) for _ in range(200)] + [1e9, -1e6],
        2: [0.5] * 40 + [0.75] * 40 + [None],
        3: [2.0, None, 1.0],
        4: [None] * 5,
        5: [float(n) for n in range(7)],
    }
    rows = [
        {"key": key, "v": value} for key, values in groups.items() for value in values
    ]
    actual = group_medians(spark.createDataFrame(rows), "key", ["v"], max_rows_per_task)
    non_null = {
        key: [v for v in values if v is not None] for key, values in groups.items()
    }
    expected = {
        key: statistics.median(values) if values else None
        for key, values in non_null.items()
    }
    assert dict(rows_of(actual)) == expected
