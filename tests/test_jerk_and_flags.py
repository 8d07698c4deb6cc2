"""Tests for jerk and classification flags against hand-calculated examples."""

import pytest

from fleetmotion.functions.clock import SECOND_US
from fleetmotion.operators import classify, jerk, profiles
from tests.support import reading, make_readings_df, rows_of


def compute_jerk_values(spark, *points):
    readings = make_readings_df(spark, [reading(t, accel_x=x) for t, x in points])
    jerks = jerk.with_jerk(readings).orderBy("timestamp_us", "accel_x")
    return [row.jerk_x for row in jerks.collect()]


def classify_rows(spark, rows, threshold=None):
    result = classify.classify_readings(make_readings_df(spark, rows), threshold)
    return result.orderBy("date_timestamp").collect()


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        pytest.param([(0, 0.0), (SECOND_US, 1.0)], [0, 1e-6], id="per microsecond"),
        pytest.param([(1, 1.0), (2, None), (3, 5.0)], [0, None, 0], id="null value"),
        pytest.param([(1, 1.0), (1, 2.0)], [0, None], id="equal times"),
        pytest.param([(1_000, 3.0), (999, 1.0)], [0, 2], id="times sort as numbers"),
        pytest.param(
            [(None, 1.0), (5, 2.0), (7, 3.0)], [0, 0, 0.5], id="timeless first"
        ),
    ],
)
def test_raw_jerk(spark, points, expected):
    assert compute_jerk_values(spark, *points) == expected


def test_peak_is_signed_and_breaks_ties_by_lowest_series_and_timestamp(spark):
    values = [0.0, 1.0, -9.0, -8.0]
    rows = [
        reading(t, accel_x=x, label=label)
        for label in "21"
        for t, x in enumerate(values)
    ]
    jerks = jerk.with_jerk(make_readings_df(spark, rows))
    top_jerks = jerk.sharpest_jerks(jerks, 3).where("axis = 'x'").orderBy("place")
    ranked = rows_of(top_jerks.select("label", "timestamp_us", "jerk"))
    assert ranked == [("1", 1, 1), ("1", 3, 1), ("2", 1, 1)]
    peak = jerk.overall_peaks(jerk.series_peaks(jerks)).where("axis = 'x'").first()
    assert (peak.label, peak.timestamp_us) == ("1", 1)


def test_first_reading_is_peak_of_decreasing_series(spark):
    readings = make_readings_df(
        spark, [reading(t, accel_x=-float(t)) for t in (1, 2, 3)]
    )
    peak = jerk.series_peaks(jerk.with_jerk(readings)).where("axis = 'x'").first()
    assert (peak.timestamp_us, peak.jerk) == (1, 0)


def test_slice_is_sorted_and_uses_last_reading_before_range(spark):
    rows = [reading(t, accel_x=float(t * t)) for t in (12, 0, 11, 2, 10)]
    in_range = jerk.jerk_slice(make_readings_df(spark, rows), 10, 11)
    assert [row.jerk_x for row in in_range.collect()] == [12, 21]


def test_means_are_sorted_lexicographically_with_nulls_first(spark):
    readings = make_readings_df(
        spark, [reading(0, label=label) for label in ("2", None, "10")]
    )
    means = profiles.mean_acceleration(readings).collect()
    assert [row.label for row in means] == [None, "10", "2"]


def test_bucket_jerk_is_per_second_across_any_gap(spark):
    points = [(1, 0.0), (2, 0.5), (2.9, 1.5), (100_002, -1.0)]
    rows = classify_rows(
        spark, [reading(int(t * SECOND_US), accel_x=x) for t, x in points]
    )
    assert [(r.last_timestamp, r.last_accel_x, r.jerk_x) for r in rows] == [
        (0, None, 0),
        (1, 0, 1),
        (2, 1, -2e-5),
    ]
    assert [(r.is_accelerating, r.is_breaking) for r in rows] == [
        (0, 0),
        (1, 0),
        (0, 1),
    ]


def test_turn_threshold_is_inclusive(spark):
    yaws = [-0.25, 0.125, 0.25, None]
    rows = classify_rows(
        spark, [reading(n * SECOND_US, gyro_yaw=y) for n, y in enumerate(yaws)], 0.25
    )
    turns = [(row.is_turning_left, row.is_turning_right) for row in rows]
    assert turns == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_single_bucket_with_zero_yaw_sets_both_turn_flags(spark):
    (row,) = classify_rows(spark, [reading(0)])
    assert (row.is_turning_left, row.is_turning_right) == (1, 1)
