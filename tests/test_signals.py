"""Tests for signal operators against brute-force results or synthetic ground truth."""

import math
import random
import time
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmotion.functions.clock import SECOND_US, epoch_micros
from fleetmotion.operators import (
    alerts,
    filters,
    kinematics,
    overlaps,
    segments,
    shapes,
    thresholds,
)
from fleetmotion.plans import quality_sql, signals
from fleetmotion.plans.common_sql import SECOND, TIMED_READINGS
from fleetmotion.sources.archive import read_readings, read_uploads
from tests.support import assert_same_rows, reading, make_readings_df, rows_of, run_sql

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sf0.01"])


def compute_per_second_means(
    data_dir: str, channel: str
) -> dict[int, dict[int, float]]:
    sql = f"""SELECT recording_id, {SECOND}, avg({channel}) FROM {TIMED_READINGS}
              WHERE {channel} IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    means = defaultdict(dict)
    for recording_id, second, mean in rows_of(run_sql(data_dir, sql)):
        means[recording_id][second] = mean
    return means


@parametrize_datasets
def test_exponential_smoothing_matches_recurrence(spark, data_dirs, data):
    sql = f"""SELECT event_type, label, timestamp_us, avg(accel_x), avg(accel_y), avg(accel_z)
              FROM {TIMED_READINGS} GROUP BY ALL ORDER BY timestamp_us"""
    state, expected = {}, []
    for event_type, label, ts, *values in rows_of(run_sql(data_dirs[data], sql)):
        for axis, value in enumerate(values):
            if value is not None:
                prev_ts, prev_smoothed = state.get(
                    (event_type, label, axis), (-math.inf, 0.0)
                )
                weight = math.exp((prev_ts - ts) / 250_000)
                values[axis] = weight * prev_smoothed + (1 - weight) * value
                state[event_type, label, axis] = ts, values[axis]
        expected.append((event_type, label, ts, *values))
    assert_same_rows(
        signals.exponential_smoothing(spark, data_dirs[data]), expected, 1e-12
    )


def test_smoothing_propagates_large_spike_across_chunk_boundary(spark):
    rows = [reading(110 * SECOND_US, accel_x=1e30), reading(125 * SECOND_US)]
    last_rows = (
        filters.smooth_exponentially(make_readings_df(spark, rows))
        .orderBy("timestamp_us")
        .tail(1)
    )
    assert last_rows[0].smooth_x == pytest.approx(1e30 * math.exp(-60))


@pytest.mark.parametrize("spike", [1e9, 3.4e38])
def test_spike_affects_only_windows_that_contain_it(spark, spike):
    values = {n * 50_000: 0.1 + n / 2_000 for n in range(-100, 500)} | {
        2_000_000: spike
    }
    means_by_second = defaultdict(list)
    for centre_ts in values:
        window_values = [
            value for ts, value in values.items() if abs(ts - centre_ts) <= 500_000
        ]
        means_by_second[centre_ts // SECOND_US].append(
            math.fsum(window_values) / len(window_values)
        )
    readings = make_readings_df(
        spark, [reading(ts, accel_x=x) for ts, x in values.items()]
    )
    actual = filters.lowpass_classify(readings).selectExpr(
        "unix_seconds(date_timestamp)", "accel_x"
    )
    assert_same_rows(
        actual,
        [(second, float(np.mean(means))) for second, means in means_by_second.items()],
    )


def compute_dtw_cost(values: list[float], pattern: tuple[float, ...]) -> float:
    @cache
    def cost(i: int, j: int) -> float:
        if i < 0 or j < 0:
            return 0.0 if i == j else math.inf
        min_prev_cost = min(cost(i - 1, j), cost(i, j - 1), cost(i - 1, j - 1))
        return (values[i] - pattern[j]) ** 2 + min_prev_cost

    return cost(len(values) - 1, len(pattern) - 1)


@parametrize_datasets
def test_pattern_search_matches_brute_force(spark, data_dirs, data):
    best_matches = []
    for recording_id, yaw in compute_per_second_means(
        data_dirs[data], "gyro_yaw"
    ).items():
        windows = {
            start: [yaw.get(start + offset) for offset in range(5)] for start in yaw
        }
        complete_windows = {
            start: values for start, values in windows.items() if None not in values
        }
        costs = {
            start: compute_dtw_cost(values, signals.RIGHT_TURN)
            for start, values in complete_windows.items()
        }
        if costs:
            best_matches.append(
                min(
                    (round(cost, 12), recording_id, start, cost)
                    for start, cost in costs.items()
                )
            )
    expected = [
        (rank, *row[1:]) for rank, row in enumerate(sorted(best_matches)[:100], start=1)
    ]
    actual = rows_of(signals.similar_manoeuvre_search(spark, data_dirs[data]))
    assert_same_rows(
        [
            (rank, rec_id, epoch_micros(ts) // SECOND_US, cost)
            for rank, rec_id, ts, cost in actual
        ],
        expected,
    )


def compute_segmentation_cost(parts: list[list[float]], penalty: float) -> float:
    return sum(np.var(part) * len(part) + penalty for part in parts)


def compute_min_segmentation_cost(values: list[float], penalty: float) -> float:
    min_costs = [0.0]
    for end in range(1, len(values) + 1):
        min_costs.append(
            min(
                min_costs[i] + compute_segmentation_cost([values[i:end]], penalty)
                for i in range(end)
            )
        )
    return min_costs[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.floats(-0.2, 0.2) | st.sampled_from([0.0, 0.1]), min_size=1, max_size=25
    )
)
def test_pruned_segmentation_is_optimal(values):
    parts = [
        values[start:end]
        for start, end in pairwise(segments.find_optimal_boundaries(values, 0.005))
    ]
    assert compute_segmentation_cost(parts, 0.005) == pytest.approx(
        compute_min_segmentation_cost(values, 0.005), abs=1e-12
    )


def test_segmentation_scales_to_long_stationary_signal():
    values = np.random.default_rng(0).normal(0, 0.005, 30_000).tolist()
    assert segments.find_optimal_boundaries(values, 0.005) == [0, 30_000]


def test_long_linear_drift_is_segmented_optimally_within_time_limit():
    values = np.arange(50_000) * 1e-7
    start_time = time.process_time()
    boundaries = segments.find_optimal_boundaries(values.tolist(), 0.005)
    assert time.process_time() - start_time < 30
    # For a linear signal, equal-length segments are optimal for any number of segments.
    min_cost = min(
        compute_segmentation_cost(np.array_split(values, n_segments), 0.005)
        for n_segments in range(1, 9)
    )
    assert compute_segmentation_cost(
        np.split(values, boundaries[1:-1]), 0.005
    ) == pytest.approx(min_cost, abs=1e-12)


@parametrize_datasets
def test_segments_cover_every_second_at_minimum_cost(spark, data_dirs, data):
    means = compute_per_second_means(data_dirs[data], "accel_x")
    parts = defaultdict(list)
    actual = signals.segment_recordings(spark, data_dirs[data])
    for recording_id, start, end, n, mean in sorted(rows_of(actual)):
        span = range(
            epoch_micros(start) // SECOND_US, epoch_micros(end) // SECOND_US + 1
        )
        part = [
            value for second, value in means[recording_id].items() if second in span
        ]
        assert (n, mean) == (len(part), pytest.approx(np.mean(part)))
        parts[recording_id].append(part)
    for recording_id, means_by_second in means.items():
        values = list(means_by_second.values())
        assert [value for part in parts[recording_id] for value in part] == values
        assert (
            compute_segmentation_cost(parts[recording_id], 0.005)
            <= compute_min_segmentation_cost(values, 0.005) + 1e-12
        )


def test_alert_cooldown_applies_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(alerts, "PAUSES_PER_CHUNK", 2)
    rng, rows, expected = random.Random(4), [], []
    for recording_id in (1, 2):
        alert_times = []
        for ts in sorted(rng.sample(range(-300, 900), 200 * recording_id)):
            rows.append(reading(ts, recording_id=recording_id, accel_x=-0.5))
            if not alert_times or ts - alert_times[-1] >= 10:
                alert_times.append(ts)
                expected.append((recording_id, ts, len(alert_times), -0.5))
    assert_same_rows(
        alerts.detect_braking_alerts(make_readings_df(spark, rows), pause_us=10),
        expected,
    )


@pytest.mark.parametrize(("max_passes", "passes"), [(2, 2), (30, 4)])
def test_distributed_sigma_clipping_matches_in_task_clipping(spark, max_passes, passes):
    yaws = {
        None: [0.01 * (n % 3) for n in range(30)] + [1.0, -1e2, 1e4, -1e6],
        "constant": [0.1] * 30,
        "small": [0.0] * 9 + [5.0],
    }
    rows = [
        (event_type, yaw)
        for event_type, values in yaws.items()
        for yaw in [*values, None]
    ]
    buckets = spark.createDataFrame(
        rows, "event_type string, gyro_yaw double"
    ).checkpoint()
    in_task_result = thresholds.clipped_thresholds(
        buckets, max_passes=max_passes
    ).toArrow()
    hybrid_result = thresholds.clipped_thresholds(
        buckets, max_passes=max_passes, max_values_per_task=15
    )
    assert sorted(in_task_result["n_rounds"].to_pylist()) == [0, 1, passes]
    assert_same_rows(hybrid_result, in_task_result, 1e-12)


def test_sigma_clipping_below_one_deviation_raises(spark):
    with pytest.raises(ValueError, match="one deviation"):
        thresholds.clipped_thresholds(
            make_readings_df(spark, [reading(0)]), deviations=0.5
        )


def test_overlaps_match_sql_when_skewed_seconds_are_split(spark, data_dirs):
    data_dir = data_dirs["awkward"]
    readings = read_readings(spark, data_dir)
    uploads = read_uploads(spark, data_dir)
    actual = overlaps.find_overlapping_recordings(readings, uploads, starts_per_lane=1)
    assert_same_rows(actual, run_sql(data_dir, quality_sql.OVERLAPPING_RECORDINGS))


@pytest.mark.parametrize("mounted_roll", [0.3, math.pi], ids=["tilted", "upside down"])
def test_attitude_tracks_oscillating_sensor_with_noise(spark, mounted_roll):
    rng = random.Random(5)
    pitch = -0.2
    true_rolls = {}
    rows = []
    for step in range(1_200):
        ts = 570 * SECOND_US + step * 50_000
        phase = step / 10
        true_rolls[ts] = roll = mounted_roll + 0.2 * math.sin(phase)
        gravity = {
            "accel_x": -math.sin(pitch),
            "accel_y": math.cos(pitch) * math.sin(roll),
            "accel_z": math.cos(pitch) * math.cos(roll),
        }
        measured_accel = {
            name: value + rng.gauss(0, 0.05) for name, value in gravity.items()
        }
        if 700 <= step < 740:
            measured_accel = dict.fromkeys(measured_accel)
        rows.append(reading(ts, gyro_roll=0.4 * math.cos(phase), **measured_accel))
    fused_df = kinematics.fuse_attitude(make_readings_df(spark, rows))
    converged_df = fused_df.where(f"timestamp_us > {575 * SECOND_US}")
    for row in converged_df.collect():
        assert (
            abs(math.remainder(row.roll - true_rolls[row.timestamp_us], math.tau))
            < 0.02
        )
        assert row.pitch == pytest.approx(pitch, abs=0.02)
    residual_accel = (
        converged_df.groupBy().avg("linear_x", "linear_y", "linear_z").first()
    )
    assert residual_accel == pytest.approx((0, 0, 0), abs=0.01)


def test_only_real_braking_is_flagged_once_gravity_is_removed(spark):
    rows = [
        reading(step * 50_000, accel_x=0.28 - 0.4 * (step >= 400), accel_z=0.96)
        for step in range(440)
    ]
    fused_df = kinematics.fuse_attitude(make_readings_df(spark, rows))
    classified_df = kinematics.classify_without_gravity(fused_df)
    flags = classified_df.orderBy("date_timestamp").select(
        "is_accelerating", "is_breaking"
    )
    assert rows_of(flags) == [(0, 0)] * 20 + [(0, 1)] * 2


def test_injected_swerve_is_top_motif(spark):
    rng = random.Random(6)
    swerve = {0: -0.25, 1: 0.4, 2: -0.2}
    rows = []
    for recording_id in range(8):
        for step in range(400):
            yaw = swerve.get(step // 20 - 3 - recording_id, 0.0) + rng.gauss(
                0.02 * recording_id, 0.01
            )
            rows.append(reading(step * 50_000, recording_id=recording_id, gyro_yaw=yaw))
    (motif,) = shapes.discover_motifs(make_readings_df(spark, rows)).collect()
    assert motif.motif == "accel_x:..... gyro_yaw:.-+-. roughness:....."
    assert (motif.n_recordings, motif.n_occurrences) == (8, 8)
    assert motif.mean_gyro_yaw == pytest.approx([0, -0.25, 0.4, -0.2, 0], abs=0.01)
