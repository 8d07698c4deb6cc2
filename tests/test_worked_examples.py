"""Test plans on a small set of readings against hand-calculated expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from fleetmotion.functions.clock import DAY_US, SECOND_US, epoch_micros
from fleetmotion.plans.catalog import PLANS
from tests.awkward import write_tables
from tests.support import assert_same_rows, reading

START = datetime(2019, 2, 10)
START_US = epoch_micros(START.replace(tzinfo=UTC))
SERIES = ("calm_stop", "0")


def timestamp_at(second: int) -> datetime:
    return START + timedelta(seconds=second)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a named plan on a single test series.

    The reading at second 1 has a late-arriving duplicate with a different value, uploaded ten
    days after it was recorded.

    second      0  1        2  3  4  100
    accel_x     0  1 and 5  2  1  0  0
    gyro_yaw    0  0        0  0  0  6

    The standard deviation of gyro_yaw is 2.45, so second 100 is flagged as a turn.
    """
    rows = [
        reading(
            START_US + second * SECOND_US, accel_x=x, gyro_yaw=6.0 * (second == 100)
        )
        for second, x in {0: 0.0, 1: 1.0, 2: 2.0, 3: 1.0, 4: 0.0, 100: 0.0}.items()
    ]
    rows.append(reading(START_US + SECOND_US, accel_x=5.0, recording_id=2))
    recordings = [
        (1, "a_1.csv", START_US + DAY_US),
        (2, "a_2.csv", START_US + 10 * DAY_US),
    ]
    tables = {"readings": rows, "recordings": recordings}
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda name: PLANS[name](spark, data_dir)


def test_groups_consecutive_flags_into_episodes(run):
    episodes = [("accelerating", 1, 1, 1), ("braking", 2, 4, 3), ("right", 100, 100, 1)]
    expected = [
        (*SERIES, kind, timestamp_at(start), timestamp_at(end), n)
        for kind, start, end, n in episodes
    ]
    assert_same_rows(run("manoeuvre_episodes"), expected)


def test_counts_motion_state_transitions(run):
    transitions = [("steady", "accelerating", 1), ("accelerating", "braking", 1)]
    transitions.append(("braking", "braking", 2))
    assert_same_rows(
        run("motion_state_transitions"),
        [("calm_stop", *row, 1.0) for row in transitions],
    )


def test_flag_shares_at_each_rollup_level(run):
    scopes = [
        ("series", *SERIES),
        ("event_type", "calm_stop", None),
        ("all", None, None),
    ]
    assert_same_rows(
        run("flag_shares"), [(*scope, 6, 1 / 6, 0.5, 0.0, 1 / 6) for scope in scopes]
    )


def test_flag_shares_returns_grand_total_for_empty_input(spark, data_dirs):
    expected = [("all", None, None, 0, None, None, None, None)]
    assert_same_rows(PLANS["flag_shares"](spark, data_dirs["empty"]), expected)


def test_splits_sessions_on_inactivity_gap(run):
    actual_df = run("activity_sessions").select("start_us", "end_us", "n_readings")
    last_reading_us = START_US + 100 * SECOND_US
    assert_same_rows(
        actual_df,
        [
            (START_US, START_US + 4 * SECOND_US, 6),
            (last_reading_us, last_reading_us, 1),
        ],
    )


def test_dedupe_keeps_latest_upload_and_flags_conflicts(run):
    actual_df = run("dedupe_readings").select(
        "recording_id", "accel_x", "n_copies", "conflicting"
    )
    non_duplicate_rows = [(1, x, 1, False) for x in (0.0, 2.0, 1.0, 0.0, 0.0)]
    assert_same_rows(actual_df, [(2, 5.0, 2, True), *non_duplicate_rows])


def test_reports_rows_revised_by_late_upload(run):
    expected = [
        (timestamp_at(1), *SERIES, "1000", "1000", 1, 2),
        (timestamp_at(2), *SERIES, "1000", "0100", 1, 1),
    ]
    assert_same_rows(run("late_upload_revisions"), expected)
