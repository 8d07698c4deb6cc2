"""Approximate results must match the exact results within their stated error bounds."""

import math

import pytest

from fleetmotion.plans import jerk, jerk_sql, overview
from fleetmotion.plans.common_sql import (
    SECOND,
    SECOND_START,
    TIMED_READINGS,
    unpivot_sql,
)
from fleetmotion.schemas import CHANNELS
from tests.support import rows_of, run_sql

pytestmark = pytest.mark.parametrize("data", ["awkward", "sf0.01"])


def assert_quantiles(
    actual: list[tuple], exact: list[tuple], scale: int, rank_error: float
) -> None:
    groups = {(group_key, channel): values for group_key, channel, values in exact}
    assert len(actual) == 3 * len(groups)
    for group_key, channel, level, n, quantile in actual:
        values = groups[group_key, channel]
        min_rank = max(math.floor((level / scale - rank_error) * n), 1)
        max_rank = min(math.ceil((level / scale + rank_error) * n) + 1, n)
        assert n == len(values)
        assert values[min_rank - 1] <= quantile <= values[max_rank - 1]


def test_jerk_quantiles(spark, data_dirs, data):
    sql = f"""SELECT event_type, axis, list_sort(list(abs(value))) FROM {jerk_sql.JERKS_BY_AXIS}
              WHERE value IS NOT NULL GROUP BY ALL"""
    actual = rows_of(jerk.approx_jerk_quantiles(spark, data_dirs[data]))
    assert_quantiles(actual, rows_of(run_sql(data_dirs[data], sql)), 1_000, 0.002)


def test_daily_and_all_time_channel_quantiles(spark, data_dirs, data):
    sql = f"""SELECT {SECOND_START}::DATE AS utc_day, channel, list_sort(list(value))
              FROM {unpivot_sql(TIMED_READINGS, "channel", CHANNELS)} WHERE value IS NOT NULL
              GROUP BY channel, ROLLUP (utc_day)"""
    actual = rows_of(overview.approx_daily_channel_quantiles(spark, data_dirs[data]))
    assert_quantiles(actual, rows_of(run_sql(data_dirs[data], sql)), 100, 0.02)


def test_bucket_counts(spark, data_dirs, data):
    sql = f"""SELECT if(grouping(event_type) = 0, 'event_type', 'all'), event_type, count(*),
                     count(DISTINCT (event_type, label, {SECOND})),
                     count(DISTINCT (event_type, label))
              FROM {TIMED_READINGS} GROUP BY ROLLUP (event_type)"""
    exact = {row[:2]: row[2:] for row in rows_of(run_sql(data_dirs[data], sql))}
    actual = {
        row[:2]: row[2:]
        for row in rows_of(overview.approx_bucket_counts(spark, data_dirs[data]))
    }
    assert actual.keys() == exact.keys()
    for key, (n_readings, *estimates) in actual.items():
        assert n_readings == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)
