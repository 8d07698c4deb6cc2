"""Every plan with a reference SQL query must match that query's result in DuckDB."""

import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from fleetmotion.plans.catalog import PLANS
from tests.support import assert_same_rows, run_sql

# Raw jerk and spectral power values are tiny, so these plans use a near-zero absolute tolerance.
SMALL_VALUE_PLAN_KEYWORDS = ("jerk", "spectrum", "report", "explore")

# On empty input, these plans still return their statistics rows, unlike a SQL GROUP BY.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_readings": 9,
    "profile_jerk": 3,
    "stream_batch_profile": 6,
    "explore_unified_csv": 17,
}

_NORMAL_RECORDING_FILTER = f"recording_id = {2**40 + 2}"


def get_reference_sql(plan_name: str) -> str | None:
    module_name = f"{PLANS[plan_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), plan_name.upper(), None)
    return None


CASES = [
    (data, name)
    for data in ("awkward", "sf0.01")
    for name in PLANS
    if get_reference_sql(name)
]


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected plans concurrently, since each uses only one core on data this small."""

    def run_plan(data: str, name: str) -> pa.Table:
        return PLANS[name](spark, data_dirs[data]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [test.callspec.params for test in tests]
    selected_cases += [
        case | {"data": "tame"} for case in selected_cases if case["data"] == "extreme"
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


@pytest.mark.parametrize(("data", "name"), CASES)
def test_plan_matches_reference_sql(results, data_dirs, data, name):
    actual = results[data, name].result()
    expected = run_sql(data_dirs[data], get_reference_sql(name))
    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(
        actual,
        expected,
        1e-18 if any(kw in name for kw in SMALL_VALUE_PLAN_KEYWORDS) else 1e-12,
    )


@pytest.mark.parametrize(("data", "name"), [("empty", name) for name in PLANS])
def test_plan_handles_empty_tables(results, data_dirs, data, name):
    actual = results[data, name].result()
    if name in EMPTY_INPUT_ROW_COUNTS:
        assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS[name]
    elif get_reference_sql(name):
        assert_same_rows(actual, run_sql(data_dirs[data], get_reference_sql(name)))
    else:
        assert actual.num_rows == (name == "approx_bucket_counts")
