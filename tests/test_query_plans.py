"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from fleetmotion.plans.catalog import PLANS
from fleetmotion.session import tune_session
from fleetmotion.sources.recordings import read_recordings
from fleetmotion.sources.unpack import unpack_to_scratch
from fleetmotion.workspace import scratch_folder, shared_root


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, data_dirs):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_executed_plan(PLANS[name](session, data_dirs["sf0.01"]))


def test_tune_session_enables_skew_join_and_preserves_overrides(spark):
    skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    open_cost_key = "spark.sql.files.openCostInBytes"
    session = spark.newSession()
    session.conf.unset(skew_join_key)
    session.conf.set(open_cost_key, "123")
    tune_session(session)
    assert (session.conf.get(skew_join_key), session.conf.get(open_cost_key)) == (
        "true",
        "123",
    )


def test_jerk_uses_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("jerk_table")
    assert re.findall(r"Exchange hashpartitioning\(\w+#\d+, \w+#\d+, (\w+)", plan) == [
        "_slice"
    ]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_jerk_profile_prunes_gyroscope_columns(plan_of):
    assert "gyro" not in plan_of("profile_jerk")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_event_type", "EqualTo(event_type,harsh_corner)"),
        ("filter_time_range", "GreaterThanOrEqual(timestamp_us"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name).split("PushedFilters")[1]


@pytest.mark.parametrize(
    "name", ["despike_readings", "integrate_motion", "vibration_spectrum", "top_jerks"]
)
def test_branching_plans_scan_readings_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_read_recordings_uses_one_scan_and_no_shuffle(spark, data_dirs):
    landing_dir = unpack_to_scratch(spark, data_dirs["sf0.01"], "landing_files")
    plan = get_executed_plan(read_recordings(spark, landing_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python", plan)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "test").startswith(f"file:{checkpoint_dir}/")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
