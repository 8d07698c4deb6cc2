"""Tests that evaluate trained models on held-out data or against a reference computation."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetmotion.functions.clock import SECOND_US, epoch_micros
from fleetmotion.learning import hidden_states, supervised, unsupervised
from fleetmotion.learning.discriminant import fit_discriminant
from fleetmotion.operators.buckets import bucket_means
from fleetmotion.operators.timeline import Timeline
from fleetmotion.plans import models
from fleetmotion.plans.common_sql import SECOND_START, TIMED_READINGS, bucket_means_sql
from fleetmotion.schemas import CHANNELS
from fleetmotion.sources.archive import read_readings
from tests.support import assert_same_rows, reading, make_readings_df, rows_of, run_sql

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sf0.01"])


def held_out(predictions, target_col: str) -> pd.DataFrame:
    return (
        predictions.where(f"held_out AND {target_col} IS NOT NULL")
        .toArrow()
        .to_pandas()
    )


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = (y_true == 1).sum()
    negatives = (y_true == 0).sum()
    concordant_pairs = (
        y_score.rank()[y_true == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def get_complete_buckets(data_dir: str) -> dict[tuple, tuple]:
    rows = rows_of(
        run_sql(data_dir, f"SELECT * EXCLUDE (n_readings) FROM {bucket_means_sql()}")
    )
    return {row[:3]: row[3:] for row in rows if None not in row[3:]}


@pytest.mark.parametrize(("data", "least"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_driving_style_auc_on_held_out_recordings(spark, data_dirs, data, least):
    scored = held_out(models.learn_driving_style(spark, data_dirs[data]), "harsh")
    assert area_under_curve(scored.harsh, scored.score) >= least


@pytest.mark.parametrize(("data", "least"), [("sf0.01", 0.55), ("sf0.1", 0.75)])
def test_event_type_accuracy_on_held_out_recordings(spark, data_dirs, data, least):
    scored = held_out(models.learn_event_type(spark, data_dirs[data]), "event_type")
    assert (scored.event_type == scored.predicted_type).mean() >= least


def test_manoeuvre_detector_auc_on_held_out_seconds(spark, data_dirs):
    scored = held_out(
        models.learn_manoeuvre_detector(spark, data_dirs["sf0.01"]), "manoeuvre"
    )
    assert area_under_curve(scored.manoeuvre, scored.score) >= 0.9


@pytest.mark.parametrize(
    "learn", [supervised.score_driving_style, supervised.detect_manoeuvres]
)
def test_held_out_labels_do_not_leak_into_scores(spark, data_dirs, learn):
    cutoff = datetime(2019, 2, 20)
    readings = read_readings(spark, data_dirs["sf0.001"]).dropna(
        subset=["timestamp_us"]
    )
    is_held_out = F.col("timestamp_us") >= epoch_micros(cutoff)
    relabelled = readings.withColumns(
        {
            name: F.when(is_held_out, "harsh_lie").otherwise(F.col(name))
            for name in ("event_type", "label")
        }
    )
    baseline, perturbed = (
        learn(df, cutoff).drop("harsh", "manoeuvre") for df in (readings, relabelled)
    )
    assert_same_rows(baseline, perturbed, 1e-6)


@pytest.mark.parametrize(
    ("plan", "keys"),
    [
        (models.learn_driving_style, "recording_id"),
        (models.learn_event_type, "recording_id"),
        (
            models.learn_manoeuvre_detector,
            f"recording_id, {SECOND_START} AS date_timestamp",
        ),
        (
            models.learn_hidden_motion_states,
            f"recording_id, {SECOND_START} AS date_timestamp",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_null_or_invalid_values_do_not_drop_rows(spark, data_dirs, plan, keys):
    result = plan(spark, data_dirs["awkward"]).toArrow()
    expected = run_sql(
        data_dirs["awkward"], f"SELECT DISTINCT {keys} FROM {TIMED_READINGS}"
    )
    assert_same_rows(result.select(expected.column_names), expected)
    for prediction in result.columns[-1].to_pylist():
        assert isinstance(prediction, str) or 0 <= prediction <= 1


@parametrize_datasets
def test_regimes_form_compact_clusters(spark, data_dirs, data):
    means = get_complete_buckets(data_dirs[data])
    clustered = models.cluster_motion_regimes(spark, data_dirs[data])
    regimes = {row[:3]: row[3] for row in rows_of(clustered)}
    assert regimes.keys() == means.keys()
    assert set(regimes.values()) <= set(range(8))
    points = np.array(list(means.values()))
    points = (points - points.mean(0)) / points.std(0, ddof=1)
    _, cluster_ids = np.unique([regimes[key] for key in means], return_inverse=True)
    centroids = np.array(
        [
            points[cluster_ids == regime].mean(0)
            for regime in range(cluster_ids.max() + 1)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (sq_distances.argmin(1) == cluster_ids).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.6 * (points**2).sum()
    )


@parametrize_datasets
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dirs, data):
    means = get_complete_buckets(data_dirs[data])
    expected = []
    for event_type in {key[1] for key in means}:
        keys = [key for key in means if key[1] == event_type]
        points, scores = np.array([means[key] for key in keys]), [None] * len(keys)
        if len(keys) >= 30:
            centred = points - points.mean(0)
            scores = (
                (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(1).tolist()
            )
        expected += [(*key, score) for key, score in zip(keys, scores, strict=True)]
    assert_same_rows(models.score_anomalous_seconds(spark, data_dirs[data]), expected)


def test_anomaly_score_is_null_for_constant_or_collinear_channels(spark):
    rng, rows = random.Random(7), []
    for second in range(40):
        values = {name: rng.random() for name in CHANNELS}
        overrides = {
            "sound": {},
            "constant": {"accel_z": 0.1},
            "twin": {"accel_z": values["accel_x"]},
        }
        rows += [
            reading(second * SECOND_US, event_type=k, **values | v)
            for k, v in overrides.items()
        ]
    scored = unsupervised.score_anomalies(bucket_means(make_readings_df(spark, rows)))
    totals = dict(rows_of(scored.groupBy("event_type").sum("score")))
    assert totals == {"sound": pytest.approx(6 * 39), "constant": None, "twin": None}


def test_hidden_states_recover_known_sequence_without_spurious_transitions(
    spark, monkeypatch, caplog
):
    rng, true_states, rows = random.Random(8), [], []
    while len(true_states) < 900:
        true_states += [rng.choice(list(hidden_states.FIRST_GUESS))] * rng.randint(
            5, 12
        )
    for second, state in enumerate(true_states):
        accel, yaw = (
            rng.gauss(0.1 * mean, 0.045) for mean in hidden_states.FIRST_GUESS[state]
        )
        glitch = {0: {"gyro_yaw": 0.6}, 1: {"accel_x": None}}.get(second % 97, {})
        observation = {"accel_x": 0.3 + accel, "gyro_yaw": yaw} | glitch
        rows.append(reading(second * SECOND_US, **observation))
    chunks = hidden_states.build_observation_chunks(make_readings_df(spark, rows))
    model = hidden_states.fit_states(chunks)
    decoded = hidden_states.decode_states(chunks, model)
    states = [row.state for row in decoded.orderBy("date_timestamp").collect()]
    assert np.mean(np.array(states) == true_states) > 0.95
    assert not any(
        a == c != b for a, b, c in zip(states, states[1:], states[2:], strict=False)
    )

    monkeypatch.setattr(
        hidden_states, "CHUNKS", Timeline(["recording_id"], "second", 10**6)
    )
    unchunked = hidden_states.build_observation_chunks(make_readings_df(spark, rows))
    assert_same_rows(decoded, hidden_states.decode_states(unchunked, model))
    assert "settled" not in caplog.text
    hidden_states.fit_states(chunks, max_passes=1, tolerance=0)
    assert "not settled after 1 passes" in caplog.text


def test_class_count_is_limited_only_by_max_examples(spark):
    examples = spark.range(1_500).selectExpr(
        "string(id) AS kind", "array(double(id)) AS features"
    )
    model = fit_discriminant(examples, "kind", max_examples=1_500)
    features = pa.array([[float(n)] for n in range(1_500)])
    assert model.likeliest(features).to_pylist() == [str(n) for n in range(1_500)]
    assert len(fit_discriminant(examples, "kind", max_examples=100).classes) == 100
