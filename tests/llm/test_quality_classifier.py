import zlib

import numpy as np
import pytest

from fleetmotion.llm import plans, pu_learning
from fleetmotion.llm.quality_classifier import fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    stored,
    with_extra_columns,
    write_data_dir,
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text."""
    words = random_text(seed, 60).split()
    return [" ### ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    positives = documents(
        spark, [random_text(n, 40 + n % 90) for n in range(1_000, 2_000)]
    )
    corpus = [
        random_text(n, 40 + n % 90) if n % 10 < 7 else junk(n) for n in range(1_000)
    ]
    return fit_quality_model(positives, documents(spark, corpus), max_examples=600)


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_pu_learning_recovers_class_prior_and_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4_000) < prior
    positive, mixed = (
        np.column_stack(
            [rng.normal(size=(4_000, 2)) + 4 * shift[:, None] - 2, np.ones(4_000)]
        )
        for shift in (np.ones(4_000), is_positive)
    )
    penalty = np.array([1e-4, 1e-4, 0])
    # Skew the sample on purpose: the prior must be estimated from the full unlabelled dataset.
    skewed = np.vstack([mixed[is_positive][:300], mixed[~is_positive][:300]])
    unlabelled = pu_learning.UnlabelledDataset(
        lambda terms_fn: terms_fn(mixed).mean(axis=0), skewed
    )
    estimate = pu_learning.estimate_prior(positive, unlabelled, penalty)
    unlabelled = unlabelled._replace(sample=mixed[:1_000])
    weights = pu_learning.fit_non_negative_pu(positive, unlabelled, estimate, penalty)
    assert estimate == pytest.approx(prior, abs=0.04)
    assert np.mean((mixed @ weights >= 0) == is_positive) > 0.98


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    texts = [random_text(n, 70) if n % 2 else junk(n) for n in range(5_000, 5_100)]
    scored = records(model.score(documents(spark, texts)), "doc_id")
    assert model.prior == pytest.approx(0.7, abs=0.07)
    assert sum(row["predicted"] == row["doc_id"] % 2 for row in scored) >= 97


def test_edge_case_scores_are_bounded_and_deterministic(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 500_000)]
    docs = with_extra_columns(
        documents(spark, texts * 2), ["score", "predicted", "draw"]
    )
    scores = [row["score"] for row in records(model.score(docs), "doc_id")]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(texts)] == scores[len(texts) :]
    assert scores[0] == scores[1]


def test_model_without_positive_examples_returns_neutral_score(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, ["a text"])
    untrained_model = fit_quality_model(empty_docs, single_doc)
    assert untrained_model.score(single_doc).select("score", "predicted").collect() == [
        (0.5, 1)
    ]
    assert untrained_model.score(empty_docs).collect() == []
    assert (
        0
        <= fit_quality_model(single_doc, single_doc).score(single_doc).first().score
        <= 1
    )


def test_plan_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(stored(sample_dir, "labels"))
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    scored = records(plans.quality_scores(spark, sample_dir), "doc_id")
    assert {row["doc_id"] for row in scored if row["held_out"]} & set(
        labels
    ) == held_out
    for label in (0, 1):
        class_rows = [
            r
            for r in scored
            if r["doc_id"] in held_out and labels[r["doc_id"]] == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) > 0.9

    flipped = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    texts = [row[:2] for row in stored(sample_dir, "documents")]
    data_dir = write_data_dir(
        tmp_path, documents=texts, labels=[*flipped * 2, (None, 1), (0, None)]
    )
    assert records(plans.quality_scores(spark, data_dir), "doc_id") == scored
