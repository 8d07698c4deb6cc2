import pytest

import corpus_pipeline
from fleetmotion.llm import pii, quality_rules, url_filter
from fleetmotion.workspace import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_dataframe,
    random_text,
    records,
    with_extra_columns,
    write_data_dir,
)

ITEM = random_text(1, 30)
ORIGINAL = random_text(2, 300)
# Synthetic email address for testing.
EMAIL_ADDRESS = "someone@mail.example.com"
TEXTS = {
    100: ORIGINAL,
    101: ORIGINAL,
    102: replace_random_words(ORIGINAL, 1, 2),
    103: f"{random_text(3, 50)} {ITEM}",
    104: f"{random_text(4, 50)} {EMAIL_ADDRESS}",
    105: "spam " * 100,
    106: random_text(5, 50_000),
    None: random_text(6, 50),
} | dict(enumerate(EDGE_CASE_TEXTS))
ROWS = [
    (doc_id, text, None, None, text and len(text) or 0)
    for doc_id, text in TEXTS.items()
] * 2
EXTRA_COLUMNS = [
    "kept",
    "key",
    "component_id",
    "contaminated",
    "n_mentions",
    "ids",
    "carried_1",
]


def test_each_stage_is_applied_and_preserves_schema(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, benchmark=[(1, ITEM)])
    docs = with_extra_columns(make_dataframe(spark, "documents", ROWS), EXTRA_COLUMNS)
    input_dtypes, results = docs.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(apply_stage(spark, docs, data_dir))
        results[name] = records(docs, "doc_id")
    ids = {name: [row["doc_id"] for row in rows] for name, rows in results.items()}
    assert ids["quality_rules"][::2] == [100, 101, 102, 103, 104, 106, None]
    assert ids["jaccard_join"] == [100, 103, 104, 106, None]
    assert ids["decontamination"] == ids["pii"] == [100, 104, 106, None]
    assert set(ids["packing"]) == set(ids["pii"])
    for row in results["pii"]:
        assert (row["text"] == TEXTS[row["doc_id"]]) == (row["doc_id"] != 104)
        assert EMAIL_ADDRESS not in row["text"]
        assert row["n_chars"] == len(row["text"])
        assert [row[name] for name in EXTRA_COLUMNS] == EXTRA_COLUMNS


@pytest.mark.parametrize(("rows", "kept"), [(ROWS, {100, 104, 106, None}), ([], set())])
def test_run_packs_documents_that_pass_all_stages(spark, tmp_path, rows, kept):
    data_dir = write_data_dir(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    packed = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == kept


def test_quality_url_and_pii_stages_use_no_python_udfs(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df)

    for module in (pii, quality_rules, url_filter):
        monkeypatch.setattr(module, "stage", capture_plan)
    docs = spark.sql(
        f"SELECT 'x://{EMAIL_ADDRESS}/' AS text, text AS url, 'a' AS source"
    )
    rules = spark.sql("SELECT 'block' AS verdict, 'com' AS host, '/' AS path")
    capture_plan(pii.replace_pii(quality_rules.apply_quality_rules(docs), b"key"))
    capture_plan(url_filter.apply_url_rules(docs, rules))
    assert not [
        plan for plan in plans for word in ("Python", "Arrow", "Pandas") if word in plan
    ]
