import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetmotion.llm.__main__ import main
from fleetmotion.llm.batches import BatchCache
from fleetmotion.llm.token_counts import (
    BpeTokenCounter,
    count_merges,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    stored,
    with_extra_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_proto=piece_model)


@pytest.fixture(scope="module")
def counter(piece_model):
    return BpeTokenCounter(piece_model)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 0, "cd": 1, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" ▁\r\n\tthein.;)é1漢🚚"), min_size=1))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(t)) for t in texts
    ]


def test_counts_match_sentencepiece_for_edge_case_rows(spark, piece_model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 500_000), "th" * 50_000]),
        (None, "x"),
        (None, "x"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, "documents", rows), ["n_tokens", "carried_0"]
    )
    actual = with_token_counts(docs, piece_model).select(
        "doc_id", "carried_0", "n_tokens"
    )
    assert_same_rows(
        actual, [(i, "carried_0", len(library.encode(t or ""))) for i, t in rows]
    )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert with_token_counts(documents(spark, []), piece_model).collect() == []


def test_cache_returns_correct_values_after_eviction():
    cache = BatchCache(lambda keys: [len(key) for key in keys], capacity=4)
    for _ in range(2):
        assert cache.look_up(pa.array([b"x" * n for n in range(70)])) == list(range(70))


def test_cli_token_counts_match_sentencepiece(spark, sample_dir, library, tmp_path):
    token_counts = [
        (i, t, len(library.encode(t))) for i, t, *_ in stored(sample_dir, "documents")
    ]
    expected = [(i, len(text.encode()), n, n > 4096) for i, text, n in token_counts]
    main(["token_counts", sample_dir, str(tmp_path / "counts")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), expected)
