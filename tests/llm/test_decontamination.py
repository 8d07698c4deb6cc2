import hashlib
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmotion.llm import plans
from fleetmotion.llm.decontamination import (
    SearchConfig,
    find_contamination,
    find_longest_matches,
)
from fleetmotion.llm.ragged import Ragged, sizes_to_offsets
from fleetmotion.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    lower_ascii,
    random_text,
    records,
    stored,
    with_extra_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [(n, random_text(n, 6 + 2 * n, vocabulary=2)) for n in range(12)]
BENCHMARK_ITEMS += [
    (20, None),
    (21, "?!"),
    (22, "TWO words"),
    (23, "école"),
    (None, "one"),
    BENCHMARK_ITEMS[3],
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(50 + n, 3 * n, vocabulary=2) for n in range(60)),
    "a " * 300,
]


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def common_prefix_length(left: tuple, right: tuple) -> int:
    mismatches = (
        n for n, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))


def brute_force(texts: list[str | None], items: list[tuple]) -> list[dict]:
    ngrams = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngrams.setdefault(words[start : start + 10], []).append(
                (item_id, words[start:])
            )
    results = []
    sizes = {len(ngram) for ngram in ngrams}
    for words in map(words_of, texts):
        matches = [
            (
                -common_prefix_length(words[start:], suffix),
                start,
                item_id is None,
                str(item_id),
                size,
            )
            for size in sizes
            for start in range(len(words) - size + 1)
            for item_id, suffix in ngrams.get(words[start : start + size], ())
        ]
        hits = {
            start + offset for _, start, _, _, size in matches for offset in range(size)
        }
        neg_length, start, id_is_null, item_id, _ = min(matches, default=[0] * 5)
        longest = {
            "start": start,
            "length": -neg_length,
            "item_id": None if id_is_null else item_id,
        }
        ids = sorted(
            {item_id for _, _, id_is_null, item_id, _ in matches if not id_is_null}
        )
        results.append(
            dict(words=words, hit=hits, items=ids, longest=longest if hits else None)
        )
    return results


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.lists(st.integers(0, 1), max_size=150), min_size=1, max_size=4)
)
def test_suffixes_are_sorted(texts):
    texts = texts * 2
    codes = Ragged(
        np.array(sum(texts, []), np.int32),
        sizes_to_offsets([len(text) for text in texts]),
    )
    index = SuffixArray(codes, 2)
    words = index.words.tolist()
    assert index.order.tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=500, block_bytes=200)]
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, search):
    docs = with_extra_columns(documents(spark, TEXTS), ["found", "items"])
    result = records(
        find_contamination(
            docs, make_dataframe(spark, "benchmark", BENCHMARK_ITEMS), search
        ),
        "doc_id",
    )
    for row, expected in zip(result, brute_force(TEXTS, BENCHMARK_ITEMS), strict=True):
        positions = [
            span["start"] + n for span in row["spans"] for n in range(span["length"])
        ]
        assert positions == sorted(expected["hit"])
        assert len(row["spans"]) == len(
            [pos for pos in positions if pos - 1 not in expected["hit"]]
        )
        assert (row["n_words"], row["n_hit"]) == (
            len(expected["words"]),
            len(positions),
        )
        assert (row["items"], row["longest_match"]) == (
            expected["items"],
            expected["longest"],
        )
        assert (row["contaminated"], row["found"]) == (bool(positions), "found")


def test_multi_block_search_retains_only_one_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    benchmark = make_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    result = find_contamination(
        documents(spark, TEXTS), benchmark, SearchConfig(block_bytes=120)
    )
    assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert result.count() == len(TEXTS)


def test_ngram_matches_at_end_of_long_document_but_not_across_documents(spark):
    item = random_text(1, 3_000)
    halves = [" ".join(item.split()[start : start + 9]) for start in (0, 9)]
    rows = [
        (0, halves[0]),
        (1, halves[1]),
        *[(None, f"{random_text(2, 900_000)} {item}")] * 2,
    ]
    benchmark = make_dataframe(spark, "benchmark", [(1, item)])
    result = find_contamination(make_dataframe(spark, "documents", rows), benchmark)
    expected = [(0, None), (0, None), (3_000, 900_000), (3_000, 900_000)]
    assert_same_rows(result.select("n_hit", "longest_match.start"), expected)


def test_finds_longest_match_and_offsets_per_item(spark):
    benchmark = make_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    search = SearchConfig(shard_bytes=900, block_bytes=300)
    result = records(
        find_longest_matches(documents(spark, TEXTS), benchmark, search), "item_id"
    )
    items = {
        None if item_id is None else str(item_id): words_of(text)
        for item_id, text in BENCHMARK_ITEMS
    }
    corpus = " \n ".join(" ".join(words_of(text)) for text in TEXTS).join("  ")
    assert {row["item_id"] for row in result} == set(items) - {"20", "21"}
    for row in result:
        item, length = items[row["item_id"]], row["length"]
        doc_suffix = words_of(TEXTS[row["doc_id"]])[row["doc_start"] :]
        assert common_prefix_length(doc_suffix, item[row["item_start"] :]) == length
        longer_ngrams = (
            item[start : start + length + 1] for start in range(len(item) - length)
        )
        assert not any(f" {' '.join(words)} " in corpus for words in longer_ngrams)


def test_empty_tables(spark):
    benchmark = make_dataframe(spark, "benchmark", BENCHMARK_ITEMS)
    empty_benchmark = make_dataframe(spark, "benchmark", [])
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result = find_contamination(documents(spark, ["a b", None]), empty_benchmark)
    assert_same_rows(result.select("n_words", "contaminated"), [(2, False), (0, False)])


def test_plan_matches_brute_force(spark, sample_dir):
    ids, texts, *_ = zip(*stored(sample_dir, "documents"), strict=True)
    expected = []
    for doc_id, reference in zip(
        ids, brute_force(texts, stored(sample_dir, "benchmark")), strict=True
    ):
        digest = hashlib.sha256(",".join(reference["items"]).encode()).hexdigest()
        sizes = [len(reference[name]) for name in ("words", "hit", "items")]
        expected.append((doc_id, *sizes, digest, bool(reference["hit"])))
    result = plans.benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(result.select(result.columns[:6]), expected)
