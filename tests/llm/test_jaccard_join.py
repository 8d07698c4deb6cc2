import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetmotion.llm import jaccard_join, metric_space, neighbourhoods, plans
from fleetmotion.llm.components import find_component_roots
from fleetmotion.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from fleetmotion.llm.ragged import Ragged
from fleetmotion.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_dataframe,
    lower_ascii,
    random_text,
    stored,
    with_extra_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(sets: list[frozenset], percent: int) -> list[tuple[int, int]]:
    def is_similar(a: frozenset, b: frozenset) -> bool:
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        return 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    ]


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for pair in find_similar_pairs(sets, percent):
        merged = components[pair[0]] | components[pair[1]]
        for member in merged:
            components[member] = merged
        for node in pair:
            n_links[node] += 1
    component_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(sets[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate dense clusters, a chain of edits, and clusters differing only in a short suffix."""
    texts = [
        replace_random_words(random_text(seed, 120), 100 * seed + n, n % 4)
        for seed in range(3)
        for n in range(40)
    ]
    texts.append(random_text(9, 150))
    for step in range(60):
        texts.append(replace_random_words(texts[-1], step, 1))
    texts += [
        f"{random_text(20, 100)} {random_text(n % 9, 5 + n % 14)}" for n in range(50)
    ]
    texts += [random_text(n, 4 + n % 9, vocabulary=2) for n in range(80)]
    random.Random(0).shuffle(texts)
    return texts


def test_edge_case_rows_match_brute_force(spark):
    long_text = random_text(1, 150_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "TWO\nwords",
                long_text,
                replace_random_words(long_text, 1, 50),
            ]
        )
    ]
    rows += [
        rows[4],
        (None, "one"),
        (None, "alone"),
        (None, None),
        (4, "another"),
        (-1, "ONE"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, "documents", rows), ["set_hash", "N_LINKS", "a.b", "a.b"]
    )
    result = find_jaccard_components(docs, SimilarityConfig(4, 0.85))
    assert result.columns[5:] == [
        "set_hash",
        "a.b",
        "a.b",
        "n_shingles",
        "component_id",
        "n_links",
    ]
    actual = result.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_same_rows(actual, brute_force(rows, 4, 85))


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 23).split()
    other_words = random_text(2, 24).split()
    texts = [
        " ".join(part) for part in (words, words[:20], other_words, other_words[:20])
    ]
    result = find_jaccard_components(
        documents(spark, texts), SimilarityConfig(4, 0.85), keep=[]
    )
    assert_same_rows(result, [(20, 0, 1), (17, 0, 1), (21, 2, 0), (17, 3, 0)])


def test_finds_all_links_when_buckets_share_a_task(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_MAX_TASKS", 5)
    texts = make_near_duplicate_texts()
    result = find_jaccard_components(
        documents(spark, texts), SimilarityConfig(4, 0.85), keep=["doc_id"]
    )
    assert_same_rows(result, brute_force([*enumerate(texts)], 4, 85))


@pytest.mark.parametrize("count_links", [True, False])
def test_oversized_regions_match_brute_force(spark, monkeypatch, count_links):
    monkeypatch.setattr(neighbourhoods, "_SAMPLE_SHARE", 0.15)
    texts = make_near_duplicate_texts()
    result = find_jaccard_components(
        documents(spark, texts), SimilarityConfig(4, 0.85, 6_000), count_links
    )
    expected = [
        row[: 3 + count_links] for row in brute_force([*enumerate(texts)], 4, 85)
    ]
    assert_same_rows(result.drop("text", "lang", "source", "n_chars"), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_skips_pairwise_comparison_within_large_cluster_core(
    spark, monkeypatch, count_links
):
    tile_row_counts = []
    original_tiles = jaccard_join._tiles

    def spy_on_tiles(members, capacity):
        tile_row_counts.append(original_tiles(members, capacity).count())
        return original_tiles(members, capacity)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    texts = [f"{random_text(1, 150)} {n}" for n in range(3_000)] + [
        replace_random_words(random_text(1, 150), 1, 2)
    ]
    docs = documents(spark, texts)
    result = find_jaccard_components(
        docs, SimilarityConfig(4, 0.85, 50_000), count_links, keep=[]
    )
    assert_same_rows(
        result.drop("n_shingles"), [(0, 3_000)[: 1 + count_links]] * len(texts)
    )
    assert sum(tile_row_counts) < 2 * len(texts)


def test_voronoi_partitioning_without_prefilter_finds_each_link_once(
    spark, monkeypatch
):
    depths, original_cells = [], jaccard_join._cells
    monkeypatch.setattr(
        jaccard_join, "_cells", lambda m, d: depths.append(d) or original_cells(m, d)
    )
    texts = [text for text in make_near_duplicate_texts() if len(text) > 100]
    docs = documents(spark, texts)
    result = find_jaccard_components(
        docs, SimilarityConfig(4, 0.85, 15_000, prefilter=False), keep=["doc_id"]
    )
    assert_same_rows(result, brute_force([*enumerate(texts)], 4, 85))
    assert len(depths) > 1


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_local_join_finds_each_link_once(percent):
    texts = [text for text in make_near_duplicate_texts() if len(text) > 100]
    empty_markers = Ragged(np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    sets = shingle_sets(pa.array(texts), 3)
    batches = metric_space.find_region_links(
        sets, empty_markers, Fraction(percent, 100)
    )
    pairs = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(pairs) == find_similar_pairs(
        [shingles(text, 3) for text in texts], percent
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    roots = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 500) for n in (*range(501, 600), 999)),
    ]
    assert_same_rows(roots, expected)


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (2, "other"),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        make_dataframe(spark, "documents", [*rows, (5, None)])
    )
    expected = [(2, text), (2, "other"), (4, None), (5, None)]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_table_has_no_components(spark):
    assert find_jaccard_components(documents(spark, [])).count() == 0


def test_plan_matches_brute_force(spark, sample_dir):
    expected = brute_force(stored(sample_dir, "documents"), 4, 85)
    assert_same_rows(plans.near_duplicate_components(spark, sample_dir), expected)
