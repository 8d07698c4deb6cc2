"""Detection of benchmark contamination in training documents using suffix arrays.

Tasks split the corpus into shards of whole documents, build a word-level suffix array for each,
and binary-search it for every suffix of every benchmark item. The corpus is never shuffled.

Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
Words are compared exactly, not by hash.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetmotion.llm.batches import (
    NON_ALPHANUMERIC,
    DictionaryEncodedTexts,
    WorkerSingleton,
    iter_batch_slices,
    split_words,
)
from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.ragged import Ragged, ranges, run_start_mask
from fleetmotion.llm.staging import restage, stage
from fleetmotion.llm.suffix_array import SuffixMatches, SuffixArray
from fleetmotion.workspace import IterationCheckpoint

CONTAMINATION_COLUMNS = (
    "n_words",
    "n_hit",
    "contaminated",
    "items",
    "spans",
    "longest_match",
)

_SPAN_FIELDS = {"start": pa.int64(), "length": pa.int64()}
_SEARCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "longest_match": pa.struct(_SPAN_FIELDS | {"item_id": pa.string()}),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"item_id": pa.string()}
    | dict.fromkeys(("length", "doc_id", "doc_start", "item_start"), pa.int64())
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the contamination search.

    A window is ``window`` consecutive words of an item; a shorter non-empty item is one window.
    A shard holds up to ``shard_bytes`` of text, or one oversized document. The benchmark is
    broadcast in blocks of at most ``block_bytes`` plus one item; each block needs a corpus scan.
    """

    window: int = 10
    shard_bytes: int = 4 * 1024 * 1024
    block_bytes: int = 8 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    keep: Collection[str] | None = None,
) -> DataFrame:
    """Search each full ``text`` for benchmark items and add ``CONTAMINATION_COLUMNS``.

    ``benchmark`` has columns ``(item_id, text)``. A word counts as a hit if a matching window
    covers it. ``spans`` holds the ``start`` and ``length``, in words, of each run of hits, and
    ``items`` holds the distinct ids of the items with a matching window, sorted as strings.
    ``longest_match`` locates the longest verbatim match with a single item that contains a full
    window; ties are broken by earliest start, then smallest id.

    Null text is treated as empty in both inputs. Items with a null id produce hits but are not
    listed. Duplicate documents are preserved, and duplicate items have no effect. ``keep`` names
    the input columns to return; by default all are returned.
    """
    passthrough = PassthroughColumns(docs, CONTAMINATION_COLUMNS, keep)
    checkpoint = IterationCheckpoint()
    search_df = passthrough.beside(
        text=F.col("text"), found=F.lit(None).cast(from_arrow_type(_SEARCH_RESULT_TYPE))
    )
    for block_index, block in enumerate(
        _iter_benchmark_blocks(benchmark, config.block_bytes)
    ):
        search_df = restage(checkpoint, search_df) if block_index else search_df
        search_df = search_df.withColumn("found", _search_block(block, config))
    n_hit = F.aggregate("spans.length", F.lit(0).cast("long"), lambda acc, x: acc + x)
    result_df = search_df.select(*passthrough.names, "found.*")
    return passthrough.restore(
        result_df.withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents whose text contains a benchmark window, leaving other rows unchanged."""
    passthrough = PassthroughColumns(docs, [])
    flagged_df = find_contamination(
        passthrough.beside(text=F.col("text")), benchmark, config
    )
    return passthrough.restore(flagged_df.where(~F.col("contaminated")))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the longest verbatim match for each item that shares a word with ``docs``.

    ``docs`` has columns ``(doc_id, text)``. Returns ``item_id`` as a string, the ``length`` in
    words, and the location of one match of that length: ``doc_id``, ``doc_start`` and
    ``item_start``. The match may be shorter than a window.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )

    def find_longest_in_block(block: WorkerSingleton) -> DataFrame:
        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_batch_slices(batch["text"], config.shard_bytes):
                    yield _find_longest_in_shard(batch[row_slice], *block.get())

        return stage(
            _select_longest_per_item(
                texts.mapInArrow(match_batches, from_arrow_schema(_MATCH_SCHEMA))
            )
        )

    block_matches = map(
        find_longest_in_block, _iter_benchmark_blocks(benchmark, config.block_bytes)
    )
    return _select_longest_per_item(reduce(DataFrame.unionByName, block_matches))


def _select_longest_per_item(matches: DataFrame) -> DataFrame:
    longest = F.max(F.struct(*_MATCH_SCHEMA.names[1:])).alias("best")
    return matches.groupBy("item_id").agg(longest).select("item_id", "best.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[WorkerSingleton]:
    """Hash-partition the benchmark and yield at least one broadcast block of item ids and words.

    Blocks are collected to the driver one at a time.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")
    ).distinct()
    item_bytes = F.zeroifnull(F.octet_length("text")) + F.zeroifnull(
        F.octet_length("item_id")
    )
    n_blocks, overflow_factor = 1, 1
    while overflow_factor:
        partition_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(partition_key).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        overflow_factor = (block_sizes.agg(F.max("load")).first()[0] or 0) // (
            block_bytes + 1
        )
        n_blocks *= 1 + overflow_factor
    for block_index in range(n_blocks):
        block = items.where(partition_key == block_index).toArrow().sort_by("item_id")
        words = split_words(block["text"].combine_chunks(), NON_ALPHANUMERIC)
        yield WorkerSingleton.copy_of(
            benchmark.sparkSession, (block["item_id"].to_pylist(), words)
        )


def _index_shard(
    texts: pa.Array, items: DictionaryEncodedTexts
) -> tuple[SuffixArray, Ragged]:
    """Return the suffix array of ``texts`` and the items re-encoded with its vocabulary."""
    shard = split_words(texts, NON_ALPHANUMERIC)
    codes = pc.index_in(items.parts, shard.parts).fill_null(-1).to_numpy()
    queries = Ragged(codes[items.codes.values], items.codes.offsets)
    return SuffixArray(shard.codes, len(shard.parts)), queries


def _search_block(block: WorkerSingleton, config: SearchConfig) -> Column:
    """Return the ``found`` column merged with this benchmark block's matches in ``text``."""

    @F.arrow_udf(from_arrow_type(_SEARCH_RESULT_TYPE))
    def search_and_merge(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_batch_slices(texts, config.shard_bytes):
            results += _search_shard(texts[row_slice], *block.get(), config.window)
        return pa.array(
            list(map(_merge_search_results, results, earlier.to_pylist())),
            _SEARCH_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return search_and_merge.asNondeterministic()("text", "found")


def _search_shard(
    texts: pa.Array,
    item_ids: list[str | None],
    items: DictionaryEncodedTexts,
    window: int,
) -> list[dict]:
    """Search a shard for benchmark items and return one ``_SEARCH_RESULT_TYPE`` record per text."""
    index, queries = _index_shard(texts, items)
    n_words = np.diff(index.starts, append=len(index.words)) - 1
    results = [
        {"n_words": n, "items": set(), "spans": [], "longest_match": None}
        for n in n_words
    ]

    # Length and item index of the longest match starting at each position in the shard.
    lengths, matched_items = np.zeros((2, len(index.words)), np.int32)
    item_indices = queries.owners
    window_sizes = np.minimum(queries.sizes, window)[item_indices]
    for matches in index.search(queries, complete_up_to=window):
        covers_window = window_sizes[matches.suffixes] <= matches.length
        low, first = np.unique(matches.low[covers_window], return_index=True)
        counts = matches.high[covers_window][first] - low
        positions = index.order[ranges(low, counts)]
        lengths[positions] = matches.length
        matched_items[positions] = np.repeat(
            item_indices[matches.suffixes[covers_window][first]], counts
        )
        is_window = window_sizes[matches.suffixes] == matches.length
        for doc_indices, suffixes in _documents_by_window(index, matches, is_window):
            matched_ids = {
                item_ids[item_index] for item_index in item_indices[suffixes]
            }
            for doc_index in doc_indices:
                results[doc_index]["items"] |= matched_ids

    starts = np.flatnonzero(lengths)
    doc_indices, offsets = index.locate(starts)
    max_ends = np.maximum.accumulate(starts + lengths[starts])
    span_start_indices = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
    for i, end in zip(
        span_start_indices,
        np.maximum.reduceat(max_ends, span_start_indices),
        strict=True,
    ):
        results[doc_indices[i]]["spans"].append(
            {"start": offsets[i], "length": end - starts[i]}
        )
    longest_first = np.lexsort((starts, -lengths[starts], doc_indices))
    for i in longest_first[run_start_mask(doc_indices[longest_first])]:
        match = {"start": offsets[i], "length": int(lengths[starts[i]])}
        results[doc_indices[i]]["longest_match"] = match | {
            "item_id": item_ids[matched_items[starts[i]]]
        }
    return results


def _documents_by_window(
    index: SuffixArray, matches: SuffixMatches, mask: np.ndarray
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield document indices and query suffixes for each distinct window selected by ``mask``."""
    suffixes_by_range: dict[tuple[int, int], list[int]] = {}
    for suffix, *bounds in np.stack(matches[1:], axis=1)[mask].tolist():
        suffixes_by_range.setdefault(tuple(bounds), []).append(suffix)
    for (low, high), suffixes in suffixes_by_range.items():
        yield np.unique(index.locate(index.order[low:high])[0]).tolist(), suffixes


def _merge_search_results(found: dict, earlier: dict | None) -> dict:
    """Merge a document's search result for one block with its result from previous blocks."""
    if earlier and earlier["spans"]:
        spans: list[dict] = []
        for span in sorted(found["spans"] + earlier["spans"], key=itemgetter("start")):
            if (
                spans
                and (offset := span["start"] - spans[-1]["start"])
                <= spans[-1]["length"]
            ):
                spans[-1]["length"] = max(spans[-1]["length"], offset + span["length"])
            else:
                spans.append(span)
        longest = min(
            filter(None, (found["longest_match"], earlier["longest_match"])),
            key=lambda m: (
                -m["length"],
                m["start"],
                m["item_id"] is None,
                m["item_id"] or "",
            ),
        )
        items = found["items"].union(earlier["items"])
        found = found | {"items": items, "spans": spans, "longest_match": longest}
    return found | {"items": sorted(found["items"] - {None})}


def _find_longest_in_shard(
    shard: pa.RecordBatch, item_ids: list[str | None], items: DictionaryEncodedTexts
) -> pa.RecordBatch:
    index, queries = _index_shard(shard["text"], items)
    item_indices = queries.owners
    lengths, positions, item_starts = np.zeros((3, len(queries)), np.int64)
    for length, suffixes, low, _ in index.search(queries):
        matched_items, first = np.unique(item_indices[suffixes], return_index=True)
        lengths[matched_items], positions[matched_items] = (
            length,
            index.order[low[first]],
        )
        item_starts[matched_items] = suffixes[first] - queries.offsets[matched_items]
    doc_indices, doc_starts = index.locate(positions)
    columns = [
        item_ids,
        lengths,
        shard["doc_id"].take(doc_indices),
        doc_starts,
        item_starts,
    ]
    return pa.record_batch(columns, schema=_MATCH_SCHEMA).filter(lengths > 0)
