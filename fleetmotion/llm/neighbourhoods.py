"""Initial regions for the Jaccard join: groups of sets such that linked sets share a group.

Unrelated texts are all at distance 1 from any pivot, so the triangle inequality cannot separate
them. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) can, with no false negatives. Shingles
are ordered globally, rarest first. A set of ``n`` shingles shares at least ``ceil(t n)`` with any
match, so the two have one in common among the first ``n - ceil(t n) + 1`` of each. Every shingle
that occurs in several sets is labelled with the minimum hash of those sets, and a set is assigned
to the neighbourhood of each label in its prefix. A set whose prefix has no shared shingles is not
assigned to any.

Shingles are ordered by frequency class and then label, so that a cluster of near duplicates mostly
falls under a single label. The order affects performance, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetmotion.llm.batches import WorkerSingleton, iter_batch_slices, encode_utf8
from fleetmotion.llm.ragged import Ragged, run_start_mask
from fleetmotion.llm.shingles import shingle_sets
from fleetmotion.llm.staging import stage

# Shingles that are frequent in a sample sort last and are never shuffled.
_SAMPLE_SHARE = 0.01
_MIN_SAMPLE_COUNT = 4
_MAX_COMMON_SHINGLES = 1 << 18
# All other shingles are counted over the whole corpus, in hash buckets of about this size.
_BUCKET_POSTINGS = 2_000_000
_MIN_BUCKETS = 64
# If the bucket count exceeds both this and the shuffle partition count, tasks get several buckets.
_MAX_TASKS = 4_096

_PROFILE = pa.struct(
    dict.fromkeys(("set_hash", "set_check", "n_shingles", "n_rare"), pa.int64())
    | {"common_labels": pa.list_(pa.int64())}
)
_POSTINGS = pa.schema(
    {"bucket": pa.int32(), "keys": pa.binary(), "set_hashes": pa.binary()}
)
_SHARED = pa.schema(
    dict.fromkeys(("set_hash", "rank", "label", "n_shared"), pa.int64())
)


@dataclass(frozen=True)
class _CommonShingles:
    """The common shingles in global order, with their labels."""

    shingles: np.ndarray
    labels: np.ndarray

    def places(self, sets: Ragged) -> np.ndarray:
        """Return the index in ``shingles`` of each shingle in ``sets``, or -1 if it is rare."""
        return (
            pc.index_in(pa.array(sets.values), pa.array(self.shingles))
            .fill_null(-1)
            .to_numpy()
        )


class Neighbourhoods:
    """Computes the global shingle order and neighbourhood labels for a DataFrame of ``text``."""

    def __init__(self, texts: DataFrame, width: int, threshold: Fraction):
        self._texts = texts
        self._width = width
        self._threshold = threshold
        common, n_postings = _sample_common_shingles(texts, width)
        self._common = WorkerSingleton.copy_of(texts.sparkSession, common)
        self._buckets = max(_MIN_BUCKETS, n_postings // _BUCKET_POSTINGS)

    def profile(self, text: Column) -> Column:
        """Return a struct describing a text's shingle set, keyed by ``(set_hash, set_check)``."""
        width = self._width
        threshold = self._threshold
        common = self._common

        @F.arrow_udf(from_arrow_type(_PROFILE))
        def compute_profiles(texts: pa.Array) -> pa.Array:
            chunks = (
                shingle_sets(texts[rows], width) for rows in iter_batch_slices(texts)
            )
            return pa.concat_arrays(
                [_profile_sets(chunk, common.get(), threshold) for chunk in chunks]
            )

        return compute_profiles(text)

    def labels(self, sets: DataFrame) -> DataFrame:
        """Return distinct ``(set_id, label)`` rows, given the distinct profiles and their ids."""
        width = self._width
        common = self._common
        n_buckets = self._buckets

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_batch_slices(batch["text"]):
                    yield _build_postings(
                        shingle_sets(batch["text"][rows], width),
                        common.get(),
                        n_buckets,
                    )

        shuffle_partitions = int(
            self._texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shared_counts = (
            self._texts.mapInArrow(emit_postings, from_arrow_schema(_POSTINGS))
            .repartitionById(
                min(n_buckets, max(_MAX_TASKS, shuffle_partitions)), "bucket"
            )
            .groupBy("bucket")
            .applyInArrow(_count_shared_shingles, from_arrow_schema(_SHARED))
        )
        suffix_window = Window.partitionBy("set_hash").orderBy(
            F.desc("rank"), F.desc("label")
        )
        n_preceding = F.col("n_rare") - F.col("n_from_here")
        in_prefix = _in_prefix(n_preceding, F.col("n_shingles"), self._threshold)
        rare_labels = (
            shared_counts.withColumn(
                "n_from_here", F.sum("n_shared").over(suffix_window)
            )
            .join(sets, "set_hash")
            .where(in_prefix)
            .select("set_id", "label")
        )
        return rare_labels.union(
            sets.select("set_id", F.explode("common_labels"))
        ).distinct()


def _in_prefix[T](before: T, size: T, threshold: Fraction) -> T:
    """Check if a set can still reach the threshold with its first ``before`` shingles unshared."""
    return (size - before) * threshold.denominator >= size * threshold.numerator


def _fingerprints(sets: Ragged) -> np.ndarray:
    """Return a 128-bit hash of each set as two int64 columns."""
    digests = b"".join(map(xxhash.xxh3_128_digest, sets.rows()))
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _sample_common_shingles(
    texts: DataFrame, width: int
) -> tuple[_CommonShingles, int]:
    """Sample the corpus to find the common shingles and estimate the total size of all sets.

    Each common shingle makes up at least ``1 / _MAX_COMMON_SHINGLES`` of the sample, which bounds
    their number.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                sets = shingle_sets(batch["text"][rows], width)
                yield pa.record_batch(
                    {"label": _fingerprints(sets)[:, 0], "set": sets.to_arrow()}
                )

    sample = texts.sample(_SAMPLE_SHARE, seed=0)
    sets = stage(sample.mapInArrow(shingle_batches, "label long, set array<long>"))
    n_sampled_shingles = sets.agg(F.sum(F.size("set"))).first()[0] or 0
    common_table = (
        sets.select("label", F.explode("set").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("label").alias("label"))
        .where(
            F.col("n")
            >= max(_MIN_SAMPLE_COUNT, n_sampled_shingles / _MAX_COMMON_SHINGLES)
        )
        .select("shingle", "label", F.floor(F.log2("n")).alias("rank"))
        .toArrow()
        .sort_by([("rank", "ascending"), ("label", "ascending")])
    )
    common = _CommonShingles(
        common_table["shingle"].to_numpy(), common_table["label"].to_numpy()
    )
    return common, round(n_sampled_shingles / _SAMPLE_SHARE)


def _profile_sets(
    sets: Ragged, common: _CommonShingles, threshold: Fraction
) -> pa.StructArray:
    positions = Ragged(common.places(sets), sets.offsets)
    rare = sets.where(positions.values < 0)
    # Shingles with equal posting keys count once, which can only lengthen the prefix.
    n_rare = rare.where(run_start_mask(_posting_keys(rare.values), rare.owners)).sizes
    labels = [[] for _ in range(len(sets))]
    sizes = sets.sizes
    mostly_common_rows = np.flatnonzero(_in_prefix(n_rare, sizes, threshold))
    for row, row_positions in zip(
        mostly_common_rows, positions.take(mostly_common_rows).rows(), strict=True
    ):
        common_positions = np.sort(row_positions[row_positions >= 0])
        prefix = common_positions[
            _in_prefix(
                n_rare[row] + np.arange(len(common_positions)), sizes[row], threshold
            )
        ]
        labels[row] = np.unique(common.labels[prefix]).tolist()
    columns = [
        *_fingerprints(sets).T,
        sizes,
        n_rare,
        pa.array(labels, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PROFILE))


def _posting_keys(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's 32-bit key within its bucket. Collisions inflate frequencies."""
    return (shingles >> 32).astype(np.int32)


def _build_postings(
    sets: Ragged, common: _CommonShingles, n_buckets: int
) -> pa.RecordBatch:
    """Deduplicate ``sets`` and pack the postings of their rare shingles into one row per bucket."""
    set_hashes, distinct_indices = np.unique(
        _fingerprints(sets)[:, 0], return_index=True
    )
    sets = sets.take(distinct_indices)
    rare = sets.where(common.places(sets) < 0)
    buckets = ((rare.values & 0xFFFFFFFF) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = [
        [
            row.tobytes()
            for row in Ragged(values[order], np.append(starts, len(order))).rows()
        ]
        for values in (_posting_keys(rare.values), set_hashes[rare.owners])
    ]
    return pa.record_batch(
        [buckets[order[starts]].astype(np.int32), *packed], schema=_POSTINGS
    )


def _count_shared_shingles(postings: pa.Table) -> pa.Table:
    """Count the shingles that each set shares with other sets, by frequency class and label."""
    keys = encode_utf8(postings["keys"].combine_chunks()).values.view(np.int32)
    set_hashes = encode_utf8(postings["set_hashes"].combine_chunks()).values.view(
        np.int64
    )
    by_key = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    is_run_start = run_start_mask(by_key >> 32)
    repeated_indices = (
        by_key[~(is_run_start & np.append(is_run_start[1:], True))] & 0xFFFFFFFF
    )
    repeated_indices = repeated_indices[
        np.lexsort((set_hashes[repeated_indices], keys[repeated_indices]))
    ]
    distinct_indices = repeated_indices[
        run_start_mask(keys[repeated_indices], set_hashes[repeated_indices])
    ]
    keys = keys[distinct_indices]
    set_hashes = set_hashes[distinct_indices]
    starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(starts, append=len(keys))
    rank = np.repeat(np.ceil(np.log2(counts)).astype(np.int64), counts)
    shared = pa.table(
        [set_hashes, rank, np.repeat(set_hashes[starts], counts)], _SHARED.names[:3]
    )
    grouped = shared.filter(rank > 0).group_by(shared.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(_SHARED.names)
