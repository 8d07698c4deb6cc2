"""Utilities for processing Arrow batches of text in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from fleetmotion.llm.ragged import Ragged, sizes_to_offsets

# Bytes of text a task processes at once. Intermediate arrays use tens of times as much memory.
MAX_SLICE_BYTES = 2 * 1024 * 1024

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``; an oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def encode_utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


@dataclass(frozen=True)
class DictionaryEncodedTexts:
    """Split texts, stored as a dictionary of distinct parts and one row of indices per text."""

    parts: pa.LargeBinaryArray
    codes: Ragged

    def hashed(self) -> Ragged:
        """Return the 64-bit hashes of each text's parts."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.parts.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(digests, np.uint64, len(self.parts))
        return Ragged(hashes[self.codes.values], self.codes.offsets)


def split_words(texts: pa.Array, separators: bytes) -> DictionaryEncodedTexts:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    encoded = encode_utf8(texts)
    data = encoded.values.tobytes()
    is_word_byte = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[encoded.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    return _dictionary_encode(
        word_bytes,
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, encoded.offsets),
    )


def split_at_boundaries(
    texts: pa.Array, can_split: np.ndarray
) -> DictionaryEncodedTexts:
    """Split texts losslessly between bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true."""
    encoded = encode_utf8(texts)
    data = encoded.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[encoded.offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        data, part_offsets, np.searchsorted(part_offsets, encoded.offsets)
    )


def _dictionary_encode(
    data: bytes | np.ndarray, part_offsets: np.ndarray, text_offsets: np.ndarray
) -> DictionaryEncodedTexts:
    buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(
        pa.large_binary(), len(part_offsets) - 1, buffers
    ).dictionary_encode()
    return DictionaryEncodedTexts(
        parts.dictionary, Ragged(parts.indices.to_numpy(), text_offsets)
    )


class BatchCache:
    """A cache that computes misses in bulk and evicts the newest entries when over ``capacity``.

    Frequent keys tend to appear first, so LIFO eviction retains them with no bookkeeping on a hit.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._known: dict[bytes, Any] = {}

    def look_up(self, keys: pa.Array) -> list:
        key_list = keys.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, key_list))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        computed = self._compute([key_list[i] for i in miss_indices])
        for i, result in zip(miss_indices, computed, strict=True):
            results[i] = result
            # Skip long keys: they rarely recur and would make memory usage unbounded.
            if len(key_list[i]) <= 64:
                self._known[key_list[i]] = result
        if len(self._known) > self._capacity:
            while len(self._known) > self._capacity * 3 // 4:
                self._known.popitem()
        return results


class WorkerSingleton[T]:
    """An object lazily initialised from broadcast bytes, once per Python worker."""

    def __init__(
        self, spark: SparkSession, source: bytes, factory: Callable[[bytes], T]
    ):
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    @classmethod
    def copy_of(cls, spark: SparkSession, value: T) -> "PerWorker[T]":
        """Broadcast ``value`` using cloudpickle.

        Unlike a plain broadcast, this also serialises class definitions, which executors may lack.
        """
        return cls(spark, cloudpickle.dumps(value), cloudpickle.loads)

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
