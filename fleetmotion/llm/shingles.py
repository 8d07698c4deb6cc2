"""Convert documents to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa

from fleetmotion.llm.batches import WHITESPACE, split_words
from fleetmotion.llm.ragged import Ragged, sizes_to_offsets, ranges, run_start_mask

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    return shingles_from_word_hashes(split_words(texts, WHITESPACE).hashed(), width)


def shingles_from_word_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Compute ``shingle_sets`` from each text's precomputed word hashes."""
    starts = word_hashes.offsets[:-1] + np.arange(len(word_hashes)) * width
    padded = np.zeros(
        len(word_hashes.values) + (len(word_hashes) + 1) * width, np.uint64
    )
    padded[ranges(starts, word_hashes.sizes)] = word_hashes.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> np.uint64(32)
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    counts = np.maximum(word_hashes.sizes - width + 1, np.minimum(word_hashes.sizes, 1))
    shingles = Ragged(
        hashes.view(np.int64)[ranges(starts, counts)], sizes_to_offsets(counts)
    )
    for row in shingles.rows():
        row.sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners))
