"""Document-level text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from fleetmotion.llm.batches import WHITESPACE, split_words, encode_utf8
from fleetmotion.llm.ragged import Ragged, run_start_mask
from fleetmotion.llm.shingles import shingles_from_word_hashes

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@\\^_`{|}~",
    "\n",
)
N_STATISTICS = len(_BYTE_CLASSES) + 7
WORD_BUCKETS = 128
N_FEATURES = N_STATISTICS + WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: ``N_STATISTICS`` surface statistics, then hashed word frequencies.

    The statistics cover byte class ratios, text length, word lengths, and repetition of words,
    trigrams and lines. The frequency vector has unit L2 norm.
    Null texts are treated as empty.
    """
    words = split_words(texts, WHITESPACE)
    lines = split_words(texts, b"\n").codes
    word_hashes = words.hashed()
    row_indices = words.codes.owners
    n_words = np.maximum(words.codes.sizes, 1)
    word_lengths = encode_utf8(words.parts).sizes[words.codes.values]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / n_words

    statistics = [
        *_byte_class_ratios(texts).T,
        np.log(n_words),
        np.exp(-n_words / 20),
        mean_over_words(np.minimum(word_lengths, 20)),
        mean_over_words(word_lengths <= 3),
        _compute_repetition_stats(words.codes)[1] / n_words,
        1
        - shingles_from_word_hashes(word_hashes, 3).sizes / np.maximum(n_words - 2, 1),
        _compute_repetition_stats(lines)[0] / np.maximum(lines.sizes, 1),
    ]
    bin_indices = row_indices * WORD_BUCKETS + (
        word_hashes.values % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(bin_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.column_stack([*statistics, np.sqrt(counts / n_words[:, None])]).astype(
        np.float32
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    encoded = encode_utf8(texts)
    counts = np.array([np.bincount(row, minlength=256) for row in encoded.rows()])
    class_counts = [
        counts[:, list(chars.encode())].sum(axis=1) for chars in _BYTE_CLASSES
    ]
    return np.column_stack(class_counts) / np.maximum(encoded.sizes, 1)[:, None]


def _compute_repetition_stats(codes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate count and the count of its most frequent value."""
    pairs = np.sort(codes.owners << 32 | codes.values)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    row_indices = pairs[run_starts] >> 32
    max_counts = np.zeros(len(codes), np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(run_starts, append=len(pairs)))
    return codes.sizes - np.bincount(row_indices, minlength=len(codes)), max_counts
