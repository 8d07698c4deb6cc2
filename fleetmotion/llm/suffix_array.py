"""A word-level suffix array over one shard of documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetmotion.llm.ragged import Ragged, run_start_mask


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` words match, with their rank ranges ``[low, high)``."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A sorted index of all suffixes in a collection of documents.

    ``words`` holds the documents' word codes. Each document ends with a unique sentinel, so matches
    cannot cross document boundaries. ``order[rank]`` is the start position of a suffix.
    """

    def __init__(self, documents: Ragged, vocabulary_size: int):
        doc_indices = np.arange(len(documents))
        codes = documents.values.astype(np.int64)
        self.words = np.insert(
            codes, documents.offsets[1:], vocabulary_size + doc_indices
        )
        self.starts = documents.offsets[:-1] + doc_indices
        self.order = _sort_suffixes(self.words, vocabulary_size + len(documents))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document index and word offset within that document."""
        doc_indices = np.searchsorted(self.starts, positions, "right") - 1
        return doc_indices, positions - self.starts[doc_indices]

    def search(
        self, queries: Ragged, complete_up_to: int = 1
    ) -> Iterator[SuffixMatches]:
        """Binary-search every suffix of every query, yielding the matches for each length.

        A suffix is identified by its position in ``queries.values``, where unknown words are -1.
        Matches for a prefix form a contiguous rank range, which each further word narrows. Beyond
        length ``complete_up_to``, a suffix is pruned once all its matches are contained in those of
        the preceding suffix, so a long duplicated text takes linear rather than quadratic time.
        """
        ends = np.repeat(queries.offsets[1:], queries.sizes)
        suffixes = np.flatnonzero(queries.values >= 0)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            word = queries.values[suffixes + length]
            prev_counts = high - low
            low = self._first_at_least(word, length, low, high)
            high = self._first_at_least(word + 1, length, low, high)
            length += 1
            found = low < high
            yield SuffixMatches(length, suffixes[found], low[found], high[found])
            active = found & (suffixes + length < ends[suffixes])
            if length > complete_up_to:
                active[1:] &= (np.diff(suffixes) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            suffixes = suffixes[active]
            low = low[active]
            high = high[active]

    def _first_at_least(
        self, word: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the first rank in each range whose word at ``depth`` is at least ``word``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.words[self.order[middle] + depth] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied in each pass.

    The last word must be unique, which guarantees that a tied prefix is followed by another word.
    """
    size = len(words)
    bits_per_word = max(1, alphabet_size.bit_length())
    prefix_length = 63 // bits_per_word
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_word
        keys[: max(0, size - offset)] |= words[offset:]
    order = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = order[tied][sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order
