"""Count tokens for a SentencePiece BPE model without generating token ids."""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetmotion.llm.batches import (
    BatchCache,
    WorkerSingleton,
    iter_batch_slices,
    split_at_boundaries,
)
from fleetmotion.llm.columns import PassthroughColumns
from fleetmotion.llm.ragged import sizes_to_offsets

# SentencePiece's space marker. It is replaced with a single-byte space for counting.
_SPACE_MARK = "▁"
_SEGMENT_CACHE_SIZE = 1_000_000


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in ``text``, starting from characters and merging lowest ranks first.

    Symbols form a doubly linked list and are identified by the position of their first character.
    The heap holds ``(rank, left symbol, end of the right symbol)``, so ties go to the leftmost
    pair; an entry is stale once either of its symbols has merged with another.
    """
    size, get_rank = len(text), ranks.get
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(text[start : start + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, size, left
        prev_start = prev_pos[left]
        if prev_start >= 0 and (rank := get_rank(text[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, end))
        if end < size and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return n_merges


class BpeTokenCounter:
    """Counts tokens as the number of initial symbols minus the number of merges.

    SentencePiece only supplies the pieces, their scores and the text normaliser. Characters that
    are not adjacent in any piece can never merge, so texts are split between them into independent
    segments, and each distinct segment is counted once.
    """

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        has_byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
        if not has_byte_fallback or not self._alphabet.issuperset("".join(scores)):
            raise ValueError("expected a byte-pair model with byte fallback")
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._ranks = {piece: ranks[score] for piece, score in scores.items()}
        # The byte 0xFF never occurs in UTF-8, and 0x80 to 0xBF never start a character.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in scores), np.uint8
        )
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._may_cut[:, 0x80:0xC0] = False
        self._memo = BatchCache(
            lambda segments: list(map(self._count, segments)), _SEGMENT_CACHE_SIZE
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalised = pa.array(
            map(self._library.normalize, texts.fill_null("").to_pylist()), texts.type
        )
        segments = split_at_boundaries(
            pc.replace_substring(normalised, _SPACE_MARK, " "), self._may_cut
        )
        counts = np.array(self._memo.look_up(segments.parts), np.int64)
        return np.diff(
            sizes_to_offsets(counts[segments.codes.values])[segments.codes.offsets]
        )

    def _count(self, segment: bytes) -> int:
        text = segment.decode()
        n_symbols = len(text)
        if not self._alphabet.issuperset(text):
            n_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in text
            )
        return n_symbols - count_merges(text, self._ranks)


def with_token_counts(docs_df: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS and EOS tokens.

    ``model`` is a serialised SentencePiece BPE model with byte fallback and no user-defined
    symbols. Null or empty texts have 0 tokens, and strings such as ``<s>`` are treated as plain
    text. Pairs of equal rank merge left to right. Rows are counted independently, in O(n log n),
    with no shuffle.
    """
    counter = WorkerSingleton(docs_df.sparkSession, model, BpeTokenCounter)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in iter_batch_slices(texts):
            counts[batch_slice] = counter.get().count(texts[batch_slice])
        return pa.array(counts)

    passthrough = PassthroughColumns(docs_df, ["n_tokens"])
    # Mark the UDF nondeterministic so that filtering on the result does not evaluate it twice.
    return passthrough.restore(
        passthrough.beside(n_tokens=n_tokens.asNondeterministic()("text"))
    )
