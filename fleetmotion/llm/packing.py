"""Online, bounded-space packing of tokenised documents into training sequences.

Each task keeps a fixed number of sequences open and places each piece by best fit. If a piece fits
in none, the fullest sequence is emitted to make room. Sequences still open when the tasks finish
are merged in a tree reduction, so only their pieces are ever shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmotion.llm.batches import WorkerSingleton, iter_batch_slices
from fleetmotion.llm.staging import stage
from fleetmotion.llm.token_ids import ID_TYPE, TokenEncoder

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)

# ``packer`` is the task or group that produced a row. Unpacked pieces have a null ``sequence_id``.
_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name == "ids" else pa.int64())
        for name in (*PIECE_COLUMNS, "packer")
    ]
)
_ID_BYTES = ID_TYPE.itemsize


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Up to ``open_windows`` sequences of ``length`` tokens are open at a time. A sequence that would
    be emitted with more than ``max_padding`` free tokens is first filled with the start of the
    piece that did not fit, so a larger value splits fewer documents. ``fan_in`` is the number of
    packers whose remaining pieces are merged into one group.
    """

    length: int = 1024
    end_id: int = 0
    open_windows: int = 64
    max_padding: int = 8
    fan_in: int = 16

    def __post_init__(self):
        if (
            min(self.length, self.open_windows, self.fan_in - 1) < 1
            or self.max_padding < 0
        ):
            raise ValueError(f"impossible settings: {self}")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class _OpenSequence:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Bounded-space best-fit packing of pieces into sequences."""

    def __init__(self, length: int, limit: int, max_padding: int):
        self._length = length
        self._limit = limit
        self._max_padding = max_padding
        self._by_room: list[_OpenSequence] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Split ``pieces`` at the sequence length, pack them, and yield the completed sequences."""
        for piece in pieces:
            for start in range(0, piece.length, self._length):
                yield from self._place(piece.part(start, start + self._length))

    def leftovers(self) -> list[Piece]:
        return [piece for sequence in self._by_room for piece in sequence.pieces]

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        open_sequences = self._by_room
        get_free_tokens = attrgetter("room")
        best_fit_index = bisect_left(open_sequences, piece.length, key=get_free_tokens)
        if best_fit_index < len(open_sequences):
            sequence = open_sequences.pop(best_fit_index)
        elif len(open_sequences) < self._limit or piece.length == self._length:
            sequence = _OpenSequence(self._length)
        else:
            fullest = open_sequences.pop(0)
            if fullest.room > self._max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
            yield from self._place(piece)
            return
        sequence.pieces.append(piece)
        sequence.room -= piece.length
        if sequence.room:
            insort(open_sequences, sequence, key=get_free_tokens)
        else:
            yield sequence.pieces


def pack_documents(
    docs: DataFrame, tokenizer: bytes, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents ``(doc_id, text)``, returning a ``PIECE_COLUMNS`` row per piece.

    ``tokenizer`` is a serialised definition from the ``tokenizers`` library. The end id is appended
    to each document, so a null or empty text is one token. Long texts span several sequences. Every
    token is in exactly one piece, stored as little-endian 32-bit ``ids`` at ``offset`` in its
    sequence. All sequences but one have at most ``max_padding`` free tokens. Sequence ids are
    unique but not consecutive. Duplicate rows and rows with a null ``doc_id`` are packed like any
    others, and other columns are ignored.
    """
    encoder = WorkerSingleton(docs.sparkSession, tokenizer, TokenEncoder)
    eos_bytes = config.end_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config.length, config.open_windows, config.max_padding)
        row_builder = _PieceRowBuilder(0, TaskContext.get().partitionId())
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                token_ids = encoder.get().encode(batch["text"][rows]).rows()
                encoded_docs = zip(
                    batch["doc_id"][rows].to_pylist(), token_ids, strict=True
                )
                pieces = (
                    Piece(doc_id, 0, len(ids) + 1, ids.tobytes() + eos_bytes)
                    for doc_id, ids in encoded_docs
                )
                yield row_builder.closed(packer.pack(pieces))
        yield row_builder.left_open(packer.leftovers())

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    levels = [stage(texts.mapInArrow(pack_partition, from_arrow_schema(_SCHEMA)))]
    max_packer_id = _get_unpacked_pieces(levels[0]).agg(F.max("packer")).first()[0] or 0
    while max_packer_id := max_packer_id // config.fan_in:
        levels.append(stage(_repack_remaining_pieces(levels, config, is_last=False)))
    result = _repack_remaining_pieces(levels, config, is_last=True)
    for level in levels:
        result = result.unionByName(level.where(F.isnotnull("sequence_id")))
    return result.select(*PIECE_COLUMNS)


def assemble_sequences(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Assemble the output of ``pack_documents`` into ``(sequence_id, n_tokens, starts, ids)`` rows.

    ``starts`` holds the offset of each piece, for attention masks. ``ids`` is padded with zeros to
    ``length`` tokens, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, length * _ID_BYTES, F.lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("starts"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _get_unpacked_pieces(level: DataFrame) -> DataFrame:
    return level.where(F.isnull("sequence_id"))


def _repack_remaining_pieces(
    levels: list[DataFrame], config: PackingConfig, is_last: bool
) -> DataFrame:
    """Repack the latest level's remaining pieces in groups of ``fan_in`` packers, longest first."""
    depth = len(levels)

    def repack_group(key: tuple, group: pa.Table) -> pa.Table:
        row_builder = _PieceRowBuilder(depth, key[0].as_py())
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pieces = [
            Piece(**row)
            for row in group.sort_by(sort_keys).select(Piece._fields).to_pylist()
        ]
        packer = BestFitPacker(config.length, config.open_windows, config.max_padding)
        closed_batch = row_builder.closed(packer.pack(pieces))
        if not is_last:
            return pa.Table.from_batches(
                [closed_batch, row_builder.left_open(packer.leftovers())]
            )
        final_packer = BestFitPacker(config.length, 1, config.max_padding)
        final_sequences = [
            *final_packer.pack(packer.leftovers()),
            final_packer.leftovers(),
        ]
        return pa.Table.from_batches(
            [closed_batch, row_builder.closed(final_sequences)]
        )

    remaining_pieces = _get_unpacked_pieces(levels[-1]).withColumn(
        "packer", F.expr(f"packer DIV {config.fan_in}")
    )
    return remaining_pieces.groupBy("packer").applyInArrow(
        repack_group, from_arrow_schema(_SCHEMA)
    )


class _PieceRowBuilder:
    """Converts one packer's pieces to rows. Sequence ids encode level, packer and serial number."""

    def __init__(self, level: int, packer: int):
        self._packer = packer
        self._sequence_ids = count(level << 57 | packer << 31)

    def closed(self, sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
        rows = []
        for pieces, sequence_id in zip(sequences, self._sequence_ids, strict=False):
            offset = 0
            for piece in pieces:
                rows.append(self._row(piece, sequence_id=sequence_id, offset=offset))
                offset += piece.length
        return pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def left_open(self, pieces: list[Piece]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [self._row(piece) for piece in pieces], _SCHEMA
        )

    def _row(self, piece: Piece, **placement: int) -> dict:
        return {
            **piece._asdict(),
            **placement,
            "length": piece.length,
            "packer": self._packer,
        }
