import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmotion.llm import plans
from fleetmotion.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from fleetmotion.llm.token_ids import TokenEncoder
from fleetmotion.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    records,
    stored,
    with_extra_columns,
)

FRAGMENTS = [
    "a",
    "Th",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2029",
    "é",
    "ü",
    "1",
    ".",
    "<|",
]


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    tokenizer = Tokenizer.from_buffer(byte_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return TokenEncoder(byte_tokenizer)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sequence_sizes(pieces: list[dict]) -> list[int]:
    """Return the sorted token counts per sequence, asserting that pieces are contiguous."""
    sizes = Counter()
    for piece in sorted(pieces, key=itemgetter("offset")):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        assert piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    return sorted(sizes.values())


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.text()
    | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
)
def test_token_ids_match_reference_tokenizer(encoder, ids_of, text):
    encoded = encoder.encode(pa.array([text, text]))
    assert [row.tolist() for row in encoded.rows()] == [ids_of(text)] * 2


def test_other_tokenizer_type_encodes_full_texts():
    tokenizer_json = read_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = TokenEncoder(tokenizer_json).encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == expected


def test_best_fit_packer_evicts_fullest_window_first():
    packer = BestFitPacker(length=10, limit=2, max_padding=10)
    pieces = [
        Piece(doc_id, 0, n, bytes(4 * n)) for doc_id, n in enumerate([5, 7, 2, 6, 5])
    ]
    assert [[p.length for p in window] for window in packer.pack(pieces)] == [
        [7, 2],
        [5, 5],
    ]
    assert [piece.length for piece in packer.leftovers()] == [6]


def test_edge_case_rows_round_trip_across_multiple_packers(
    spark, byte_tokenizer, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(n, n % 40) for n in range(200)),
    ]
    docs = with_extra_columns(
        documents(spark, texts), ["ids", "packer", "start"]
    ).repartition(9)
    config = PackingConfig(length=64, open_windows=3, max_padding=2, fan_in=2)
    packed = pack_documents(docs, byte_tokenizer, config)
    pieces = records(packed, "doc_id", "start")
    pieces_by_doc = [
        list(doc_pieces) for _, doc_pieces in groupby(pieces, itemgetter("doc_id"))
    ]
    assert [b"".join(p["ids"] for p in doc_pieces) for doc_pieces in pieces_by_doc] == [
        as_bytes([*ids_of(text), 0]) for text in texts
    ]
    assert set(sequence_sizes(pieces)[1:]) <= {62, 63, 64}
    sequences = {
        s["sequence_id"]: s for s in records(assemble_sequences(packed, 64), "n_tokens")
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert len(sequence["ids"]) == 256 or sequence["n_tokens"].bit_count() == 1


def test_handles_duplicate_rows_null_ids_and_empty_table(spark, byte_tokenizer):
    docs = make_dataframe(spark, "documents", [(1, "a"), (1, "a"), (None, None)])
    pieces = records(pack_documents(docs, byte_tokenizer), "doc_id")
    assert [(p["doc_id"], p["length"]) for p in pieces] == [(1, 2), (1, 2), (None, 1)]
    assert sequence_sizes(pieces) == [5]
    assert pack_documents(documents(spark, []), byte_tokenizer).collect() == []


def test_plan_packs_each_token_once_with_low_padding(spark, sample_dir, ids_of):
    ids_by_doc = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text, *_ in stored(sample_dir, "documents")
    }
    pieces = records(plans.packed_pieces(spark, sample_dir), "start")
    token_counts = Counter()
    for piece in pieces:
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(token_ids[start : start + piece["length"]])
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sizes = sequence_sizes(pieces)
    assert max(sizes) == 1024
    assert sum(sizes) > 0.995 * 1024 * len(sizes)
