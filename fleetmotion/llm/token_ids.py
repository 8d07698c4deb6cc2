"""Batch-encode texts to token ids with a byte-level BPE tokenizer."""

import codecs
import json
import re
import string
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetmotion.llm.batches import (
    WHITESPACE,
    BatchCache,
    split_at_boundaries,
    encode_utf8,
)
from fleetmotion.llm.ragged import Ragged

ID_TYPE = np.dtype("<u4")
_SEGMENT_CACHE_SIZE = 650_000
_WORDS_PER_CALL = 64

# Latin or Cyrillic letters with an optional leading space; the pre-tokenizer never splits these.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
_ENCODED_NUL = _BYTE_TO_UNICODE[0]


class TokenEncoder:
    """Returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    The byte-level pre-tokenizer always splits between a letter and ASCII punctuation, and between a
    visible character and whitespace. Texts are split at those boundaries, unless an added token
    could span them, and each distinct segment is encoded once. Plain words go directly to the BPE
    model in batches, delimited by a byte that never merges. Other tokenizer types fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = np.zeros((256, 256), bool)
        self._divider = None
        if _is_plain_byte_level(config):
            self._may_cut = _find_safe_boundaries(
                [token["content"] for token in config["added_tokens"]]
            )
            if sum(_ENCODED_NUL in token for token in config["model"]["vocab"]) == 1:
                self._divider = self._tokenizer.token_to_id(_ENCODED_NUL)
        self._memo = BatchCache(self._encode_each, _SEGMENT_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text; null texts yield empty rows."""
        segments = split_at_boundaries(texts, self._may_cut)
        encoded_segments = pa.array(
            self._memo.look_up(segments.parts), pa.large_binary()
        )
        packed = encode_utf8(encoded_segments.take(segments.codes.values))
        offsets = packed.offsets[segments.codes.offsets] // ID_TYPE.itemsize
        return Ragged(
            packed.values.view(np.uint32).astype(ID_TYPE, copy=False), offsets
        )

    def _encode_each(self, segments: list[bytes]) -> list[bytes]:
        if self._divider is None:
            return list(map(self._encode_text, segments))
        words = [
            segment for segment in segments if _PLAIN_WORD.fullmatch(segment.decode())
        ]
        ids_by_word = dict(zip(words, self._encode_words(words), strict=True))
        return [
            ids_by_word.get(segment) or self._encode_text(segment)
            for segment in segments
        ]

    def _encode_text(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = array("I")
        tokenize = self._tokenizer.model.tokenize
        for batch in batched(words, _WORDS_PER_CALL):
            text, _ = codecs.charmap_decode(
                b"\0".join([*batch, b""]), "strict", _BYTE_TO_UNICODE
            )
            ids.extend([token.id for token in tokenize(text)])
        ends = (
            np.flatnonzero(np.asarray(ids) == self._divider) * ids.itemsize
        ).tolist()
        packed = ids.tobytes()
        starts = [0, *(end + ids.itemsize for end in ends)]
        return [packed[start:end] for start, end in zip(starts, ends, strict=False)]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(_PLAIN_WORD.fullmatch(token["content"]) for token in added)
    )


def _find_safe_boundaries(added_tokens: list[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs between which a text can safely be split."""
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    # Exclude non-ASCII bytes that can end a whitespace character, such as U+00A0 or U+2028.
    visible_bytes = [
        *range(0x21, 0x7F),
        *range(0xA1, 0xA8),
        *range(0xAA, 0xAF),
        *range(0xB0, 0xC0),
    ]
    can_split[np.ix_(visible_bytes, list(WHITESPACE))] = True
    for token_bytes in map(list, map(str.encode, added_tokens)):
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split
