"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge ranks. The model is written out
directly, without training: each byte becomes a character of its own (`SHIFT`
above it), each byte string a piece whose score is its negative rank, and the
normaliser changes nothing. sentencepiece then merges the best-scored pair
first, which is the pair of lowest rank. Its ids are the ranks.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut before merging; no token spans two matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character with code point b + SHIFT: none of these is white space.
SHIFT = 0x100
TO_CHARACTERS = {b: b + SHIFT for b in range(256)}
TO_BYTES = {b + SHIFT: b for b in range(256)}
#: Encoded pre-tokens that a worker keeps, and the longest it keeps.
KEPT, KEPT_LENGTH = 400_000, 40
# Fields and values of sentencepiece's model format.
UNKNOWN_TYPE, BPE_MODEL = 2, 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: lines of a base64 byte string and its rank."""
    with open(os.path.expanduser(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _number(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field in protocol buffer encoding."""
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    return _number(number << 3) + _number(value)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model for ranks 0 to n - 1. Id n is the unknown piece, which no text reaches."""
    ordered = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in ordered] != list(range(len(ordered))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("ranks must run from 0 without gaps and include every single byte")
    pieces = [_field(1, t.decode("latin-1").translate(TO_CHARACTERS).encode()) + _field(2, -float(r)) for r, t in enumerate(ordered)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN_TYPE))
    trainer = _field(3, BPE_MODEL) + _field(40, len(ordered))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


@lru_cache(maxsize=2)
def _codec(model: bytes, split: str) -> tuple[Callable[[str], np.ndarray], Callable[[np.ndarray], bytes]]:
    """The encoder and decoder of a worker process."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [processor.id_to_piece(i).translate(TO_BYTES).encode("latin-1") for i in range(len(processor) - 1)]
    cut, kept = regex.compile(split), {}

    def encode(text: str) -> np.ndarray:
        ids: list[int] = []
        for match in cut.finditer(text):
            part = match[0]
            known = kept.get(part)
            if known is None:
                known = processor.encode(part.encode().decode("latin-1").translate(TO_CHARACTERS), out_type=int)
                if len(part) <= KEPT_LENGTH:
                    if len(kept) >= KEPT:
                        kept.clear()
                    kept[part] = known
            ids += known
        return np.array(ids, dtype=np.int32)

    return encode, lambda ids: b"".join(map(tokens.__getitem__, ids.tolist()))


def encoded(text: Column | str, model: bytes, split: str = SPLIT) -> Column:
    """The token ids of a text as an array of integers; empty for an empty or null text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        to_ids = _codec(model, split)[0]
        ids = [to_ids(t.as_py()) if t.is_valid else np.array([], dtype=np.int32) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.array([], dtype=np.int32)]))

    # Spark copies a deterministic function into every column made from its result, and would encode again for each.
    return encode.asNondeterministic()(text)


def decoded(ids: Column | str, model: bytes, split: str = SPLIT) -> Column:
    """The bytes that token ids stand for; empty for null. Cutting ids may cut a character, so this is binary."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        to_bytes = _codec(model, split)[1]
        return pa.array([to_bytes(r.values.to_numpy()) if r.is_valid else b"" for r in rows], pa.binary())

    return decode(ids)
