"""Byte-level BPE encoding and decoding by sentencepiece.

A published rank file (one base64 token and its rank per line) is turned into
a sentencepiece BPE model: each byte becomes one character, each token a piece
with its negative rank as score, so that sentencepiece merges the lowest rank
first, and text is taken as it is (identity normalisation).  The piece number
is the rank, hence the token id.

Pre-tokens are encoded separately.  Texts are cut into chunks that hold whole
pre-tokens; each task keeps the ids of the chunks it has met, and splits and encodes only new ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.chunks import LONGEST_KEPT, SPLIT_PATTERN, cut_chunks, pre_tokens
from kpiwatch.llm.words import in_parts

__all__ = ["LONGEST_KEPT", "SPLIT_PATTERN", "Codec", "byte_bpe", "read_ranks", "sentencepiece_model"]

_BYTE_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}
_UNKNOWN = "<unk>"
#: Bytes of text that are encoded at a time; a longer text is encoded on its own.
PART = 4 << 20
#: Ends each pre-token that is given to sentencepiece with others: a byte that no text holds, and a character that no
#: piece holds.
_END, _END_CHAR = 0xff, "\u0200"
_AS_CHARS = np.array([list(chr(0x100 + b).encode()) for b in range(_END)] + [list(_END_CHAR.encode())], np.uint8)
#: Pre-tokens given to sentencepiece in one text.
TOGETHER = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks; the file lies where the caller runs."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _message(field: int, content: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(content)) + content


def _value(field: int, n: int) -> bytes:
    return _number(field << 3) + _number(n)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model (a protocol buffer)."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + _number(2 << 3 | 5)
                        + pack("<f", score) + _value(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_as_piece(t), -float(r), normal)
              for t, r in sorted(ranks.items(), key=lambda x: x[1])]
    trainer = _value(3, bpe)
    # no blank before the text, none removed, none replaced
    normaliser = _message(1, b"identity") + _value(3, 0) + _value(4, 0) + _value(5, 0)
    return (b"".join(pieces) + piece(_UNKNOWN, 0.0, unknown)
            + _message(2, trainer) + _message(3, normaliser))


def _regroup(values: pa.Array, borders: np.ndarray) -> pa.Array:
    """Binary ``values`` joined without gaps, from each border to the next."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[borders]
    return pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(offsets), values.buffers()[2]])


class Codec:
    """Encodes texts to ids (as little-endian unsigned 32-bit integers) and back."""

    def __init__(self, model: bytes, remembered: int = 600_000):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids: dict[bytes, bytes] = {}
        self._remembered = remembered
        to_byte = {ord(c): b for b, c in _BYTE_TO_CHAR.items()}
        self._bytes = pa.array([self._pieces.id_to_piece(i).translate(to_byte).encode("latin-1")
                                for i in range(self._pieces.get_piece_size() - 1)], pa.binary())

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        tokens = [pre_tokens(c) for c in chunks]
        last = np.cumsum([len(t) for t in tokens]) - 1
        data = np.frombuffer(b"".join([t + b"\xff" for own in tokens for t in own]), np.uint8)
        ends = np.flatnonzero(data == _END) + 1
        borders = [0, *ends[TOGETHER - 1:-1:TOGETHER].tolist(), len(data)]
        chars = _AS_CHARS[data]
        ids = np.concatenate([self._pieces.encode(chars[a:b].tobytes().decode()) for a, b in zip(borders, borders[1:])])
        ended = ids == self._pieces.unk_id()
        # ids before the end of each chunk, without the ends
        upto = np.flatnonzero(ended)[last] - last
        offsets = np.concatenate([[0], 4 * upto]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(chunks), [
            None, pa.py_buffer(offsets), pa.py_buffer(ids[~ended].astype("<u4"))]).to_pylist()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null text has none."""
        chunks, borders = cut_chunks(texts)
        met = chunks.dictionary.to_pylist()
        if len(self._ids) + len(met) > self._remembered:
            self._ids.clear()
        new = [c for c in met if c not in self._ids]
        if new:
            self._ids.update(zip(new, self._encode_chunks(new)))
        ids = pa.array([self._ids[c] for c in met], pa.binary())
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self._ids[chunk]
        return _regroup(ids.take(chunks.indices), borders)

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The bytes of each text, from what ``encode_all`` returned."""
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1] // 4
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4")[offsets[0]:offsets[-1]]
        return _regroup(self._bytes.take(pa.array(tokens)), offsets - offsets[0])

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encode_all(pa.array(texts, pa.string())).to_pylist()

    def decode(self, ids: bytes) -> bytes:
        return self.decode_all(pa.array([ids], pa.binary()))[0].as_py()


@lru_cache(1)
def _codec(model: bytes) -> Codec:
    """The worker's codec, which keeps the chunks it knows from one task to the next."""
    return Codec(model)


def byte_bpe(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Encode ``text`` and decode the ids again.

    Returns a struct of ``ids`` (binary, little-endian unsigned 32-bit
    integers) and ``decoded`` (binary).  Whole texts are encoded, without
    special tokens; null counts as the empty text, which has no ids.
    """
    model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(rank_file)))

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model.value)
        for texts in batches:
            # a part at a time, so that ids and bytes never pile up for a whole batch
            for part in in_parts(texts, PART):
                ids = codec.encode_all(part)
                yield pa.StructArray.from_arrays([ids, codec.decode_all(ids)], ["ids", "decoded"])

    return encode_and_decode(text)
