"""Cut texts into chunks that hold whole pre-tokens.

Published vocabularies are applied to each pre-token separately.  As the same
words come again and again, texts are cut into chunks at borders that can be told from two
neighbouring bytes, and only distinct chunks are split into pre-tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex

#: How the published vocabularies split text into pre-tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Longer chunks (in bytes), such as a script without blanks, are not worth remembering.
LONGEST_KEPT = 64

_split = regex.compile(SPLIT_PATTERN).findall

_UNSURE, _BLANK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _NO_BLANK = range(7)


def _kinds() -> np.ndarray:
    """What each byte tells about its character."""
    kinds = np.full(256, _NO_BLANK, np.uint8)
    kinds[:128] = _SIGN
    kinds[[*range(9, 14), 32]] = _BLANK
    kinds[28:32] = _UNSURE  # blanks for some programs
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[39] = _APOSTROPHE
    # the last bytes of Unicode's blanks
    kinds[[*range(0x80, 0x8b), 0x9f, 0xa0, 0xa8, 0xa9, 0xaf]] = _UNSURE
    # first bytes of two, for Latin and Cyrillic letters
    kinds[[*range(0xc3, 0xca), 0xd0, 0xd1]] = _LETTER
    return kinds


def _borders() -> np.ndarray:
    """Whether a pre-token always ends between two bytes of these kinds (first * 8 + second).

    There is none after a blank, which may belong to what follows, nor between an
    apostrophe and a letter, as in 's.
    """
    ends = np.zeros((8, 8), bool)
    ends[_LETTER, [_BLANK, _DIGIT, _SIGN, _APOSTROPHE]] = True
    ends[_DIGIT, [_BLANK, _LETTER, _SIGN, _APOSTROPHE]] = True
    ends[_SIGN, [_BLANK, _LETTER, _DIGIT]] = True
    ends[_APOSTROPHE, [_BLANK, _DIGIT]] = True
    ends[_NO_BLANK, _BLANK] = True
    return ends.ravel()


_KINDS, _BORDERS = _kinds(), _borders()


def cut_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All chunks of ``texts`` one after another, as bytes, and the number of the first chunk of each text.

    The numbers end with that of all chunks.  Null and empty texts have none.
    """
    texts = texts.fill_null("").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _KINDS[data]
    first = np.flatnonzero((data >= 0xc3) & (kinds == _LETTER))
    kinds[first + 1] = _LETTER
    # the signs for times and divided by are among the letters
    signs = first[(data[first] == 0xc3) & np.isin(data[first + 1], (0x97, 0xb7))]
    kinds[signs] = kinds[signs + 1] = _UNSURE
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = _BORDERS[kinds[:-1] << 3 | kinds[1:]]
    opens[offsets] = True
    opens[-1] = True
    starts = np.flatnonzero(opens).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return chunks.dictionary_encode(), np.searchsorted(starts, offsets)


def pre_tokens(chunk: bytes) -> list[bytes]:
    """The pre-tokens of a chunk."""
    # a word or number with at most one blank before it is a single one
    if chunk[chunk[:1] == b" ":].isalnum():
        return [chunk]
    return [t.encode() for t in _split(chunk.decode())]
