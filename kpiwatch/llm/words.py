"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` one after another, and how many each text has.

    Words lie between space, tab, line feed, vertical tab, form feed and
    carriage return.  A null text has none.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    # a text that starts or ends with a blank gives an empty word there
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    return words.filter(filled), np.diff(before[ends], prepend=0)


def join_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    """One text for each number in ``sizes``: the next so many words, joined by a space."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), words), " ")


def in_parts(texts: pa.Array, part_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``part_bytes``; a longer text is a slice of its own."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // part_bytes
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(borders, borders[1:]):
        if end > start:
            yield texts[start:end]
