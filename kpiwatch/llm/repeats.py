"""Bloom filters that tell which hashes occur in more than one document."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of one segment, the unit in which filters are merged.
SEGMENT = 1 << 20
#: Hashes that a task gathers before it hands on their positions.
GATHERED = 1 << 20


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two positions for each 64-bit hash, from its lowest and its highest bits."""
    low = hashes & np.uint64((1 << bits) - 1)
    return np.concatenate([low, hashes >> np.uint64(64 - bits)]).astype(np.int64)


@dataclass
class RepeatFilter:
    """Knows every hash that two documents share, and by chance a few others."""

    bits: int
    packed: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = _positions(hashes, self.bits)
        found = self.packed[at >> 3] >> (at & 7).astype(np.uint8) & 1
        return (found[:len(hashes)] & found[len(hashes):]).astype(bool)


def repeat_filter(texts: DataFrame, hashes: Callable[[str | None], np.ndarray],
                  bits: int) -> RepeatFilter:
    """The filter of the hashes that occur in more than one row of ``texts``.

    ``texts`` has one text column; ``hashes`` gives the distinct 64-bit hashes
    of one text.  Tasks send the positions that they set, a few bytes for each
    hash.  Each segment of the once-seen and the twice-seen filter is merged by
    one task, in memory that depends on ``bits`` alone, and so does what
    reaches the driver: 2**bits bits.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for text in batch[0]:
                gathered.append(hashes(text.as_py()))
                size += len(gathered[-1])
                if size >= GATHERED:
                    yield _by_segment(np.concatenate(gathered), bits)
                    gathered, size = [], 0
        if size:
            yield _by_segment(np.concatenate(gathered), bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = {}, {}
        for batch in batches:
            for segment, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                if segment not in once:
                    once[segment], twice[segment] = np.zeros((2, SEGMENT), bool)
                seen, again = np.frombuffer(seen, np.uint32), np.frombuffer(again, np.uint32)
                twice[segment][seen[once[segment][seen]]] = True
                twice[segment][again] = True
                once[segment][seen] = True
        packed = [zlib.compress(np.packbits(x, bitorder="little").tobytes(), 1) for x in twice.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array(packed, pa.binary())],
                                         ["segment", "packed"])

    merged = (texts.mapInArrow(marks, "segment int, seen binary, again binary")
              .repartition("segment").mapInArrow(merge, "segment int, packed binary"))
    packed = np.zeros(max(1 << bits, SEGMENT) >> 3, np.uint8)
    for segment, content in merged.collect():
        start = segment * (SEGMENT >> 3)
        packed[start:start + (SEGMENT >> 3)] = np.frombuffer(zlib.decompress(content), np.uint8)
    return RepeatFilter(bits, packed)


def _by_segment(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Positions set by ``hashes``, and those set by hashes that occur again among them."""
    distinct, counts = np.unique(hashes, return_counts=True)
    seen = np.unique(_positions(distinct, bits))
    again = np.unique(_positions(distinct[counts > 1], bits))
    columns = [[], [], []]
    segments = np.unique(seen >> 20)
    for segment in segments.tolist():
        columns[0].append(segment)
        for k, all_ in ((1, seen), (2, again)):
            low, high = np.searchsorted(all_, (segment << 20, segment + 1 << 20))
            columns[k].append((all_[low:high] - (segment << 20)).astype(np.uint32).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
        ["segment", "seen", "again"])
