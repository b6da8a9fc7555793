"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped
to its number of set bits.  The Manhattan distance between two such vectors
never exceeds the number of differing bits, so fingerprints within ``d`` bits
lie within distance ``d`` of each other on this grid.  With the segments in
``d + k`` groups, at least ``k`` groups then have distance 0: the two meet in
the grid cell of those groups.  Pairs that meet are compared bit by bit.

A larger ``k`` copies each fingerprint to more cells, but the cells are finer
and fewer strangers meet.  It follows from the number of fingerprints, so that
the work grows little faster than they do; the pairs found are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import stored
from kpiwatch.llm.components import connected_components

SEED = 42
SEGMENTS = 32
#: Groups of segments in which a pair has to agree to meet in a cell: the fewest and the most.
AGREEING = (3, 8)
#: How often two random segments have equally many set bits.
EQUAL_SEGMENTS = 3 / 8

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 without words.

    Words are what blanks separate, with A-Z lower-cased.  A bit is set if it
    is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts, last)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of each whole text as a bigint; null counts as a text without words."""
    @F.arrow_udf("bigint")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return of_batch(text)


def _segment_counts(fingerprint: str) -> str:
    """Each segment's number of set bits, written into its own two bits."""
    low = 0x5555555555555555
    carry = f"({fingerprint} & shiftrightunsigned({fingerprint}, 1)) & {low}L"
    single = f"({fingerprint} ^ shiftrightunsigned({fingerprint}, 1)) & {low}L"
    return f"(shiftleft({carry}, 1) | ({single}))"


def _cell_masks(max_bits: int, agreeing: int) -> list[int]:
    """For every choice of groups, the bits of their segments as a signed number."""
    groups = [sum(3 << 2 * s for s in part.tolist())
              for part in np.array_split(np.arange(SEGMENTS), max_bits + agreeing)]
    masks = [sum(chosen) for chosen in combinations(groups, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def expected_rows(n: int, max_bits: int, agreeing: int) -> float:
    """Cell entries of ``n`` random fingerprints, and pairs of them that meet in a cell."""
    together = EQUAL_SEGMENTS ** (SEGMENTS * agreeing / (max_bits + agreeing))
    return comb(max_bits + agreeing, agreeing) * (n + n * n / 2 * together)


def agreeing_groups(n: int, max_bits: int) -> int:
    """The number of agreeing groups that makes ``n`` fingerprints the least work."""
    fewest, most = AGREEING
    return min(range(fewest, min(most, SEGMENTS - max_bits) + 1), key=lambda k: expected_rows(n, max_bits, k))


def near_fingerprints(distinct: DataFrame, max_bits: int = 4, agreeing: int | None = None) -> DataFrame:
    """Pairs (a, b) of different values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    ``agreeing`` sets how fine the cells are; it changes the work, not the pairs.
    """
    if not 0 <= max_bits <= SEGMENTS - AGREEING[0]:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - AGREEING[0]}")
    if agreeing is None:
        agreeing = agreeing_groups(distinct.count(), max_bits)
    masks = F.array(*[F.lit(m).cast("bigint") for m in _cell_masks(max_bits, agreeing)])
    cells = (distinct.select("fingerprint", F.expr(_segment_counts("fingerprint")).alias("counts"))
             .select("fingerprint", "counts", F.posexplode(masks).alias("choice", "mask"))
             .select("fingerprint", "choice", F.expr("counts & mask").alias("cell")))
    a, b = cells.alias("a"), cells.alias("b")
    return (a.join(b, F.expr("a.choice = b.choice and a.cell = b.cell and a.fingerprint < b.fingerprint"
                             f" and bit_count(a.fingerprint ^ b.fingerprint) <= {int(max_bits)}"))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach.  Equal
    fingerprints are one node of the graph, however many rows share them.
    Texts without words (null ones too) all have fingerprint 0 and are linked.
    A row without a doc_id gets the component of its fingerprint, which is
    null if only such rows reach it.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    pairs = near_fingerprints(classes, max_bits)
    first = classes.where("first_id is not null")
    links = (pairs.join(first.toDF("a", "a_id"), "a").join(first.toDF("b", "b_id"), "b")
             .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    components = connected_components(links).toDF("first_id", "component_id")
    of_class = stored(classes.join(components, "first_id", "left")
                      .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
                      "fingerprint-components")
    return prints.join(of_class, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat that doc_id stay too, and so do rows without a doc_id.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    copies = found.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
