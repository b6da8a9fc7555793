"""Near-duplicate embeddings by products of int8 tiles.

Vectors are scaled to length 1 and rounded to multiples of a step, 127 of
which make up their largest component.  The length of what the rounding loses
bounds, for each pair, how far the product of the rounded vectors can be from
the cosine.  Only pairs that may reach the threshold are computed in full.

The vectors of a label are dealt out to tiles, and each pair of tiles is
compared by one task.  It returns one row for each linked vector, not each
pair, so dense groups of copies stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import stored
from kpiwatch.llm.components import connected_components

#: Most dimensions whose int8 products add up exactly in 32-bit floats: 127 * 127 * 1024 < 2**24.
EXACT_DIMENSIONS = 1024
#: More than double precision can lose in a cosine.
ROUNDING = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length 1 as int8 codes, with each row's step and the length of its error."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(unit - codes * step[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` whose cosine is at least ``threshold``."""
    a, b = (x.astype(np.float64) for x in (a, b))
    # a common factor of a row keeps squares of tiny and huge components finite
    a, b = (x / np.abs(x).max(axis=1)[:, None] for x in (a, b))
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    (code_a, step_a, error_a), (code_b, step_b, error_b) = quantise(a / length_a[:, None]), quantise(b / length_b[:, None])
    product = sum(code_a[:, k:k + EXACT_DIMENSIONS].astype(np.float32)
                  @ code_b[:, k:k + EXACT_DIMENSIONS].astype(np.float32).T
                  for k in range(0, a.shape[1], EXACT_DIMENSIONS))
    # cosine - rounded product = error_a . b + rounded_a . error_b
    most = product * np.outer(step_a, step_b) + error_a[:, None] + np.outer(1 + error_a, error_b)
    i, j = np.nonzero(most >= threshold - ROUNDING)
    sure = [np.einsum("ij,ij->i", a[i[k:k + 100_000]], b[j[k:k + 100_000]]) for k in range(0, len(i), 100_000)]
    cosine = np.concatenate([*sure, np.zeros(0)]) / (length_a[i] * length_b[j])
    return i[cosine >= threshold], j[cosine >= threshold]


def _roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` nodes that the links i-j connect each node with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        for at in (i, j, root[i], root[j]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(threshold: float):
    def tiles(table: pa.Table) -> pa.Table:
        """Links between two tiles, or inside one: per linked vector its links, and one vector it is connected with."""
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        own = table["tile"].to_numpy()
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        first, second = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        alone = table["tile_a"][0] == table["tile_b"][0]
        if not alone and own.min() == own.max():  # the other tile is empty
            first = first[:0]
        i, j = linked_pairs(vectors[first], vectors[second], threshold) if len(first) else (first, first)
        i, j = first[i], second[j]
        if alone:
            i, j = i[i < j], j[i < j]
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
        linked = np.flatnonzero(links)
        return pa.table({"first_id": ids[linked], "links": links[linked],
                         "connected": ids[_roots(i, j, len(ids))[linked]]})

    return tiles


def near_vectors(embeddings: DataFrame, threshold: float = 0.98, tile_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors of the same label (and length) are linked if their cosine is at
    least ``threshold``.  ``component_id`` is the smallest vec_id that links
    reach, and ``kept`` marks that vector.  Vectors that are null, zero or hold
    null or non-finite components have no links, nor have vectors without a
    label.  Equal vectors are compared once, however many rows share them.
    """
    usable = F.expr("label is not null and vec_id is not null and size(embedding) > 0"
                    " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x != 0)")
    vectors = embeddings.select("vec_id", "label", "embedding")
    classes = stored(vectors.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    groups = (classes.groupBy("label", F.size("embedding").alias("dimensions")).agg(F.count("*").alias("n"))
              .where("n > 1").select(F.col("label").alias("of"), "dimensions",
                                     F.ceil(F.col("n") / tile_rows).alias("n_tiles")))
    dealt = (classes.join(groups, F.expr("label = of and size(embedding) = dimensions"))
             .withColumn("tile", F.expr("pmod(xxhash64(first_id), n_tiles)"))
             .withColumn("other", F.explode(F.expr("sequence(0, n_tiles - 1)")))
             .select("label", "dimensions", F.least("tile", "other").alias("tile_a"),
                     F.greatest("tile", "other").alias("tile_b"), "tile", "first_id", "copies", "embedding"))
    found = stored(dealt.groupBy("label", "dimensions", "tile_a", "tile_b")
                   .applyInArrow(_compare(threshold), "first_id bigint, links bigint, connected bigint"), "vector-links")
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("connected").alias("b")))
    of_class = (classes.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
                .join(components.toDF("first_id", "component_id"), "first_id", "left")
                .select(F.col("label").alias("of"), F.col("embedding").alias("same"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component_id", "first_id").alias("component")))
    placed = vectors.join(stored(of_class, "vector-components"), F.expr("label = of and embedding = same and vec_id is not null"), "left")
    return placed.select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")) \
                 .withColumn("kept", F.expr("vec_id <=> component_id"))
