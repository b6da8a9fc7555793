"""A Merkle manifest of a dataset: one root hash, and for each row a proof that the root covers it.

Each group of rows (such as a language) is a tree in which eight neighbours
become one node, level by level, until one is left; the groups' top nodes form
a tree in the same way, whose top is the root.  Who knows the root can check
any row with its proof: the hashes of its siblings on the way up.

A row's place in its group, written with octal digits, says where it stands on
every level.  Rows are dealt once, in blocks of 8**4 neighbours.  Within a
block, grouping by all digits but the last, then by all but the last two, and so on,
nests each level's children in their parents, without a further shuffle.  The
blocks' hashes are the next rows, until one block is left.  On the way back
down, the nested children are exploded level by level, each with its siblings,
so no row is ever joined to its proof; only blocks are joined to theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.llm.common import stored

#: Levels of one block, and the binary digits of a place on one level.
LEVELS, BITS = 4, 3
#: Rows of a partition are numbered below this many bits.
PLACE_BITS = 33


def sha256(column: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(column.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Hash of a row: each value as its number of bytes, a colon and its text, or ``-`` if null."""
    def written(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256(F.concat(*map(written, columns)))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, hash, ...) with each one's ``rank`` in its tree and the tree's ``height``.

    Rows are sorted by ranges of (tree, key, hash), so that a large tree spreads over
    many tasks; what is summed up over trees is one row for each range and tree.
    """
    order = ["tree", "key", "hash"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("place", PLACE_BITS).alias("part")
    ranges = rows.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    n = F.sum("n").over(tree)
    ranges = ranges.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.when(n > 1, F.length(F.conv((n - 1).cast("string"), 10, 1 << BITS))).otherwise(0).alias("height"))
    return (rows.withColumn("part", part).join(ranges, ["tree", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def _blocks(nodes: DataFrame, below: int) -> DataFrame:
    """Nodes (tree, height, rank, hash, inside) rolled up by ``LEVELS`` levels.

    ``below`` levels lie under them.  A tree of fewer levels hands its top node on unchanged.
    """
    digits = [F.shiftright("rank", BITS * i).bitwiseAND((1 << BITS) - 1).alias(f"digit{i}") for i in range(LEVELS)]
    keys = ["tree", "height", "block"]
    nodes = nodes.select("tree", "height", F.shiftright("rank", BITS * LEVELS).alias("block"), *digits,
                         "hash", "inside").repartition(*keys)
    for level in range(LEVELS):
        child = F.struct(F.col(f"digit{level}").alias("digit"), "hash", "inside")
        nodes = (nodes.groupBy(*keys, *[f"digit{i}" for i in range(level + 1, LEVELS)])
                 .agg(F.sort_array(F.collect_list(child)).alias("inside")))
        joined = sha256(F.array_join("inside.hash", ""))
        nodes = nodes.withColumn("hash", F.when(F.col("height") > below + level, joined)
                                 .otherwise(F.col("inside")[0]["hash"]))
    return nodes


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all levels, lowest first; the last entry holds one block for each tree."""
    height = nodes.agg(F.max("height")).first()[0] or 0
    tiers = []
    for below in range(0, max(height, 1), LEVELS):
        tiers.append(stored(_blocks(nodes, below), "manifest-blocks"))
        nodes = tiers[-1].select("tree", "height", F.col("block").alias("rank"), "hash", F.lit(None).alias("inside"))
    return tiers


def _unfold(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the ``path`` and other columns of ``tops``, one row a tree, down to the lowest nodes."""
    nodes = tops.withColumn("place", F.lit(0).cast("bigint"))
    for tier in reversed(range(len(tiers))):
        blocks = tiers[tier].select("tree", F.col("block").alias("place"), "height", "inside")
        nodes = nodes.drop("hash", "inside").join(blocks, ["tree", "place"])
        for level in reversed(range(LEVELS)):
            hashes = F.col("inside.hash")
            siblings = F.transform("inside", lambda child, i: F.struct(
                child.alias("child"), F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"),
                F.array_join(F.slice(hashes, i + 2, F.lit(1 << BITS)), "").alias("after")))
            step = F.array(F.struct("each.before", "each.after"))
            nodes = nodes.withColumn("each", F.explode(siblings)).withColumns({
                "path": F.when(F.col("height") > tier * LEVELS + level, F.concat(step, "path")).otherwise(F.col("path")),
                "place": F.col("place") * (1 << BITS) + F.col("each.child.digit"),
                "hash": F.col("each.child.hash"), "inside": F.col("each.child.inside")}).drop("each")
        nodes = nodes.drop("height")
    return nodes


def merkle_manifest(rows: DataFrame, digest: Column, group: str, order: str, **carried: Column) -> DataFrame:
    """Each row's hash and proof, with the hashes of its group and of the whole dataset.

    ``digest`` is a row's hash (see ``row_digest``).  Within a ``group``, rows
    ascend by ``order``, nulls first, and equal ones by their hash; groups ascend
    by name, the group of null first.  Returned are the columns ``group`` and ``order``, the
    ``carried`` ones, and ``leaf``, ``subroot``, ``root`` and ``path``: for each
    level from the row to the root, the hashes of its siblings ``before`` and ``after`` it, joined.
    Rows that are equal stay apart.  Without rows, nothing is returned.
    """
    content = F.struct(F.col(group).alias("group"), F.col(order).alias("key"),
                       F.struct(F.lit(None).alias("none"), *[c.alias(n) for n, c in carried.items()]).alias("carried"))
    # a null group sorts before all others, the empty one included
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), digest.alias("hash"), content.alias("inside"))
    trees = _tree(_numbered(leaves))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.col("tree").alias("inside"))
    above = _tree(_numbered(tops))
    path = F.array().cast("array<struct<before: string, after: string>>")
    groups = _unfold(above, above[-1].select("tree", F.col("hash").alias("root"), path.alias("path")))
    proven = _unfold(trees, groups.select(F.col("inside").alias("tree"), F.col("hash").alias("subroot"), "root", "path"))
    return proven.select(F.col("inside.group").alias(group), F.col("inside.key").alias(order),
                         *[F.col("inside.carried")[n].alias(n) for n in carried],
                         F.col("hash").alias("leaf"), "subroot", "root", "path")


def proven_root(leaf: Column, path: Column) -> Column:
    """The root that a row's hash gives with its ``path``; the dataset's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: sha256(F.concat(step["before"], node, step["after"])))
