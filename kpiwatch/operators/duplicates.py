"""Members of a dimension that were probably entered twice, misspelled names included.

Names one typing error apart are found without comparing pairs.  A name and each way to leave
one of its characters out are written as hubs: two names share a hub exactly
when one character was inserted, removed, replaced, or swapped with its neighbour.
Groups are what shared hubs connect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _compared(text: Column) -> Column:
    """Lower case, without any white space."""
    return F.lower(F.regexp_replace(text, r"(?U)\s+", ""))


def _hubs(name: Column) -> Column:
    """What a name may share with names one typing error away: (kind, rest, itself)."""
    def hub(kind: Column, rest: Column, itself: bool = False) -> Column:
        return F.struct(kind.alias("kind"), rest.alias("rest"), F.lit(itself).alias("itself"))

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
        swapped = F.concat(F.lit("swapped "), F.substring(name, i, F.lit(1)))
        return F.array(
            hub(F.lit("removed"), rest), hub(F.concat(F.lit("replaced "), i), rest),
            # removed here from one name, and one place further on from the other
            hub(F.concat(swapped, i), rest), hub(F.concat(swapped, i + 1), rest))

    return F.concat(F.array(hub(F.lit("removed"), name, itself=True)),
                    F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), without)))


def _connected(shares: DataFrame) -> DataFrame:
    """(node, group) over rows of (hub, node): the smallest node that shared hubs lead to.

    Each round passes the smallest known node on through all hubs, so there are as many
    rounds as the longest chain of errors has steps.
    """
    groups, total = shares.select("node", F.col("node").alias("group")).distinct(), None
    while True:
        least = shares.join(groups, "node").groupBy("hub").agg(F.min("group").alias("group"))
        groups = shares.join(least, "hub").groupBy("node").agg(F.min("group").alias("group")).checkpoint()
        before, total = total, groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return groups


def find_duplicates(members: DataFrame, id_column: str, name_column: str, same=()) -> DataFrame:
    """(member_id, group_id, name) of every member in a group of two or more.

    Names match if they are equal or one typing error apart, in lower case and without white
    space, and have the same digits in the same order.  The columns ``same`` must be equal, compared
    likewise; null equals only null.  Members without a name match nothing.
    """
    known = members.select(
        F.col(id_column).alias("member_id"), F.col(name_column).alias("name"), _compared(F.col(name_column)).alias("compared"),
        F.struct(F.lit(0).alias("any"), *[_compared(F.col(c)).alias(c) for c in same]).alias("same")).where("compared != ''")
    by_name = Window.partitionBy("same", "compared")
    known = known.withColumn("node", F.min("member_id").over(by_name)).checkpoint()
    hub = F.struct("same", F.regexp_replace("compared", "[^0-9]", "").alias("digits"), "each.kind", "each.rest")
    hubs = (known.select("same", "compared", "node").distinct()
            .withColumn("each", F.explode(_hubs(F.col("compared")))).select(hub.alias("hub"), "node", "each.itself").distinct())
    # leaving out a character links only to a name that exists without it
    shared = (hubs.groupBy("hub").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.max("itself").alias("exists"))
              .where("a != b and (exists or hub.kind != 'removed')"))
    groups = _connected(hubs.join(shared, "hub", "left_semi").select("hub", "node").distinct().checkpoint())
    found = known.join(groups, "node", "left").withColumn("group_id", F.coalesce("group", "node"))
    sizes = found.groupBy("group_id").agg(F.count("*").alias("n")).where("n > 1")
    return found.join(sizes, "group_id", "left_semi").select("member_id", "group_id", "name")


def find_duplicate_members(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Stores, and products of one category and subcategory, that were probably entered twice."""
    found = {"dim_stores": find_duplicates(stores, "store_id", "store_name"),
             "dim_products": find_duplicates(products, "product_id", "product_name", ("category", "subcategory"))}
    a, b = (df.select(F.lit(name).alias("table_name"), "*") for name, df in found.items())
    return a.unionByName(b)


_KEY = r"lower(regexp_replace({}, '[\s\v\pZ\x85]+', '', 'g'))"
FIND_DUPLICATE_MEMBERS_SQL = f"""
WITH RECURSIVE m AS (
  SELECT 'dim_stores' AS t, store_id AS id, store_name AS name, {_KEY.format('store_name')} AS k, CAST(NULL AS VARCHAR) AS c,
         CAST(NULL AS VARCHAR) AS s FROM dim_stores
  UNION ALL
  SELECT 'dim_products', product_id, product_name, {_KEY.format('product_name')}, {_KEY.format('category')},
         {_KEY.format('subcategory')} FROM dim_products
),
link AS (
  SELECT a.t, a.id AS a, b.id AS b FROM m a JOIN m b
    ON a.t = b.t AND a.c IS NOT DISTINCT FROM b.c AND a.s IS NOT DISTINCT FROM b.s AND a.id <> b.id
    AND regexp_replace(a.k, '[^0-9]', '', 'g') = regexp_replace(b.k, '[^0-9]', '', 'g')
  WHERE a.k <> '' AND b.k <> '' AND abs(length(a.k) - length(b.k)) <= 1 AND damerau_levenshtein(a.k, b.k) <= 1
),
reach AS (
  SELECT t, a, b FROM link UNION SELECT reach.t, reach.a, link.b FROM reach JOIN link ON link.t = reach.t AND link.a = reach.b
)
SELECT m.t AS table_name, id AS member_id, min(least(b, id)) AS group_id, name FROM m JOIN reach ON reach.t = m.t AND a = id
GROUP BY ALL
"""
