"""URL filters: fixed host rules, and rules that labels teach.

FP-growth finds combinations of URL tokens that occur often among unwanted
pages.  A combination becomes a blocking rule if most of all labelled pages that have
it are unwanted.  Pages are matched through an inverted index from a rule's
rarest token to the rule.  The rules stay a table, however many there are.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import ascii_lower, free_name, stored

RULES = "tokens array<string>, confidence double, rarest string"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (``host/path``, with allow or block) that fits, else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        same = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(same & path.startswith("/" + rule_path), rule).otherwise(fits)
    return fits


def url_tokens(url: Column) -> Column:
    """The distinct runs of letters, digits and hyphens in a URL, lower-cased; none for null."""
    return F.array_distinct(F.coalesce(F.regexp_extract_all(ascii_lower(url), F.lit(r"([\p{L}\p{N}-]+)"), 1),
                                       F.array().cast("array<string>")))


def _merged_tokens(pages: DataFrame) -> DataFrame:
    """(token, item): tokens that always occur together share an item, named after the first of them.

    Equal are those with the same number of pages and the same sums of the
    pages' hashes.  A site's template then counts as one item and not as every subset of its tokens.
    """
    pages = pages.withColumn("page", F.struct(F.xxhash64("row"), F.hash("row")))
    seen = (pages.select("page.*", F.explode("tokens").alias("token")).toDF("a", "b", "token").groupBy("token")
            .agg(F.count("*").alias("n"), F.sum(F.col("a").cast("decimal(20,0)")).alias("a"), F.sum("b").alias("b")))
    first = seen.groupBy("n", "a", "b").agg(F.min("token").alias("item"))
    return seen.join(first, ["n", "a", "b"]).select("token", "item", "n")


def learn_rules(labelled: DataFrame, min_pages: int = 20, min_confidence: float = 0.6, min_share: float = 0.005) -> DataFrame:
    """Token combinations that mean an unwanted page (see ``RULES``), with their confidence.

    ``labelled`` has ``url`` and the boolean ``unwanted``.  A rule's tokens occur in at least
    ``min_pages`` unwanted pages, whatever the number of pages, and at least ``min_confidence`` of the pages with its
    tokens are unwanted.  Rules of several tokens must also cover ``min_share`` of the unwanted pages, as there
    would be no end of them.  Of two rules, one of which holds all tokens of the other, the shorter
    stays; of tokens that always occur together, the first in alphabetical order.
    """
    spark = labelled.sparkSession
    pages = stored(labelled.select(F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"),
                                   F.coalesce("unwanted", F.lit(False)).alias("unwanted")), "url-tokens")
    items = stored(_merged_tokens(pages), "url-items")
    baskets = stored(
        pages.select("row", "unwanted", F.explode("tokens").alias("item"))
        .join(items.where("token = item"), "item").groupBy("row", "unwanted").agg(F.collect_list("item").alias("items")),
        "url-baskets")
    alone = (baskets.select("unwanted", F.explode("items").alias("item")).groupBy("item")
             .agg(F.count_if("unwanted").alias("bad"), F.count("*").alias("n"))
             .where((F.col("bad") >= min_pages) & (F.col("bad") >= min_confidence * F.col("n"))))
    alone = stored(alone.select(F.array("item").alias("tokens"), (F.col("bad") / F.col("n")).alias("confidence")), "url-rules")

    # A token that is a rule on its own makes every combination with it needless.
    single = alone.select(F.col("tokens")[0].alias("item"))
    left = (baskets.select("row", "unwanted", F.explode("items").alias("item")).join(single, "item", "left_anti")
            .groupBy("row", "unwanted").agg(F.collect_list("item").alias("items")))
    left = stored(left, "url-combinations")
    n_bad = left.where("unwanted").count()
    if n_bad < min_pages:
        together = spark.createDataFrame([], "tokens array<string>, confidence double")
    else:
        sets = FPGrowth(itemsCol="items", minSupport=max(min_share, min_pages / n_bad)).fit(left.where("unwanted")).freqItemsets
        sets = stored(sets.where("size(items) > 1").select(F.sort_array("items").alias("tokens"), F.col("freq").alias("bad")),
                      "url-sets")
        others = _fitting(left.where("not unwanted").select("row", F.col("items").alias("tokens")),
                          _indexed(sets, items)).groupBy("rule").agg(F.count("*").alias("good"))
        share = F.col("bad") / (F.col("bad") + F.coalesce("good", F.lit(0)))
        rules = stored(sets.join(others, sets.tokens == others.rule, "left").select("tokens", share.alias("confidence"))
                       .where(F.col("confidence") >= min_confidence), "url-rules")
        wider = _fitting(rules.select("tokens", F.col("tokens").alias("row")), _indexed(rules, items)).where("row != rule")
        together = rules.join(wider.select(F.col("row").alias("tokens")), "tokens", "left_anti")
    return stored(_indexed(alone.union(together), items), "url-rules")


def _indexed(rules: DataFrame, items: DataFrame) -> DataFrame:
    """``rules`` with the token that the fewest pages have, under which they are found."""
    each = rules.select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    return rules.join(each.groupBy("tokens").agg(F.min(F.struct("n", "token"))["token"].alias("rarest")), "tokens")


def _fitting(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(row, rule, ...) for each page (row, tokens) and each rule all of whose tokens it has."""
    rules = rules.withColumnRenamed("tokens", "rule")
    return (pages.select("*", F.explode("tokens").alias("rarest")).join(rules, "rarest")
            .where(F.size(F.array_except("rule", "tokens")) == 0).drop("tokens", "rarest"))


def judge_urls(pages: DataFrame, fixed: dict[str, str], learned: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``learned_rule`` and ``verdict`` for each ``url``.

    The longest fitting fixed rule decides; where none fits, a URL is blocked
    if it fits a ``learned`` rule, of which the most confident is named by its tokens.
    Columns of these names in ``pages`` are replaced.  A null url has an empty host and path and is allowed.
    """
    url, by_url = F.col("url"), free_name(pages, "judged_url")
    judged = pages.withColumns({"host": host(url), "path": path(url)}).drop("learned_rule")
    if learned is None:
        judged = judged.withColumn("learned_rule", F.lit(None).cast("string"))
    else:
        asked = pages.where(url.isNotNull()).select(url.alias("row")).distinct().withColumn("tokens", url_tokens(F.col("row")))
        best = F.min(F.struct(-F.col("confidence"), "rule"))["rule"]
        found = _fitting(asked, learned).groupBy(F.col("row").alias(by_url)).agg(F.array_join(best, " ").alias("learned_rule"))
        judged = judged.join(found, F.col("url") == F.col(by_url), "left").drop(by_url)
    verdicts = F.create_map(*[F.lit(x) for pair in fixed.items() for x in pair]) if fixed else None
    by_method = F.when(F.col("learned_rule").isNull(), "allow").otherwise("block")
    return (judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), fixed))
            .withColumn("verdict", F.coalesce(verdicts[F.col("rule")], by_method) if fixed else by_method))
