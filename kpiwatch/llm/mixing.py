"""Mix the sources of a corpus to target weights.

A source's weight is its share of all tokens, raised to an exponent between 0
and 1 and normalised: 1 keeps the natural shares, 0 makes all sources equal.
The exponent is found by bisection, so that the weights reach a target
entropy without any source being repeated too often.  Each source is then
read in passes, each pass in a new random order, until its share of the token
budget is used up, and the passes of all sources are spread evenly over blocks
that are shuffled on their own.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.llm.common import free_name, stored

#: Words and runs of punctuation, a close and cheap count of tokens.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
#: Halvings that one query over the sources makes at once, and how many queries.
HALVINGS, ROUNDS = 4, 5
#: Hash bits that cut a source into slices, to find where its last pass ends.
SLICE_BITS = 12


def token_count(text: Column) -> Column:
    """Words and runs of punctuation in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("bigint")


def _measures(sources: DataFrame, exponents: list[float], budget: int | None) -> list[tuple[float, float]]:
    """Entropy of the weights, and passes over the most repeated source, for each exponent.

    Without a budget, the least repeated source is read once.
    """
    columns = []
    for x in exponents:
        raised = F.exp(F.lit(x) * F.ln("share"))
        columns += [F.sum(raised), F.sum(raised * F.ln("share")), F.max(raised / F.col("n_tokens")),
                    F.min(raised / F.col("n_tokens"))]
    row = sources.agg(*[c.alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return [(log(row[i]) - exponents[i // 4] * row[i + 1] / row[i],
             row[i + 2] / row[i + 3] if budget is None else budget * row[i + 2] / row[i])
            for i in range(0, len(row), 4)]


def _bisect(sources: DataFrame, budget: int | None, low_enough) -> float:
    """The largest exponent from 0 to 1 for which ``low_enough(entropy, passes)`` holds, else 0."""
    low, width = 0.0, 1.0
    if low_enough(*_measures(sources, [1.0], budget)[0]):
        return 1.0
    for _ in range(ROUNDS):
        width /= 2 ** HALVINGS
        tried = [low + i * width for i in range(1, 2 ** HALVINGS)]
        low += width * sum(low_enough(*m) for m in _measures(sources, tried, budget))
    return low


def source_weights(sources: DataFrame, evenness: float, max_passes: float,
                   budget: int | None) -> DataFrame:
    """``sources`` (source, n_tokens, share) with their ``weight`` in the mix.

    ``evenness`` is the target entropy as a fraction of that of equal weights.
    If it needs more than ``max_passes`` passes over some source, the weights
    stay as close to it as that limit allows.
    """
    n = sources.count()
    if not n:
        return sources.withColumn("weight", F.lit(0.0))
    target = evenness * log(n)
    exponent = _bisect(sources, budget, lambda entropy, _: entropy >= target - 1e-12)
    if _measures(sources, [exponent], budget)[0][1] > max_passes:
        # passes fall as the exponent rises: take the first that keeps the limit
        too_many = _bisect(sources, budget, lambda _, passes: passes > max_passes)
        exponent = min(1.0, too_many + 2.0 ** (-HALVINGS * ROUNDS))
    raised = F.exp(F.lit(exponent) * F.ln("share"))
    total = sources.agg(F.sum(raised)).first()[0]
    return sources.withColumn("weight", raised / F.lit(total))


def _place(passes: Column, seed: int) -> Column:
    """A document's place in the random order of a pass, as a signed 64-bit hash."""
    return F.xxhash64(F.lit(seed), passes.cast("bigint"), F.col("doc_id"))


def mixing_plan(sized: DataFrame, evenness: float = 0.95, max_passes: float = 4.0,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """How often each source is read: one row per source.

    ``sized`` has source, doc_id and n_tokens.  ``passes`` whole passes are
    made over a source's documents, and one more over those whose place in
    that pass is at most ``last_place`` (null: none).  ``quota`` is the number of tokens
    that the source is due.  The default ``budget`` is the smallest in which every
    source is read at least once; a smaller one leaves documents out.
    """
    totals = stored(sized.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens")).where("n_tokens > 0"),
                    "source-tokens")
    everything = totals.agg(F.sum("n_tokens")).first()[0] or 0
    shares = totals.withColumn("share", F.col("n_tokens") / F.lit(max(everything, 1)))
    weights = source_weights(shares, evenness, max_passes, budget)
    if budget is None:
        budget = ceil(weights.agg(F.max(F.col("n_tokens") / F.col("weight"))).first()[0] or 0)
    quotas = stored(weights
                    .withColumn("quota", F.round(F.col("weight") * budget).cast("bigint"))
                    .withColumn("passes", F.expr("quota div n_tokens"))
                    .withColumn("budget", F.lit(budget).cast("bigint"))
                    .withColumn("rest", F.col("quota") - F.col("passes") * F.col("n_tokens")), "source-quotas")
    # the last pass ends inside one slice of its order; only that slice is looked at by document
    placed = (sized.join(quotas.select(F.col("source").alias("of"), "passes", "rest"), F.expr("source <=> of"))
              .select("source", "rest", "n_tokens", _place(F.col("passes"), seed).alias("place"))
              .withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)))
    in_order = Window.partitionBy("source").orderBy("slice")
    slices = (placed.groupBy("source", "rest", "slice").agg(F.sum("n_tokens").alias("n_tokens"))
              .withColumn("until", F.sum("n_tokens").over(in_order))
              .where("until > rest")
              .withColumn("nth", F.row_number().over(in_order)).where("nth = 1")
              .select(F.col("source").alias("of"), F.col("slice").alias("last_slice"),
                      (F.col("until") - F.col("n_tokens")).alias("before")))
    inside = (placed.join(slices, F.expr("source <=> of and slice = last_slice"))
              .withColumn("until", F.col("before") + F.sum("n_tokens").over(
                  Window.partitionBy("source").orderBy("place")))
              .where("until <= rest").groupBy("source").agg(F.max("place").alias("reached")))
    before_slice = F.expr(f"if(last_slice > {-1 << SLICE_BITS - 1}, shiftleft(last_slice, {64 - SLICE_BITS}) - 1, null)")
    ends = (slices.join(inside, F.expr("of <=> source"), "left")
            .select("of", F.coalesce("reached", before_slice).alias("last_place")))
    return stored(quotas.join(ends, F.expr("source <=> of"), "left")
                  .select("source", "n_tokens", "weight", "quota", "budget", "passes", "last_place"), "mixing-plan")


def mix(docs: DataFrame, plan: DataFrame, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as often as ``plan`` has it, with its place in the mix.

    ``mix_pass`` is the pass over the source, from 0.  ``mix_block`` is the
    block, of about ``block_tokens`` tokens in the target weights, and
    ``mix_order`` orders a block's rows at random.  Columns of these names in
    ``docs`` are replaced.  Rows without a doc_id share one place in the order.
    Sources without any token have no share and are left out.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_order")
    due = free_name(docs, "due")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("budget") / block_tokens))
    due_of = plan.select(F.struct("*", n_blocks.alias("n_blocks")).alias(due))
    due = F.col(due)
    copies = due["passes"] + F.when(_place(due["passes"], seed) <= due["last_place"], 1).otherwise(0)
    repeated = (docs.join(due_of, docs["source"].eqNullSafe(due["source"]))
                .withColumn("mix_pass", copies).where("mix_pass > 0")
                .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("mix_pass") - 1))))
    order = _place(F.col("mix_pass"), seed)
    # how far the source's quota is used up when the document comes, from 0 to 1
    time = ((F.col("mix_pass") + order / F.lit(2.0 ** 64) + 0.5) * due["n_tokens"] / due["quota"])
    block = F.least(F.floor(time * due["n_blocks"]), due["n_blocks"] - 1).cast("bigint")
    return (repeated.withColumns({"mix_block": block, "mix_order": F.xxhash64(order, F.lit(seed))})
            .drop(free_name(docs, "due")))


def mixed_documents(docs: DataFrame, evenness: float = 0.95, max_passes: float = 4.0,
                    budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` mixed to the target weights, each block's rows together and in their order."""
    sized = stored(docs.select("source", "doc_id", token_count(F.col("text")).alias("n_tokens")), "document-tokens")
    mixed = mix(docs, mixing_plan(sized, evenness, max_passes, budget, seed), seed=seed)
    return (mixed.repartition("mix_block").sortWithinPartitions("mix_block", "mix_order")
            .select(*docs.columns))
