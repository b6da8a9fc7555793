"""Periodic runs, compared with a search that tries every period, on texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiwatch.llm.periodic import collapse_runs, find_runs
from tests.llm import plain


def _repetitive(rng):
    """A few words in which short sequences recur."""
    letters = rng.choice(["a", "ab", "abc", "abcdef"])
    words = []
    for _ in range(rng.randrange(9)):
        words += [rng.choice(letters) for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 7)
    return words


@pytest.mark.parametrize(("min_periods", "min_words"), [(2, 1), (3, 6), (4, 6)])
def test_runs_equal_those_of_every_period(min_periods, min_words):
    rng = random.Random(min_periods)
    for _ in range(150):
        texts = [_repetitive(rng) for _ in range(rng.randrange(1, 6))]
        numbers = np.array([ord(w) for words in texts for w in words], np.int64)
        found = find_runs(numbers, np.array([len(t) for t in texts]), min_periods, min_words)
        assert list(zip(*(x.tolist() for x in found))) == [
            (i, *run) for i, words in enumerate(texts) for run in plain.periodic_runs(words, min_periods, min_words)]


def test_collapsed_texts(spark):
    long = " ".join(["x", "y", "z"] * 40_000)
    texts = [None, "", " \n", "one  two\tthree", "a a a a a", "a a a a a a", "Buy now! Buy now! Buy now! Buy now! Buy",
             "é\x0bé\x1cé é é é é é é é b", long, "b b b b b b " * 2 + "c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("runs", F.lit("kept"))
    rows = df.withColumn("found", collapse_runs(F.col("text"))).orderBy("doc_id").collect()
    for row in rows[:8] + rows[9:]:
        words = plain.WORD.findall(row.text or "")
        runs = plain.periodic_runs(words, 4, 6)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert tuple(row.found) == (len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone))
    assert tuple(rows[8].found) == (120_000, [(0, 120_000, 3)], "x y z")
    assert rows[6].found.text == "Buy now!" and rows[0].runs == "kept"
    assert df.limit(0).select(collapse_runs(F.col("text"))).count() == 0


def test_one_period_is_no_run():
    with pytest.raises(ValueError, match="min_periods"):
        collapse_runs(F.col("text"), min_periods=1)
