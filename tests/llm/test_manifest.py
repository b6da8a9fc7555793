"""The Merkle manifest, compared with a recursive one, on rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from kpiwatch.llm.manifest import merkle_manifest, proven_root, row_digest
from tests.llm import plain

ROWS = "id bigint, lang string, tree string, hash bigint"


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9, None: 1, "": 2}, {"en": 4097, "de": 64, "é": 65, None: 513},
    {f"x{i}": 1 + i % 3 for i in range(20)},
], ids=["lone", "one level", "null and empty", "two tiers", "many groups"])
def test_manifest(spark, sizes):
    rows = [(i * 7 % 10007, lang, "clash", i) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    # nulls and repeated rows are leaves like any others
    rows += [(None, "en", None, 1), (5, "en", "twice", 2), (5, "en", "twice", 2), (5, "en", "other", 2)] if len(sizes) == 4 else []
    df = spark.createDataFrame(rows, ROWS).repartition(3)
    found = merkle_manifest(df, row_digest(*map(F.col, df.columns)), "lang", "id", extra=F.col("hash") + 1).cache()
    expected = plain.merkle_manifest([(r[1], r[0], plain.sha256("".join(map(_field, r)))) for r in rows])
    got = [(r.lang, r.id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert found.where(proven_root(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert {r.extra for r in found.collect()} == {r[3] + 1 for r in rows}
    other = proven_root(F.sha2(F.lit("other").cast("binary"), 256), F.col("path"))
    assert found.where(other == F.col("root")).count() == 0


def test_no_rows(spark):
    df = spark.createDataFrame([], ROWS)
    assert merkle_manifest(df, row_digest(F.col("id")), "lang", "id").collect() == []
