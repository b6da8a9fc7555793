"""Empty tables, repeated rows and columns that clash with working names, on small rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from kpiwatch.llm import line_dedup, passages, quality, simhash, token_counts, vectors

LINE = "this line is shared by several documents"
PASSAGE = " ".join(f"word{i}" for i in range(60))
DOCS = "doc_id bigint, text string"
VECTORS = "vec_id bigint, embedding array<double>, label int"


@pytest.fixture(scope="module")
def repeated(spark):
    """Documents of which two come twice, and rows without an id."""
    rows = [(1, f"{LINE}\na"), (1, f"{LINE}\na"), (2, f"b\n{LINE}"), (3, PASSAGE), (3, PASSAGE), (4, f"x {PASSAGE} y"),
            (None, LINE), (None, PASSAGE), (5, None), (6, "")]
    return spark.createDataFrame(rows, DOCS)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_a_repeated_document_counts_once_for_its_lines(spark, repeated):
    texts = [t for _, t in _rows(line_dedup.drop_repeated_lines(repeated), "doc_id", "text")]
    assert sum(LINE in t for t in texts) == 4  # only two documents with an id hold the line
    more = repeated.union(spark.createDataFrame([(9, LINE)], DOCS))
    kept = line_dedup.drop_repeated_lines(more).where(F.col("text").contains(LINE))
    assert [r[0] for r in _rows(kept, "doc_id")] == [9, None]


def test_repeated_documents_take_no_passages_from_each_other(repeated):
    found = passages.drop_repeated_passages(repeated).where("n_words >= 60")
    assert _rows(found, "doc_id", "n_removed") == [(3, 0), (3, 0), (4, 60), (None, 0)]


def test_repeated_documents_share_a_group(repeated):
    found = simhash.near_duplicates(repeated).where("doc_id in (3, 5, 6)")
    assert _rows(found, "doc_id", "component_id") == [(3, 3), (3, 3), (5, 5), (6, 5)]
    assert _rows(simhash.keep_one_of_each(repeated).where("doc_id in (3, 5, 6)"), "doc_id") == [(3,), (3,), (5,)]


@pytest.mark.parametrize("clean", [line_dedup.drop_repeated_lines, passages.drop_repeated_passages,
                                   simhash.keep_one_of_each])
def test_columns_with_working_names_stay(repeated, clean):
    names = ["lost_keys", "kept_lines", "line_key", "text_key", "spans", "kept_words", "window", "fingerprint", "component_id"]
    wide = repeated.withColumns({n: F.lit(n) for n in names})
    found = clean(wide)
    assert _rows(found, "doc_id", "text", *names) == [(*r, *names) for r in _rows(clean(repeated), "doc_id", "text")]


def test_no_documents(repeated, ranks_file):
    none = repeated.limit(0)
    for clean in (line_dedup.drop_repeated_lines, passages.drop_repeated_passages, simhash.keep_one_of_each):
        assert clean(none).count() == 0
    assert none.select(quality.quality(F.col("text"))).count() == 0
    assert none.select(token_counts.count_tokens(none.sparkSession, F.col("text"), ranks_file)).count() == 0


def test_repeated_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], VECTORS)
    assert _rows(vectors.near_vectors(df), "vec_id", "component_id") == [(1, 1), (1, 1), (2, 2)]
    assert vectors.near_vectors(df.limit(0)).count() == 0
