"""Drop lines that many documents share, keeping them in one document.

A first pass marks the lines' hashes in two Bloom filters: one for hashes seen
once, one for hashes seen again.  Only lines that the second filter knows are
suspected repeats; their 128-bit hashes alone are shuffled to count the
documents exactly and to choose the one that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import BLANKS, free_name, stored
from kpiwatch.llm.passages import filter_bits_for
from kpiwatch.llm.repeats import repeat_filter


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line without outer blanks and with A-Z lower-cased; null if short."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or "").split("\n")}
    return keys - {None}


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        filter_bits: int | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines compare by their key: outer blanks stripped, A-Z lower-cased.  Keys
    of fewer than ``min_chars`` characters are never dropped.  The document
    with the largest ``doc_id`` keeps all its lines of the key.  Other lines
    stay as they are, joined by a line feed.

    ``text`` is replaced by what is kept, and two columns are added:
    ``n_lines`` (before dropping) and ``n_dropped``; if ``docs`` has such
    columns, they are replaced.  A null text is one empty line.  Rows that
    repeat a doc_id count as one document.  A row without a doc_id counts for
    nothing and keeps its lines.

    The filters have 2**filter_bits bits each; by default they grow with the
    input, by about one bit for each word, up to 2**30 bits.  When they fill up,
    more lines are suspected and their hashes shuffled, with the same result.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    if filter_bits is None:
        filter_bits = filter_bits_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def hashes(text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(_keys(text, min_chars)), "<u8")[::2]

    seen_again = spark.sparkContext.broadcast(repeat_filter(texts.select("text"), hashes, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = seen_again.value
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = list(_keys(text.as_py(), min_chars))
                hit = again.holds(np.frombuffer(b"".join(own), "<u8")[::2])
                keys += [own[i] for i in np.flatnonzero(hit)]
                ids += [doc_id] * (len(keys) - len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())],
                                             ["line_key", "doc_id"])

    found = stored(texts.mapInArrow(suspects, "line_key binary, doc_id bigint"), "suspected-lines")
    repeated = stored(
        found.groupBy("line_key").agg(F.count_distinct("doc_id").alias("n_docs"),
                                      F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).select("line_key", "keeper"), "repeated-lines")
    losses = (found.join(repeated, "line_key").where("doc_id < keeper")
              .groupBy("doc_id").agg(F.collect_set("line_key").alias("lost_keys")))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lost_keys in batches:
            kept, counts, dropped = [], [], []
            for text, lost in zip(texts, lost_keys):
                lines = (text.as_py() or "").split("\n")
                gone = set(lost.as_py() or ())
                stay = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                kept.append("\n".join(stay))
                counts.append(len(lines))
                dropped.append(len(lines) - len(stay))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                ["text", "n_lines", "n_dropped"])

    lost, result = free_name(docs, "lost_keys"), free_name(docs, "kept_lines")
    return (docs.join(losses.withColumnsRenamed({"lost_keys": lost}), "doc_id", "left")
            .withColumn(result, keep("text", lost))
            .withColumns({c: F.col(result)[c] for c in ("text", "n_lines", "n_dropped")})
            .drop(lost, result))
