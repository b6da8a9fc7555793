"""The corpus jobs over a folder of extracts: functions of (spark, sf_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm import (byte_bpe, language, line_dedup, mixing, passages, quality, simhash,
                          token_counts, url_filter, vectors)
from kpiwatch.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out(fold: int = 0):
    """One document in five, by its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = _read(spark, sf_dir, "documents")
    fitted = language.fit_identifier(docs.where(~held_out()))
    found = language.language(docs, F.col("text"), fitted)
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def dedupe_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    kept = line_dedup.drop_repeated_lines(_read(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with digests of its ids and of their decoding."""
    docs = _read(spark, sf_dir, "documents")
    return docs.select("doc_id", byte_bpe.byte_bpe(spark, F.col("text"), rank_file()).alias("bpe")).select(
        "doc_id", (F.octet_length("bpe.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"), F.sha2("bpe.decoded", 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which the documents are read so that their sources keep the target weights."""
    docs = _read(spark, sf_dir, "documents")
    sized = mixing.stored(docs.select("source", "doc_id", mixing.token_count(F.col("text")).alias("n_tokens")),
                          "document-tokens")
    return mixing.mix(sized, mixing.mixing_plan(sized)).select(
        "mix_block", "mix_order", "doc_id", "source", "n_tokens", "mix_pass")


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens under the unigram model of the public vocabulary."""
    docs = _read(spark, sf_dir, "documents")
    return docs.select("doc_id", token_counts.count_tokens(spark, F.col("text"), rank_file()).alias("n_tokens"))


#: Hosts, with their subdomains and a start of the path, that are always or never taken.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_text(html: Column) -> Column:
    """What a page says outside its head, scripts, styles, navigation and footer, a line for each block."""
    text = F.regexp_replace(html, r"(?is)<(head|script|style|nav|footer)\b.*?</\1>", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|li|br|tr|h[1-6]|article|section)\b[^>]*>", "\n")
    return F.regexp_replace(text, r"<[^>]*>", " ")


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the host rules and by what pages of poor quality teach about urls."""
    pages = _read(spark, sf_dir, "pages")
    poor = ~quality.quality(page_text(F.col("html")))["kept"]
    learned = url_filter.learn_rules(pages.where("html is not null").select("url", poor.alias("unwanted")))
    return url_filter.judge_urls(pages.select("page_id", "url"), HOST_RULES, learned).select(
        "page_id", "host", "path", "rule", "verdict", "learned_rule")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    docs = _read(spark, sf_dir, "documents")
    found = docs.select("doc_id", quality.quality(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*").withColumn("clean_chars", F.length("clean_text")).drop("clean_text")


def dedupe_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier documents have."""
    kept = passages.drop_repeated_passages(_read(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates under its label, and their group."""
    return vectors.near_vectors(_read(spark, sf_dir, "embeddings"))
