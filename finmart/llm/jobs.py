"""Runnable jobs over a folder of corpus tables: one function of ``(spark, base_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import bpe, language, mixing, quality_rules, ranking, repeats, resampling, scoring, simhash, token_files, url_filter, winnowing

BYTE_VOCABULARY = 50_257


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether line-first cleaning keeps it."""
    return quality_rules.clean_lines(table(spark, base_dir, "documents")).drop("clean_text")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.with_copies(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document, of its edited text, and their likeness."""
    return winnowing.compare_edited(table(spark, base_dir, "documents"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(table(spark, base_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def write_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, number and checksum of every document's tokens, read back from coded files."""
    return token_files.write_and_read(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), BYTE_VOCABULARY)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of what they decode to."""
    return bpe.encoding_digests(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scoring.score(table(spark, base_dir, "documents"), held_out)


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier one has."""
    return repeats.without_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and every page.

    The labelled documents teach what each language looks like.  Documents have their
    source as host; pages have their address and the language that they declare.
    """
    none = F.lit(None).cast("string")
    docs = table(spark, base_dir, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", "lang", none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"))
    html, host = F.col("html"), url_filter.host_of(F.col("url"))
    pages = table(spark, base_dir, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", language.visible_text(html).alias("text"), none.alias("lang"),
        language.declared_in(html).alias("declared"), language.suffix_of(host).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))
    judged = language.identify(docs.unionByName(pages), declared=F.col("declared"), suffix=F.col("suffix"), host=F.col("host"))
    return judged.select("row.doc_id", "row.page_id", "language", "confidence", "kept")


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def draw_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document as an example of the benchmark's language, and the rank of those drawn."""
    drawn = resampling.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
