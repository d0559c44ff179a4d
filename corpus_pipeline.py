"""From raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, base_dir)``.  Its result is written
as Parquet and read again as the next one's documents; all but the last return
the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import bpe, language, mixing, repeats, simhash
from finmart.llm.jobs import table, tokenizer_file
from finmart.llm.tables import all_columns, stored

LAST_ID = (1 << 63) - 1


def in_a_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Null, empty and blank texts have none and go; repeated rows are judged alike.
    """
    judged = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    return judged.where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document, by id, of each group of near-duplicates.

    All null and blank texts are one group.  Repeated rows count once; documents
    without an id come after all others, in an order that their content decides.
    """
    row = F.struct(*all_columns(docs))
    key = F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64(row).alias("content"))
    packed = docs.select(row.alias("row"), key.alias("key"), "text")
    first = simhash.near_duplicates(packed.select("key", "text"), id_col="key").select(F.col("component_id").alias("first")).distinct()
    return packed.join(first, F.col("key") == F.col("first"), "left_semi").dropDuplicates(["key"]).select("row.*")


def without_shared_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose all their text go.

    Null and empty texts have nothing to lose and stay.  Rows of the same id take
    nothing from each other; those without an id come last.
    """
    packed = docs.select("doc_id", "text", F.struct(F.struct(*all_columns(docs.drop("text"))).alias("columns"), F.isnotnull("text").alias("has_text")).alias("row"))
    cleaned = repeats.without_repeats(packed, keep=("row",), whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("row.has_text"), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col("row.columns")[c].alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    A missing source is a source of its own; texts without words add nothing to it but
    are drawn like the others.
    """
    return mixing.mix_sources(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text that they stand for; none for null and empty texts."""
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", in_a_known_language),
    ("near-duplicates", one_of_each_group),
    ("shared passages", without_shared_passages),
    ("source mix", mixed),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
