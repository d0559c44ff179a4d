"""Mixing sources to target weights, in DataFrame functions only.

Word counts are summed per source.  A source's repetition rate is its target
share of the mix over its own size; each document comes floor(rate) times, and
once more with the probability of the rate's fraction, drawn from a seeded
hash of its id, so that every run takes the same documents.  In a source of few
documents a single draw may miss the target by far, so the words that several
seeds would take are summed up, and each source uses the seed that comes closest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.tables import all_columns
from finmart.llm.text import WORD

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, max_rate: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the total size by them.  No target exceeds ``max_rate`` times its
    source's size; what is cut off goes to the others by weight.  With the
    sources in order of the level at which they reach that limit, the level of
    all others follows from running sums: it is the highest that the next
    source can still take.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.col("source_size") * max_rate
    full = (limit / F.col("weight"))
    by_level = Window.orderBy("full", F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    levelled = sources.withColumn("full", full).withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)
    return levelled.withColumn("common", common).select(
        "source", "source_size",
        F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target"))


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    max_rate: float = 3.0,
    seed: int = 17,
    draws: int = 32,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document with ``size, source_size, target, copies`` and the columns in ``keep``.

    Each source uses one of ``draws`` seeds from ``seed`` on.  A null text has size 0; a
    null source is a source of its own; repeated rows are drawn alike, and rows without
    an id by their text.  An empty table gives an empty result.
    """
    text = F.col(text_col)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    known_by = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(F.lit(0), text))
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"), size.alias("size"), known_by.alias("_known_by"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in keep]).alias("_kept"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_rate))).otherwise(0.0)
    targets = source_targets(sized, weights, max_rate).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"), (rate - F.floor(rate)).alias("_fraction"))

    def once_more(number: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(number, "_known_by"), 11) * F.lit(2.0**-53) < F.col("_fraction")

    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    taken = joined.groupBy(F.col("source").alias("_of"), "target", "source_size", "_whole").agg(*[
        F.sum(F.when(once_more(F.lit(seed + i)), F.col("size")).otherwise(0)).alias(f"_{i}") for i in range(draws)])
    missed = [F.struct(F.abs(F.col("_whole") * F.col("source_size") + F.col(f"_{i}") - F.col("target")), F.lit(seed + i).alias("seed")) for i in range(draws)]
    seeds = taken.select("_of", F.array_min(F.array(*missed))["seed"].alias("_seed"))
    chosen = joined.join(seeds, F.col("source").eqNullSafe(F.col("_of")))
    copies = F.col("_whole") + F.when(once_more(F.col("_seed")), 1).otherwise(0)
    return chosen.select(
        F.col("_id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"),
        *[F.col("_kept")[c].alias(c) for c in keep if c != id_col])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    packed = docs.select(F.struct(*all_columns(docs)).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    planned = with_copies(packed, "id", "text", "source", keep=["row"], **options)
    return planned.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
