"""Pairs of texts that differ by a few letters, found without comparing all pairs.

If at most d letters have to be inserted, deleted or replaced to turn one text
into the other, both become the same text when the right d letters or fewer are
deleted from each.  So every text is filed under all that is left of it after
such deletions, and only texts that meet under one of these are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.constraints import union_all


def left_after_deletions(names: DataFrame, text_col: str, allowed_col: str, most: int) -> DataFrame:
    """``names`` with ``left``: a row for the text itself and for each way to delete up to ``allowed_col`` letters of it.

    Letters are deleted from left to right, so each choice comes up once.  The
    number of rows grows with the length of the text to the power of ``most``.
    """
    levels = [names.withColumns({"left": F.col(text_col), "_from": F.lit(1)})]
    for n in range(1, most + 1):
        longer = levels[-1].where((F.col(allowed_col) >= n) & (F.col("_from") <= F.char_length("left")))
        at = longer.withColumn("_from", F.explode(F.sequence("_from", F.char_length("left"))))
        levels.append(at.withColumn("left", F.concat(F.substring("left", F.lit(1), F.col("_from") - 1), F.substring("left", F.col("_from") + 1, F.char_length("left")))))
    return union_all(levels).drop("_from")


def similar_pairs(names: DataFrame, group_col: str, name_col: str, max_distance: int = 2, letters_per_change: int = 4) -> DataFrame:
    """``group, name_a, name_b, distance`` of all pairs in a group within ``max_distance`` changes.

    Letter case doesn't count.  The shorter text needs ``letters_per_change`` letters for
    each change.  ``names`` are distinct ignoring case; name_a is first in code-point order.
    """
    able = F.floor(F.char_length(name_col) / letters_per_change)
    folded = names.select(F.col(group_col), F.col(name_col).alias("name"), F.lower(name_col).alias("text"), able.alias("able")).where("able >= 1")
    filed = left_after_deletions(folded, "text", "able", max_distance).select(group_col, "name", F.xxhash64("left").alias("left"))
    a, b = (filed.select(group_col, "left", F.col("name").alias(f"name_{s}")) for s in "ab")
    met = a.join(b, [group_col, "left"]).where("name_a < name_b").drop("left").distinct()
    shorter = F.least(F.char_length("name_a"), F.char_length("name_b"))
    return met.withColumn("distance", F.levenshtein(F.lower("name_a"), F.lower("name_b"))).where(
        F.col("distance") <= F.least(F.lit(max_distance), F.floor(shorter / letters_per_change))).select(group_col, "name_a", "name_b", "distance")
