"""Validity intervals of a document's versions across extracts (type-2 history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(df: DataFrame, key: str, ts: str, tracked: list[str], output: list[str]) -> DataFrame:
    """One row per version of each ``key``: ``output`` columns, valid_from, valid_to, is_current.

    Rows are ordered by ``ts``; a version starts at the first row and at
    every row whose ``tracked`` columns differ (NULL equals NULL, text
    compared exactly) from the previous row.  valid_to is the next version's valid_from, NULL for the
    current version.  Exact copies (same key and time) are removed first by a
    partially aggregated distinct, so repeated rows never pile up in one task.
    """
    distinct = df.select(key, ts, *dict.fromkeys(tracked + output)).dropDuplicates([key, ts])
    w = Window.partitionBy(key).orderBy(ts)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(ts).over(w).isNull()
    versions = distinct.withColumn("_new", first | changed).where("_new").drop("_new")
    valid_to = F.lead(ts).over(w)
    return versions.select(key, *output, F.col(ts).alias("valid_from"), valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())
