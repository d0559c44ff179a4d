"""Transitive clusters of near-identical records along one date axis.

Two records link when they share a key and their dates differ by at most
``max_gap`` days; clusters are the connected components of those links.  On
one axis a component is a maximal run of dates whose consecutive gaps are at
most ``max_gap``, so it is found by sorting dates, never by pairing records:

1. records are reduced to one row per (key, date) with a count and the
   smallest id (hash aggregation, partial on every task, so a key or date
   holding a large share of the records costs one row per task);
2. per key, the distinct dates are walked in order and a new cluster starts
   after each gap larger than ``max_gap`` (a window over at most one row per
   calendar day of the key);
3. clusters are sized and named by their smallest id, and records are joined
   back to their (key, date) row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_chain_clusters(df: DataFrame, id_col: str, keys: list[Column], date_col: str,
                        max_gap: int) -> DataFrame:
    """(id, cluster_id, cluster_size) for records in clusters of two or more.

    ``cluster_id`` is the smallest id of the cluster.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]
    rows = df.select(F.col(id_col).alias("_id"), *[k.alias(n) for k, n in zip(keys, key_names)],
                     F.col(date_col).alias("_d"))
    days = rows.groupBy(*key_names, "_d").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_min_id"))
    w = Window.partitionBy(*key_names).orderBy("_d")
    gap = F.datediff(F.col("_d"), F.lag("_d").over(w))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    chained = starts.withColumn("_cluster", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = chained.groupBy(*key_names, "_cluster").agg(
        F.sum("_n").alias("cluster_size"), F.min("_min_id").alias("cluster_id"))
    day_map = chained.join(sizes, [*key_names, "_cluster"]).where(F.col("cluster_size") >= 2).select(
        *key_names, "_d", "cluster_id", "cluster_size")
    return rows.join(day_map, [*key_names, "_d"]).select(
        F.col("_id").alias(id_col), "cluster_id", F.col("cluster_size").cast("bigint"))
