"""Current state of redelivered documents.

Extracts redeliver documents: the same id comes again in a later extract,
possibly with new values, and whole rows are sometimes repeated.  The current
row of an id is the one with the greatest extraction time; rows equal in id
and extraction time are copies, so any of them will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "extracted_at") -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_col``.

    Written as ``row_number() = 1`` so that Spark plans a partial window
    group limit before the shuffle: every map task already keeps only the
    latest row per id, so heavily repeated ids or large groups of copies are
    reduced before they reach one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_latest_rank", F.row_number().over(w)).where("_latest_rank = 1").drop("_latest_rank")
