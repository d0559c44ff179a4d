"""Surrogate keys.

A surrogate key must be a distinct positive integer per member and must not
depend on how Spark happened to partition the data, so that a rebuild gives
the same keys.  A global ``row_number()`` would do that but sends every row to
one task.  Instead members are spread over a fixed number of buckets by a
hash of their natural key, numbered within each bucket in natural-key order
(one shuffle, all buckets in parallel), and the two numbers are interleaved:

    key = (rank within bucket - 1) x buckets + bucket + 1

The result is distinct, positive, deterministic and independent of the
cluster's partitioning.  The hash is the first 32 bits of the MD5 of the key
text, so other engines can reproduce the keys exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 1024


def key_bucket(cols: list[str], buckets: int = KEY_BUCKETS) -> Column:
    """Bucket of a natural key: MD5 of the '|'-joined text (NULLs skipped), mod ``buckets``."""
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def assign_keys(df: DataFrame, order_by: list[str], key: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``key``: a distinct positive bigint per row, deterministic in ``order_by``.

    ``order_by`` must be unique over ``df`` (a natural key).  NULLs sort first.
    """
    bucket = "_key_bucket"
    w = Window.partitionBy(bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return (
        df.withColumn(bucket, key_bucket(order_by, buckets))
        .withColumn(key, ((F.row_number().over(w) - 1) * buckets + F.col(bucket) + 1).cast("bigint"))
        .drop(bucket)
    )


def row_keys(df: DataFrame, key: str) -> DataFrame:
    """Add ``key``: a distinct positive bigint per row, without a shuffle.

    For fact rows, whose keys nothing else refers to.  The value combines the
    partition index with the row's position in it, so it is stable as long
    as the input partitions are (a stored table, or rows right after a sort).
    """
    return df.withColumn(key, (F.monotonically_increasing_id() + 1).cast("bigint"))
