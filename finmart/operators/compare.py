"""Finding the rows that differ between two versions of a table without joining all of them.

Rows are sorted into nodes by a hash of their key.  A node's digest is the sum of
its rows' content hashes, so it depends neither on their order nor on how they are
stored.  Where both versions have the same digest, the node's rows are not looked at
again; only rows of differing nodes are joined.  There are few enough nodes to send
the differing ones to every task, so rows are shuffled once, for that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of the key's hash that tell the nodes apart.
NODE_BITS = 16


def content_hash(columns: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of all values; hashing skips NULLs, so which ones are NULL is hashed too."""
    return F.xxhash64(F.lit(seed), *[c for name in columns for c in (F.isnull(name), F.col(name))])


def multiset_digest(column: str) -> Column:
    """Aggregate that is equal for equal values, repeats counted, in any order."""
    return F.struct(*[F.sum(content_hash([column], seed).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)])


def row_differences(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """``keys, difference, changed_columns`` of the rows that differ.

    ``keys`` are unique in each version; NULL equals NULL.  A row is 'missing' from the old
    version, 'surplus' in it, or 'changed'; the changed columns are in code-point order.
    """
    def short(df: DataFrame, column: str) -> Column:
        """The value, or for text its hash, which is all that the join has to carry."""
        text = isinstance(df.schema[column].dataType, T.StringType)
        return (F.when(F.col(column).isNotNull(), F.xxhash64(column)) if text else F.col(column)).alias(column)

    def hashed(df: DataFrame) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*[short(df, c) for c in compared]).alias("content"), content_hash(keys, 0).alias("place"),
            *[content_hash([*keys, *compared], seed).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)])

    versions = [hashed(old), hashed(new)]
    node = F.shiftrightunsigned("place", 64 - NODE_BITS)
    signed = [v.select(node.alias("node"), *[(F.col(h) * sign).alias(h) for h in ("h1", "h2")]) for v, sign in zip(versions, (-1, 1))]
    differing = signed[0].unionByName(signed[1]).groupBy("node").agg(F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).where(
        "h1 <> 0 or h2 <> 0").select(F.col("node").alias("_node"))
    versions = [v.join(F.broadcast(differing), node == F.col("_node"), "left_semi") for v in versions]
    before, after = (v.select(F.col("key").alias(f"{name}_key"), F.col("content").alias(name)) for v, name in zip(versions, ("old", "new")))
    joined = before.join(after, F.col("old_key") == F.col("new_key"), "full_outer")
    changed = F.filter(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(compared)]), F.isnotnull)
    one_sided = F.when(F.col("old_key").isNull(), "missing").when(F.col("new_key").isNull(), "surplus")
    found = joined.select(F.coalesce("old_key", "new_key").alias("key"), F.coalesce(one_sided, F.lit("changed")).alias("difference"),
                          F.when(one_sided.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return found.where("difference <> 'changed' or size(changed_columns) > 0").select("key.*", "difference", "changed_columns")
