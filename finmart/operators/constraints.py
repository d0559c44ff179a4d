"""Integrity rules as validation jobs.

Parquet tables cannot enforce keys, NOT NULL or CHECK rules, so each rule is a
DataFrame job that returns its violations.  :func:`guard` turns a violation
set into a failure of the job that consumes it, without a separate action:
the result fails while it is being computed, so a write of it commits nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a table breaks one of its declared rules."""


def check_not_null(df: DataFrame, cols: Sequence[str], table: str = "") -> DataFrame:
    """One row per column: (table_name, column_name, null_count); zero counts kept."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values seen more than once: (*cols, occurrences)."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``key`` in ``parent``."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_predicate(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is false; NULL passes, as for a CHECK rule."""
    return df.where(~F.coalesce(cond, F.lit(True)))


def check_lengths(df: DataFrame, max_lengths: Mapping[str, int], table: str) -> DataFrame:
    """Per column with a value longer than declared: (table_name, column_name, violations, max_length).

    Length is counted in Unicode characters, spaces included.
    """
    cols = list(max_lengths)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, violations bigint, max_length int"
        )
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.length(c) > max_lengths[c]).alias(f"v_{c}"))
        aggs.append(F.max(F.length(c)).alias(f"m_{c}"))
    stack = ", ".join(f"'{c}', `v_{c}`, `m_{c}`" for c in cols)
    return (
        df.agg(*aggs)
        .selectExpr(f"stack({len(cols)}, {stack}) as (column_name, violations, max_length)")
        .where(F.col("violations") > 0)
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col("violations").cast("bigint"),
            F.col("max_length").cast("int"),
        )
    )


def guard(df: DataFrame, violations: DataFrame, message: str, column: str | None = None) -> DataFrame:
    """Return ``df`` unchanged, except that computing it fails if ``violations`` has rows.

    The violation count is folded into a one-row frame that is broadcast to
    ``df``; one output column is wrapped so the failure cannot be pruned away.
    """
    flag = violations.agg((F.count(F.lit(1)) > 0).alias("_violated"))
    target = column or df.columns[0]
    guarded = df.crossJoin(F.broadcast(flag))
    return guarded.withColumn(
        target,
        F.when(F.col("_violated"), F.raise_error(F.lit(message)).cast(df.schema[target].dataType))
        .otherwise(F.col(target)),
    ).drop("_violated")


def require_empty(violations: DataFrame, message: str) -> None:
    """Eager gate: raise :class:`ConstraintViolation` when ``violations`` has a row."""
    if violations.limit(1).count():
        raise ConstraintViolation(message)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
