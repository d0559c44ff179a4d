"""Data-quality profiling: counts, duplicates, date order and outliers.

These operators only report; they neither change data nor block a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.text import fold, strip_trailing
from finmart.operators.constraints import union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table; an empty table gives 0."""
    return union_all(
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    )


def duplicates(
    df: DataFrame, keys: Sequence[str], text_keys: Sequence[str] = (), count_col: str = "duplicate_count"
) -> DataFrame:
    """Business keys seen on more than one row; NULLs group together.

    Columns in ``text_keys`` compare ignoring case and trailing spaces and are
    shown as their code-point-smallest spelling with trailing spaces removed.
    The grouping runs as a partial aggregation before the shuffle, so a key
    shared by many rows costs one row per map task.
    """
    # Count per exact spelling first (hash aggregation over all rows), then
    # fold spellings together and keep the smallest one.
    first = [fold(k).alias(f"_fold_{k}") for k in text_keys] + [
        strip_trailing(k).alias(k) if k in text_keys else F.col(k) for k in keys]
    counted = df.groupBy(*first).agg(F.count(F.lit(1)).alias("_n"))
    second = [f"_fold_{k}" if k in text_keys else k for k in keys]
    out = counted.groupBy(*second).agg(*[F.min(k).alias(k) for k in text_keys],
                                       F.sum("_n").alias(count_col))
    return out.where(F.col(count_col) > 1).select(*keys, F.col(count_col).cast("bigint"))


def date_order_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; a NULL date is not flagged."""
    return df.where(F.col(later) < F.col(earlier))


def sigma_outliers(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Rows where any column lies strictly outside its mean +- k sample deviations.

    Mean and deviation are taken once over the whole table (non-NULL values);
    the scan compares with the two limits of each column.  A NULL value is never
    outside; with fewer than two values the deviation is NULL and nothing is
    flagged.
    """
    limits = []
    for c in cols:
        mean, deviation = F.avg(F.col(c).cast("double")), F.stddev_samp(F.col(c).cast("double"))
        limits += [(mean - F.lit(k) * deviation).alias(f"low_{c}"), (mean + F.lit(k) * deviation).alias(f"high_{c}")]
    limit = df.agg(F.struct(*limits).alias("limits")).scalar()
    cond = F.lit(False)
    for c in cols:
        v = F.col(c).cast("double")
        cond = cond | F.coalesce((v < limit[f"low_{c}"]) | (v > limit[f"high_{c}"]), F.lit(False))
    return df.where(cond)
