"""Ledger lines that may be miscoded, and months in which an account's usual level changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.money import total
from finmart.functions.text import fold_trimmed
from finmart.operators.constraints import union_all
from finmart.plans.silver import SILVER_LEDGER_SQL

CODES = ("account_number", "dept", "cost_center")


def unusual_account_coding(ledger: DataFrame, min_expected: float = 10, max_ratio: float = 0.5) -> DataFrame:
    """Lines with a pair of codes that goes together far less often than both codes' own frequencies suggest.

    The lines are counted per combination of codes; pairs are judged over these
    few counts, and the lines meet the unusual combinations only.
    """
    marked = ledger.select("gl_id", *CODES, F.col("account_number").alias("_account_number"),
                           fold_trimmed("dept").alias("_dept"), fold_trimmed("cost_center").alias("_cost_center"))
    codes = [f"_{c}" for c in CODES]
    combined = marked.groupBy(*codes).agg(F.count(F.lit(1)).alias("n"))

    def judged(a: str, b: str) -> DataFrame:
        pairs = combined.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.sum("n").alias("n"))
        by = lambda c: F.sum("n").over(Window.partitionBy(c))
        expected = by(a) * by(b) / F.col("all").cast("double")
        counted = pairs.crossJoin(pairs.agg(F.sum("n").alias("all"))).withColumn("expected", expected)
        ratio = F.col("n") / F.col("expected")
        rare = counted.where((F.col("expected") >= min_expected) & (ratio < max_ratio)).select(
            F.col(a).alias("_a"), F.col(b).alias("_b"), ratio.alias("ratio"))
        return combined.join(rare, (F.col(a) == F.col("_a")) & (F.col(b) == F.col("_b"))).select(*codes, "ratio")

    found = union_all(judged(codes[i], codes[j]) for i, j in ((0, 1), (0, 2), (1, 2))).groupBy(*[F.col(c).alias(f"{c}_") for c in codes]).agg(
        F.count(F.lit(1)).cast("int").alias("unusual_pairs"), F.min("ratio").alias("lowest_ratio"))
    same = F.lit(True)
    for c in codes:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    return marked.join(found, same).select("gl_id", *CODES, "unusual_pairs", "lowest_ratio")


def level_stretches(sums: list[int], significance: float = 0.01) -> list[tuple[int, int]]:
    """First and last place of each stretch of one level, by Pettitt's rank test on ever smaller parts."""
    found, parts = [], [(0, len(sums) - 1)]
    while parts:
        first, last = parts.pop()
        _, rank, n = np.unique(np.array(sums[first:last + 1], dtype=object), return_inverse=True, return_counts=True)
        size, up_to = len(rank), np.cumsum(n)
        # Later sums that are greater, minus smaller ones; pairs within the months so far cancel out.
        greater, smaller = size - up_to[rank], up_to[rank] - n[rank]
        u = np.abs(np.cumsum(greater - smaller))
        at = int(np.argmax(u))
        if 2 * math.exp(-6 * int(u[at]) ** 2 / (size**3 + size**2)) <= significance:
            parts += [(first + at + 1, last), (first, first + at)]
        else:
            found.append((first, last))
    return found


def median_cents(sums: list[int]) -> int:
    """The middle one, or the mean of the middle two with halves away from zero."""
    ordered, n = sorted(sums), len(sums)
    both = ordered[(n - 1) // 2] + ordered[n // 2]
    return (abs(both) + 1) // 2 * (1 if both >= 0 else -1)


def ledger_level_shifts(ledger: DataFrame) -> DataFrame:
    """Stretches of months in which an account's monthly debit or credit keeps its level, with its median.

    The lines are summed up by Spark; a task then looks at one short series of
    monthly sums at a time.
    """
    number = F.year("txn_date") * 12 + F.month("txn_date") - 1
    monthly = ledger.where("txn_date is not null and account_number is not null").groupBy("account_number", number.alias("month")).agg(
        total(F.col("debit_usd")).alias("debit"), total(F.col("credit_usd")).alias("credit"))
    series = monthly.unpivot(["account_number", "month"], ["debit", "credit"], "side", "usd").groupBy("account_number", "side").agg(
        F.collect_list(F.struct("month", (F.col("usd") * 100).cast("decimal(30,0)").alias("cents"))).alias("sums"))
    whole = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                sums = [0] * (r["last"] - r["first"] + 1)
                for x in r["sums"]:
                    sums[x["month"] - r["first"]] = int(x["cents"])
                rows += [(r["account_number"], r["side"], r["first"] + a, r["first"] + b, str(median_cents(sums[a:b + 1])))
                         for a, b in level_stretches(sums)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["account_number", "side", "start", "end", "cents"])

    found = series.crossJoin(F.broadcast(whole)).mapInArrow(split, "account_number int, side string, start int, end int, cents string")
    day = lambda c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1))
    return found.select("account_number", "side", day("start").alias("start_month"), day("end").alias("end_month"),
                        (F.col("cents").cast("decimal(30,0)") / 100).cast("decimal(28,2)").alias("median_usd"))


def _pairs_sql(a: str, b: str) -> str:
    return f"""SELECT gl_id, n * 1.0::DOUBLE / (na * nb / everything::DOUBLE) AS ratio, na * nb / everything::DOUBLE AS expected FROM (
  SELECT gl_id, count(*) OVER (PARTITION BY {a}, {b}) AS n, count(*) OVER (PARTITION BY {a}) AS na,
         count(*) OVER (PARTITION BY {b}) AS nb, count(*) OVER () AS everything FROM l WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


UNUSUAL_CODING_SQL = f"""
WITH s AS ({SILVER_LEDGER_SQL}),
l AS (SELECT gl_id, account_number AS a, lower(trim(dept, ' ')) AS d, lower(trim(cost_center, ' ')) AS c FROM s),
p AS ({_pairs_sql("a", "d")} UNION ALL {_pairs_sql("a", "c")} UNION ALL {_pairs_sql("d", "c")}),
f AS (SELECT gl_id, CAST(count(*) AS INTEGER) AS unusual_pairs, min(ratio) AS lowest_ratio FROM p WHERE expected >= 10 AND ratio < 0.5 GROUP BY 1)
SELECT s.gl_id, s.account_number, s.dept, s.cost_center, f.unusual_pairs, f.lowest_ratio FROM f JOIN s USING (gl_id)
"""
