"""Vendors and customers: names that are probably misspelt, and how many were active in any period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.text import fold_trimmed
from finmart.operators.similar import similar_pairs
from finmart.plans.dimensions import DIM_CUSTOMER_SQL, DIM_VENDOR_SQL

#: Sketches keep the 2^12 smallest hashes, whatever the order in which they are merged; they are off by 1.6 % on average.
SKETCH_BITS = 12


def similar_party_names(dim_vendor: DataFrame, dim_customer: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of vendors, and of customers, whose names differ by at most ``max_distance`` letters."""
    names = dim_vendor.select(F.lit("Vendor").alias("dimension"), F.col("vendor_name").alias("name")).unionByName(
        dim_customer.select(F.lit("Customer").alias("dimension"), F.col("customer_name").alias("name")))
    return similar_pairs(names, "dimension", "name", max_distance)


def year_long_periods(first: tuple[int, int] = (2019, 12), last: tuple[int, int] = (2026, 6)) -> list[tuple[date, date]]:
    """The twelve months up to each month end from ``first`` to ``last``, as first and last day."""
    months = range(first[0] * 12 + first[1], last[0] * 12 + last[1] + 1)
    start = lambda m: date(m // 12, m % 12 + 1, 1)
    return [(start(m - 12), start(m) - timedelta(days=1)) for m in months]


def daily_party_sketches(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """``side, day, parties``: a mergeable sketch of the distinct parties invoiced on each day."""
    def active(items: DataFrame, side: str, party: str) -> DataFrame:
        return items.where(F.col("invoice_date").isNotNull() & F.col(party).isNotNull()).select(
            F.lit(side).alias("side"), F.col("invoice_date").alias("day"), fold_trimmed(party).alias("party"))

    rows = active(payables, "payables", "vendor").unionByName(active(receivables, "receivables", "customer"))
    return rows.groupBy("side", "day").agg(F.theta_sketch_agg("party", SKETCH_BITS).alias("parties"))


def parties_in_periods(sketches: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Estimated number of distinct parties of each side in each period, from the daily sketches alone."""
    asked = sketches.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "first_day date, last_day date").withColumn(
        "side", F.explode(F.array(F.lit("payables"), F.lit("receivables"))))
    days = asked.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(sketches, ["side", "day"]).groupBy("side", "first_day", "last_day").agg(F.theta_union_agg("parties", SKETCH_BITS).alias("parties"))
    return asked.join(merged, ["side", "first_day", "last_day"], "left").select(
        "side", "first_day", "last_day", F.coalesce(F.theta_sketch_estimate("parties"), F.lit(0)).cast("bigint").alias("approx_parties"))


SIMILAR_PARTY_NAMES_SQL = f"""
WITH n AS (SELECT 'Vendor' AS dimension, vendor_name AS name FROM ({DIM_VENDOR_SQL})
           UNION ALL SELECT 'Customer', customer_name FROM ({DIM_CUSTOMER_SQL})),
-- Letters beyond ASCII become capitals and control characters, which lower-case names don't have, so that each counts once.
x AS (SELECT string_agg(DISTINCT c, '') AS odd FROM (SELECT unnest(string_split(lower(name), '')) AS c FROM n) WHERE c > '~'),
l AS (SELECT dimension, name, translate(lower(name), odd, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || array_to_string(list_transform(range(1, 32), lambda i: chr(i::INTEGER)), '')) AS t
      FROM n, x),
d AS (SELECT a.dimension, a.name AS name_a, b.name AS name_b, levenshtein(a.t, b.t) AS distance, least(length(a.t), length(b.t)) AS shorter
      FROM l a JOIN l b ON a.dimension = b.dimension AND a.name < b.name)
SELECT dimension, name_a, name_b, CAST(distance AS INTEGER) AS distance FROM d WHERE distance <= 2 AND distance <= shorter // 4
"""
