"""How long invoices take to be settled: curves that count open invoices correctly, and working days by quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import working_day_number
from finmart.plans.params import date_literal
from finmart.plans.staging import STAGE_PAYABLES_SQL, STAGE_RECEIVABLES_SQL


def both_sides(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """``side, invoiced, settled``: the dates of all dated invoices."""
    dates = lambda items, side, settled: items.where("invoice_date is not null").select(
        F.lit(side).alias("side"), F.col("invoice_date").alias("invoiced"), F.col(settled).alias("settled"))
    return dates(payables, "payables", "paid_date").unionByName(dates(receivables, "receivables", "received_date"))


def settlement_curves(payables: DataFrame, receivables: DataFrame, as_of: date) -> DataFrame:
    """The share of invoices settled within each number of days, by the product-limit estimate.

    An open invoice is at risk of being settled for as many days as it has waited,
    and says nothing about later ones.  Invoices are counted by days first, so the
    running products go over one row per day.
    """
    day = date_literal(as_of)
    done = F.coalesce(F.col("settled") <= day, F.lit(False))
    waited = both_sides(payables, receivables).where(F.col("invoiced") <= day).select(
        "side", F.greatest(F.datediff(F.when(done, F.col("settled")).otherwise(day), "invoiced"), F.lit(0)).alias("days"), done.alias("done"))
    counts = waited.groupBy("side", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("done").alias("settled"))
    longer = Window.partitionBy("side").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("side").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).where("settled > 0")
    return at_risk.select("side", "days", "at_risk", "settled",
                          (1 - F.product(1 - F.col("settled") / F.col("at_risk")).over(shorter)).alias("settled_share"))


def working_days_to_settle(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """Working and calendar days from invoice to settlement, on average, by quarter of settlement."""
    settled = both_sides(payables, receivables).where("settled is not null")
    return settled.groupBy(
        "side", F.year("settled").cast("smallint").alias("fiscal_year"), F.quarter("settled").cast("tinyint").alias("fiscal_quarter")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.avg(working_day_number("settled") - working_day_number("invoiced")).alias("mean_working_days"),
        F.avg(F.datediff("settled", "invoiced")).alias("mean_days"))


_DATES = f"""
SELECT 'payables' AS side, invoice_date AS i, paid_date AS s FROM ({STAGE_PAYABLES_SQL}) WHERE invoice_date IS NOT NULL
UNION ALL SELECT 'receivables', invoice_date, received_date FROM ({STAGE_RECEIVABLES_SQL}) WHERE invoice_date IS NOT NULL
"""

# Known at 2026-06-30, the packaged date.
SETTLEMENT_CURVES_SQL = f"""
WITH d AS (SELECT side, coalesce(s <= DATE '2026-06-30', false) AS done, i, s FROM ({_DATES}) WHERE i <= DATE '2026-06-30'),
w AS (SELECT side, done, greatest(CASE WHEN done THEN s ELSE DATE '2026-06-30' END - i, 0) AS days FROM d),
e AS (SELECT side, days, count(*) AS settled FROM w WHERE done GROUP BY ALL),
r AS (SELECT e.side, e.days, e.settled, count(*) AS at_risk FROM e JOIN w ON w.side = e.side AND w.days >= e.days GROUP BY ALL)
SELECT a.side, CAST(a.days AS INTEGER) AS days, a.at_risk, a.settled, 1 - product(1 - b.settled / b.at_risk) AS settled_share
FROM r a JOIN r b ON a.side = b.side AND b.days <= a.days GROUP BY ALL
"""

# Day by day, over every day between both dates.
WORKING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT side, i, s FROM ({_DATES}) WHERE s IS NOT NULL),
g AS (SELECT *, unnest(generate_series(least(i, s) + 1, greatest(i, s), INTERVAL 1 DAY)) AS day FROM d),
w AS (SELECT side, i, s, CASE WHEN s < i THEN -1 ELSE 1 END * count(*) FILTER (WHERE isodow(day) < 6) AS n FROM g GROUP BY side, i, s)
SELECT a.side, CAST(year(a.s) AS SMALLINT) AS fiscal_year, CAST(quarter(a.s) AS TINYINT) AS fiscal_quarter, count(*) AS invoice_count,
       avg(coalesce(w.n, 0)) AS mean_working_days, avg(a.s - a.i) AS mean_days
FROM ({_DATES}) a LEFT JOIN w USING (side, i, s) WHERE a.s IS NOT NULL GROUP BY 1, 2, 3
"""
