"""Approximate monitoring measures over current payables.

Each uses a mergeable sketch that Spark aggregates partially on every task
and merges after the shuffle, so memory per group stays bounded however many
rows or distinct values a year or vendor holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.text import fold_trimmed, strip_spaces

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within 5% of the exact count in far more than 95% of runs.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Items tracked by the heavy-hitter sketch.
TOP_ITEMS_TRACKED = 10_000


def approx_distinct_vendors(current_payables: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vendors (trimmed, case ignored) per invoice year."""
    rows = current_payables.where(F.col("vendor").isNotNull() & F.col("invoice_date").isNotNull())
    return rows.groupBy(F.year("invoice_date").cast("smallint").alias("year")).agg(
        F.approx_count_distinct(fold_trimmed("vendor"), rsd).cast("bigint").alias("approx_vendors"))


def approx_payment_days_quantiles(current_payables: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days from invoice to payment, per invoice year."""
    rows = current_payables.where(F.col("invoice_date").isNotNull() & F.col("paid_date").isNotNull())
    q = F.percentile_approx(F.datediff("paid_date", "invoice_date"), [0.5, 0.9], accuracy)
    return rows.groupBy(F.year("invoice_date").cast("smallint").alias("year")).agg(q.alias("_q")).select(
        "year", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


def approx_top_vendors(current_payables: DataFrame, k: int = 10, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Vendors with the most invoices by a frequent-items sketch: (vendor, est_count).

    Vendors are trimmed and compared ignoring case; each is shown as its
    smallest spelling, looked up only for the k vendors returned.
    """
    rows = current_payables.where(F.col("vendor").isNotNull()).select(
        fold_trimmed("vendor").alias("_member"), strip_spaces("vendor").alias("_spelling"))
    top = rows.agg(F.expr(f"approx_top_k(_member, {int(k)}, {int(tracked)})").alias("_top")).select(
        F.explode("_top").alias("t")).select(F.col("t.item").alias("_member"), F.col("t.count").alias("est_count"))
    names = rows.join(F.broadcast(top.select("_member")), "_member").groupBy("_member").agg(
        F.min("_spelling").alias("vendor"))
    return top.join(names, "_member").select("vendor", F.col("est_count").cast("bigint"))
