"""Which ledger lines make up each account's balance, settling the oldest lines first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.money import total
from finmart.plans.params import date_literal
from finmart.plans.silver import SILVER_LEDGER_SQL

NET = "decimal(19,2)"


def open_ledger_items(ledger: DataFrame, as_of: date) -> DataFrame:
    """Ledger lines up to ``as_of`` that aren't fully settled, with what is still open of each.

    Within an account the side with the smaller total settles the other one's
    lines by age.  Running totals over the account's days find the day up to
    which that lasts: earlier days are settled, later ones open as a whole.  Only
    the lines of that one day are put in order, so an account that holds a large
    share of the ledger is never sorted line by line.
    """
    day = date_literal(as_of)
    cents = lambda c: F.coalesce(c, F.lit(0).cast("decimal(18,2)"))
    lines = ledger.where(F.col("txn_date") <= day).select(
        "gl_id", "account_number", "txn_date", (cents("debit_usd") - cents("credit_usd")).cast(NET).alias("line_usd"))
    days = lines.groupBy("account_number", "txn_date").agg(
        total(F.greatest("line_usd", F.lit(0).cast(NET))).alias("debits"), total(-F.least("line_usd", F.lit(0).cast(NET))).alias("credits"))
    account = Window.partitionBy("account_number")
    until = account.orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.withColumns({"all_debits": F.sum("debits").over(account), "all_credits": F.sum("credits").over(account)})
    sided = totals.withColumn("is_debit", F.col("all_debits") > F.col("all_credits"))
    own = F.when(F.col("is_debit"), F.col("debits")).otherwise(F.col("credits"))
    settled = F.least("all_debits", "all_credits")
    reached = sided.select(
        F.col("account_number").alias("_account"), F.col("txn_date").alias("_date"), F.col("is_debit").alias("_is_debit"),
        F.greatest(settled - F.sum(own).over(until) + own, F.lit(0)).cast("decimal(28,2)").alias("_settled"),
        (F.sum(own).over(until) > settled).alias("_open")).where("_open").drop("_open")
    found = lines.where("line_usd <> 0").join(
        reached, F.col("account_number").eqNullSafe(F.col("_account")) & (F.col("txn_date") == F.col("_date"))
        & ((F.col("line_usd") > 0) == F.col("_is_debit")))
    in_order = Window.partitionBy("account_number", "txn_date").orderBy("gl_id").rowsBetween(Window.unboundedPreceding, 0)
    left = F.least(F.abs("line_usd"), F.sum(F.abs("line_usd")).over(in_order) - F.col("_settled"))
    partly = found.where("_settled > 0").withColumn("_left", left).where("_left > 0").withColumn(
        "open_usd", (F.signum("line_usd").cast("int") * F.col("_left")).cast(NET))
    wholly = found.where("_settled = 0").withColumn("open_usd", F.col("line_usd"))
    columns = ["gl_id", "account_number", "txn_date", "line_usd", "open_usd", F.datediff(day, "txn_date").alias("days_open")]
    return wholly.select(*columns).unionByName(partly.select(*columns))


# Lines up to 2026-06-30, the packaged date.
OPEN_LEDGER_ITEMS_SQL = f"""
WITH l AS (SELECT gl_id, account_number, txn_date, coalesce(debit_usd, 0) - coalesce(credit_usd, 0) AS net
           FROM ({SILVER_LEDGER_SQL}) WHERE txn_date <= DATE '2026-06-30'),
t AS (SELECT *, sum(net) OVER a AS balance, sum(abs(net)) OVER a AS turnover FROM l WINDOW a AS (PARTITION BY account_number)),
r AS (SELECT *, (turnover - abs(balance)) / 2 AS settled,
             sum(abs(net)) OVER (PARTITION BY account_number ORDER BY txn_date, gl_id ROWS UNBOUNDED PRECEDING) AS reached
      FROM t WHERE net * balance > 0)
SELECT gl_id, account_number, txn_date, CAST(net AS DECIMAL(19,2)) AS line_usd,
       CAST(sign(net) * least(abs(net), reached - settled) AS DECIMAL(19,2)) AS open_usd,
       CAST(DATE '2026-06-30' - txn_date AS INTEGER) AS days_open
FROM r WHERE reached > settled
"""
