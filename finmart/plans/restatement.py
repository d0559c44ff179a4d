"""How each month's figures changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.money import DIFFERENCE, TOTAL, total, usd
from finmart.functions.text import currency_code
from finmart.operators.constraints import union_all
from finmart.plans.silver import USD_COLUMNS
from finmart.sources.contracts import DOCUMENT_CONTRACTS

#: The date that decides a document's month.
DATED_BY = {"payables": "invoice_date", "receivables": "invoice_date", "expense_claims": "submit_date", "ledger_entries": "txn_date"}
#: What each amount is reported as.
MEASURES = {("payables", "amount"): "payables", ("receivables", "amount"): "receivables", ("expense_claims", "amount"): "expenses",
            ("ledger_entries", "debit"): "debit", ("ledger_entries", "credit"): "credit"}


def month_figures(raw: DataFrame, rates: DataFrame, name: str, key: str, close_days: int) -> DataFrame:
    """``measure, month, reported, late_count, late_usd, current`` of one dataset.

    A version of a document holds from its extraction to the next one's.  So it
    counts in its own month's report if that month closed in between, and in today's
    figures if no later version is there; no month is ever joined with documents.
    """
    day, amounts = DATED_BY[name], [src for src, _ in USD_COLUMNS[name]]
    versions = raw.select(key, "extracted_at", day, "currency", *amounts).dropDuplicates([key, "extracted_at"])
    lookup = rates.select(currency_code("currency").alias("_code"), F.col("rate_to_usd").alias("_rate"))
    rated = versions.join(lookup, currency_code("currency") == F.col("_code"), "left")
    # Without a rate a version belongs to no month, but still replaces the one before.
    month = F.when(F.col("_rate").isNotNull(), F.trunc(day, "month"))
    closes = F.date_add(F.last_day("month"), close_days + 1).cast("timestamp_ntz")
    document = Window.partitionBy(key)
    until = F.lead("extracted_at").over(document.orderBy("extracted_at"))
    held = rated.select(key, "extracted_at", month.alias("month"), until.alias("until"), *[
        F.coalesce(usd(F.col(a), F.col("_rate"), a), F.lit(0)).cast(TOTAL).alias(a) for a in amounts])
    known = held.withColumn("at_closing", F.coalesce((F.col("extracted_at") < closes) & (F.col("until").isNull() | (F.col("until") >= closes)), F.lit(False)))
    known = known.withColumn("now", F.col("until").isNull())
    months_now = F.max(F.when(F.col("now"), F.col("month"))).over(document)
    was_there = F.coalesce(F.max(F.col("at_closing") & (F.col("month") == months_now)).over(document), F.lit(False))
    late = known.withColumn("late", F.col("now") & ~was_there).where("month is not null and (at_closing or now)")
    sums = late.groupBy("month").agg(F.count_if("late").alias("late_count"), *[
        total(F.when(F.col(flag), F.col(a))).alias(f"{a}_{flag}") for a in amounts for flag in ("at_closing", "late", "now")])
    return union_all(sums.select(
        F.lit(MEASURES[name, a]).alias("measure"), "month", F.col(f"{a}_at_closing").alias("reported_usd"), "late_count",
        F.col(f"{a}_late").alias("late_usd"),
        (F.col(f"{a}_now") - F.col(f"{a}_at_closing") - F.col(f"{a}_late")).cast(DIFFERENCE).alias("corrected_usd"),
        F.col(f"{a}_now").alias("current_usd")) for a in amounts)


def restated_months(raw: dict[str, DataFrame], rates: DataFrame, close_days: int = 15) -> DataFrame:
    """Reported and current totals per measure and month, and how much came late or was corrected.

    A month closes at the end of the ``close_days``-th day after its last.
    """
    return union_all(month_figures(raw[c.name], rates, c.name, c.key, close_days) for c in DOCUMENT_CONTRACTS)


def _measure_sql(name: str, key: str, column: str) -> str:
    day = DATED_BY[name]
    known = f"""SELECT k.month, v.{key} AS id, date_trunc('month', v.{day}) = k.month AND x.rate_to_usd IS NOT NULL AS there,
      coalesce(CAST(CAST(v.{column} AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)), 0) AS usd
      FROM k JOIN {name} v ON v.extracted_at < k.until LEFT JOIN fx_rates x ON upper(rtrim(v.currency, ' ')) = x.currency
      QUALIFY row_number() OVER (PARTITION BY k.month, v.{key} ORDER BY v.extracted_at DESC) = 1"""
    months = f"SELECT DISTINCT date_trunc('month', {day})::DATE AS month FROM {name} WHERE {day} IS NOT NULL"
    then = known.replace("FROM k", f"FROM (SELECT month, last_day(month) + 16 AS until FROM ({months})) k")
    now = known.replace("FROM k", f"FROM (SELECT month, TIMESTAMP '9999-01-01' AS until FROM ({months})) k")
    return f"""
SELECT '{MEASURES[name, column]}' AS measure, month, CAST(coalesce(sum(t.usd), 0) AS DECIMAL(28,2)) AS reported_usd,
       count(*) FILTER (WHERE t.id IS NULL) AS late_count, CAST(coalesce(sum(n.usd) FILTER (WHERE t.id IS NULL), 0) AS DECIMAL(28,2)) AS late_usd,
       CAST(coalesce(sum(n.usd) FILTER (WHERE t.id IS NOT NULL), 0) - coalesce(sum(t.usd), 0) AS DECIMAL(29,2)) AS corrected_usd,
       CAST(coalesce(sum(n.usd), 0) AS DECIMAL(28,2)) AS current_usd
FROM (SELECT * FROM ({then}) WHERE there) t FULL JOIN (SELECT * FROM ({now}) WHERE there) n USING (month, id) GROUP BY month"""


# Each month with every document as it was known at its closing and now.
RESTATED_MONTHS_SQL = " UNION ALL ".join(
    _measure_sql(c.name, c.key, src) for c in DOCUMENT_CONTRACTS for src, _ in USD_COLUMNS[c.name])
