"""One small table that answers the dashboard for any year, quarter and department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.money import DIFFERENCE, TOTAL, ratio, total
from finmart.plans.dimensions import DIM_DATE_SQL, DIM_DEPARTMENT_SQL
from finmart.plans.facts import FACT_BUDGET_SQL, FACT_EXPENSE_CLAIMS_SQL, FACT_LEDGER_SQL, FACT_PAYABLES_SQL, FACT_RECEIVABLES_SQL
from finmart.plans.kpis import key_quarter, key_year

#: In the keys of grouped totals, 0 stands for all years, quarters or departments.
EVERY = 0


def cubed(fact: DataFrame, day_key: str, department: bool = False, **sums: Column) -> DataFrame:
    """``sums`` for every year, quarter and (if asked for) department, and for all of each.

    Rows are summed up by period and department first; the grouping sets are made from these few rows.
    """
    keys = {"_year": key_year(day_key), "_quarter": key_quarter(day_key)} | ({"_department": F.col("department_key")} if department else {})
    base = fact.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*[total(c).alias(name) for name, c in sums.items()])
    sets = base.cube(*keys).agg(*[total(F.col(name)).alias(name) for name in sums])
    return sets.select(*[F.coalesce(k, F.lit(EVERY)).cast("bigint").alias(k) for k in keys], *sums)


def totals_for_every_filter(fact_ar: DataFrame, fact_ap: DataFrame, fact_ec: DataFrame, fact_gl: DataFrame, fact_bf: DataFrame,
                            dim_date: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Cards and totals for one year or all, one quarter or all, and one department or all; NULL means all.

    Every period with a day in the calendar is there for every department.  The
    department reaches the budget and the ledger only.
    """
    def still_open(settled: str) -> Column:
        return F.when(F.col(settled).isNull(), F.col("amount_usd"))

    by_period = [
        cubed(fact_ar, "invoice_date_key", ar_balance_usd=still_open("received_date_key"), invoiced=F.col("amount_usd")),
        cubed(fact_ap, "invoice_date_key", ap_balance_usd=still_open("paid_date_key"), billed=F.col("amount_usd")),
        cubed(fact_ec, "submit_date_key", expenses_usd=F.col("amount_usd")),
    ]
    by_department = [
        cubed(fact_bf, "budget_date_key", True, budget=F.col("budget_usd"), actual=F.col("actual_usd")),
        cubed(fact_gl, "transaction_date_key", True, debit_usd=F.col("debit_usd"), credit_usd=F.col("credit_usd")),
    ]
    periods = cubed(dim_date, "date_key", days=F.lit(1))
    for sums in by_period:
        periods = periods.join(sums, ["_year", "_quarter"], "left")
    # A few dozen periods, gathered in one row, come with every department.
    listed = periods.agg(F.collect_list(F.struct("*")).alias("periods"))
    departments = dim_department.select(F.col("department_key").alias("_department"), "department_name")
    everyone = dim_department.sparkSession.createDataFrame([(EVERY, None)], "_department bigint, department_name string")
    rows = departments.unionByName(everyone).crossJoin(F.broadcast(listed)).select(
        "_department", "department_name", F.explode("periods").alias("p")).select("_department", "department_name", "p.*")
    for sums in by_department:
        rows = rows.join(sums, ["_year", "_quarter", "_department"], "left")
    money = lambda c: F.coalesce(c, F.lit(0)).cast(TOTAL)
    chosen = lambda c, kind: F.when(F.col(c) != EVERY, F.col(c)).cast(kind)
    return rows.select(
        chosen("_year", "smallint").alias("fiscal_year"), chosen("_quarter", "tinyint").alias("fiscal_quarter"), "department_name",
        money("ar_balance_usd").alias("ar_balance_usd"), money("ap_balance_usd").alias("ap_balance_usd"),
        (money("ar_balance_usd") - money("ap_balance_usd")).cast(DIFFERENCE).alias("net_cash_usd"),
        ratio(F.col("ar_balance_usd"), F.col("invoiced"), F.col("days")).alias("dso_ratio"),
        ratio(F.col("ap_balance_usd"), F.col("billed"), F.col("days")).alias("dpo_ratio"),
        ratio(F.col("actual") - F.col("budget"), F.col("budget"), 100.0).alias("variance_pct"),
        *[money(c).alias(c) for c in ("debit_usd", "credit_usd", "expenses_usd")])


_PERIOD = "(y IS NULL OR {k} // 10000 = y) AND (q IS NULL OR (({k} // 100) % 100 - 1) // 3 + 1 = q)"


def _sum(value: str, fact: str, key: str, where: str = "true") -> str:
    return f"(SELECT CAST(coalesce(sum({value}), 0) AS DECIMAL(28,2)) FROM {fact} WHERE {_PERIOD.format(k=key)} AND {where})"


TOTALS_FOR_EVERY_FILTER_SQL = f"""
WITH ar AS MATERIALIZED ({FACT_RECEIVABLES_SQL}), ap AS MATERIALIZED ({FACT_PAYABLES_SQL}), ec AS MATERIALIZED ({FACT_EXPENSE_CLAIMS_SQL}),
gl AS MATERIALIZED ({FACT_LEDGER_SQL}), bf AS MATERIALIZED ({FACT_BUDGET_SQL}), cal AS MATERIALIZED ({DIM_DATE_SQL}),
f AS (SELECT fiscal_year AS y, fiscal_quarter AS q, count(*) AS days FROM cal GROUP BY CUBE (fiscal_year, fiscal_quarter)),
d AS (SELECT department_key AS k, department_name FROM ({DIM_DEPARTMENT_SQL}) UNION ALL SELECT NULL, NULL),
s AS (SELECT y, q, department_name, days,
        {_sum("amount_usd", "ar", "invoice_date_key", "received_date_key IS NULL")} AS ro, {_sum("amount_usd", "ar", "invoice_date_key")} AS ra,
        {_sum("amount_usd", "ap", "invoice_date_key", "paid_date_key IS NULL")} AS po, {_sum("amount_usd", "ap", "invoice_date_key")} AS pa,
        {_sum("budget_usd", "bf", "budget_date_key", "(k IS NULL OR department_key = k)")} AS bu,
        {_sum("actual_usd", "bf", "budget_date_key", "(k IS NULL OR department_key = k)")} AS ac,
        {_sum("debit_usd", "gl", "transaction_date_key", "(k IS NULL OR department_key = k)")} AS debit_usd,
        {_sum("credit_usd", "gl", "transaction_date_key", "(k IS NULL OR department_key = k)")} AS credit_usd,
        {_sum("amount_usd", "ec", "submit_date_key")} AS expenses_usd
      FROM f, d)
SELECT y AS fiscal_year, q AS fiscal_quarter, department_name, ro AS ar_balance_usd, po AS ap_balance_usd,
       CAST(ro - po AS DECIMAL(29,2)) AS net_cash_usd, round(CAST(ro AS DOUBLE) / nullif(CAST(ra AS DOUBLE), 0) * days, 2) AS dso_ratio,
       round(CAST(po AS DOUBLE) / nullif(CAST(pa AS DOUBLE), 0) * days, 2) AS dpo_ratio,
       round(CAST(ac - bu AS DOUBLE) / nullif(CAST(bu AS DOUBLE), 0) * 100.0, 2) AS variance_pct, debit_usd, credit_usd, expenses_usd
FROM s
"""
