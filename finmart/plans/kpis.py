"""Dashboard measures over the built facts.

Every measure is an aggregate of one or two facts in USD; an empty sum is
0.00, a ratio with a zero denominator is NULL, and ratios are rounded to two
places.  Dates are read from the facts' ``yyyyMMdd`` keys; fiscal periods
equal calendar periods, so year, quarter and month come straight from a key
without a calendar join.  All single-row results are combined by cross joins
of one-row aggregates, so each fact is scanned once per measure group.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.dates import key_to_date
from finmart.functions.money import DIFFERENCE, TOTAL, ratio, total
from finmart.functions.text import fold
from finmart.plans.dimensions import DIM_DATE_SQL, DIM_EXPENSE_CATEGORY_SQL
from finmart.plans.facts import (
    FACT_BUDGET_SQL,
    FACT_EXPENSE_CLAIMS_SQL,
    FACT_LEDGER_SQL,
    FACT_PAYABLES_SQL,
    FACT_RECEIVABLES_SQL,
)
from finmart.plans.params import date_literal


def key_year(k: str) -> Column:
    return F.expr(f"{k} div 10000")


def key_month(k: str) -> Column:
    return F.expr(f"({k} div 100) % 100")


def key_quarter(k: str) -> Column:
    return F.expr(f"(({k} div 100) % 100 - 1) div 3 + 1")


@dataclass(frozen=True)
class FilterContext:
    """Dashboard selection: fiscal years, fiscal quarters, departments; empty means all.

    The department filter reaches only the budget: the other facts carry no
    department.
    """

    years: tuple[int, ...] = ()
    quarters: tuple[int, ...] = ()
    departments: tuple[str, ...] = field(default=())

    def period(self, key_col: str) -> Column:
        cond = F.lit(True)
        if self.years:
            cond = cond & key_year(key_col).isin(list(self.years))
        if self.quarters:
            cond = cond & key_quarter(key_col).isin(list(self.quarters))
        return cond

    def department(self, name_col: str) -> Column:
        if not self.departments:
            return F.lit(True)
        return fold(name_col).isin([d.lower().rstrip(" ") for d in self.departments])


ALL = FilterContext()


def apply_filters(fact: DataFrame, date_key_col: str, ctx: FilterContext, dept_col: str | None = None) -> DataFrame:
    """Rows of ``fact`` whose default date lies in the selected periods (and department)."""
    cond = ctx.period(date_key_col)
    if dept_col is not None:
        cond = cond & ctx.department(dept_col)
    return fact.where(cond)


def calendar_days(dim_date: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    """One row: the number of calendar days in the selected periods."""
    return apply_filters(dim_date, "date_key", ctx).agg(F.count(F.lit(1)).alias("_days"))


def in_departments(fact: DataFrame, dim_department: DataFrame | None, ctx: FilterContext) -> DataFrame:
    """Rows of a fact that knows its department by key only, in the selected departments."""
    if not ctx.departments:
        return fact
    if dim_department is None:
        raise ValueError("a department filter on this fact needs the department dimension")
    chosen = dim_department.where(ctx.department("department_name")).select("department_key")
    return fact.join(chosen, "department_key", "left_semi")


def _open_usd(settle_key: str) -> Column:
    return total(F.when(F.col(settle_key).isNull(), F.col("amount_usd")))


def ar_balance(fact_ar: DataFrame) -> DataFrame:
    return fact_ar.agg(_open_usd("received_date_key").alias("ar_balance_usd"))


def ap_balance(fact_ap: DataFrame) -> DataFrame:
    return fact_ap.agg(_open_usd("paid_date_key").alias("ap_balance_usd"))


def _net_cash() -> Column:
    return (F.col("ar_balance_usd") - F.col("ap_balance_usd")).cast(DIFFERENCE).alias("net_cash_usd")


def net_cash_position(fact_ar: DataFrame, fact_ap: DataFrame) -> DataFrame:
    return ar_balance(fact_ar).crossJoin(ap_balance(fact_ap)).select("ar_balance_usd", "ap_balance_usd", _net_cash())


def _outstanding(fact: DataFrame, settle_key: str, days: DataFrame, balance: str, prefix: str) -> DataFrame:
    """One row from one scan: what is open, its share of all invoiced in days, and mean days to settle."""
    elapsed = F.avg(F.datediff(key_to_date(settle_key), key_to_date("invoice_date_key")))
    stats = fact.agg(_open_usd(settle_key).alias(balance), total(F.col("amount_usd")).alias("_all"), elapsed.alias("_elapsed"))
    return stats.crossJoin(days).select(
        balance, ratio(F.col(balance), F.col("_all"), F.col("_days")).alias(f"{prefix}_ratio"),
        F.round(F.col("_elapsed"), 2).alias(f"{prefix}_elapsed"))


def dso(fact_ar: DataFrame, dim_date: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    """Days sales outstanding: open / invoiced x calendar days, and mean days to receipt."""
    return _outstanding(apply_filters(fact_ar, "invoice_date_key", ctx), "received_date_key",
                        calendar_days(dim_date, ctx), "ar_balance_usd", "dso").drop("ar_balance_usd")


def dpo(fact_ap: DataFrame, dim_date: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    """Days payables outstanding: open / invoiced x calendar days, and mean days to payment."""
    return _outstanding(apply_filters(fact_ap, "invoice_date_key", ctx), "paid_date_key",
                        calendar_days(dim_date, ctx), "ap_balance_usd", "dpo").drop("ap_balance_usd")


def budget_variance_pct(fact_bf: DataFrame) -> DataFrame:
    """100 x (actual - budget) / budget over all rows; positive means over budget."""
    sums = fact_bf.agg(total(F.col("budget_usd")).alias("total_budget_usd"),
                       total(F.col("actual_usd")).alias("total_actual_usd"))
    return sums.select("total_budget_usd", "total_actual_usd",
                       ratio(F.col("total_actual_usd") - F.col("total_budget_usd"), F.col("total_budget_usd"),
                             100.0).alias("variance_pct"))


def ytd_actual_vs_budget(fact_bf: DataFrame, dim_date: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    """Running actual and budget per fiscal quarter, restarting each fiscal year.

    Every quarter of the calendar appears, zero-filled, and accumulation runs
    before any quarter is filtered out, so a year-to-date value always
    includes the year's earlier quarters.
    """
    quarters = dim_date.select("fiscal_year", "fiscal_quarter").distinct()
    sums = fact_bf.where(ctx.department("department_name")).groupBy(key_year("budget_date_key").cast("smallint").alias("fiscal_year"),
                           key_quarter("budget_date_key").cast("tinyint").alias("fiscal_quarter")).agg(
        total(F.col("actual_usd")).alias("_qa"), total(F.col("budget_usd")).alias("_qb"))
    w = Window.partitionBy("fiscal_year").orderBy("fiscal_quarter").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(TOTAL)
    filled = quarters.join(sums, ["fiscal_year", "fiscal_quarter"], "left").select(
        "fiscal_year", "fiscal_quarter",
        F.coalesce("_qa", zero).alias("_qa"), F.coalesce("_qb", zero).alias("_qb"))
    ytd = filled.select(
        "fiscal_year", "fiscal_quarter",
        F.sum("_qa").over(w).cast(TOTAL).alias("ytd_actual"),
        F.sum("_qb").over(w).cast(TOTAL).alias("ytd_budget"),
    )
    chosen = [F.col(c).isin(list(values)) for c, values in (("fiscal_year", ctx.years), ("fiscal_quarter", ctx.quarters)) if values]
    for condition in chosen:
        ytd = ytd.where(condition)
    return ytd.withColumn("ytd_difference", (F.col("ytd_actual") - F.col("ytd_budget")).cast(DIFFERENCE))


def expenses_by_category(fact_ec: DataFrame, dim_category: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    """Spend per category (claims of every status) and its share of the selected total."""
    per_category = apply_filters(fact_ec, "submit_date_key", ctx).groupBy("expense_category_key").agg(
        total(F.col("amount_usd")).alias("total_usd"))
    # One row per category is left by now, so the grand total needs no second scan.
    grand = F.sum("total_usd").over(Window.partitionBy(F.lit(0)))
    shares = per_category.withColumn("share_pct", ratio(F.col("total_usd"), grand, 100.0))
    return shares.join(dim_category, "expense_category_key").select("category_name", "total_usd", "share_pct")


def monthly_debit_credit(fact_gl: DataFrame, ctx: FilterContext = ALL, dim_department: DataFrame | None = None) -> DataFrame:
    """Debit and credit per month; a department filter needs the department dimension."""
    return in_departments(apply_filters(fact_gl, "transaction_date_key", ctx), dim_department, ctx).groupBy(
        key_year("transaction_date_key").cast("smallint").alias("year"),
        key_month("transaction_date_key").cast("tinyint").alias("month"),
    ).agg(total(F.col("debit_usd")).alias("total_debit_usd"), total(F.col("credit_usd")).alias("total_credit_usd"))


def budget_vs_actual(fact_bf: DataFrame, ctx: FilterContext = ALL) -> DataFrame:
    return apply_filters(fact_bf, "budget_date_key", ctx, "department_name").groupBy(
        key_year("budget_date_key").cast("smallint").alias("fiscal_year"),
        key_quarter("budget_date_key").cast("tinyint").alias("fiscal_quarter"),
    ).agg(total(F.col("budget_usd")).alias("total_budget_usd"), total(F.col("actual_usd")).alias("total_actual_usd"))


def kpi_summary(fact_ar: DataFrame, fact_ap: DataFrame, fact_bf: DataFrame, dim_date: DataFrame,
                ctx: FilterContext = ALL) -> DataFrame:
    """The six executive cards in one row, under an optional filter context.

    Payables and receivables are filtered by invoice date, the budget by
    budget date and department; calendar days count the selected periods.
    """
    ar = apply_filters(fact_ar, "invoice_date_key", ctx)
    ap = apply_filters(fact_ap, "invoice_date_key", ctx)
    bf = apply_filters(fact_bf, "budget_date_key", ctx, "department_name")
    days = calendar_days(dim_date, ctx)
    return (
        _outstanding(ar, "received_date_key", days, "ar_balance_usd", "dso")
        .crossJoin(_outstanding(ap, "paid_date_key", days, "ap_balance_usd", "dpo"))
        .crossJoin(budget_variance_pct(bf))
        .select("ar_balance_usd", "ap_balance_usd", _net_cash(), "dso_ratio", "dpo_ratio", "variance_pct")
    )


def open_payables_by_quarter(fact_ap: DataFrame) -> DataFrame:
    return fact_ap.where(F.col("paid_date_key").isNull()).groupBy(
        key_year("invoice_date_key").cast("smallint").alias("fiscal_year"),
        key_quarter("invoice_date_key").cast("tinyint").alias("fiscal_quarter"),
    ).agg(total(F.col("amount_usd")).alias("open_usd"), F.count(F.lit(1)).cast("bigint").alias("open_count"))


# Aging buckets by days past due, as (label, lowest day, highest day).
AGING_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def aging(fact: DataFrame, settle_key: str, as_of: date) -> DataFrame:
    """Open documents invoiced by ``as_of``, bucketed by days past due at ``as_of``."""
    as_of_col = date_literal(as_of)
    days = F.datediff(as_of_col, key_to_date("due_date_key"))
    bucket = None
    for label, lo, hi in AGING_BUCKETS:
        cond = (days <= hi) if lo is None else (days >= lo) if hi is None else days.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    rows = fact.where(F.col(settle_key).isNull() & (key_to_date("invoice_date_key") <= as_of_col))
    return rows.groupBy(bucket.alias("bucket")).agg(
        total(F.col("amount_usd")).alias("open_usd"), F.count(F.lit(1)).cast("bigint").alias("open_count"))


def payables_by_due_month(fact_ap: DataFrame) -> DataFrame:
    """Payables by the month they fall due (the due-date role of the calendar)."""
    return fact_ap.groupBy(
        key_year("due_date_key").cast("smallint").alias("due_year"),
        key_month("due_date_key").cast("tinyint").alias("due_month"),
    ).agg(total(F.col("amount_usd")).alias("total_usd"),
          total(F.when(F.col("paid_date_key").isNull(), F.col("amount_usd"))).alias("open_usd"),
          F.count(F.lit(1)).cast("bigint").alias("invoice_count"))


def receivables_by_received_month(fact_ar: DataFrame) -> DataFrame:
    """Collected receivables by receipt month (the settlement-date role); open invoices drop out."""
    rows = fact_ar.where(F.col("received_date_key").isNotNull())
    return rows.groupBy(
        key_year("received_date_key").cast("smallint").alias("received_year"),
        key_month("received_date_key").cast("tinyint").alias("received_month"),
    ).agg(total(F.col("amount_usd")).alias("received_usd"),
          F.count(F.lit(1)).cast("bigint").alias("invoice_count"),
          F.round(F.avg(F.datediff(key_to_date("received_date_key"), key_to_date("invoice_date_key"))), 2)
          .alias("mean_days"))


# --- reference SQL over the raw extracts -----------------------------------
# Packaged parameters: as-of date 2026-06-30; the filtered summary selects
# fiscal years 2024 and 2025, quarters 1 and 2, departments Finance and Sales.

DEFAULT_FILTER = FilterContext(years=(2024, 2025), quarters=(1, 2), departments=("Finance", "Sales"))

AR_BALANCE_SQL = f"""
WITH f AS ({FACT_RECEIVABLES_SQL})
SELECT CAST(coalesce(sum(amount_usd) FILTER (WHERE received_date_key IS NULL), 0) AS DECIMAL(28,2))
       AS ar_balance_usd FROM f
"""

AP_BALANCE_SQL = f"""
WITH f AS ({FACT_PAYABLES_SQL})
SELECT CAST(coalesce(sum(amount_usd) FILTER (WHERE paid_date_key IS NULL), 0) AS DECIMAL(28,2))
       AS ap_balance_usd FROM f
"""

NET_CASH_POSITION_SQL = f"""
WITH ar AS ({AR_BALANCE_SQL}), ap AS ({AP_BALANCE_SQL})
SELECT ar_balance_usd, ap_balance_usd, CAST(ar_balance_usd - ap_balance_usd AS DECIMAL(29,2)) AS net_cash_usd
FROM ar, ap
"""

_KEY_DATE = "make_date({k} // 10000, ({k} // 100) % 100, {k} % 100)"

DSO_SQL = f"""
WITH f AS ({FACT_RECEIVABLES_SQL}), cal AS (SELECT count(*) AS days FROM ({DIM_DATE_SQL}))
SELECT round(CAST(coalesce(sum(amount_usd) FILTER (WHERE received_date_key IS NULL), 0) AS DOUBLE)
             / nullif(CAST(coalesce(sum(amount_usd), 0) AS DOUBLE), 0) * max(cal.days), 2) AS dso_ratio,
       round(avg({_KEY_DATE.format(k='received_date_key')} - {_KEY_DATE.format(k='invoice_date_key')}), 2)
       AS dso_elapsed
FROM f, cal
"""

DPO_SQL = f"""
WITH f AS ({FACT_PAYABLES_SQL}), cal AS (SELECT count(*) AS days FROM ({DIM_DATE_SQL}))
SELECT round(CAST(coalesce(sum(amount_usd) FILTER (WHERE paid_date_key IS NULL), 0) AS DOUBLE)
             / nullif(CAST(coalesce(sum(amount_usd), 0) AS DOUBLE), 0) * max(cal.days), 2) AS dpo_ratio,
       round(avg({_KEY_DATE.format(k='paid_date_key')} - {_KEY_DATE.format(k='invoice_date_key')}), 2)
       AS dpo_elapsed
FROM f, cal
"""

BUDGET_VARIANCE_PCT_SQL = f"""
WITH f AS ({FACT_BUDGET_SQL}),
t AS (SELECT CAST(coalesce(sum(budget_usd), 0) AS DECIMAL(28,2)) AS total_budget_usd,
             CAST(coalesce(sum(actual_usd), 0) AS DECIMAL(28,2)) AS total_actual_usd FROM f)
SELECT total_budget_usd, total_actual_usd,
       round(CAST(total_actual_usd - total_budget_usd AS DOUBLE) / nullif(CAST(total_budget_usd AS DOUBLE), 0)
             * 100.0, 2) AS variance_pct
FROM t
"""

YTD_ACTUAL_VS_BUDGET_SQL = f"""
WITH f AS ({FACT_BUDGET_SQL}),
q AS (SELECT DISTINCT fiscal_year, fiscal_quarter FROM ({DIM_DATE_SQL})),
s AS (SELECT budget_date_key // 10000 AS y, ((budget_date_key // 100) % 100 - 1) // 3 + 1 AS qu,
             sum(actual_usd) AS qa, sum(budget_usd) AS qb FROM f GROUP BY 1, 2),
z AS (SELECT q.fiscal_year, q.fiscal_quarter, coalesce(s.qa, 0) AS qa, coalesce(s.qb, 0) AS qb
      FROM q LEFT JOIN s ON q.fiscal_year = s.y AND q.fiscal_quarter = s.qu)
SELECT fiscal_year, fiscal_quarter,
       CAST(sum(qa) OVER w AS DECIMAL(28,2)) AS ytd_actual,
       CAST(sum(qb) OVER w AS DECIMAL(28,2)) AS ytd_budget,
       CAST(sum(qa) OVER w - sum(qb) OVER w AS DECIMAL(29,2)) AS ytd_difference
FROM z
WINDOW w AS (PARTITION BY fiscal_year ORDER BY fiscal_quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EXPENSES_BY_CATEGORY_SQL = f"""
WITH f AS ({FACT_EXPENSE_CLAIMS_SQL}), c AS ({DIM_EXPENSE_CATEGORY_SQL}),
g AS (SELECT CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS grand FROM f),
k AS (SELECT expense_category_key, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total_usd
      FROM f GROUP BY 1)
SELECT c.category_name, k.total_usd,
       round(CAST(k.total_usd AS DOUBLE) / nullif(CAST(g.grand AS DOUBLE), 0) * 100.0, 2) AS share_pct
FROM k JOIN c USING (expense_category_key), g
"""

MONTHLY_DEBIT_CREDIT_SQL = f"""
WITH f AS ({FACT_LEDGER_SQL})
SELECT CAST(transaction_date_key // 10000 AS SMALLINT) AS year,
       CAST((transaction_date_key // 100) % 100 AS TINYINT) AS month,
       CAST(coalesce(sum(debit_usd), 0) AS DECIMAL(28,2)) AS total_debit_usd,
       CAST(coalesce(sum(credit_usd), 0) AS DECIMAL(28,2)) AS total_credit_usd
FROM f GROUP BY 1, 2
"""

BUDGET_VS_ACTUAL_SQL = f"""
WITH f AS ({FACT_BUDGET_SQL})
SELECT CAST(budget_date_key // 10000 AS SMALLINT) AS fiscal_year,
       CAST(((budget_date_key // 100) % 100 - 1) // 3 + 1 AS TINYINT) AS fiscal_quarter,
       CAST(coalesce(sum(budget_usd), 0) AS DECIMAL(28,2)) AS total_budget_usd,
       CAST(coalesce(sum(actual_usd), 0) AS DECIMAL(28,2)) AS total_actual_usd
FROM f GROUP BY 1, 2
"""

KPI_SUMMARY_SQL = f"""
SELECT n.ar_balance_usd, n.ap_balance_usd, n.net_cash_usd, s.dso_ratio, p.dpo_ratio, b.variance_pct
FROM ({NET_CASH_POSITION_SQL}) n, ({DSO_SQL}) s, ({DPO_SQL}) p, ({BUDGET_VARIANCE_PCT_SQL}) b
"""

_PERIOD = "({k} // 10000) IN (2024, 2025) AND (((({k} // 100) % 100) - 1) // 3 + 1) IN (1, 2)"

KPI_SUMMARY_FILTERED_SQL = f"""
WITH ar AS (SELECT * FROM ({FACT_RECEIVABLES_SQL}) WHERE {_PERIOD.format(k='invoice_date_key')}),
ap AS (SELECT * FROM ({FACT_PAYABLES_SQL}) WHERE {_PERIOD.format(k='invoice_date_key')}),
bf AS (SELECT * FROM ({FACT_BUDGET_SQL}) WHERE {_PERIOD.format(k='budget_date_key')}
       AND lower(rtrim(department_name, ' ')) IN ('finance', 'sales')),
cal AS (SELECT count(*) AS days FROM ({DIM_DATE_SQL}) WHERE {_PERIOD.format(k='date_key')}),
a AS (SELECT CAST(coalesce(sum(amount_usd) FILTER (WHERE received_date_key IS NULL), 0) AS DECIMAL(28,2)) AS o,
             CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS t FROM ar),
p AS (SELECT CAST(coalesce(sum(amount_usd) FILTER (WHERE paid_date_key IS NULL), 0) AS DECIMAL(28,2)) AS o,
             CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS t FROM ap),
b AS (SELECT CAST(coalesce(sum(budget_usd), 0) AS DECIMAL(28,2)) AS bu,
             CAST(coalesce(sum(actual_usd), 0) AS DECIMAL(28,2)) AS ac FROM bf)
SELECT a.o AS ar_balance_usd, p.o AS ap_balance_usd, CAST(a.o - p.o AS DECIMAL(29,2)) AS net_cash_usd,
       round(CAST(a.o AS DOUBLE) / nullif(CAST(a.t AS DOUBLE), 0) * cal.days, 2) AS dso_ratio,
       round(CAST(p.o AS DOUBLE) / nullif(CAST(p.t AS DOUBLE), 0) * cal.days, 2) AS dpo_ratio,
       round(CAST(b.ac - b.bu AS DOUBLE) / nullif(CAST(b.bu AS DOUBLE), 0) * 100.0, 2) AS variance_pct
FROM a, p, b, cal
"""

OPEN_PAYABLES_BY_QUARTER_SQL = f"""
WITH f AS ({FACT_PAYABLES_SQL})
SELECT CAST(invoice_date_key // 10000 AS SMALLINT) AS fiscal_year,
       CAST(((invoice_date_key // 100) % 100 - 1) // 3 + 1 AS TINYINT) AS fiscal_quarter,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS open_usd, CAST(count(*) AS BIGINT) AS open_count
FROM f WHERE paid_date_key IS NULL GROUP BY 1, 2
"""

_AGING = """
WITH f AS ({fact}),
o AS (SELECT amount_usd, DATE '2026-06-30' - {due} AS days FROM f
      WHERE {settle} IS NULL AND {inv} <= DATE '2026-06-30')
SELECT CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       CAST(sum(amount_usd) AS DECIMAL(28,2)) AS open_usd, CAST(count(*) AS BIGINT) AS open_count
FROM o GROUP BY 1
"""

RECEIVABLES_AGING_SQL = _AGING.format(
    fact=FACT_RECEIVABLES_SQL, due=_KEY_DATE.format(k="due_date_key"), settle="received_date_key",
    inv=_KEY_DATE.format(k="invoice_date_key"))

PAYABLES_AGING_SQL = _AGING.format(
    fact=FACT_PAYABLES_SQL, due=_KEY_DATE.format(k="due_date_key"), settle="paid_date_key",
    inv=_KEY_DATE.format(k="invoice_date_key"))

PAYABLES_BY_DUE_MONTH_SQL = f"""
WITH f AS ({FACT_PAYABLES_SQL})
SELECT CAST(due_date_key // 10000 AS SMALLINT) AS due_year, CAST((due_date_key // 100) % 100 AS TINYINT) AS due_month,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total_usd,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE paid_date_key IS NULL), 0) AS DECIMAL(28,2)) AS open_usd,
       CAST(count(*) AS BIGINT) AS invoice_count
FROM f GROUP BY 1, 2
"""

RECEIVABLES_BY_RECEIVED_MONTH_SQL = f"""
WITH f AS ({FACT_RECEIVABLES_SQL})
SELECT CAST(received_date_key // 10000 AS SMALLINT) AS received_year,
       CAST((received_date_key // 100) % 100 AS TINYINT) AS received_month,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS received_usd, CAST(count(*) AS BIGINT) AS invoice_count,
       round(avg({_KEY_DATE.format(k='received_date_key')} - {_KEY_DATE.format(k='invoice_date_key')}), 2) AS mean_days
FROM f WHERE received_date_key IS NOT NULL GROUP BY 1, 2
"""
