"""Dimensions of the star schema.

Every dimension except the calendar lists the distinct members found in the
silver data, with a surrogate key (see :mod:`finmart.operators.keys`), a
literal ``source_file`` naming the dataset it came from, and the load time.

Raw names arrive with stray spaces and mixed case.  Party-like members
(vendor, customer, employee, department) are trimmed of spaces and grouped
ignoring case; code-like members (category, cost centre, status, account
name) are not trimmed, so a leading space makes a new member, but trailing
spaces and case are ignored.  The member is shown as the code-point-smallest
spelling of its group.  Grouping runs as a partial aggregation, so a party
holding a large share of the rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import calendar_attributes, quarter_start
from finmart.functions.text import fold, fold_trimmed, strip_spaces, strip_trailing
from finmart.operators.constraints import union_all
from finmart.operators.keys import assign_keys
from finmart.plans.params import ts_literal
from finmart.plans.silver import (
    SILVER_BUDGET_SQL,
    SILVER_EXPENSE_CLAIMS_SQL,
    SILVER_LEDGER_SQL,
    SILVER_PAYABLES_SQL,
    SILVER_RECEIVABLES_SQL,
)
from finmart.plans.staging import LOAD_TS_SQL

# Full English names of the currencies the business reports in.
CURRENCY_NAMES = {
    "AUD": "Australian Dollar",
    "CAD": "Canadian Dollar",
    "EUR": "Euro",
    "GBP": "British Pound",
    "USD": "US Dollar",
}
UNKNOWN_CURRENCY = "Unknown Currency"


def _finish(members: DataFrame, natural_key: list[str], key: str, source: str | None,
            columns: list[str], load_ts: datetime) -> DataFrame:
    keyed = assign_keys(members, natural_key, key)
    src = F.lit(source) if source is not None else F.col("source_file")
    return keyed.select(key, *columns, src.alias("source_file"), ts_literal(load_ts).alias("load_date"))


def _members(values: DataFrame, cols: list[str], col: str, member, spelling, name: str) -> DataFrame:
    # Two steps: distinct raw values by hash aggregation over all rows (partial
    # aggregation, so a frequent name costs one row per task), then the smallest
    # spelling per member over those few values.  The smallest text takes a sort,
    # and Spark would drop a plain distinct() before it and sort all rows; asking
    # for the count keeps the first step.
    found = values.groupBy(*cols, col).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 0")
    return found.groupBy(*cols, member.alias("_member")).agg(F.min(spelling).alias(name)).select(*cols, name)


def trimmed_members(values: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct non-NULL values trimmed and grouped ignoring case: (name,)."""
    rows = values.where(F.col(col).isNotNull())
    return _members(rows, [], col, fold_trimmed(col), strip_spaces(col), name)


def untrimmed_members(values: DataFrame, cols: list[str], col: str, name: str) -> DataFrame:
    """Distinct values per ``cols`` group, equal ignoring case and trailing spaces."""
    return _members(values, cols, col, fold(col), strip_trailing(col), name)


def dim_vendor(silver_payables: DataFrame, load_ts: datetime) -> DataFrame:
    members = trimmed_members(silver_payables, "vendor", "vendor_name")
    return _finish(members, ["vendor_name"], "vendor_key", "AccountsPayable", ["vendor_name"], load_ts)


def dim_customer(silver_receivables: DataFrame, load_ts: datetime) -> DataFrame:
    members = trimmed_members(silver_receivables, "customer", "customer_name")
    return _finish(members, ["customer_name"], "customer_key", "AccountsReceivable", ["customer_name"], load_ts)


def dim_employee(silver_expense_claims: DataFrame, load_ts: datetime) -> DataFrame:
    """Claimants only; approvers are not members."""
    members = trimmed_members(silver_expense_claims, "employee_id", "employee_id")
    return _finish(members, ["employee_id"], "employee_key", "ExpenseClaims", ["employee_id"], load_ts)


def dim_department(silver_ledger: DataFrame, silver_budget: DataFrame, load_ts: datetime) -> DataFrame:
    """Conformed department shared by ledger and budget: one member per name across both."""
    names = silver_ledger.select("dept").unionByName(silver_budget.select("dept"))
    members = trimmed_members(names, "dept", "department_name")
    return _finish(members, ["department_name"], "department_key", "GeneralLedger+BudgetForecast",
                   ["department_name"], load_ts)


def dim_account(silver_ledger: DataFrame, load_ts: datetime) -> DataFrame:
    """(number, name) pairs; a number with two names gives two members; a NULL name is a member."""
    rows = silver_ledger.where(F.col("account_number").isNotNull())
    members = untrimmed_members(rows, ["account_number"], "account_name", "account_name")
    return _finish(members, ["account_number", "account_name"], "account_key", "GeneralLedger",
                   ["account_number", "account_name"], load_ts)


def dim_expense_category(silver_expense_claims: DataFrame, load_ts: datetime) -> DataFrame:
    rows = silver_expense_claims.where(F.col("category").isNotNull())
    members = untrimmed_members(rows, [], "category", "category_name")
    return _finish(members, ["category_name"], "expense_category_key", "ExpenseClaims", ["category_name"], load_ts)


def dim_cost_center(silver_ledger: DataFrame, load_ts: datetime) -> DataFrame:
    rows = silver_ledger.where(F.col("cost_center").isNotNull())
    members = untrimmed_members(rows, [], "cost_center", "cost_center_code")
    return _finish(members, ["cost_center_code"], "cost_center_key", "GeneralLedger", ["cost_center_code"], load_ts)


def dim_payment_status(silver_payables: DataFrame, silver_receivables: DataFrame,
                       silver_expense_claims: DataFrame, load_ts: datetime) -> DataFrame:
    """Statuses per business process: one label gets one member per process."""
    statuses = union_all([
        silver_payables.select(F.lit("AccountsPayable").alias("process_type"), "status"),
        silver_receivables.select(F.lit("AccountsReceivable").alias("process_type"), "status"),
        silver_expense_claims.select(F.lit("ExpenseClaims").alias("process_type"), "status"),
    ]).where(F.col("status").isNotNull())
    members = untrimmed_members(statuses, ["process_type"], "status", "status_name")
    return _finish(members.withColumn("source_file", F.col("process_type")), ["process_type", "status_name"],
                   "payment_status_key", None, ["process_type", "status_name"], load_ts)


def dim_currency(silvers: list[DataFrame], load_ts: datetime) -> DataFrame:
    """Currencies in use (not merely listed in the rate table), with the largest applied rate."""
    used = union_all([s.select("currency", "applied_rate") for s in silvers])
    members = used.groupBy(F.upper(strip_spaces("currency")).alias("currency_code")).agg(
        F.max("applied_rate").alias("rate_to_usd")
    )
    name = F.lit(UNKNOWN_CURRENCY)
    for code, label in reversed(list(CURRENCY_NAMES.items())):
        name = F.when(F.col("currency_code") == code, F.lit(label)).otherwise(name)
    members = members.withColumn("currency_name", name)
    return _finish(members, ["currency_code"], "currency_key", "Multiple Silver Sources",
                   ["currency_code", "currency_name", "rate_to_usd"], load_ts)


def business_dates(silver: dict[str, DataFrame]) -> DataFrame:
    """Every business date the calendar must cover, as one ``d`` column with NULLs.

    ``silver`` maps extract names to silver frames.  Budget rows contribute
    the first day of their quarter; a quarter outside 1 to 4 raises.
    """
    p, r = silver["payables"], silver["receivables"]
    e, g, b = silver["expense_claims"], silver["ledger_entries"], silver["budget_forecast"]

    def spans(df: DataFrame, cols: list) -> DataFrame:
        return df.agg(F.min(F.least(*cols)).alias("lo"), F.max(F.greatest(*cols)).alias("hi")) \
            if len(cols) > 1 else df.agg(F.min(cols[0]).alias("lo"), F.max(cols[0]).alias("hi"))

    return union_all([
        spans(g, [F.col("txn_date")]),
        spans(p, [F.col("invoice_date"), F.col("due_date"), F.col("paid_date")]),
        spans(r, [F.col("invoice_date"), F.col("due_date"), F.col("received_date")]),
        spans(e, [F.col("submit_date"), F.col("pay_date")]),
        spans(b.where(F.col("quarter").isNotNull()), [quarter_start("fiscal_year", "quarter")]),
    ])


def dim_date(silver: dict[str, DataFrame], load_ts: datetime) -> DataFrame:
    """Calendar: one row per day from the earliest to the latest business date.

    The bounds come from one aggregate per table; the day series is
    generated from the single bounds row.  Empty input gives no rows.
    """
    bounds = business_dates(silver).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_attributes("d"), ts_literal(load_ts).alias("load_date"))


# --- reference SQL over the raw extracts -----------------------------------
# Surrogate keys: bucket = first 32 bits of md5(natural key text) mod 1024;
# key = (rank in bucket - 1) * 1024 + bucket + 1.


KEY_SQL = (
    "CAST((row_number() OVER (PARTITION BY ('0x' || substr(md5({text}), 1, 8))::BIGINT % 1024 "
    "ORDER BY {order}) - 1) * 1024 + ('0x' || substr(md5({text}), 1, 8))::BIGINT % 1024 + 1 AS BIGINT)"
)

DIM_VENDOR_SQL = f"""
WITH s AS ({SILVER_PAYABLES_SQL}),
m AS (SELECT min(trim(vendor, ' ')) AS vendor_name FROM s WHERE vendor IS NOT NULL
      GROUP BY lower(trim(vendor, ' ')))
SELECT {KEY_SQL.format(text='vendor_name', order='vendor_name')} AS vendor_key, vendor_name,
       'AccountsPayable' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_CUSTOMER_SQL = f"""
WITH s AS ({SILVER_RECEIVABLES_SQL}),
m AS (SELECT min(trim(customer, ' ')) AS customer_name FROM s WHERE customer IS NOT NULL
      GROUP BY lower(trim(customer, ' ')))
SELECT {KEY_SQL.format(text='customer_name', order='customer_name')} AS customer_key, customer_name,
       'AccountsReceivable' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_EMPLOYEE_SQL = f"""
WITH s AS ({SILVER_EXPENSE_CLAIMS_SQL}),
m AS (SELECT min(trim(employee_id, ' ')) AS employee_id FROM s WHERE employee_id IS NOT NULL
      GROUP BY lower(trim(employee_id, ' ')))
SELECT {KEY_SQL.format(text='employee_id', order='employee_id')} AS employee_key, employee_id,
       'ExpenseClaims' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_DEPARTMENT_SQL = f"""
WITH g AS ({SILVER_LEDGER_SQL}), b AS ({SILVER_BUDGET_SQL}),
d AS (SELECT dept FROM g UNION ALL SELECT dept FROM b),
m AS (SELECT min(trim(dept, ' ')) AS department_name FROM d WHERE dept IS NOT NULL
      GROUP BY lower(trim(dept, ' ')))
SELECT {KEY_SQL.format(text='department_name', order='department_name')} AS department_key, department_name,
       'GeneralLedger+BudgetForecast' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_ACCOUNT_SQL = f"""
WITH g AS ({SILVER_LEDGER_SQL}),
m AS (SELECT account_number, min(rtrim(account_name, ' ')) AS account_name FROM g
      WHERE account_number IS NOT NULL GROUP BY account_number, lower(rtrim(account_name, ' ')))
SELECT {KEY_SQL.format(text="concat_ws('|', CAST(account_number AS VARCHAR), account_name)",
                       order='account_number, account_name NULLS FIRST')} AS account_key,
       account_number, account_name, 'GeneralLedger' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_EXPENSE_CATEGORY_SQL = f"""
WITH s AS ({SILVER_EXPENSE_CLAIMS_SQL}),
m AS (SELECT min(rtrim(category, ' ')) AS category_name FROM s WHERE category IS NOT NULL
      GROUP BY lower(rtrim(category, ' ')))
SELECT {KEY_SQL.format(text='category_name', order='category_name')} AS expense_category_key, category_name,
       'ExpenseClaims' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_COST_CENTER_SQL = f"""
WITH g AS ({SILVER_LEDGER_SQL}),
m AS (SELECT min(rtrim(cost_center, ' ')) AS cost_center_code FROM g WHERE cost_center IS NOT NULL
      GROUP BY lower(rtrim(cost_center, ' ')))
SELECT {KEY_SQL.format(text='cost_center_code', order='cost_center_code')} AS cost_center_key, cost_center_code,
       'GeneralLedger' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_PAYMENT_STATUS_SQL = f"""
WITH p AS ({SILVER_PAYABLES_SQL}), r AS ({SILVER_RECEIVABLES_SQL}), e AS ({SILVER_EXPENSE_CLAIMS_SQL}),
st AS (SELECT 'AccountsPayable' AS process_type, status FROM p
       UNION ALL SELECT 'AccountsReceivable', status FROM r
       UNION ALL SELECT 'ExpenseClaims', status FROM e),
m AS (SELECT process_type, min(rtrim(status, ' ')) AS status_name FROM st WHERE status IS NOT NULL
      GROUP BY process_type, lower(rtrim(status, ' ')))
SELECT {KEY_SQL.format(text="concat_ws('|', process_type, status_name)",
                       order='process_type, status_name')} AS payment_status_key,
       process_type, status_name, process_type AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

DIM_CURRENCY_SQL = f"""
WITH p AS ({SILVER_PAYABLES_SQL}), r AS ({SILVER_RECEIVABLES_SQL}), e AS ({SILVER_EXPENSE_CLAIMS_SQL}),
g AS ({SILVER_LEDGER_SQL}),
u AS (SELECT currency, applied_rate FROM p UNION ALL SELECT currency, applied_rate FROM r
      UNION ALL SELECT currency, applied_rate FROM e UNION ALL SELECT currency, applied_rate FROM g),
m AS (SELECT upper(trim(currency, ' ')) AS currency_code, max(applied_rate) AS rate_to_usd FROM u GROUP BY 1)
SELECT {KEY_SQL.format(text='currency_code', order='currency_code')} AS currency_key, currency_code,
       CASE currency_code WHEN 'AUD' THEN 'Australian Dollar' WHEN 'CAD' THEN 'Canadian Dollar'
            WHEN 'EUR' THEN 'Euro' WHEN 'GBP' THEN 'British Pound' WHEN 'USD' THEN 'US Dollar'
            ELSE 'Unknown Currency' END AS currency_name,
       rate_to_usd, 'Multiple Silver Sources' AS source_file, {LOAD_TS_SQL} AS load_date
FROM m
"""

BUSINESS_DATES_SQL = f"""
WITH p AS ({SILVER_PAYABLES_SQL}), r AS ({SILVER_RECEIVABLES_SQL}), e AS ({SILVER_EXPENSE_CLAIMS_SQL}),
g AS ({SILVER_LEDGER_SQL}), b AS ({SILVER_BUDGET_SQL}),
d AS (
  SELECT txn_date AS d FROM g
  UNION ALL SELECT invoice_date FROM p UNION ALL SELECT due_date FROM p UNION ALL SELECT paid_date FROM p
  UNION ALL SELECT invoice_date FROM r UNION ALL SELECT due_date FROM r UNION ALL SELECT received_date FROM r
  UNION ALL SELECT submit_date FROM e UNION ALL SELECT pay_date FROM e
  UNION ALL SELECT make_date(fiscal_year, quarter * 3 - 2, 1) FROM b WHERE quarter IS NOT NULL
)
SELECT CAST(min(d) AS DATE) AS lo, CAST(max(d) AS DATE) AS hi FROM d
"""

DIM_DATE_SQL = f"""
WITH bounds AS ({BUSINESS_DATES_SQL}),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
         WHERE lo IS NOT NULL)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS TINYINT) AS day_number, dayname(d) AS day_name,
       CAST(month(d) AS TINYINT) AS month_number, monthname(d) AS month_name,
       CAST(quarter(d) AS TINYINT) AS quarter_number, CAST(year(d) AS SMALLINT) AS year_number,
       CAST(quarter(d) AS TINYINT) AS fiscal_quarter, CAST(year(d) AS SMALLINT) AS fiscal_year,
       isodow(d) >= 6 AS is_weekend, {LOAD_TS_SQL} AS load_date
FROM days
"""
