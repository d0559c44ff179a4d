"""Profiling, reconciliation and fact checks of a warehouse build.

Profiling reports on the staging tables and never blocks a load.  The fact
checks look at the built facts before they are written: required columns,
repeated grains and references to dimension members.  Reconciliation counts
rows layer by layer so that rows lost to conversion or lookups show up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions.money import DIFFERENCE, total
from finmart.functions.text import fold, fold_trimmed
from finmart.operators.constraints import check_not_null, check_unique, union_all
from finmart.operators.profiling import date_order_violations, duplicates, row_counts, sigma_outliers
from finmart.plans.dimensions import (
    DIM_ACCOUNT_SQL,
    DIM_COST_CENTER_SQL,
    DIM_CURRENCY_SQL,
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_DEPARTMENT_SQL,
    DIM_EMPLOYEE_SQL,
    DIM_EXPENSE_CATEGORY_SQL,
    DIM_PAYMENT_STATUS_SQL,
    DIM_VENDOR_SQL,
)
from finmart.plans.facts import (
    FACT_BUDGET_SQL,
    FACT_EXPENSE_CLAIMS_SQL,
    FACT_LEDGER_SQL,
    FACT_PAYABLES_SQL,
    FACT_RECEIVABLES_SQL,
    FactParts,
)
from finmart.plans.params import ts_literal
from finmart.plans.silver import (
    SILVER_BUDGET_SQL,
    SILVER_EXPENSE_CLAIMS_SQL,
    SILVER_LEDGER_SQL,
    SILVER_PAYABLES_SQL,
    SILVER_RECEIVABLES_SQL,
)
from finmart.plans.staging import (
    LOAD_TS_SQL,
    STAGE_BUDGET_FORECAST_SQL,
    STAGE_EXPENSE_CLAIMS_SQL,
    STAGE_LEDGER_ENTRIES_SQL,
    STAGE_PAYABLES_SQL,
    STAGE_RECEIVABLES_SQL,
)
from finmart.sources.contracts import EXTRACT_CONTRACTS, QUALITY_LOG_SCHEMA
from finmart.sources.storage import shared_dir

DATASET_NAMES = {c.name: c.dataset for c in EXTRACT_CONTRACTS}


def dq_row_counts(staged: Mapping[str, DataFrame]) -> DataFrame:
    return row_counts({DATASET_NAMES[n]: df for n, df in staged.items()})


def dq_expected_nulls(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Unsettled documents: one row of three counts (status is not consulted)."""
    ap = staged["payables"].agg(F.count_if(F.col("paid_date").isNull()).cast("bigint").alias("ap_null_paid_date"))
    ar = staged["receivables"].agg(
        F.count_if(F.col("received_date").isNull()).cast("bigint").alias("ar_null_received_date"))
    ec = staged["expense_claims"].agg(F.count_if(F.col("pay_date").isNull()).cast("bigint").alias("ec_null_pay_date"))
    return ap.crossJoin(ar).crossJoin(ec)


# Columns that must be filled, as (label, staging table, column).
REQUIRED_COLUMNS = (
    ("AP-APID", "payables", "ap_id"),
    ("AP-Amount", "payables", "amount"),
    ("AP-Vendor", "payables", "vendor"),
    ("GL-Debit", "ledger_entries", "debit"),
    ("GL-Credit", "ledger_entries", "credit"),
)


def dq_required_nulls(staged: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of the columns that must be filled: (col, null_count); zero counts are kept.

    One aggregate per table; an empty string is not NULL.
    """
    per_table = []
    for table in dict.fromkeys(t for _, t, _ in REQUIRED_COLUMNS):
        labelled = {label: F.col(c).alias(label) for label, t, c in REQUIRED_COLUMNS if t == table}
        per_table.append(check_not_null(staged[table].select(*labelled.values()), list(labelled), table))
    return union_all(per_table).select(F.col("column_name").alias("col"), "null_count")


def dq_duplicates(staged_or_raw: DataFrame, keys: list[str], text_keys: list[str]) -> DataFrame:
    return duplicates(staged_or_raw, keys, text_keys)


def possible_duplicates(stored: DataFrame, keys: list[Column], most: int = 1_000_000) -> DataFrame:
    """Rows of a stored table that may share their ``keys`` with another row, and all that do.

    Keys are counted by their hashes, which takes far less than grouping whole
    keys; the table is read twice.  With more than ``most`` repeated hashes, too
    many to send to every task, all rows are returned.
    """
    key_hash = F.xxhash64(*keys)
    shared_dir(stored.sparkSession)
    repeated = check_unique(stored.select(key_hash.alias("_key_hash")), ["_key_hash"]).select("_key_hash").checkpoint()
    if repeated.count() > most:
        return stored
    return stored.join(F.broadcast(repeated), key_hash == F.col("_key_hash"), "left_semi")


def dq_due_before_invoice(staged_payables: DataFrame) -> DataFrame:
    return date_order_violations(staged_payables, "invoice_date", "due_date")


def outliers(df: DataFrame, cols: list[str]) -> DataFrame:
    return sigma_outliers(df, cols, 3.0)


def ledger_balance(silver_ledger: DataFrame) -> DataFrame:
    """Total debit against total credit of the converted ledger, in USD."""
    sums = silver_ledger.agg(total(F.col("debit_usd")).alias("total_debit_usd"),
                             total(F.col("credit_usd")).alias("total_credit_usd"),
                             F.count(F.lit(1)).cast("bigint").alias("row_count"))
    diff = (F.col("total_debit_usd") - F.col("total_credit_usd")).cast(DIFFERENCE)
    return sums.select("total_debit_usd", "total_credit_usd", diff.alias("difference"),
                       (diff == 0).alias("is_balanced"), "row_count")


def balance_issue(silver_ledger: DataFrame, load_ts: datetime) -> DataFrame:
    """Zero or one log entry (without log_id): the ledger's balance mismatch, if any."""
    return ledger_balance(silver_ledger).where(~F.col("is_balanced")).select(
        F.lit("GeneralLedger").alias("table_name"),
        F.lit("Balance Mismatch").alias("issue_type"),
        F.concat(F.lit("Converted debits exceed converted credits by "), F.col("difference").cast("string"),
                 F.lit(" USD")).alias("description"),
        F.col("row_count").alias("affected_rows"),
        ts_literal(load_ts).alias("detected_date"),
    )


def append_quality_log(spark: SparkSession, log_path: str, issues: DataFrame) -> DataFrame:
    """Append new issues to the stored log and return the whole log.

    An issue already logged with the same table, type and detection time is
    skipped, so rerunning a load does not log twice; earlier entries are
    never rewritten (new rows go to new files).  Log ids continue from the
    largest stored id.
    """
    existing = _read_log(spark, log_path)
    fresh = issues.join(existing.select("table_name", "issue_type", "detected_date"),
                        ["table_name", "issue_type", "detected_date"], "left_anti")
    last = existing.agg(F.coalesce(F.max("log_id"), F.lit(0)).cast("bigint").alias("_last"))
    numbered = fresh.crossJoin(last).select(
        (F.col("_last") + F.row_number().over(Window.orderBy("table_name", "issue_type"))).cast("bigint")
        .alias("log_id"),
        "table_name", "issue_type", "description", F.col("affected_rows").cast("bigint"), "detected_date")
    rows = numbered.collect()  # at most a handful of entries per load
    if rows:
        spark.createDataFrame(rows, QUALITY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return _read_log(spark, log_path)


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    try:
        return spark.read.schema(QUALITY_LOG_SCHEMA).parquet(log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], QUALITY_LOG_SCHEMA)
        raise


def new_log_path(spark: SparkSession) -> str:
    """A fresh log folder under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/quality-log-{uuid.uuid4().hex}"


def reconcile_layers(staged: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset: staging rows against silver rows."""
    bronze = dq_row_counts(staged).withColumnRenamed("row_count", "bronze_count")
    slv = row_counts({DATASET_NAMES[n]: df for n, df in silver.items()}).withColumnRenamed("row_count", "silver_count")
    return bronze.join(slv, "table_name")


def warehouse_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the ten dimensions and five facts (``tables`` maps warehouse names to frames)."""
    return row_counts(tables)


# --- fact checks -------------------------------------------------------------

# Required (NOT NULL) columns of each fact: ids, keys and measures; settlement
# date keys may be NULL.
FACT_REQUIRED = {
    "FactAccountsPayable": ["ap_key", "ap_id", "vendor_key", "invoice_date_key", "due_date_key", "currency_key",
                            "payment_status_key", "amount", "applied_rate", "amount_usd"],
    "FactAccountsReceivable": ["ar_key", "ar_id", "customer_key", "invoice_date_key", "due_date_key",
                               "currency_key", "payment_status_key", "amount", "applied_rate", "amount_usd"],
    "FactExpenseClaims": ["claim_key", "claim_id", "employee_key", "expense_category_key", "submit_date_key",
                          "currency_key", "payment_status_key", "amount", "applied_rate", "amount_usd"],
    "FactBudgetForecast": ["budget_key", "department_key", "budget_date_key", "budget_usd"],
    "FactGeneralLedger": ["gl_key", "gl_id", "transaction_date_key", "account_key", "department_key",
                          "cost_center_key", "currency_key", "debit", "credit", "applied_rate", "debit_usd",
                          "credit_usd"],
}

def fact_grain(table: str) -> Column:
    """Grain of a fact as one text value; the budget's is 'department|yyyyMMdd'."""
    if table == "FactBudgetForecast":
        return F.concat_ws("|", F.col("department_name"), F.col("budget_date_key").cast("string"))
    return F.col({"FactAccountsPayable": "ap_id", "FactAccountsReceivable": "ar_id",
                  "FactExpenseClaims": "claim_id", "FactGeneralLedger": "gl_id"}[table])

# Fact-to-dimension references: (fact column, dimension, dimension key).
FACT_REFERENCES = {
    "FactAccountsPayable": [("vendor_key", "DimVendor", "vendor_key"), ("invoice_date_key", "DimDate", "date_key"),
                            ("due_date_key", "DimDate", "date_key"), ("paid_date_key", "DimDate", "date_key"),
                            ("currency_key", "DimCurrency", "currency_key"),
                            ("payment_status_key", "DimPaymentStatus", "payment_status_key")],
    "FactAccountsReceivable": [("customer_key", "DimCustomer", "customer_key"),
                               ("invoice_date_key", "DimDate", "date_key"), ("due_date_key", "DimDate", "date_key"),
                               ("received_date_key", "DimDate", "date_key"),
                               ("currency_key", "DimCurrency", "currency_key"),
                               ("payment_status_key", "DimPaymentStatus", "payment_status_key")],
    "FactExpenseClaims": [("employee_key", "DimEmployee", "employee_key"),
                          ("expense_category_key", "DimExpenseCategory", "expense_category_key"),
                          ("submit_date_key", "DimDate", "date_key"), ("pay_date_key", "DimDate", "date_key"),
                          ("currency_key", "DimCurrency", "currency_key"),
                          ("payment_status_key", "DimPaymentStatus", "payment_status_key")],
    "FactBudgetForecast": [("department_key", "DimDepartment", "department_key"),
                           ("budget_date_key", "DimDate", "date_key")],
    "FactGeneralLedger": [("transaction_date_key", "DimDate", "date_key"), ("account_key", "DimAccount", "account_key"),
                          ("department_key", "DimDepartment", "department_key"),
                          ("cost_center_key", "DimCostCenter", "cost_center_key"),
                          ("currency_key", "DimCurrency", "currency_key")],
}


def check_fact_required(facts: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every required fact column: (table_name, column_name, null_count)."""
    return union_all(check_not_null(facts[t], cols, t) for t, cols in FACT_REQUIRED.items() if t in facts)


def check_fact_unique(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated grains: (table_name, grain_value, occurrences)."""
    return union_all(
        check_unique(facts[t].select(fact_grain(t).alias("grain_value")), ["grain_value"])
        .select(F.lit(t).alias("table_name"), "grain_value", "occurrences")
        for t in FACT_REQUIRED if t in facts
    )


def check_foreign_keys(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows referring to a missing dimension member, for all 25 references.

    Each fact is scanned once: every dimension's keys are left-joined with a
    hit flag, and the misses of the rows that have any are unpivoted.  Columns: table_name,
    column_name, dimension, grain_value, key_value.  A NULL key passes.
    """
    out = []
    for t, refs in FACT_REFERENCES.items():
        if t not in facts:
            continue
        df = facts[t].select(fact_grain(t).alias("grain_value"), *dict.fromkeys(c for c, _, _ in refs))
        misses, missed = [], F.lit(False)
        for i, (col, dim, key) in enumerate(refs):
            hits = dims[dim].select(F.col(key).alias(f"_k{i}"), F.lit(True).alias(f"_hit{i}")).distinct()
            df = df.join(hits, F.col(col) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
            miss = F.col(col).isNotNull() & F.col(f"_hit{i}").isNull()
            missed = missed | miss
            misses.append(F.when(miss, F.struct(F.lit(col).alias("column_name"), F.lit(dim).alias("dimension"),
                                                F.col(col).cast("bigint").alias("key_value"))))
        orphans = df.where(missed).select("grain_value", F.explode(F.filter(F.array(*misses), lambda x: x.isNotNull())).alias("o"))
        out.append(orphans.select(F.lit(t).alias("table_name"), "o.column_name", "o.dimension", "grain_value",
                                  "o.key_value"))
    return union_all(out)


def fact_dropped_rows(parts: Mapping[str, FactParts]) -> DataFrame:
    """Silver rows the fact builds lose: (table_name, doc_id, reason, disposition).

    ``dropped`` rows failed a lookup or lack a required date; ``quarantined``
    rows matched everything but lack a required measure.
    """
    return union_all(
        frame.select(F.lit(t).alias("table_name"), "doc_id", "reason", F.lit(kind).alias("disposition"))
        for t, p in parts.items()
        for kind, frame in (("dropped", p.dropped), ("quarantined", p.quarantine))
    )


def name_spelling_variants(silver: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Raw spellings that reach one trimmed, case-folded member, and whether each reaches the fact.

    One row per (dimension, member_name, raw_spelling) for members with at
    least two exact spellings; ``fact_match`` is false for spellings the
    fact lookup misses (a leading space).
    """
    sources = {
        "Vendor": (silver["payables"].select(F.col("vendor").alias("raw")), dims["DimVendor"], "vendor_name"),
        "Customer": (silver["receivables"].select(F.col("customer").alias("raw")), dims["DimCustomer"],
                     "customer_name"),
        "Department": (silver["ledger_entries"].select(F.col("dept").alias("raw"))
                       .unionByName(silver["budget_forecast"].select(F.col("dept").alias("raw"))),
                       dims["DimDepartment"], "department_name"),
    }
    out = []
    for dimension, (raw, dim, name_col) in sources.items():
        spellings = raw.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("row_count"))
        spellings = spellings.withColumn("_member", fold_trimmed("raw"))
        multi = spellings.groupBy("_member").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        members = dim.select(F.lower(F.col(name_col)).alias("_member"), F.col(name_col).alias("member_name"))
        out.append(
            spellings.join(multi, "_member").join(members, "_member").select(
                F.lit(dimension).alias("dimension"), "member_name", F.col("raw").alias("raw_spelling"),
                F.col("row_count").cast("bigint"), (fold("raw") == F.lower("member_name")).alias("fact_match"))
        )
    return union_all(out)


# --- reference SQL over the raw extracts -----------------------------------

DQ_ROW_COUNTS_SQL = f"""
SELECT 'AccountsPayable' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGE_PAYABLES_SQL})
UNION ALL SELECT 'AccountsReceivable', count(*) FROM ({STAGE_RECEIVABLES_SQL})
UNION ALL SELECT 'BudgetForecast', count(*) FROM ({STAGE_BUDGET_FORECAST_SQL})
UNION ALL SELECT 'ExpenseClaims', count(*) FROM ({STAGE_EXPENSE_CLAIMS_SQL})
UNION ALL SELECT 'GeneralLedger', count(*) FROM ({STAGE_LEDGER_ENTRIES_SQL})
"""

DQ_EXPECTED_NULLS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({STAGE_PAYABLES_SQL}) WHERE paid_date IS NULL) AS ap_null_paid_date,
       (SELECT CAST(count(*) AS BIGINT) FROM ({STAGE_RECEIVABLES_SQL}) WHERE received_date IS NULL)
       AS ar_null_received_date,
       (SELECT CAST(count(*) AS BIGINT) FROM ({STAGE_EXPENSE_CLAIMS_SQL}) WHERE pay_date IS NULL) AS ec_null_pay_date
"""

DQ_REQUIRED_NULLS_SQL = f"""
WITH p AS ({STAGE_PAYABLES_SQL}), g AS ({STAGE_LEDGER_ENTRIES_SQL})
SELECT 'AP-APID' AS col, CAST(count(*) FILTER (WHERE ap_id IS NULL) AS BIGINT) AS null_count FROM p
UNION ALL SELECT 'AP-Amount', count(*) FILTER (WHERE amount IS NULL) FROM p
UNION ALL SELECT 'AP-Vendor', count(*) FILTER (WHERE vendor IS NULL) FROM p
UNION ALL SELECT 'GL-Debit', count(*) FILTER (WHERE debit IS NULL) FROM g
UNION ALL SELECT 'GL-Credit', count(*) FILTER (WHERE credit IS NULL) FROM g
"""

DQ_DUPLICATE_PAYABLES_SQL = f"""
SELECT min(rtrim(vendor, ' ')) AS vendor, invoice_date, amount, CAST(count(*) AS BIGINT) AS duplicate_count
FROM ({STAGE_PAYABLES_SQL}) GROUP BY lower(rtrim(vendor, ' ')), invoice_date, amount HAVING count(*) > 1
"""

DQ_DUPLICATE_RECEIVABLES_SQL = f"""
SELECT min(rtrim(customer, ' ')) AS customer, invoice_date, amount, CAST(count(*) AS BIGINT) AS duplicate_count
FROM ({STAGE_RECEIVABLES_SQL}) GROUP BY lower(rtrim(customer, ' ')), invoice_date, amount HAVING count(*) > 1
"""

DQ_DUPLICATE_EXPENSE_CLAIMS_SQL = f"""
SELECT min(rtrim(employee_id, ' ')) AS employee_id, submit_date, amount, CAST(count(*) AS BIGINT) AS duplicate_count
FROM ({STAGE_EXPENSE_CLAIMS_SQL}) GROUP BY lower(rtrim(employee_id, ' ')), submit_date, amount HAVING count(*) > 1
"""

DQ_DUPLICATE_LEDGER_SQL = f"""
SELECT txn_date, account_number, debit, credit, min(rtrim(dept, ' ')) AS dept,
       min(rtrim(cost_center, ' ')) AS cost_center, CAST(count(*) AS BIGINT) AS duplicate_count
FROM ({STAGE_LEDGER_ENTRIES_SQL})
GROUP BY txn_date, account_number, debit, credit, lower(rtrim(dept, ' ')), lower(rtrim(cost_center, ' '))
HAVING count(*) > 1
"""

DQ_DUPLICATE_BUDGET_SQL = """
SELECT fiscal_year, min(rtrim(dept, ' ')) AS dept, quarter, CAST(count(*) AS BIGINT) AS duplicate_count
FROM budget_forecast GROUP BY fiscal_year, lower(rtrim(dept, ' ')), quarter HAVING count(*) > 1
"""

DQ_DUE_BEFORE_INVOICE_SQL = f"""
SELECT * FROM ({STAGE_PAYABLES_SQL}) WHERE due_date < invoice_date
"""

_OUTLIERS = """
WITH s AS ({staged}),
st AS (SELECT {stats} FROM s)
SELECT s.* FROM s, st WHERE {cond}
"""


def _outlier_sql(staged: str, cols: list[str]) -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in cols)
    cond = " OR ".join(
        f"coalesce(CAST(s.{c} AS DOUBLE) < m_{c} - 3 * s_{c} OR CAST(s.{c} AS DOUBLE) > m_{c} + 3 * s_{c}, false)"
        for c in cols)
    return _OUTLIERS.format(staged=staged, stats=stats, cond=cond)


OUTLIERS_PAYABLES_SQL = _outlier_sql(STAGE_PAYABLES_SQL, ["amount"])
OUTLIERS_RECEIVABLES_SQL = _outlier_sql(STAGE_RECEIVABLES_SQL, ["amount"])
OUTLIERS_EXPENSE_CLAIMS_SQL = _outlier_sql(STAGE_EXPENSE_CLAIMS_SQL, ["amount"])
OUTLIERS_LEDGER_SQL = _outlier_sql(STAGE_LEDGER_ENTRIES_SQL, ["debit", "credit"])
OUTLIERS_BUDGET_SQL = _outlier_sql(
    "SELECT fiscal_year, dept, quarter, budget_usd, forecast_usd, actual_usd, variance_usd, notes, source_file "
    "FROM budget_forecast", ["budget_usd", "forecast_usd", "actual_usd"])

LEDGER_BALANCE_SQL = f"""
WITH t AS (SELECT CAST(coalesce(sum(debit_usd), 0) AS DECIMAL(28,2)) AS total_debit_usd,
                  CAST(coalesce(sum(credit_usd), 0) AS DECIMAL(28,2)) AS total_credit_usd,
                  CAST(count(*) AS BIGINT) AS row_count FROM ({SILVER_LEDGER_SQL}))
SELECT total_debit_usd, total_credit_usd, CAST(total_debit_usd - total_credit_usd AS DECIMAL(29,2)) AS difference,
       total_debit_usd = total_credit_usd AS is_balanced, row_count
FROM t
"""

# The log of a first load into an empty log.
LOG_QUALITY_ISSUES_SQL = f"""
SELECT CAST(1 AS BIGINT) AS log_id, 'GeneralLedger' AS table_name, 'Balance Mismatch' AS issue_type,
       'Converted debits exceed converted credits by ' || CAST(difference AS VARCHAR) || ' USD' AS description,
       row_count AS affected_rows, {LOAD_TS_SQL} AS detected_date
FROM ({LEDGER_BALANCE_SQL}) WHERE NOT is_balanced
"""

RECONCILE_LAYERS_SQL = f"""
SELECT 'AccountsPayable' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM ({STAGE_PAYABLES_SQL})) AS bronze_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({SILVER_PAYABLES_SQL})) AS silver_count
UNION ALL SELECT 'AccountsReceivable', (SELECT count(*) FROM ({STAGE_RECEIVABLES_SQL})),
       (SELECT count(*) FROM ({SILVER_RECEIVABLES_SQL}))
UNION ALL SELECT 'BudgetForecast', (SELECT count(*) FROM ({STAGE_BUDGET_FORECAST_SQL})),
       (SELECT count(*) FROM ({SILVER_BUDGET_SQL}))
UNION ALL SELECT 'ExpenseClaims', (SELECT count(*) FROM ({STAGE_EXPENSE_CLAIMS_SQL})),
       (SELECT count(*) FROM ({SILVER_EXPENSE_CLAIMS_SQL}))
UNION ALL SELECT 'GeneralLedger', (SELECT count(*) FROM ({STAGE_LEDGER_ENTRIES_SQL})),
       (SELECT count(*) FROM ({SILVER_LEDGER_SQL}))
"""

WAREHOUSE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in (
        ("DimDate", DIM_DATE_SQL), ("DimCurrency", DIM_CURRENCY_SQL), ("DimVendor", DIM_VENDOR_SQL),
        ("DimCustomer", DIM_CUSTOMER_SQL), ("DimEmployee", DIM_EMPLOYEE_SQL), ("DimDepartment", DIM_DEPARTMENT_SQL),
        ("DimAccount", DIM_ACCOUNT_SQL), ("DimExpenseCategory", DIM_EXPENSE_CATEGORY_SQL),
        ("DimCostCenter", DIM_COST_CENTER_SQL), ("DimPaymentStatus", DIM_PAYMENT_STATUS_SQL),
        ("FactAccountsPayable", FACT_PAYABLES_SQL), ("FactAccountsReceivable", FACT_RECEIVABLES_SQL),
        ("FactExpenseClaims", FACT_EXPENSE_CLAIMS_SQL), ("FactBudgetForecast", FACT_BUDGET_SQL),
        ("FactGeneralLedger", FACT_LEDGER_SQL),
    )
)

CHECK_FACT_UNIQUE_SQL = f"""
WITH g AS (
  SELECT 'FactAccountsPayable' AS table_name, ap_id AS grain_value FROM ({FACT_PAYABLES_SQL})
  UNION ALL SELECT 'FactAccountsReceivable', ar_id FROM ({FACT_RECEIVABLES_SQL})
  UNION ALL SELECT 'FactExpenseClaims', claim_id FROM ({FACT_EXPENSE_CLAIMS_SQL})
  UNION ALL SELECT 'FactGeneralLedger', gl_id FROM ({FACT_LEDGER_SQL})
  UNION ALL SELECT 'FactBudgetForecast', department_name || '|' || CAST(budget_date_key AS VARCHAR)
            FROM ({FACT_BUDGET_SQL})
)
SELECT table_name, grain_value, CAST(count(*) AS BIGINT) AS occurrences FROM g
GROUP BY table_name, grain_value HAVING count(*) > 1
"""

ACCOUNT_NAME_CONFLICTS_SQL = f"""
SELECT account_number, CAST(count(*) AS BIGINT) AS name_count,
       list_sort(list(account_name) FILTER (WHERE account_name IS NOT NULL)) AS names
FROM ({DIM_ACCOUNT_SQL}) GROUP BY account_number HAVING count(*) > 1
"""

NAME_SPELLING_VARIANTS_SQL = f"""
WITH p AS ({SILVER_PAYABLES_SQL}), r AS ({SILVER_RECEIVABLES_SQL}), g AS ({SILVER_LEDGER_SQL}),
b AS ({SILVER_BUDGET_SQL}),
raw AS (SELECT 'Vendor' AS dimension, vendor AS raw FROM p
        UNION ALL SELECT 'Customer', customer FROM r
        UNION ALL SELECT 'Department', dept FROM g UNION ALL SELECT 'Department', dept FROM b),
sp AS (SELECT dimension, raw, count(*) AS row_count, lower(trim(raw, ' ')) AS member FROM raw
       WHERE raw IS NOT NULL GROUP BY dimension, raw),
multi AS (SELECT dimension, member FROM sp GROUP BY dimension, member HAVING count(*) >= 2),
names AS (SELECT dimension, member, min(trim(raw, ' ')) AS member_name FROM sp GROUP BY dimension, member)
SELECT sp.dimension, names.member_name, sp.raw AS raw_spelling, CAST(sp.row_count AS BIGINT) AS row_count,
       lower(rtrim(sp.raw, ' ')) = lower(names.member_name) AS fact_match
FROM sp JOIN multi USING (dimension, member) JOIN names USING (dimension, member)
"""
