"""Staging layer: raw extracts typed, reduced to their current rows, stamped with lineage.

For the four document datasets the staging table holds one row per document
id, the latest extract of it; values are copied unchanged (no trimming, case
change or repair).  The budget has no key, so every row is kept.  Each row
keeps the source file it came from and gets the load time of the run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.constraints import check_lengths, union_all
from finmart.operators.latest import latest_per_key
from finmart.plans.params import ts_literal
from finmart.sources.contracts import EXTRACT_CONTRACTS, Contract


def with_lineage(df: DataFrame, load_ts: datetime, source: str | None = None) -> DataFrame:
    """Stamp load time (``load_date``) and, when given, a literal ``source_file``."""
    if source is not None:
        df = df.withColumn("source_file", F.lit(source))
    return df.withColumn("load_date", ts_literal(load_ts))


def stage(raw: DataFrame, contract: Contract, load_ts: datetime) -> DataFrame:
    """Typed staging rows of one dataset.

    Document datasets keep the latest extract per id; the budget keeps every
    row.  Output: the business columns, ``source_file``, ``load_date``.
    """
    rows = raw if contract.key is None else latest_per_key(raw, contract.key, "extracted_at")
    return with_lineage(rows.select(*contract.business_columns, "source_file"), load_ts)


def text_length_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """Staging values longer than the source schema declares, per table and column.

    ``staged`` maps extract names to staging frames.  Columns: table_name
    (the extract name), column_name, violations, max_length.
    """
    return union_all(
        check_lengths(staged[c.name], c.max_lengths, c.name) for c in EXTRACT_CONTRACTS if c.name in staged
    )


# --- reference SQL over the raw extracts, at the default load time ---------

LOAD_TS_SQL = "TIMESTAMP '2026-09-01 00:00:00'"

STAGE_PAYABLES_SQL = f"""
SELECT ap_id, vendor, invoice_date, due_date, amount, currency, status, paid_date, terms,
       source_file, {LOAD_TS_SQL} AS load_date
FROM payables
QUALIFY row_number() OVER (PARTITION BY ap_id ORDER BY extracted_at DESC) = 1
"""

STAGE_RECEIVABLES_SQL = f"""
SELECT ar_id, customer, invoice_date, due_date, amount, currency, status, received_date, terms,
       source_file, {LOAD_TS_SQL} AS load_date
FROM receivables
QUALIFY row_number() OVER (PARTITION BY ar_id ORDER BY extracted_at DESC) = 1
"""

STAGE_EXPENSE_CLAIMS_SQL = f"""
SELECT claim_id, employee_id, submit_date, category, description, amount, currency, status,
       approved_by, pay_date, source_file, {LOAD_TS_SQL} AS load_date
FROM expense_claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY extracted_at DESC) = 1
"""

STAGE_LEDGER_ENTRIES_SQL = f"""
SELECT gl_id, txn_date, account_number, account_name, debit, credit, dept, cost_center,
       description, currency, source_file, {LOAD_TS_SQL} AS load_date
FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY extracted_at DESC) = 1
"""

STAGE_BUDGET_FORECAST_SQL = f"""
SELECT fiscal_year, dept, quarter, budget_usd, forecast_usd, actual_usd, variance_usd, notes,
       source_file, {LOAD_TS_SQL} AS load_date
FROM budget_forecast
"""

TEXT_LENGTH_VIOLATIONS_SQL = f"""
WITH p AS ({STAGE_PAYABLES_SQL}), r AS ({STAGE_RECEIVABLES_SQL}), e AS ({STAGE_EXPENSE_CLAIMS_SQL}),
     g AS ({STAGE_LEDGER_ENTRIES_SQL}), b AS ({STAGE_BUDGET_FORECAST_SQL}),
lengths AS (
  SELECT 'payables' AS t, 'ap_id' AS c, length(ap_id) AS len, 20 AS lim FROM p
  UNION ALL SELECT 'payables', 'vendor', length(vendor), 50 FROM p
  UNION ALL SELECT 'payables', 'currency', length(currency), 3 FROM p
  UNION ALL SELECT 'payables', 'status', length(status), 10 FROM p
  UNION ALL SELECT 'payables', 'terms', length(terms), 10 FROM p
  UNION ALL SELECT 'receivables', 'ar_id', length(ar_id), 10 FROM r
  UNION ALL SELECT 'receivables', 'customer', length(customer), 50 FROM r
  UNION ALL SELECT 'receivables', 'currency', length(currency), 3 FROM r
  UNION ALL SELECT 'receivables', 'status', length(status), 10 FROM r
  UNION ALL SELECT 'receivables', 'terms', length(terms), 10 FROM r
  UNION ALL SELECT 'expense_claims', 'claim_id', length(claim_id), 10 FROM e
  UNION ALL SELECT 'expense_claims', 'employee_id', length(employee_id), 10 FROM e
  UNION ALL SELECT 'expense_claims', 'category', length(category), 20 FROM e
  UNION ALL SELECT 'expense_claims', 'description', length(description), 50 FROM e
  UNION ALL SELECT 'expense_claims', 'currency', length(currency), 3 FROM e
  UNION ALL SELECT 'expense_claims', 'status', length(status), 15 FROM e
  UNION ALL SELECT 'expense_claims', 'approved_by', length(approved_by), 10 FROM e
  UNION ALL SELECT 'ledger_entries', 'gl_id', length(gl_id), 10 FROM g
  UNION ALL SELECT 'ledger_entries', 'account_name', length(account_name), 30 FROM g
  UNION ALL SELECT 'ledger_entries', 'dept', length(dept), 20 FROM g
  UNION ALL SELECT 'ledger_entries', 'cost_center', length(cost_center), 10 FROM g
  UNION ALL SELECT 'ledger_entries', 'description', length(description), 50 FROM g
  UNION ALL SELECT 'ledger_entries', 'currency', length(currency), 3 FROM g
  UNION ALL SELECT 'budget_forecast', 'dept', length(dept), 20 FROM b
  UNION ALL SELECT 'budget_forecast', 'notes', length(notes), 200 FROM b
)
SELECT t AS table_name, c AS column_name, CAST(count(*) AS BIGINT) AS violations,
       CAST(max(len) AS INTEGER) AS max_length
FROM lengths WHERE len > lim GROUP BY t, c
"""
