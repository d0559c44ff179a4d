"""Cleansed (silver) layer: current documents converted to USD.

Each current document whose currency has a rate gets the applied rate and
its USD amount(s), rounded per row to cents; the original amount is kept for
audit.  Rows with a NULL or unknown currency drop out of the silver tables
and are exposed by :func:`currency_dropped_rows`.  The budget is already in
USD and passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.constraints import union_all
from finmart.operators.currency import convert_currency, match_daily_rates, unmatched_rates
from finmart.functions.money import usd
from finmart.plans.staging import (
    LOAD_TS_SQL,
    STAGE_EXPENSE_CLAIMS_SQL,
    STAGE_LEDGER_ENTRIES_SQL,
    STAGE_PAYABLES_SQL,
    STAGE_RECEIVABLES_SQL,
)
from finmart.sources.contracts import DOCUMENT_CONTRACTS, Contract

# USD columns each document dataset gains, as (original, converted).
USD_COLUMNS = {
    "payables": [("amount", "amount_usd")],
    "receivables": [("amount", "amount_usd")],
    "expense_claims": [("amount", "amount_usd")],
    "ledger_entries": [("debit", "debit_usd"), ("credit", "credit_usd")],
}


def silver_documents(staged: DataFrame, rates: DataFrame, contract: Contract) -> DataFrame:
    """Convert one staged document table at the static rate.

    Output: the business columns, the USD columns, ``applied_rate``,
    ``source_file`` and ``load_date`` (both as staged).
    """
    pairs = USD_COLUMNS[contract.name]
    converted = convert_currency(staged, rates, pairs)
    return converted.select(
        *contract.business_columns, *[dst for _, dst in pairs], "applied_rate", "source_file", "load_date"
    )


def silver_budget(staged_budget: DataFrame) -> DataFrame:
    """The budget is already USD: every staged row passes unchanged."""
    return staged_budget


def currency_dropped_rows(staged: dict[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Current document rows that USD conversion drops: (table_name, doc_id, currency)."""
    return union_all(
        unmatched_rates(staged[c.name], rates).select(
            F.lit(c.dataset).alias("table_name"), F.col(c.key).alias("doc_id"), "currency"
        )
        for c in DOCUMENT_CONTRACTS
    )


def convert_at_daily_rate(staged: DataFrame, fx_daily: DataFrame, date_col: str, keep: list[str],
                          amounts: list[tuple[str, str]]) -> DataFrame:
    """Convert current documents at the latest daily rate on or before ``date_col``.

    Output: the ``keep`` columns, ``rate_date``, ``applied_rate`` and the USD
    amounts.  Rows without a date or without a rate for their currency drop.
    """
    matched = match_daily_rates(staged, fx_daily, date_col)
    return matched.select(
        *keep,
        "rate_date",
        "applied_rate",
        *[usd(F.col(src), F.col("applied_rate"), src).alias(dst) for src, dst in amounts],
    )


# --- reference SQL over the raw extracts -----------------------------------

SILVER_PAYABLES_SQL = f"""
WITH s AS ({STAGE_PAYABLES_SQL})
SELECT s.ap_id, s.vendor, s.invoice_date, s.due_date, s.amount, s.currency, s.status, s.paid_date,
       s.terms, CAST(CAST(s.amount AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)) AS amount_usd,
       x.rate_to_usd AS applied_rate, s.source_file, s.load_date
FROM s JOIN fx_rates x ON upper(rtrim(s.currency, ' ')) = upper(rtrim(x.currency, ' '))
"""

SILVER_RECEIVABLES_SQL = f"""
WITH s AS ({STAGE_RECEIVABLES_SQL})
SELECT s.ar_id, s.customer, s.invoice_date, s.due_date, s.amount, s.currency, s.status,
       s.received_date, s.terms,
       CAST(CAST(s.amount AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)) AS amount_usd,
       x.rate_to_usd AS applied_rate, s.source_file, s.load_date
FROM s JOIN fx_rates x ON upper(rtrim(s.currency, ' ')) = upper(rtrim(x.currency, ' '))
"""

SILVER_EXPENSE_CLAIMS_SQL = f"""
WITH s AS ({STAGE_EXPENSE_CLAIMS_SQL})
SELECT s.claim_id, s.employee_id, s.submit_date, s.category, s.description, s.amount, s.currency,
       s.status, s.approved_by, s.pay_date,
       CAST(CAST(s.amount AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)) AS amount_usd,
       x.rate_to_usd AS applied_rate, s.source_file, s.load_date
FROM s JOIN fx_rates x ON upper(rtrim(s.currency, ' ')) = upper(rtrim(x.currency, ' '))
"""

SILVER_LEDGER_SQL = f"""
WITH s AS ({STAGE_LEDGER_ENTRIES_SQL})
SELECT s.gl_id, s.txn_date, s.account_number, s.account_name, s.debit, s.credit, s.dept,
       s.cost_center, s.description, s.currency,
       CAST(CAST(s.debit AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)) AS debit_usd,
       CAST(CAST(s.credit AS DECIMAL(28,2)) * x.rate_to_usd AS DECIMAL(18,2)) AS credit_usd,
       x.rate_to_usd AS applied_rate, s.source_file, s.load_date
FROM s JOIN fx_rates x ON upper(rtrim(s.currency, ' ')) = upper(rtrim(x.currency, ' '))
"""

SILVER_BUDGET_SQL = f"""
SELECT fiscal_year, dept, quarter, budget_usd, forecast_usd, actual_usd, variance_usd, notes,
       source_file, {LOAD_TS_SQL} AS load_date
FROM budget_forecast
"""

SILVER_SQL = {
    "payables": SILVER_PAYABLES_SQL,
    "receivables": SILVER_RECEIVABLES_SQL,
    "expense_claims": SILVER_EXPENSE_CLAIMS_SQL,
    "ledger_entries": SILVER_LEDGER_SQL,
    "budget_forecast": SILVER_BUDGET_SQL,
}

EXCHANGE_RATE_TABLE_SQL = """
SELECT currency, CAST(rate_to_usd AS DECIMAL(10,4)) AS rate_to_usd FROM fx_rates
"""

CURRENCY_DROPPED_ROWS_SQL = f"""
WITH p AS ({STAGE_PAYABLES_SQL}), r AS ({STAGE_RECEIVABLES_SQL}),
     e AS ({STAGE_EXPENSE_CLAIMS_SQL}), g AS ({STAGE_LEDGER_ENTRIES_SQL}),
codes AS (SELECT upper(rtrim(currency, ' ')) AS code FROM fx_rates),
docs AS (
  SELECT 'AccountsPayable' AS table_name, ap_id AS doc_id, currency FROM p
  UNION ALL SELECT 'AccountsReceivable', ar_id, currency FROM r
  UNION ALL SELECT 'ExpenseClaims', claim_id, currency FROM e
  UNION ALL SELECT 'GeneralLedger', gl_id, currency FROM g
)
SELECT table_name, doc_id, currency FROM docs
WHERE currency IS NULL OR upper(rtrim(currency, ' ')) NOT IN (SELECT code FROM codes)
"""

# Latest daily rate on or before a date: USD is 1.0000 on its own date.
CONVERT_PAYABLES_DAILY_RATE_SQL = f"""
WITH s AS ({STAGE_PAYABLES_SQL}),
d AS (SELECT upper(rtrim(currency, ' ')) AS code, rate_date, rate_to_usd FROM fx_daily),
usd AS (
  SELECT ap_id, invoice_date, amount, invoice_date AS rate_date, CAST(1 AS DECIMAL(10,4)) AS applied_rate
  FROM s WHERE invoice_date IS NOT NULL AND upper(rtrim(currency, ' ')) = 'USD'
),
other AS (
  SELECT s.ap_id, s.invoice_date, s.amount, d.rate_date, d.rate_to_usd AS applied_rate
  FROM s JOIN d ON upper(rtrim(s.currency, ' ')) = d.code AND d.rate_date <= s.invoice_date
  WHERE upper(rtrim(s.currency, ' ')) <> 'USD'
  QUALIFY row_number() OVER (PARTITION BY s.ap_id ORDER BY d.rate_date DESC) = 1
)
SELECT ap_id, invoice_date, amount, rate_date, applied_rate,
       CAST(CAST(amount AS DECIMAL(28,2)) * applied_rate AS DECIMAL(18,2)) AS amount_usd
FROM (SELECT * FROM usd UNION ALL SELECT * FROM other)
"""

CONVERT_LEDGER_DAILY_RATE_SQL = f"""
WITH s AS ({STAGE_LEDGER_ENTRIES_SQL}),
d AS (SELECT upper(rtrim(currency, ' ')) AS code, rate_date, rate_to_usd FROM fx_daily),
usd AS (
  SELECT gl_id, txn_date, debit, credit, txn_date AS rate_date, CAST(1 AS DECIMAL(10,4)) AS applied_rate
  FROM s WHERE txn_date IS NOT NULL AND upper(rtrim(currency, ' ')) = 'USD'
),
other AS (
  SELECT s.gl_id, s.txn_date, s.debit, s.credit, d.rate_date, d.rate_to_usd AS applied_rate
  FROM s JOIN d ON upper(rtrim(s.currency, ' ')) = d.code AND d.rate_date <= s.txn_date
  WHERE upper(rtrim(s.currency, ' ')) <> 'USD'
  QUALIFY row_number() OVER (PARTITION BY s.gl_id ORDER BY d.rate_date DESC) = 1
)
SELECT gl_id, txn_date, rate_date, applied_rate,
       CAST(CAST(debit AS DECIMAL(28,2)) * applied_rate AS DECIMAL(18,2)) AS debit_usd,
       CAST(CAST(credit AS DECIMAL(28,2)) * applied_rate AS DECIMAL(18,2)) AS credit_usd
FROM (SELECT * FROM usd UNION ALL SELECT * FROM other)
"""
