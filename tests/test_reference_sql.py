"""Every job with an exact definition matches its reference SQL run by DuckDB."""

import pytest

from finmart import jobs
from finmart.plans import (
    analysis, dimensions, facts, kpis, ledger_review, open_items, parties, quality, reconciliation, restatement, settlement, silver,
    staging, totals, validation)
from finmart.streaming import alerts
from oracle import assert_same, assert_same_cols

EXACT = [
    ("stage_payables", staging.STAGE_PAYABLES_SQL),
    ("stage_receivables", staging.STAGE_RECEIVABLES_SQL),
    ("stage_expense_claims", staging.STAGE_EXPENSE_CLAIMS_SQL),
    ("stage_ledger_entries", staging.STAGE_LEDGER_ENTRIES_SQL),
    ("stage_budget_forecast", staging.STAGE_BUDGET_FORECAST_SQL),
    ("check_text_lengths", staging.TEXT_LENGTH_VIOLATIONS_SQL),
    ("exchange_rate_table", silver.EXCHANGE_RATE_TABLE_SQL),
    ("silver_payables", silver.SILVER_PAYABLES_SQL),
    ("silver_receivables", silver.SILVER_RECEIVABLES_SQL),
    ("silver_expense_claims", silver.SILVER_EXPENSE_CLAIMS_SQL),
    ("silver_ledger", silver.SILVER_LEDGER_SQL),
    ("silver_budget", silver.SILVER_BUDGET_SQL),
    ("currency_dropped_rows", silver.CURRENCY_DROPPED_ROWS_SQL),
    ("convert_payables_daily_rate", silver.CONVERT_PAYABLES_DAILY_RATE_SQL),
    ("convert_ledger_daily_rate", silver.CONVERT_LEDGER_DAILY_RATE_SQL),
    ("dim_date", dimensions.DIM_DATE_SQL),
    ("dim_currency", dimensions.DIM_CURRENCY_SQL),
    ("dim_vendor", dimensions.DIM_VENDOR_SQL),
    ("dim_customer", dimensions.DIM_CUSTOMER_SQL),
    ("dim_employee", dimensions.DIM_EMPLOYEE_SQL),
    ("dim_department", dimensions.DIM_DEPARTMENT_SQL),
    ("dim_account", dimensions.DIM_ACCOUNT_SQL),
    ("dim_expense_category", dimensions.DIM_EXPENSE_CATEGORY_SQL),
    ("dim_cost_center", dimensions.DIM_COST_CENTER_SQL),
    ("dim_payment_status", dimensions.DIM_PAYMENT_STATUS_SQL),
    ("check_fact_unique", quality.CHECK_FACT_UNIQUE_SQL),
    ("dq_row_counts", quality.DQ_ROW_COUNTS_SQL),
    ("dq_expected_nulls", quality.DQ_EXPECTED_NULLS_SQL),
    ("dq_required_nulls", quality.DQ_REQUIRED_NULLS_SQL),
    ("dq_duplicate_payables", quality.DQ_DUPLICATE_PAYABLES_SQL),
    ("dq_duplicate_receivables", quality.DQ_DUPLICATE_RECEIVABLES_SQL),
    ("dq_duplicate_expense_claims", quality.DQ_DUPLICATE_EXPENSE_CLAIMS_SQL),
    ("dq_duplicate_ledger", quality.DQ_DUPLICATE_LEDGER_SQL),
    ("dq_duplicate_budget", quality.DQ_DUPLICATE_BUDGET_SQL),
    ("dq_due_before_invoice", quality.DQ_DUE_BEFORE_INVOICE_SQL),
    ("outliers_payables", quality.OUTLIERS_PAYABLES_SQL),
    ("outliers_receivables", quality.OUTLIERS_RECEIVABLES_SQL),
    ("outliers_expense_claims", quality.OUTLIERS_EXPENSE_CLAIMS_SQL),
    ("outliers_ledger", quality.OUTLIERS_LEDGER_SQL),
    ("outliers_budget", quality.OUTLIERS_BUDGET_SQL),
    ("ledger_balance", quality.LEDGER_BALANCE_SQL),
    ("log_quality_issues", quality.LOG_QUALITY_ISSUES_SQL),
    ("reconcile_layers", quality.RECONCILE_LAYERS_SQL),
    ("warehouse_counts", quality.WAREHOUSE_COUNTS_SQL),
    ("name_spelling_variants", quality.NAME_SPELLING_VARIANTS_SQL),
    ("account_name_conflicts", quality.ACCOUNT_NAME_CONFLICTS_SQL),
    ("ar_balance", kpis.AR_BALANCE_SQL),
    ("ap_balance", kpis.AP_BALANCE_SQL),
    ("net_cash_position", kpis.NET_CASH_POSITION_SQL),
    ("dso", kpis.DSO_SQL),
    ("dpo", kpis.DPO_SQL),
    ("budget_variance_pct", kpis.BUDGET_VARIANCE_PCT_SQL),
    ("ytd_actual_vs_budget", kpis.YTD_ACTUAL_VS_BUDGET_SQL),
    ("expenses_by_category", kpis.EXPENSES_BY_CATEGORY_SQL),
    ("monthly_debit_credit", kpis.MONTHLY_DEBIT_CREDIT_SQL),
    ("budget_vs_actual", kpis.BUDGET_VS_ACTUAL_SQL),
    ("kpi_summary", kpis.KPI_SUMMARY_SQL),
    ("kpi_summary_filtered", kpis.KPI_SUMMARY_FILTERED_SQL),
    ("currency_exposure", analysis.CURRENCY_EXPOSURE_SQL),
    ("vendor_payment_terms_compliance", analysis.PAYMENT_TERMS_COMPLIANCE_SQL),
    ("department_spend_vs_budget", analysis.DEPARTMENT_SPEND_SQL),
    ("explain_ledger_imbalance", analysis.LEDGER_IMBALANCE_SQL),
    ("fx_revaluation", analysis.FX_REVALUATION_SQL),
    ("trial_balance", analysis.TRIAL_BALANCE_SQL),
    ("working_capital_by_month", analysis.WORKING_CAPITAL_SQL),
    ("validate_extract_files", validation.VALIDATE_FILES_SQL),
    ("open_ledger_items", open_items.OPEN_LEDGER_ITEMS_SQL),
    ("similar_party_names", parties.SIMILAR_PARTY_NAMES_SQL),
    ("settlement_curves", settlement.SETTLEMENT_CURVES_SQL),
    ("working_days_to_settle", settlement.WORKING_DAYS_SQL),
    ("reconcile_layer_contents", reconciliation.LAYER_DIFFERENCES_SQL),
    ("totals_for_every_filter", totals.TOTALS_FOR_EVERY_FILTER_SQL),
    ("unusual_account_coding", ledger_review.UNUSUAL_CODING_SQL),
    ("restated_months", restatement.RESTATED_MONTHS_SQL),
    ("stream_overdue_alerts", alerts.OVERDUE_ALERTS_SQL),
    ("open_payables_by_quarter", kpis.OPEN_PAYABLES_BY_QUARTER_SQL),
    ("receivables_aging", kpis.RECEIVABLES_AGING_SQL),
    ("payables_aging", kpis.PAYABLES_AGING_SQL),
    ("payables_by_due_month", kpis.PAYABLES_BY_DUE_MONTH_SQL),
    ("receivables_by_received_month", kpis.RECEIVABLES_BY_RECEIVED_MONTH_SQL),
]

# Facts carry a row key that depends on the physical layout; every other
# column is compared, and the key must be distinct.
FACTS = [
    ("fact_payables", facts.FACT_PAYABLES_SQL, "ap_key"),
    ("fact_receivables", facts.FACT_RECEIVABLES_SQL, "ar_key"),
    ("fact_expense_claims", facts.FACT_EXPENSE_CLAIMS_SQL, "claim_key"),
    ("fact_ledger", facts.FACT_LEDGER_SQL, "gl_key"),
    ("fact_budget", facts.FACT_BUDGET_SQL, "budget_key"),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql,key", FACTS, ids=[n for n, _, _ in FACTS])
def test_fact_matches_reference_sql(spark, sf001, name, sql, key):
    df = getattr(jobs, name)(spark, sf001)
    rows = df.collect()
    keys = [r[key] for r in rows]
    assert len(set(keys)) == len(keys) and all(k > 0 for k in keys)
    assert_same_cols(df.drop(key), sf001, sql)
