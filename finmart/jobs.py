"""Runnable jobs: one function of ``(spark, base_dir)`` per warehouse table or report.

``base_dir`` is a folder holding the raw extracts as ``<name>.parquet``
(payables, receivables, expense_claims, ledger_entries, budget_forecast,
fx_rates, fx_daily).  Each job returns a DataFrame; nothing is collected.
Parameters (load time, as-of date, filters) take their defaults from
:mod:`finmart.plans.params`.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.operators.constraints import union_all
from finmart.plans import analysis as A
from finmart.plans import dashboard as DB
from finmart.plans import estimates as E
from finmart.plans import facts as Fx
from finmart.plans import history as H
from finmart.plans import increment as I
from finmart.plans import kpis as K
from finmart.plans import ledger_review as LR
from finmart.plans import models as M
from finmart.plans import open_items as OI
from finmart.plans import parties as P
from finmart.plans import quality as Q
from finmart.plans import reconciliation as RC
from finmart.plans import restatement as RS
from finmart.plans import settlement as ST
from finmart.plans import sharing as SH
from finmart.plans import totals as TF
from finmart.plans import warehouse as W
from finmart.plans.model import DIMENSIONS, FACTS, FinanceModel
from finmart.plans.params import DEFAULT_AS_OF, DEFAULT_LOAD_TS, ts_literal
from finmart.plans import silver as SV
from finmart.plans import validation as V
from finmart.plans.outlook import year_end_outlook as year_end
from finmart.plans.silver import convert_at_daily_rate
from finmart.plans.staging import text_length_violations
from finmart.sources.contracts import DOCUMENT_CONTRACTS, EXTRACT_CONTRACTS, PAYABLES, RECEIVABLES
from finmart.sources.extracts import Extracts, read_as_delivered
from finmart.sources.storage import TableStore, scratch_dir
from finmart.streaming import alerts as AL
from finmart.streaming import jobs as S


def model(spark: SparkSession, base_dir: str, load_ts: datetime = DEFAULT_LOAD_TS) -> FinanceModel:
    """The warehouse model over the extracts in ``base_dir``, fully lazy.

    For jobs that read a layer once (staging, silver, profiling).
    """
    return FinanceModel(Extracts(spark, base_dir), load_ts)


# Dimensions each fact looks up.
FACT_DIMENSIONS = {
    "fact_payables": ["dim_vendor", "dim_currency", "dim_payment_status"],
    "fact_receivables": ["dim_customer", "dim_currency", "dim_payment_status"],
    "fact_expense_claims": ["dim_employee", "dim_expense_category", "dim_currency", "dim_payment_status"],
    "fact_budget": ["dim_department"],
    "fact_ledger": ["dim_account", "dim_department", "dim_cost_center", "dim_currency"],
}
ALL_SILVER = ["payables", "receivables", "expense_claims", "ledger_entries", "budget_forecast"]
# Silver tables that each dimension and fact reads.
SILVER_OF = {
    "dim_date": ALL_SILVER,
    "dim_currency": ALL_SILVER[:4],
    "dim_vendor": ["payables"],
    "dim_customer": ["receivables"],
    "dim_employee": ["expense_claims"],
    "dim_department": ["ledger_entries", "budget_forecast"],
    "dim_account": ["ledger_entries"],
    "dim_expense_category": ["expense_claims"],
    "dim_cost_center": ["ledger_entries"],
    "dim_payment_status": ALL_SILVER[:3],
    "fact_payables": ["payables"],
    "fact_receivables": ["receivables"],
    "fact_expense_claims": ["expense_claims"],
    "fact_budget": ["budget_forecast"],
    "fact_ledger": ["ledger_entries"],
}


def saved(spark: SparkSession, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Store a table of ``layer`` in a new folder and return the stored rows."""
    return TableStore(spark, scratch_dir(spark, name)).write_then_read(layer, name, df)


def saved_fact(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Build and store a fact, and beside it the rows in quarantine."""
    m = warehouse(spark, base_dir, facts=(name,))
    parts, store = m.fact_parts(name), TableStore(spark, scratch_dir(spark, name))
    with parts.looked_up_once():
        store.write_table(m.fact(name), "dw", name)
        store.write_table(parts.quarantined_rows, "reports", f"quarantine_{name}")
    return store.read_table("dw", name)


def warehouse(spark: SparkSession, base_dir: str, facts: tuple[str, ...] = (), dims: tuple[str, ...] = (),
              load_ts: datetime = DEFAULT_LOAD_TS) -> FinanceModel:
    """The warehouse model with silver tables and dimensions checkpointed.

    For jobs that read dimensions or facts, where each silver table feeds
    several tables.  The silver tables and the dimensions the named facts
    need are built up front by concurrent jobs.
    """
    m = FinanceModel.checkpointed(Extracts(spark, base_dir), load_ts)
    needed = list(dict.fromkeys([*dims, *[d for f in facts for d in FACT_DIMENSIONS[f]]]))
    if needed:
        m.prepare(sorted({s for t in (*needed, *facts) for s in SILVER_OF[t]}), needed)
    return m


def star(spark: SparkSession, base_dir: str, root: str | None, facts: tuple[str, ...] = (),
         dims: tuple[str, ...] = ()) -> FinanceModel | W.StoredWarehouse:
    """Facts and dimensions of the warehouse stored at ``root``; without one, built from the extracts."""
    return W.StoredWarehouse(spark, root) if root else warehouse(spark, base_dir, facts, dims)


# --- staging -----------------------------------------------------------------

def saved_staging(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Store a staging table, and beside it the report of values longer than their declared columns."""
    store = TableStore(spark, scratch_dir(spark, name))
    staged = store.write_then_read("staging", name, model(spark, base_dir).staged(name))
    store.write_table(text_length_violations({name: staged}), "reports", f"text_lengths_{name}")
    return staged


def stage_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_staging(spark, base_dir, "payables")


def stage_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_staging(spark, base_dir, "receivables")


def stage_expense_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_staging(spark, base_dir, "expense_claims")


def stage_ledger_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_staging(spark, base_dir, "ledger_entries")


def stage_budget_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_staging(spark, base_dir, "budget_forecast")


def check_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_length_violations(model(spark, base_dir).staged_all)


# --- silver ------------------------------------------------------------------

def exchange_rate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "exchange_rate", model(spark, base_dir).rates)


def silver_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "payables", model(spark, base_dir).silver("payables"))


def silver_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "receivables", model(spark, base_dir).silver("receivables"))


def silver_expense_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "expense_claims", model(spark, base_dir).silver("expense_claims"))


def silver_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "ledger_entries", model(spark, base_dir).silver("ledger_entries"))


def silver_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "silver", "budget_forecast", model(spark, base_dir).silver("budget_forecast"))


def currency_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return SV.currency_dropped_rows(m.staged_all, m.rates)


def convert_payables_daily_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return convert_at_daily_rate(m.staged("payables"), m.raw("fx_daily"), "invoice_date",
                                 keep=["ap_id", "invoice_date", "amount"], amounts=[("amount", "amount_usd")])


def convert_ledger_daily_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return convert_at_daily_rate(m.staged("ledger_entries"), m.raw("fx_daily"), "txn_date",
                                 keep=["gl_id", "txn_date"],
                                 amounts=[("debit", "debit_usd"), ("credit", "credit_usd")])


# --- dimensions --------------------------------------------------------------

def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved(spark, "dw", "dim_date", warehouse(spark, base_dir, dims=("dim_date",)).dim("dim_date"))


def dim_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_currency",)).dim("dim_currency")


def dim_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_vendor",)).dim("dim_vendor")


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_customer",)).dim("dim_customer")


def dim_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_employee",)).dim("dim_employee")


def dim_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_department",)).dim("dim_department")


def dim_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_account",)).dim("dim_account")


def dim_expense_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_expense_category",)).dim("dim_expense_category")


def dim_cost_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_cost_center",)).dim("dim_cost_center")


def dim_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse(spark, base_dir, dims=("dim_payment_status",)).dim("dim_payment_status")


# --- facts -------------------------------------------------------------------

def fact_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_fact(spark, base_dir, "fact_payables")


def fact_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_fact(spark, base_dir, "fact_receivables")


def fact_expense_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_fact(spark, base_dir, "fact_expense_claims")


def fact_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_fact(spark, base_dir, "fact_budget")


def fact_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return saved_fact(spark, base_dir, "fact_ledger")


# --- measures ----------------------------------------------------------------

def ar_balance(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.ar_balance(star(spark, base_dir, root, facts=("fact_receivables",)).fact("fact_receivables"))


def ap_balance(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.ap_balance(star(spark, base_dir, root, facts=("fact_payables",)).fact("fact_payables"))


def net_cash_position(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_payables", "fact_receivables"))
    return K.net_cash_position(m.fact("fact_receivables"), m.fact("fact_payables"))


def dso(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_receivables",), dims=("dim_date",))
    return K.dso(m.fact("fact_receivables"), m.dim("dim_date"))


def dpo(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_payables",), dims=("dim_date",))
    return K.dpo(m.fact("fact_payables"), m.dim("dim_date"))


def budget_variance_pct(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.budget_variance_pct(star(spark, base_dir, root, facts=("fact_budget",)).fact("fact_budget"))


def ytd_actual_vs_budget(spark: SparkSession, base_dir: str, root: str | None = None, ctx: K.FilterContext = K.ALL) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_budget",), dims=("dim_date",))
    return K.ytd_actual_vs_budget(m.fact("fact_budget"), m.dim("dim_date"), ctx)


def expenses_by_category(spark: SparkSession, base_dir: str, root: str | None = None, ctx: K.FilterContext = K.ALL) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_expense_claims",), dims=("dim_expense_category",))
    return K.expenses_by_category(m.fact("fact_expense_claims"), m.dim("dim_expense_category"), ctx)


def monthly_debit_credit(spark: SparkSession, base_dir: str, root: str | None = None, ctx: K.FilterContext = K.ALL) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_ledger",))
    return K.monthly_debit_credit(m.fact("fact_ledger"), ctx, m.dim("dim_department"))


def budget_vs_actual(spark: SparkSession, base_dir: str, root: str | None = None, ctx: K.FilterContext = K.ALL) -> DataFrame:
    return K.budget_vs_actual(star(spark, base_dir, root, facts=("fact_budget",)).fact("fact_budget"), ctx)


def kpi_summary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_budget", "fact_payables", "fact_receivables"), dims=("dim_date",))
    return K.kpi_summary(m.fact("fact_receivables"), m.fact("fact_payables"), m.fact("fact_budget"),
                         m.dim("dim_date"))


def kpi_summary_filtered(spark: SparkSession, base_dir: str, root: str | None = None, ctx: K.FilterContext = K.DEFAULT_FILTER) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_budget", "fact_payables", "fact_receivables"), dims=("dim_date",))
    return K.kpi_summary(m.fact("fact_receivables"), m.fact("fact_payables"), m.fact("fact_budget"),
                         m.dim("dim_date"), ctx)


def open_payables_by_quarter(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.open_payables_by_quarter(star(spark, base_dir, root, facts=("fact_payables",)).fact("fact_payables"))


def receivables_aging(spark: SparkSession, base_dir: str, root: str | None = None, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return K.aging(star(spark, base_dir, root, facts=("fact_receivables",)).fact("fact_receivables"), "received_date_key", as_of)


def payables_aging(spark: SparkSession, base_dir: str, root: str | None = None, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return K.aging(star(spark, base_dir, root, facts=("fact_payables",)).fact("fact_payables"), "paid_date_key", as_of)


def payables_by_due_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.payables_by_due_month(star(spark, base_dir, root, facts=("fact_payables",)).fact("fact_payables"))


def receivables_by_received_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return K.receivables_by_received_month(star(spark, base_dir, root, facts=("fact_receivables",)).fact("fact_receivables"))


def totals_for_every_filter(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Cards and totals for every year, quarter and department, to be kept as one small table."""
    m = star(spark, base_dir, root, facts=tuple(FACTS.values()), dims=("dim_date", "dim_department"))
    return TF.totals_for_every_filter(
        m.fact("fact_receivables"), m.fact("fact_payables"), m.fact("fact_expense_claims"), m.fact("fact_ledger"), m.fact("fact_budget"),
        m.dim("dim_date"), m.dim("dim_department"))


def finance_dashboard(spark: SparkSession, base_dir: str, root: str | None = None,
                      views: Mapping[str, K.FilterContext] = DB.DEFAULT_VIEWS) -> DataFrame:
    """All cards and charts under ``views``, from the warehouse at ``root`` (built and stored first if not given)."""
    if root is None:
        root = scratch_dir(spark, "warehouse")
        build_warehouse(spark, base_dir, root)
    return DB.finance_dashboard(W.StoredWarehouse(spark, root), views)


# --- analyses -----------------------------------------------------------------

def currency_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return A.currency_exposure(m.staged("payables"), m.staged("receivables"))


def vendor_payment_terms_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.payment_terms_compliance(model(spark, base_dir).staged("payables"))


def department_spend_vs_budget(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_budget", "fact_ledger"))
    return A.department_spend_vs_budget(m.fact("fact_ledger"), m.fact("fact_budget"), m.dim("dim_department"))


def explain_ledger_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.ledger_imbalance(warehouse(spark, base_dir).silver("ledger_entries"))


def fx_revaluation(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    m = model(spark, base_dir)
    return A.fx_revaluation(m.staged("payables"), m.staged("receivables"), m.raw("fx_daily"), as_of)


def trial_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.trial_balance(model(spark, base_dir).silver("ledger_entries"))


def working_capital_by_month(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    m = star(spark, base_dir, root, facts=("fact_payables", "fact_receivables"))
    return A.working_capital_by_month(m.fact("fact_receivables"), m.fact("fact_payables"))


def year_end_outlook(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return year_end(star(spark, base_dir, root, facts=("fact_budget",)).fact("fact_budget"))


def open_ledger_items(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return OI.open_ledger_items(warehouse(spark, base_dir).silver("ledger_entries"), as_of)


def similar_party_names(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    m = warehouse(spark, base_dir, dims=("dim_vendor", "dim_customer"))
    return P.similar_party_names(m.dim("dim_vendor"), m.dim("dim_customer"), max_distance)


def settlement_curves(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    m = model(spark, base_dir)
    return ST.settlement_curves(m.staged("payables"), m.staged("receivables"), as_of)


def working_days_to_settle(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return ST.working_days_to_settle(m.staged("payables"), m.staged("receivables"))


def distinct_parties_any_period(spark: SparkSession, base_dir: str, periods: Sequence[tuple[date, date]] | None = None) -> DataFrame:
    """Store a sketch of the parties of each day, then answer ``periods`` from these alone."""
    m = model(spark, base_dir)
    sketches = saved(spark, "reports", "daily_parties", P.daily_party_sketches(m.staged("payables"), m.staged("receivables")))
    return P.parties_in_periods(sketches, periods or P.year_long_periods())


def unusual_account_coding(spark: SparkSession, base_dir: str) -> DataFrame:
    return LR.unusual_account_coding(warehouse(spark, base_dir).silver("ledger_entries"))


def ledger_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return LR.ledger_level_shifts(model(spark, base_dir).silver("ledger_entries"))


def restated_months(spark: SparkSession, base_dir: str, close_days: int = 15) -> DataFrame:
    m = model(spark, base_dir)
    return RS.restated_months({c.name: m.raw(c.name) for c in DOCUMENT_CONTRACTS}, m.rates, close_days)


@cache
def session_secret() -> str:
    """A secret for copies that need no joining with those of other sessions."""
    return secrets.token_hex(32)


def publish_shareable_copy(spark: SparkSession, base_dir: str, root: str | None = None, secret: str | None = None) -> DataFrame:
    """Write copies of the silver layer without names and free text to ``root`` (a new folder if not given)."""
    store = TableStore(spark, root or scratch_dir(spark, "shareable"))
    return SH.publish_shareable_copy(model(spark, base_dir).silver_all, store, secret or session_secret())


# --- profiling, checks and reconciliation -----------------------------------

def validate_extract_files(spark: SparkSession, base_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Report every delivered file; rows that don't fit are stored in full under ``root``, naming their bad columns."""
    store, reports = TableStore(spark, root or scratch_dir(spark, "validation")), []
    for contract in EXTRACT_CONTRACTS:
        rows = V.judged(read_as_delivered(spark, f"{base_dir.rstrip('/')}/{contract.name}.{fmt}", fmt), contract)
        store.write_table(rows.where("size(bad_columns) > 0"), "reports", f"quarantine_{contract.name}")
        reports.append(V.file_report(rows, contract))
    return union_all(reports)


def dq_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_row_counts(model(spark, base_dir).staged_all)


def dq_expected_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_expected_nulls(model(spark, base_dir).staged_all)


def dq_required_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_required_nulls(model(spark, base_dir).staged_all)


def dq_duplicate_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_duplicates(model(spark, base_dir).staged("payables"), ["vendor", "invoice_date", "amount"], ["vendor"])


def dq_duplicate_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_duplicates(model(spark, base_dir).staged("receivables"), ["customer", "invoice_date", "amount"],
                           ["customer"])


def dq_duplicate_expense_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_duplicates(model(spark, base_dir).staged("expense_claims"), ["employee_id", "submit_date", "amount"],
                           ["employee_id"])


def dq_duplicate_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_duplicates(model(spark, base_dir).staged("ledger_entries"),
                           ["txn_date", "account_number", "debit", "credit", "dept", "cost_center"],
                           ["dept", "cost_center"])


def dq_duplicate_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_duplicates(model(spark, base_dir).staged("budget_forecast"), ["fiscal_year", "dept", "quarter"],
                           ["dept"])


def dq_due_before_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.dq_due_before_invoice(model(spark, base_dir).staged("payables"))


def outliers_payables(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outliers(model(spark, base_dir).staged("payables"), ["amount"])


def outliers_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outliers(model(spark, base_dir).staged("receivables"), ["amount"])


def outliers_expense_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outliers(model(spark, base_dir).staged("expense_claims"), ["amount"])


def outliers_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outliers(model(spark, base_dir).staged("ledger_entries"), ["debit", "credit"])


def outliers_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = model(spark, base_dir).staged("budget_forecast").drop("load_date")
    return Q.outliers(staged, ["budget_usd", "forecast_usd", "actual_usd"])


def ledger_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.ledger_balance(model(spark, base_dir).silver("ledger_entries"))


def log_quality_issues(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Log the ledger's balance mismatch into ``log_path`` (a new, empty log when not given)."""
    m = model(spark, base_dir)
    path = log_path or Q.new_log_path(spark)
    return Q.append_quality_log(spark, path, Q.balance_issue(m.silver("ledger_entries"), m.load_ts))


def reconcile_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    m = model(spark, base_dir)
    return Q.reconcile_layers(m.staged_all, m.silver_all)


def reconcile_layer_contents(spark: SparkSession, base_dir: str, root: str | None = None, cut: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Store the silver layer of what was extracted before ``cut`` at ``root``, then find what differs from all extracts."""
    raw, store = Extracts(spark, base_dir), TableStore(spark, root or scratch_dir(spark, "silver"))
    early = {c.name: getattr(raw, c.name).where(F.col("extracted_at") < ts_literal(cut)) for c in EXTRACT_CONTRACTS}
    before = FinanceModel(early | {"fx_rates": raw.fx_rates})
    stored = {name: store.write_then_read("silver", name, df) for name, df in before.silver_all.items()}
    # Both layers are read twice; tables take a fraction of the space of checkpointed rows.
    whole = TableStore(spark, scratch_dir(spark, "whole-silver"))
    current = {name: whole.write_then_read("silver", name, df) for name, df in FinanceModel(raw).silver_all.items()}
    return RC.layer_differences(stored, current)


def warehouse_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, facts=("fact_budget", "fact_expense_claims", "fact_ledger", "fact_payables", "fact_receivables",), dims=("dim_date", "dim_currency", "dim_vendor", "dim_customer", "dim_employee", "dim_department", "dim_account", "dim_expense_category", "dim_cost_center", "dim_payment_status",))
    tables = {name: m.dim(q) for name, q in DIMENSIONS.items()}
    tables.update({name: m.fact(q) for name, q in FACTS.items()})
    return Q.warehouse_counts(tables)


def check_fact_required(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, facts=("fact_budget", "fact_expense_claims", "fact_ledger", "fact_payables", "fact_receivables",))
    return Q.check_fact_required({name: m.fact_parts(q).fact for name, q in FACTS.items()})


def check_fact_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, facts=("fact_budget", "fact_expense_claims", "fact_ledger", "fact_payables", "fact_receivables",))
    return Q.check_fact_unique({name: m.fact_parts(q).fact for name, q in FACTS.items()})


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, facts=("fact_budget", "fact_expense_claims", "fact_ledger", "fact_payables", "fact_receivables",), dims=("dim_date", "dim_currency", "dim_vendor", "dim_customer", "dim_employee", "dim_department", "dim_account", "dim_expense_category", "dim_cost_center", "dim_payment_status",))
    dims = {name: m.dim(q) for name, q in DIMENSIONS.items()}
    return Q.check_foreign_keys({name: m.fact_parts(q).fact for name, q in FACTS.items()}, dims)


def fact_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, facts=("fact_budget", "fact_expense_claims", "fact_ledger", "fact_payables", "fact_receivables",))
    return Q.fact_dropped_rows({name: m.fact_parts(q) for name, q in FACTS.items()})


def name_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    m = warehouse(spark, base_dir, dims=("dim_customer", "dim_department", "dim_vendor",))
    dims = {"DimVendor": m.dim("dim_vendor"), "DimCustomer": m.dim("dim_customer"),
            "DimDepartment": m.dim("dim_department")}
    return Q.name_spelling_variants(m.silver_all, dims)


def account_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fx.account_name_conflicts(warehouse(spark, base_dir, dims=("dim_account",)).dim("dim_account"))


# --- estimates, clusters and history -------------------------------------------

def approx_distinct_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.approx_distinct_vendors(model(spark, base_dir).staged("payables"))


def approx_payment_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.approx_payment_days_quantiles(model(spark, base_dir).staged("payables"))


def approx_top_vendors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return E.approx_top_vendors(model(spark, base_dir).staged("payables"), k)


def duplicate_invoice_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.duplicate_invoice_clusters(model(spark, base_dir).staged("payables"))


def payables_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.payables_status_history(model(spark, base_dir).raw("payables"))


def merge_payables_extracts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge every payables extract, oldest first, into a current-state table (new one unless ``root``)."""
    raw = model(spark, base_dir).raw("payables")
    return H.merge_in_runs(spark, raw, PAYABLES, root or scratch_dir(spark, "payables-current"))


def merge_receivables_extracts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    raw = model(spark, base_dir).raw("receivables")
    return H.merge_in_runs(spark, raw, RECEIVABLES, root or scratch_dir(spark, "receivables-current"))


# --- streams -------------------------------------------------------------------

def stream_ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the folder's ledger extract files as a stream into a new staging ledger."""
    root = scratch_dir(spark, "ledger-stream")
    return S.ingest_ledger(spark, f"{base_dir}/ledger_entries.parquet*", f"{root}/state", f"{root}/checkpoint")


def stream_monthly_debit_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ledger-monthly-stream")
    rates = model(spark, base_dir).rates
    return S.stream_monthly_debit_credit(spark, f"{base_dir}/ledger_entries.parquet*", rates, f"{root}/state",
                                         f"{root}/checkpoint")


def stream_open_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "open-receivables-stream")
    rates = model(spark, base_dir).rates
    return S.stream_open_receivables(spark, f"{base_dir}/receivables.parquet*", rates, f"{root}/state", f"{root}/checkpoint")


def stream_overdue_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_dir(spark, "overdue-stream")
    return AL.stream_overdue_alerts(spark, f"{base_dir}/receivables.parquet*", f"{root}/state", f"{root}/checkpoint")


# --- learned measures ----------------------------------------------------------

def late_receipt_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.late_receipt_scores(warehouse(spark, base_dir).silver("receivables"))


def expense_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.expense_anomalies(warehouse(spark, base_dir).silver("expense_claims"))


def cash_forecast(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    m = warehouse(spark, base_dir)
    return M.cash_forecast(m.silver("payables"), m.silver("receivables"), as_of)


# --- the whole build -------------------------------------------------------------

def build_warehouse(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build all layers into ``root`` (a new folder under the shared checkpoint folder if not given)."""
    return W.build_warehouse(spark, Extracts(spark, base_dir), root or scratch_dir(spark, "warehouse"))


def incremental_warehouse_load(spark: SparkSession, base_dir: str, root: str | None = None,
                               cut: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Load the extracts taken before ``cut``, then bring the stored warehouse up to date with the rest.

    Returns what the second load added, changed and removed in each fact.
    """
    raw, root = Extracts(spark, base_dir), root or scratch_dir(spark, "warehouse")
    early = F.col("extracted_at") < ts_literal(cut)
    for arrived in (early, ~early):
        report = I.load_extracts(spark, root, {
            **{c.name: getattr(raw, c.name).where(arrived) for c in EXTRACT_CONTRACTS}, "fx_rates": raw.fx_rates})
    return report
