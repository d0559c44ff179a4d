"""Facts of the star schema.

A fact row is a silver row whose natural keys are swapped for dimension
surrogate keys.  Text lookups compare the row's *untrimmed* value with the
member ignoring case and trailing spaces only, so a leading space or a NULL
fails the lookup.  Every row ends in exactly one place:

* ``fact``        - all lookups matched and the required dates are present;
* ``quarantine``  - matched, but a required measure is NULL;
* ``dropped``     - a lookup failed or a required date is NULL (first reason kept).

The currency dimension has at most one member per rate.  How the others are
joined is left to adaptive execution, which goes by their size in bytes and
splits skewed keys.
Date keys are computed from the dates directly: the calendar spans every
date of the silver tables by construction, so a calendar lookup cannot fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.dates import date_key, quarter_start
from finmart.functions.text import fold
from finmart.operators.constraints import check_unique, require_empty, union_all
from finmart.operators.keys import row_keys
from finmart.plans.dimensions import (
    DIM_ACCOUNT_SQL,
    DIM_COST_CENTER_SQL,
    DIM_CURRENCY_SQL,
    DIM_CUSTOMER_SQL,
    DIM_DEPARTMENT_SQL,
    DIM_EMPLOYEE_SQL,
    DIM_EXPENSE_CATEGORY_SQL,
    DIM_PAYMENT_STATUS_SQL,
    DIM_VENDOR_SQL,
)
from finmart.plans.params import ts_literal
from finmart.plans.silver import (
    SILVER_EXPENSE_CLAIMS_SQL,
    SILVER_LEDGER_SQL,
    SILVER_PAYABLES_SQL,
    SILVER_RECEIVABLES_SQL,
)
from finmart.plans.staging import LOAD_TS_SQL


@dataclass(frozen=True)
class Lookup:
    """One natural-key to surrogate-key lookup of a fact build."""

    reason: str            # reported when the lookup fails
    value: Column          # the fact row's comparison value
    members: DataFrame     # dimension rows: (_member, <key>)
    key: str               # surrogate key column


@dataclass
class FactParts:
    """The three outcomes of a fact build, plus the rules the fact must pass.

    ``fact`` is unchecked; :meth:`checked` returns it only when no rule has
    violations.  ``quarantined_rows`` are whole fact rows with the reason.  All
    outcomes are read from ``judged``, the rows after all lookups.
    """

    judged: DataFrame
    fact: DataFrame
    quarantine: DataFrame
    dropped: DataFrame
    quarantined_rows: DataFrame
    rules: list[tuple[DataFrame, str]] = field(default_factory=list)

    def checked(self) -> DataFrame:
        for violations, message in self.rules:
            require_empty(violations, message)
        return self.fact

    @contextmanager
    def looked_up_once(self) -> Iterator[None]:
        """While this lasts, the lookups run once for all outcomes; rows of a lost executor are looked up again."""
        self.judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self.judged.unpersist()


def member_index(dim: DataFrame, name_col: str, key: str, where: Column | None = None) -> DataFrame:
    """Dimension rows as a lookup table on the member's folded name."""
    rows = dim if where is None else dim.where(where)
    return rows.select(fold(name_col).alias("_member"), key)


def build_fact(
    rows: DataFrame,
    id_col: str,
    key_col: str,
    lookups: list[Lookup],
    required: list[str],
    measures: list[str],
    output: list[Column | str],
) -> FactParts:
    """Split silver rows into fact, quarantine and dropped rows.

    ``required`` are columns that must not be NULL for the row to be kept;
    ``measures`` must not be NULL either, but their absence quarantines the
    row instead of dropping it.  ``output`` lists the fact's columns.
    """
    df = row_keys(rows, key_col)
    reason = None
    for i, lk in enumerate(lookups):
        alias = f"_m{i}"
        index = lk.members.withColumnRenamed("_member", alias)
        df = df.join(index, lk.value == F.col(alias), "left").drop(alias)
        miss = F.col(lk.key).isNull()
        reason = F.when(miss, F.lit(lk.reason)) if reason is None else reason.when(miss, F.lit(lk.reason))
    for c in required:
        miss = F.col(c).isNull()
        reason = F.when(miss, F.lit(f"{c} is NULL")) if reason is None else reason.when(miss, F.lit(f"{c} is NULL"))
    null_measure = None
    for m in measures:
        miss = F.col(m).isNull()
        null_measure = F.when(miss, F.lit(f"{m} is NULL")) if null_measure is None else null_measure.when(
            miss, F.lit(f"{m} is NULL"))
    nothing = F.lit(None).cast("string")
    judged = df.select(*output, F.col(id_col).alias("_doc_id"), (nothing if reason is None else reason).alias("_drop_reason"),
                       (nothing if null_measure is None else null_measure).alias("_quarantine_reason"))
    columns = judged.columns[:-3]
    kept = judged.where(F.col("_drop_reason").isNull())
    fact = kept.where(F.col("_quarantine_reason").isNull()).select(*columns)
    incomplete = kept.where(F.col("_quarantine_reason").isNotNull())
    quarantine = incomplete.select(F.col("_doc_id").alias("doc_id"), F.col("_quarantine_reason").alias("reason"))
    quarantined_rows = incomplete.select(*columns, F.col("_quarantine_reason").alias("quarantine_reason"))
    dropped = judged.where(F.col("_drop_reason").isNotNull()).select(F.col("_doc_id").alias("doc_id"), F.col("_drop_reason").alias("reason"))
    # Document ids are unique in silver, so a fact row can only double by a member given twice.
    repeated = union_all(check_unique(lk.members, ["_member"]).where("_member is not null").select("occurrences") for lk in lookups)
    return FactParts(judged, fact, quarantine, dropped, quarantined_rows, [(repeated, f"{key_col}: a dimension member occurs twice")])


def _lineage(source: str, load_ts: datetime) -> list[Column]:
    return [F.lit(source).alias("source_file"), ts_literal(load_ts).alias("load_date")]


def fact_payables(silver: DataFrame, dim_vendor: DataFrame, dim_currency: DataFrame,
                  dim_payment_status: DataFrame, load_ts: datetime) -> FactParts:
    lookups = [
        Lookup("vendor not matched", fold("vendor"), member_index(dim_vendor, "vendor_name", "vendor_key"),
               "vendor_key"),
        Lookup("currency not matched", fold("currency"),
               member_index(dim_currency, "currency_code", "currency_key"), "currency_key"),
        Lookup("status not matched", fold("status"),
               member_index(dim_payment_status, "status_name", "payment_status_key",
                            F.col("process_type") == "AccountsPayable"), "payment_status_key"),
    ]
    output = [
        "ap_key", "ap_id", "vendor_key",
        date_key("invoice_date").alias("invoice_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("paid_date").alias("paid_date_key"),
        "currency_key", "payment_status_key", "amount", "applied_rate", "amount_usd", "terms",
        *_lineage("AccountsPayable", load_ts),
    ]
    return build_fact(silver, "ap_id", "ap_key", lookups, ["invoice_date", "due_date"], ["amount"], output)


def fact_receivables(silver: DataFrame, dim_customer: DataFrame, dim_currency: DataFrame,
                     dim_payment_status: DataFrame, load_ts: datetime) -> FactParts:
    lookups = [
        Lookup("customer not matched", fold("customer"),
               member_index(dim_customer, "customer_name", "customer_key"), "customer_key"),
        Lookup("currency not matched", fold("currency"),
               member_index(dim_currency, "currency_code", "currency_key"), "currency_key"),
        Lookup("status not matched", fold("status"),
               member_index(dim_payment_status, "status_name", "payment_status_key",
                            F.col("process_type") == "AccountsReceivable"), "payment_status_key"),
    ]
    output = [
        "ar_key", "ar_id", "customer_key",
        date_key("invoice_date").alias("invoice_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("received_date").alias("received_date_key"),
        "currency_key", "payment_status_key", "amount", "applied_rate", "amount_usd", "terms",
        *_lineage("AccountsReceivable", load_ts),
    ]
    return build_fact(silver, "ar_id", "ar_key", lookups, ["invoice_date", "due_date"], ["amount"], output)


def fact_expense_claims(silver: DataFrame, dim_employee: DataFrame, dim_expense_category: DataFrame,
                        dim_currency: DataFrame, dim_payment_status: DataFrame, load_ts: datetime) -> FactParts:
    lookups = [
        Lookup("employee not matched", fold("employee_id"),
               member_index(dim_employee, "employee_id", "employee_key"), "employee_key"),
        Lookup("category not matched", fold("category"),
               member_index(dim_expense_category, "category_name", "expense_category_key"),
               "expense_category_key"),
        Lookup("currency not matched", fold("currency"),
               member_index(dim_currency, "currency_code", "currency_key"), "currency_key"),
        Lookup("status not matched", fold("status"),
               member_index(dim_payment_status, "status_name", "payment_status_key",
                            F.col("process_type") == "ExpenseClaims"), "payment_status_key"),
    ]
    output = [
        "claim_key", "claim_id", "employee_key", "expense_category_key",
        date_key("submit_date").alias("submit_date_key"),
        date_key("pay_date").alias("pay_date_key"),
        "currency_key", "payment_status_key", "amount", "applied_rate", "amount_usd",
        F.col("description").alias("claim_description"), "approved_by",
        *_lineage("ExpenseClaims", load_ts),
    ]
    return build_fact(silver, "claim_id", "claim_key", lookups, ["submit_date"], ["amount"], output)


def account_name_conflicts(dim_account: DataFrame) -> DataFrame:
    """Account numbers with more than one member: (account_number, name_count, names)."""
    return (
        dim_account.groupBy("account_number")
        .agg(F.count(F.lit(1)).alias("name_count"),
             F.array_sort(F.collect_list("account_name")).alias("names"))
        .where(F.col("name_count") > 1)
        .select("account_number", F.col("name_count").cast("bigint"), "names")
    )


def fact_ledger(silver: DataFrame, dim_account: DataFrame, dim_department: DataFrame,
                dim_cost_center: DataFrame, dim_currency: DataFrame, load_ts: datetime) -> FactParts:
    """Ledger lines; the account is looked up by number alone.

    Fails, writing nothing, when an account number has several members.
    """
    accounts = dim_account.select(F.col("account_number").alias("_member"), "account_key")
    lookups = [
        Lookup("account_number is NULL", F.col("account_number"), accounts, "account_key"),
        Lookup("department not matched", fold("dept"),
               member_index(dim_department, "department_name", "department_key"), "department_key"),
        Lookup("cost center not matched", fold("cost_center"),
               member_index(dim_cost_center, "cost_center_code", "cost_center_key"), "cost_center_key"),
        Lookup("currency not matched", fold("currency"),
               member_index(dim_currency, "currency_code", "currency_key"), "currency_key"),
    ]
    output = [
        "gl_key", "gl_id",
        date_key("txn_date").alias("transaction_date_key"),
        "account_key", "department_key", "cost_center_key", "currency_key",
        "debit", "credit", "applied_rate", "debit_usd", "credit_usd",
        F.col("description").alias("transaction_description"),
        *_lineage("GeneralLedger", load_ts),
    ]
    parts = build_fact(silver, "gl_id", "gl_key", lookups, ["txn_date"], ["debit", "credit"], output)
    # A line of an ambiguous account is lost once, however many members it meets.
    parts.dropped = parts.dropped.dropDuplicates(["doc_id"])
    parts.quarantine = parts.quarantine.dropDuplicates(["doc_id"])
    parts.rules.insert(0, (account_name_conflicts(dim_account),
                           "FactGeneralLedger: an account number maps to several account members"))
    return parts


BUDGET_COLUMNS = ["fiscal_year", "dept", "quarter", "budget_usd", "forecast_usd", "actual_usd",
                  "variance_usd", "notes", "source_file"]


def fact_budget(silver_budget: DataFrame, dim_department: DataFrame, load_ts: datetime) -> FactParts:
    """Budget per department member and quarter start.

    Rows identical except for extraction count once.  Fails on a quarter
    outside 1 to 4 and on a repeated (department, quarter).
    """
    rows = (
        silver_budget.select(*BUDGET_COLUMNS).dropDuplicates()
        .withColumn("_budget_date", quarter_start("fiscal_year", "quarter"))
        .withColumn("_doc", F.concat_ws("|", F.col("fiscal_year").cast("string"), "dept",
                                        F.col("quarter").cast("string"), "source_file"))
    )
    members = dim_department.select(fold("department_name").alias("_member"), "department_key", "department_name")
    lookups = [Lookup("department not matched", fold("dept"), members, "department_key")]
    output = [
        "budget_key", "department_key", "department_name",
        date_key("_budget_date").alias("budget_date_key"),
        "budget_usd", "forecast_usd", "actual_usd", "variance_usd", "notes",
        *_lineage("BudgetForecast", load_ts),
    ]
    parts = build_fact(rows, "_doc", "budget_key", lookups, ["fiscal_year", "quarter"], ["budget_usd"], output)
    parts.rules.append((check_unique(parts.fact.select("department_key", "budget_date_key"),
                                     ["department_key", "budget_date_key"]),
                        "FactBudgetForecast: a department and quarter occur twice"))
    return parts


# --- reference SQL over the raw extracts -----------------------------------
# The fact's own row key depends on the physical layout and is left out; all
# other columns, including the dimension keys, are stated exactly.

def _sql_date_key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS INTEGER)"


FACT_PAYABLES_SQL = f"""
WITH s AS ({SILVER_PAYABLES_SQL}), v AS ({DIM_VENDOR_SQL}), c AS ({DIM_CURRENCY_SQL}),
st AS ({DIM_PAYMENT_STATUS_SQL})
SELECT s.ap_id, v.vendor_key, {_sql_date_key('s.invoice_date')} AS invoice_date_key,
       {_sql_date_key('s.due_date')} AS due_date_key, {_sql_date_key('s.paid_date')} AS paid_date_key,
       c.currency_key, st.payment_status_key, s.amount, s.applied_rate, s.amount_usd, s.terms,
       'AccountsPayable' AS source_file, {LOAD_TS_SQL} AS load_date
FROM s
JOIN v ON lower(rtrim(s.vendor, ' ')) = lower(v.vendor_name)
JOIN c ON lower(rtrim(s.currency, ' ')) = lower(c.currency_code)
JOIN st ON st.process_type = 'AccountsPayable' AND lower(rtrim(s.status, ' ')) = lower(st.status_name)
WHERE s.invoice_date IS NOT NULL AND s.due_date IS NOT NULL AND s.amount IS NOT NULL
"""

FACT_RECEIVABLES_SQL = f"""
WITH s AS ({SILVER_RECEIVABLES_SQL}), cu AS ({DIM_CUSTOMER_SQL}), c AS ({DIM_CURRENCY_SQL}),
st AS ({DIM_PAYMENT_STATUS_SQL})
SELECT s.ar_id, cu.customer_key, {_sql_date_key('s.invoice_date')} AS invoice_date_key,
       {_sql_date_key('s.due_date')} AS due_date_key,
       {_sql_date_key('s.received_date')} AS received_date_key,
       c.currency_key, st.payment_status_key, s.amount, s.applied_rate, s.amount_usd, s.terms,
       'AccountsReceivable' AS source_file, {LOAD_TS_SQL} AS load_date
FROM s
JOIN cu ON lower(rtrim(s.customer, ' ')) = lower(cu.customer_name)
JOIN c ON lower(rtrim(s.currency, ' ')) = lower(c.currency_code)
JOIN st ON st.process_type = 'AccountsReceivable' AND lower(rtrim(s.status, ' ')) = lower(st.status_name)
WHERE s.invoice_date IS NOT NULL AND s.due_date IS NOT NULL AND s.amount IS NOT NULL
"""

FACT_EXPENSE_CLAIMS_SQL = f"""
WITH s AS ({SILVER_EXPENSE_CLAIMS_SQL}), em AS ({DIM_EMPLOYEE_SQL}), ca AS ({DIM_EXPENSE_CATEGORY_SQL}),
c AS ({DIM_CURRENCY_SQL}), st AS ({DIM_PAYMENT_STATUS_SQL})
SELECT s.claim_id, em.employee_key, ca.expense_category_key,
       {_sql_date_key('s.submit_date')} AS submit_date_key, {_sql_date_key('s.pay_date')} AS pay_date_key,
       c.currency_key, st.payment_status_key, s.amount, s.applied_rate, s.amount_usd,
       s.description AS claim_description, s.approved_by,
       'ExpenseClaims' AS source_file, {LOAD_TS_SQL} AS load_date
FROM s
JOIN em ON lower(rtrim(s.employee_id, ' ')) = lower(em.employee_id)
JOIN ca ON lower(rtrim(s.category, ' ')) = lower(ca.category_name)
JOIN c ON lower(rtrim(s.currency, ' ')) = lower(c.currency_code)
JOIN st ON st.process_type = 'ExpenseClaims' AND lower(rtrim(s.status, ' ')) = lower(st.status_name)
WHERE s.submit_date IS NOT NULL AND s.amount IS NOT NULL
"""

FACT_LEDGER_SQL = f"""
WITH s AS ({SILVER_LEDGER_SQL}), a AS ({DIM_ACCOUNT_SQL}), d AS ({DIM_DEPARTMENT_SQL}),
cc AS ({DIM_COST_CENTER_SQL}), c AS ({DIM_CURRENCY_SQL})
SELECT s.gl_id, {_sql_date_key('s.txn_date')} AS transaction_date_key, a.account_key, d.department_key,
       cc.cost_center_key, c.currency_key, s.debit, s.credit, s.applied_rate, s.debit_usd, s.credit_usd,
       s.description AS transaction_description, 'GeneralLedger' AS source_file, {LOAD_TS_SQL} AS load_date
FROM s
JOIN a ON s.account_number = a.account_number
JOIN d ON lower(rtrim(s.dept, ' ')) = lower(d.department_name)
JOIN cc ON lower(rtrim(s.cost_center, ' ')) = lower(cc.cost_center_code)
JOIN c ON lower(rtrim(s.currency, ' ')) = lower(c.currency_code)
WHERE s.txn_date IS NOT NULL AND s.debit IS NOT NULL AND s.credit IS NOT NULL
"""

FACT_BUDGET_SQL = f"""
WITH b AS (SELECT DISTINCT fiscal_year, dept, quarter, budget_usd, forecast_usd, actual_usd, variance_usd,
                  notes, source_file FROM budget_forecast),
d AS ({DIM_DEPARTMENT_SQL})
SELECT d.department_key, d.department_name,
       CAST(CAST(b.fiscal_year AS INTEGER) * 10000 + (CAST(b.quarter AS INTEGER) * 3 - 2) * 100 + 1 AS INTEGER) AS budget_date_key,
       b.budget_usd, b.forecast_usd, b.actual_usd, b.variance_usd, b.notes,
       'BudgetForecast' AS source_file, {LOAD_TS_SQL} AS load_date
FROM b JOIN d ON lower(rtrim(b.dept, ' ')) = lower(d.department_name)
WHERE b.fiscal_year IS NOT NULL AND b.quarter IS NOT NULL AND b.budget_usd IS NOT NULL
"""
