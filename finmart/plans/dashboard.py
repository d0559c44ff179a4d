"""The whole report at once: cards and charts for several saved views of one stored warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.money import DIFFERENCE, total
from finmart.operators.constraints import union_all
from finmart.plans import kpis as K
from finmart.plans.warehouse import StoredWarehouse, run_concurrently
from finmart.sources.storage import shared_dir

DEFAULT_VIEWS = {
    "all": K.ALL,
    "period": K.FilterContext(years=(2025,), quarters=(2,)),
    "department": K.FilterContext(departments=("Sales",)),
}

# Columns that every measure needs of its fact, and the amounts it adds up.
NEEDED = {
    "fact_receivables": (["invoice_date_key", "received_date_key"], ["amount_usd"]),
    "fact_payables": (["invoice_date_key", "paid_date_key"], ["amount_usd"]),
    "fact_budget": (["budget_date_key", "department_name"], ["budget_usd", "actual_usd"]),
    "fact_ledger": (["transaction_date_key", "department_key"], ["debit_usd", "credit_usd"]),
    "fact_expense_claims": (["submit_date_key", "expense_category_key"], ["amount_usd"]),
}


def daily_totals(fact: DataFrame, keys: list[str], amounts: list[str]) -> DataFrame:
    """A fact summed per day and ``keys``, with the fact's own column names."""
    shared_dir(fact.sparkSession)
    return fact.groupBy(*keys).agg(*[total(F.col(a)).alias(a) for a in amounts]).checkpoint()


def _figures(view: str, visual: str, rows: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """One row per measure of ``rows``; ``keys`` names the columns that hold its year, period and category."""
    measures = [c for c in rows.columns if c not in keys.values()]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(DIFFERENCE).alias("value")) for m in measures])

    def key(name: str, kind: str):
        return (F.col(keys[name]) if name in keys else F.lit(None)).cast(kind).alias(name)

    return rows.select(F.lit(view).alias("view"), F.lit(visual).alias("visual"), key("fiscal_year", "smallint"),
                       key("period", "tinyint"), key("category", "string"), F.explode(values).alias("v")).select(
        "view", "visual", "fiscal_year", "period", "category", "v.*")


def finance_dashboard(stored: StoredWarehouse, views: Mapping[str, K.FilterContext]) -> DataFrame:
    """Every card and chart under every view.

    Each fact is scanned once and summed per day; all views are computed from
    these sums, whose size depends on the days covered, not on the documents.
    """
    totals = run_concurrently({name: lambda n=name: daily_totals(stored.fact(n), *NEEDED[n]) for name in NEEDED})
    ar, ap, budget, ledger, claims = (totals[name] for name in NEEDED)
    calendar, departments = stored.dim("dim_date"), stored.dim("dim_department")
    quarter = {"fiscal_year": "fiscal_year", "period": "fiscal_quarter"}
    out = []
    for name, ctx in views.items():
        out += [
            _figures(name, "kpi_summary", K.kpi_summary(ar, ap, budget, calendar, ctx), {}),
            _figures(name, "budget_vs_actual", K.budget_vs_actual(budget, ctx), quarter),
            _figures(name, "ytd_actual_vs_budget", K.ytd_actual_vs_budget(budget, calendar, ctx), quarter),
            _figures(name, "monthly_debit_credit", K.monthly_debit_credit(ledger, ctx, departments),
                     {"fiscal_year": "year", "period": "month"}),
            _figures(name, "expenses_by_category",
                     K.expenses_by_category(claims, stored.dim("dim_expense_category"), ctx), {"category": "category_name"}),
        ]
    return union_all(out)
