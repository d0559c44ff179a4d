"""One warehouse build, table by table.

:class:`FinanceModel` defines every table of the three layers from the raw
extracts, each exactly once and lazily, so that a job asking for one fact
builds only what that fact needs and every DataFrame is shared by all its
consumers.  A ``materialize`` callback decides what happens to each finished
table: nothing (the default, for queries) or a write to storage followed by a
read back (for the batch build), which cuts the lineage between layers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from finmart.operators.currency import checked_rates
from finmart.plans import dimensions as D
from finmart.plans import facts as Fx
from finmart.plans.params import DEFAULT_LOAD_TS
from finmart.plans.silver import silver_budget, silver_documents
from finmart.plans.staging import stage
from finmart.sources.contracts import BY_NAME, EXTRACT_CONTRACTS
from finmart.sources.storage import shared_dir

Materialize = Callable[[str, str, DataFrame], DataFrame]

DIMENSIONS = {
    "DimDate": "dim_date",
    "DimCurrency": "dim_currency",
    "DimVendor": "dim_vendor",
    "DimCustomer": "dim_customer",
    "DimEmployee": "dim_employee",
    "DimDepartment": "dim_department",
    "DimAccount": "dim_account",
    "DimExpenseCategory": "dim_expense_category",
    "DimCostCenter": "dim_cost_center",
    "DimPaymentStatus": "dim_payment_status",
}
FACTS = {
    "FactAccountsPayable": "fact_payables",
    "FactAccountsReceivable": "fact_receivables",
    "FactExpenseClaims": "fact_expense_claims",
    "FactBudgetForecast": "fact_budget",
    "FactGeneralLedger": "fact_ledger",
}


def _identity(layer: str, name: str, df: DataFrame) -> DataFrame:
    return df


def checkpoint_layers(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Checkpoint silver tables and dimensions; leave the rest lazy."""
    if layer == "silver" or (layer == "dw" and name.startswith("dim_")):
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


class FinanceModel:
    """Tables of one build over raw extracts (a mapping or an object with table attributes)."""

    def __init__(self, raw: Mapping[str, DataFrame] | object, load_ts: datetime = DEFAULT_LOAD_TS,
                 materialize: Materialize | None = None):
        self._raw = raw
        self.load_ts = load_ts
        self._materialize = materialize or _identity
        self._tables: dict[tuple[str, str], object] = {}

    @classmethod
    def checkpointed(cls, raw: Mapping[str, DataFrame] | object, load_ts: datetime = DEFAULT_LOAD_TS) -> FinanceModel:
        """A model that checkpoints silver tables and dimensions once built.

        Silver tables feed several dimensions and a fact, and dimensions feed
        several facts; checkpointing (to the session's shared checkpoint
        folder) computes each once, cuts the lineage, and makes checking a
        dimension's size before broadcasting it cheap.
        """
        return cls(raw, load_ts, materialize=checkpoint_layers)

    def raw(self, name: str) -> DataFrame:
        if isinstance(self._raw, Mapping):
            return self._raw[name]
        return getattr(self._raw, name)

    def _get(self, layer: str, name: str, build: Callable[[], object], store: bool = True):
        key = (layer, name)
        if key not in self._tables:
            value = build()
            if store and isinstance(value, DataFrame):
                value = self._materialize(layer, name, value)
            self._tables[key] = value
        return self._tables[key]

    def prepare(self, silver: list[str] = (), dims: list[str] = (), threads: int = 8) -> FinanceModel:
        """Build the named silver tables, then dimensions, each group by concurrent jobs."""
        from concurrent.futures import ThreadPoolExecutor

        self.rates
        for group, get in ((list(silver), self.silver), (list(dims), self.dim)):
            if group:
                with ThreadPoolExecutor(max_workers=min(threads, len(group))) as pool:
                    list(pool.map(get, group))
        return self

    # --- rates ---------------------------------------------------------------
    @property
    def rates(self) -> DataFrame:
        """The checked static rate table (fails on a repeated, NULL or non-positive rate)."""
        return self._get("silver", "exchange_rate", lambda: checked_rates(self.raw("fx_rates")))

    # --- staging -------------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        return self._get("staging", name, lambda: stage(self.raw(name), BY_NAME[name], self.load_ts))

    @property
    def staged_all(self) -> dict[str, DataFrame]:
        return {c.name: self.staged(c.name) for c in EXTRACT_CONTRACTS}

    # --- silver --------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        if name == "budget_forecast":
            return self._get("silver", name, lambda: silver_budget(self.staged(name)))
        return self._get("silver", name, lambda: silver_documents(self.staged(name), self.rates, BY_NAME[name]))

    @property
    def silver_all(self) -> dict[str, DataFrame]:
        return {c.name: self.silver(c.name) for c in EXTRACT_CONTRACTS}

    # --- dimensions ----------------------------------------------------------
    def dim(self, name: str) -> DataFrame:
        ts = self.load_ts
        builders = {
            "dim_date": lambda: D.dim_date(self.silver_all, ts),
            "dim_currency": lambda: D.dim_currency(
                [self.silver(n) for n in ("ledger_entries", "payables", "receivables", "expense_claims")], ts),
            "dim_vendor": lambda: D.dim_vendor(self.silver("payables"), ts),
            "dim_customer": lambda: D.dim_customer(self.silver("receivables"), ts),
            "dim_employee": lambda: D.dim_employee(self.silver("expense_claims"), ts),
            "dim_department": lambda: D.dim_department(self.silver("ledger_entries"),
                                                       self.silver("budget_forecast"), ts),
            "dim_account": lambda: D.dim_account(self.silver("ledger_entries"), ts),
            "dim_expense_category": lambda: D.dim_expense_category(self.silver("expense_claims"), ts),
            "dim_cost_center": lambda: D.dim_cost_center(self.silver("ledger_entries"), ts),
            "dim_payment_status": lambda: D.dim_payment_status(
                self.silver("payables"), self.silver("receivables"), self.silver("expense_claims"), ts),
        }
        return self._get("dw", name, builders[name])

    # --- facts ---------------------------------------------------------------
    def fact_parts(self, name: str) -> Fx.FactParts:
        ts = self.load_ts
        builders = {
            "fact_payables": lambda: Fx.fact_payables(
                self.silver("payables"), self.dim("dim_vendor"), self.dim("dim_currency"),
                self.dim("dim_payment_status"), ts),
            "fact_receivables": lambda: Fx.fact_receivables(
                self.silver("receivables"), self.dim("dim_customer"), self.dim("dim_currency"),
                self.dim("dim_payment_status"), ts),
            "fact_expense_claims": lambda: Fx.fact_expense_claims(
                self.silver("expense_claims"), self.dim("dim_employee"), self.dim("dim_expense_category"),
                self.dim("dim_currency"), self.dim("dim_payment_status"), ts),
            "fact_budget": lambda: Fx.fact_budget(self.silver("budget_forecast"), self.dim("dim_department"), ts),
            "fact_ledger": lambda: Fx.fact_ledger(
                self.silver("ledger_entries"), self.dim("dim_account"), self.dim("dim_department"),
                self.dim("dim_cost_center"), self.dim("dim_currency"), ts),
        }
        return self._get("parts", name, builders[name], store=False)

    def fact(self, name: str) -> DataFrame:
        return self._get("dw", name, lambda: self.fact_parts(name).checked())
