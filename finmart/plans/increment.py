"""Loads that bring a stored warehouse up to date with newly arrived extracts.

A warehouse kept this way stores, beside its dimensions and facts, the latest
row of every document with its extraction time.  A load

1. picks the documents that are new or were extracted later than the stored
   row, and merges them into the stored rows;
2. lists the members of the dimensions again; known members keep their keys;
3. builds fact rows for the picked documents only and puts them in the place
   of those documents' earlier rows.  A fact row depends on its own document,
   its members' keys and the exchange rates, so all others stay as they are;
   when a rate has changed, every document is converted again.  The budget,
   which has no document id, is small and built anew.

Each load writes to a folder of its own that becomes current at the end, so a
load that fails leaves the earlier warehouse readable.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.text import fold
from finmart.operators.compare import content_hash
from finmart.operators.constraints import union_all
from finmart.operators.latest import latest_per_key
from finmart.plans.model import DIMENSIONS, FACTS, FinanceModel
from finmart.plans.params import DEFAULT_LOAD_TS
from finmart.plans.staging import with_lineage
from finmart.plans.warehouse import run_concurrently
from finmart.sources.contracts import BY_NAME, EXTRACT_CONTRACTS, Contract
from finmart.sources.storage import TableStore, current_build, has_build, record_build

# What tells the members of a dimension apart, ignoring case and trailing spaces.
MEMBER_COLUMNS = {
    "dim_currency": ["currency_code"],
    "dim_vendor": ["vendor_name"],
    "dim_customer": ["customer_name"],
    "dim_employee": ["employee_id"],
    "dim_department": ["department_name"],
    "dim_account": ["account_number", "account_name"],
    "dim_expense_category": ["category_name"],
    "dim_cost_center": ["cost_center_code"],
    "dim_payment_status": ["process_type", "status_name"],
}
# The extract behind each fact of documents.
DOCUMENTS_OF = {
    "fact_payables": "payables",
    "fact_receivables": "receivables",
    "fact_expense_claims": "expense_claims",
    "fact_ledger": "ledger_entries",
}
BUDGET_GRAIN = ["department_key", "budget_date_key"]
# Columns that may differ between two loads of the same data; a fact's first column, its row key, is another.
INCIDENTAL = {"load_date", "source_file", "department_name"}


class CurrentRows(FinanceModel):
    """A model over rows that are already the latest of their documents."""

    def staged(self, name: str) -> DataFrame:
        return with_lineage(self.raw(name).select(*BY_NAME[name].business_columns, "source_file"), self.load_ts)


class ChangedRows(CurrentRows):
    """Facts of some documents, with the dimensions and rates of the ``whole``."""

    def __init__(self, changed: Mapping[str, DataFrame], whole: FinanceModel):
        super().__init__(changed, whole.load_ts)
        self._whole = whole

    @property
    def rates(self) -> DataFrame:
        return self._whole.rates

    def dim(self, name: str) -> DataFrame:
        return self._whole.dim(name)


def keep_keys(members: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """``members`` with the keys that they have in ``stored``; new ones get keys above all of those."""
    key = members.columns[0]
    identity = F.struct(*[fold(F.col(c).cast("string")).alias(c) for c in columns])
    known = stored.select(identity.alias("_identity"), F.col(key).alias("_kept"))
    highest = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("_highest"))
    joined = members.join(known, identity.eqNullSafe(F.col("_identity")), "left").crossJoin(highest)  # one row
    return joined.withColumn(key, F.coalesce("_kept", F.col(key) + F.col("_highest"))).select(*members.columns)


def newer_rows(extract: DataFrame, stored: DataFrame | None, contract: Contract) -> DataFrame:
    """The latest row of each document in ``extract`` that ``stored`` lacks or has from an earlier extraction."""
    newest = latest_per_key(extract.select(*contract.columns), contract.key, "extracted_at")
    if stored is None:
        return newest
    times = stored.select(F.col(contract.key).alias("_id"), F.col("extracted_at").alias("_stored_at"))
    return newest.join(times, (F.col(contract.key) == F.col("_id")) & (F.col("extracted_at") <= F.col("_stored_at")), "left_anti")


def compare_facts(name: str, before: DataFrame | None, after: DataFrame, ids: list[str]) -> DataFrame:
    """One row: size of a fact before and after a load, and how many rows were added, changed and removed.

    Rows are matched by ``ids``, NULL equal to NULL, and compared by hashes of their content.
    """
    def size(fact: DataFrame, label: str) -> DataFrame:
        return fact.agg(F.count(F.lit(1)).alias(label))

    if before is None:
        nothing = F.lit(0).cast("bigint")
        return size(after, "rows_after").select(
            F.lit(name).alias("table_name"), nothing.alias("rows_before"), "rows_after", F.col("rows_after").alias("added"),
            nothing.alias("changed"), nothing.alias("removed"))
    content = [c for c in after.columns[1:] if c not in INCIDENTAL]

    def side(fact: DataFrame, label: str) -> DataFrame:
        digest = F.struct(*[content_hash(content, seed).alias(f"h{seed}") for seed in (1, 2)])
        return fact.select(*[F.col(c).alias(f"{label}_{c}") for c in ids], digest.alias(label))

    same = reduce(and_, [F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")) for c in ids])
    both = side(before, "_old").join(side(after, "_new"), same, "full_outer")
    old, new = F.col("_old"), F.col("_new")
    differences = both.agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(old.isNotNull() & new.isNotNull() & (old != new)).alias("changed"),
        F.count_if(new.isNull()).alias("removed"))
    sizes = size(before, "rows_before").crossJoin(size(after, "rows_after"))
    return sizes.crossJoin(differences).select(F.lit(name).alias("table_name"), "*")  # one row each


def load_extracts(spark: SparkSession, root: str, extracts: Mapping[str, DataFrame],
                  load_ts: datetime = DEFAULT_LOAD_TS, threads: int = 8) -> DataFrame:
    """Bring the warehouse at ``root`` up to date with ``extracts`` and report the changes of each fact.

    ``extracts`` has rows of the five datasets and the whole rate table.  The
    first load makes the warehouse; later ones need a root that only these
    loads write to.  Rows that were loaded before change nothing, in whatever
    order they arrive.
    """
    build = f"{root.rstrip('/')}/build-{uuid4().hex}"
    store = TableStore(spark, build)
    last = TableStore(spark, current_build(spark, root)) if has_build(spark, root) else None

    def stored(layer: str, name: str) -> DataFrame | None:
        return last.read_table(layer, name) if last else None

    def merge(contract: Contract) -> tuple[DataFrame, DataFrame]:
        """Rows that this load brings, and all rows with them; the budget has no key, so its distinct rows."""
        name, before = contract.name, stored("current", contract.name)
        if contract.key is None:
            rows = extracts[name].select(*contract.columns)
            rows = store.write_then_read("current", name, (rows if before is None else before.unionByName(rows)).distinct())
            return rows, rows
        newer = newer_rows(extracts[name], before, contract)
        if before is None:
            rows = store.write_then_read("current", name, newer)
            return rows, rows
        newer = store.write_then_read("changes", name, newer)
        rows = before.join(newer, contract.key, "left_anti").select(*before.columns).unionByName(newer)
        return newer, store.write_then_read("current", name, rows)

    merged = run_concurrently({c.name: lambda c=c: merge(c) for c in EXTRACT_CONTRACTS}, threads)
    current = {name: rows for name, (_, rows) in merged.items()}

    def keep(layer: str, name: str, table: DataFrame) -> DataFrame:
        if layer == "dw" and last and name in MEMBER_COLUMNS:
            table = keep_keys(table, stored("dw", name), MEMBER_COLUMNS[name])
        return store.write_then_read(layer, name, table) if layer == "dw" or name == "exchange_rate" else table

    whole = CurrentRows(current | {"fx_rates": extracts["fx_rates"]}, load_ts, materialize=keep)
    rates, old_rates = whole.rates, stored("silver", "exchange_rate")
    same_rates = last is None or (rates.exceptAll(old_rates).isEmpty() and old_rates.exceptAll(rates).isEmpty())
    changed = {name: merged[name][0] if same_rates else current[name] for name in DOCUMENTS_OF.values()}
    run_concurrently({name: lambda name=name: whole.dim(name) for name in DIMENSIONS.values()}, threads)
    changes = ChangedRows(changed, whole)

    def update(table_name: str, name: str) -> DataFrame:
        before = stored("dw", name)
        if name not in DOCUMENTS_OF:
            return compare_facts(table_name, before, whole.fact(name), BUDGET_GRAIN)
        id_col = BY_NAME[DOCUMENTS_OF[name]].key
        touched, fact = changed[DOCUMENTS_OF[name]].select(id_col), changes.fact(name)
        if before is not None:
            key = fact.columns[0]
            highest = before.agg(F.coalesce(F.max(key), F.lit(0)).alias("_highest"))  # one row
            fact = fact.crossJoin(highest).withColumn(key, F.col(key) + F.col("_highest")).drop("_highest")
            fact = before.join(touched, id_col, "left_anti").select(*before.columns).unionByName(fact)
        return compare_facts(table_name, before, store.write_then_read("dw", name, fact), [id_col])

    reports = run_concurrently({name: lambda t=t, name=name: update(t, name) for t, name in FACTS.items()}, threads)
    report = store.write_then_read("reports", "load_changes", union_all(reports.values()).coalesce(1))
    record_build(spark, root, build)
    return report
