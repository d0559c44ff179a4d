"""The whole batch build, from raw extracts to a checked star schema.

Order of work:

1. stage the five extracts (latest row per document) and store them; check
   and store the rate table;
2. profile the staging tables (counts, NULLs, duplicates, date order,
   outliers, text lengths) and store the reports;
3. convert documents to USD; store silver;
4. build and store the calendar and the nine other dimensions;
5. build the five facts from stored silver and dimensions, failing on a
   repeated grain or an ambiguous account; store facts, and the rows they
   dropped or quarantined;
6. check the stored facts (required columns, grains, references),
   reconcile the layers and log the ledger's balance mismatch.

Every table is written once and read back by the next step, so each layer
is computed once and the lineage between layers is cut.  A build has a folder
of its own and becomes current when all of it succeeded; one with the same
inputs and load time gives the same tables, and the quality log, which all
builds share, gains no second entry.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.text import fold
from finmart.operators.profiling import duplicates, row_counts
from finmart.plans import quality as Q
from finmart.plans.model import DIMENSIONS, FACTS, FinanceModel
from finmart.plans.params import DEFAULT_LOAD_TS
from finmart.plans.staging import text_length_violations
from finmart.sources.contracts import EXTRACT_CONTRACTS
from finmart.sources.storage import TableStore, current_build, record_build

# Business keys checked for duplicates, as (staging table, keys, text keys).
DUPLICATE_KEYS = (
    ("payables", ["vendor", "invoice_date", "amount"], ["vendor"]),
    ("receivables", ["customer", "invoice_date", "amount"], ["customer"]),
    ("expense_claims", ["employee_id", "submit_date", "amount"], ["employee_id"]),
    ("ledger_entries", ["txn_date", "account_number", "debit", "credit", "dept", "cost_center"],
     ["dept", "cost_center"]),
    ("budget_forecast", ["fiscal_year", "dept", "quarter"], ["dept"]),
)
# Columns profiled for outliers per staging table.
OUTLIER_COLUMNS = (
    ("payables", ["amount"]),
    ("receivables", ["amount"]),
    ("expense_claims", ["amount"]),
    ("ledger_entries", ["debit", "credit"]),
    ("budget_forecast", ["budget_usd", "forecast_usd", "actual_usd"]),
)


def run_concurrently(tasks: dict[str, Callable[[], object]], threads: int = 8) -> dict[str, object]:
    """Run independent Spark jobs from several driver threads; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(spark: SparkSession, raw, root: str, load_ts: datetime = DEFAULT_LOAD_TS,
                    threads: int = 8) -> DataFrame:
    """Build every layer under ``root`` and return (layer, table_name, row_count) of what was stored.

    Within each step the tables are independent and are written by
    concurrent jobs; steps run in dependency order.
    """
    build = f"{root.rstrip('/')}/build-{uuid4().hex}"
    store, log = TableStore(spark, build), f"{root.rstrip('/')}/data_quality_log"
    written: list[tuple[str, str]] = []

    def materialize(layer: str, name: str, df: DataFrame) -> DataFrame:
        written.append((layer, name))
        return store.write_then_read(layer, name, df)

    model = FinanceModel(raw, load_ts, materialize=materialize)

    def report(name: str, df: DataFrame) -> Callable[[], None]:
        def write() -> None:
            store.write_table(df, "reports", name)
            written.append(("reports", name))
        return write

    # 1: staging and rate table
    run_concurrently({"rates": lambda: model.rates, **{c.name: (lambda n=c.name: model.staged(n)) for c in EXTRACT_CONTRACTS}}, threads)
    staged = model.staged_all

    # 2-3: profiling reports and silver, side by side
    tasks = {
        "row_counts": report("row_counts", Q.dq_row_counts(staged)),
        "expected_nulls": report("expected_nulls", Q.dq_expected_nulls(staged)),
        "required_nulls": report("required_nulls", Q.dq_required_nulls(staged)),
        "text_lengths": report("text_lengths", text_length_violations(staged)),
        "due_before_invoice": report("due_before_invoice", Q.dq_due_before_invoice(staged["payables"])),
    }
    for table, keys, text_keys in DUPLICATE_KEYS:
        compared = [fold(k) if k in text_keys else F.col(k) for k in keys]
        tasks[f"duplicates_{table}"] = lambda t=table, k=keys, x=text_keys, c=compared: report(
            f"duplicates_{t}", duplicates(Q.possible_duplicates(staged[t], c), k, x))()
    for table, cols in OUTLIER_COLUMNS:
        src = staged[table].drop("load_date") if table == "budget_forecast" else staged[table]
        tasks[f"outliers_{table}"] = report(f"outliers_{table}", Q.outliers(src, cols))
    for c in EXTRACT_CONTRACTS:
        tasks[f"silver_{c.name}"] = lambda n=c.name: model.silver(n)
    run_concurrently(tasks, threads)
    silver = model.silver_all

    # 4: dimensions
    run_concurrently({q: (lambda q=q: model.dim(q)) for q in DIMENSIONS.values()}, threads)
    dims = {name: model.dim(q) for name, q in DIMENSIONS.items()}

    with ExitStack() as lookups:
        parts = {name: model.fact_parts(q) for name, q in FACTS.items()}
        for p in parts.values():
            lookups.enter_context(p.looked_up_once())

        # 5: facts
        run_concurrently({q: (lambda q=q: model.fact(q)) for q in FACTS.values()}, threads)
        facts = {name: model.fact(q) for name, q in FACTS.items()}

        # 6: checks, reconciliation, quality log
        run_concurrently({
            **{f"quarantine_{q}": report(f"quarantine_{q}", parts[name].quarantined_rows) for name, q in FACTS.items()},
            "fact_dropped_rows": report("fact_dropped_rows", Q.fact_dropped_rows(parts)),
            "fact_required": report("fact_required", Q.check_fact_required(facts)),
            "fact_unique": report("fact_unique", Q.check_fact_unique(facts)),
            "foreign_keys": report("foreign_keys", Q.check_foreign_keys(facts, dims)),
            "reconcile_layers": report("reconcile_layers", Q.reconcile_layers(staged, silver)),
            "warehouse_counts": report("warehouse_counts", Q.warehouse_counts({**dims, **facts})),
            "quality_log": lambda: Q.append_quality_log(spark, log, Q.balance_issue(silver["ledger_entries"], load_ts)),
        }, threads)
    record_build(spark, root, build)

    tables = {f"{layer}/{name}": store.read_table(layer, name) for layer, name in written}
    return row_counts({**tables, "silver/data_quality_log": spark.read.parquet(log)}).select(
        F.split("table_name", "/")[0].alias("layer"), F.split("table_name", "/")[1].alias("table_name"),
        "row_count")


class StoredWarehouse:
    """Dimensions and facts of the last complete build at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, current_build(spark, root))

    def dim(self, name: str) -> DataFrame:
        return self._store.read_table("dw", name)

    fact = dim


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored dimensions and facts of the current build, by warehouse name."""
    stored = StoredWarehouse(spark, root)
    return {name: stored.dim(q) for name, q in (DIMENSIONS | FACTS).items()}
