"""Document history and current-state merges across extracts.

Extract files redeliver documents with changed values (an invoice first
open, later paid).  The history keeps every version with its validity
interval; the current-state table keeps the latest row per document and is
maintained by merging extracts one run at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions.text import fold_trimmed
from finmart.operators.clusters import date_chain_clusters
from finmart.operators.history import version_intervals
from finmart.operators.latest import latest_per_key
from finmart.sources.contracts import Contract

# Columns whose change starts a new version of a payable invoice.
PAYABLE_TRACKED = ["status", "paid_date", "amount", "due_date", "vendor"]


def payables_status_history(raw_payables: DataFrame) -> DataFrame:
    """One row per version of each payable: status, paid date and amount with their validity."""
    return version_intervals(raw_payables, "ap_id", "extracted_at", PAYABLE_TRACKED,
                             ["status", "paid_date", "amount"])


def duplicate_invoice_clusters(current_payables: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Payables that are probably one invoice entered several times, clustered transitively.

    Invoices link when vendor (trimmed, case ignored) and amount are equal
    and invoice dates differ by at most ``max_gap_days``.
    """
    rows = current_payables.where(
        F.col("vendor").isNotNull() & F.col("invoice_date").isNotNull() & F.col("amount").isNotNull())
    return date_chain_clusters(rows, "ap_id", [fold_trimmed("vendor"), F.col("amount")], "invoice_date",
                               max_gap_days)


class CurrentStateTable:
    """A stored table holding the latest row per document, merged run by run.

    Each merge run writes a complete new snapshot under ``root`` and then
    records it in a small commit file; readers always open the last recorded
    snapshot, so the table stays readable while a run is in progress and a
    failed run changes nothing.  Only rows extracted later than the stored row
    of their document are applied: extracts already merged change nothing, and
    the result does not depend on the order or grouping of runs.
    """

    def __init__(self, spark: SparkSession, root: str, contract: Contract):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contract = contract

    def _snapshots(self) -> list[dict]:
        path = f"{self.root}/_commits"
        try:
            rows = self.spark.read.text(path).collect()  # one short line per merge run
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((json.loads(r.value) for r in rows), key=lambda c: c["version"])

    def read(self) -> DataFrame:
        snapshots = self._snapshots()
        if not snapshots:
            return self.spark.createDataFrame([], self.contract.schema)
        return self.spark.read.schema(self.contract.schema).parquet(snapshots[-1]["snapshot"])

    def merge(self, extract_rows: DataFrame) -> DataFrame:
        """Merge rows of any extracts and return the new current state."""
        key, current = self.contract.key, self.read()
        stored = current.select(F.col(key).alias("_key"), F.col("extracted_at").alias("_stored_at"))
        newest = latest_per_key(extract_rows.select(*self.contract.columns), key, "extracted_at")
        newer = newest.join(stored, F.col(key) == F.col("_key"), "left").where(
            F.col("_stored_at").isNull() | (F.col("extracted_at") > F.col("_stored_at"))).select(*self.contract.columns)
        if newer.isEmpty():
            return current
        merged = latest_per_key(current.unionByName(newer), key, "extracted_at")
        version = len(self._snapshots()) + 1
        snapshot = f"{self.root}/snapshot-{version:06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(snapshot)
        commit = json.dumps({"version": version, "snapshot": snapshot})
        self.spark.createDataFrame([(commit,)], "value string").coalesce(1).write.mode("append").text(
            f"{self.root}/_commits")
        return self.read()


def merge_in_runs(spark: SparkSession, raw: DataFrame, contract: Contract, root: str,
                  runs: int = 4) -> DataFrame:
    """Merge all rows of ``raw`` into a current-state table at ``root``, in ``runs`` spans of extraction time."""
    table = CurrentStateTable(spark, root, contract)
    cuts = raw.agg(F.percentile_approx("extracted_at", [i / runs for i in range(1, runs)])).first()[0] or []
    at = F.col("extracted_at")
    limits = [None, *sorted(set(cuts)), None]
    for after, until in zip(limits, limits[1:]):
        span = F.lit(True) if after is None else at > F.lit(after)
        table.merge(raw.where(span if until is None else span & (at <= F.lit(until))))
    return table.read()
