"""Incremental upserts and retractable aggregates for extract streams.

Extract streams redeliver documents: a later row of the same id replaces the
earlier one.  Each micro-batch is applied as:

1. keep the batch's latest row per id;
2. look up the stored rows of those ids only (a semi join on the stored
   version log) and keep their latest: the old current rows;
3. the winners are the latest of old and new per id;
4. the aggregate changes by ``contribution(winners) - contribution(old)``,
   so a replaced or settled document retracts exactly what it added;
5. new winning rows are appended to the version log and the aggregate is
   replaced, both in one commit for the epoch.

The aggregate, which is small (one row per month or per customer), is written
anew by each batch.  The version log only grows, until it has many parts: then
one batch replaces it by its latest row per id, so that lookups don't slow
down with the number of batches.  The current table is the latest row per id
of the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.latest import latest_per_key
from finmart.streaming.state import EpochStore

Contribution = Callable[[DataFrame], DataFrame]
#: Parts of the version log at which a batch merges them into one.
MERGE_PARTS = 64


def apply_batch(store: EpochStore, batch: DataFrame, epoch: int, key: str, columns: list[str],
                contribution: Contribution | None = None, group_cols: list[str] | None = None,
                measures: list[str] | None = None, merge_parts: int = MERGE_PARTS) -> None:
    """Upsert ``batch`` into the stored ``versions`` log and update the stored ``aggregate``.

    ``contribution`` maps document rows to (``group_cols``, ``measures``)
    rows; measures must be additive.  Aggregate groups whose ``_count``
    falls to zero are removed.
    """
    if epoch <= store.last_epoch():
        return
    incoming = latest_per_key(batch.select(*columns), key, "extracted_at")
    old = latest_per_key(store.read("versions").join(incoming.select(key), key, "left_semi"), key, "extracted_at")
    winners = latest_per_key(old.unionByName(incoming), key, "extracted_at")
    new_rows = winners.join(old.select(key, "extracted_at"), [key, "extracted_at"], "left_anti")
    replace = {}
    if contribution is not None:
        gained = contribution(winners)
        lost = contribution(old)
        delta = gained.unionByName(lost.select(*group_cols, *[(-F.col(m)).alias(m) for m in measures]))
        previous = store.read("aggregate")
        combined = previous.select(*group_cols, *measures).unionByName(delta)
        replace["aggregate"] = (
            combined.groupBy(*group_cols).agg(*[F.sum(m).alias(m) for m in measures])
            .where(F.col("_count") != 0)
        )
    if len(store.parts("versions")) < merge_parts:
        store.commit(epoch, replace=replace, append={"versions": new_rows})
    else:
        merged = latest_per_key(store.read("versions").unionByName(new_rows), key, "extracted_at")
        store.commit(epoch, replace=replace | {"versions": merged})


def current_rows(store: EpochStore, key: str) -> DataFrame:
    """The latest stored row per id."""
    return latest_per_key(store.read("versions"), key, "extracted_at")
