"""One alert for each customer invoice as soon as it is overdue, while extracts keep arriving.

The stream's clock is the latest extraction time seen.  An invoice falls due
without a new row of its own: each batch moves the clock on, looks up the stored
invoices whose due date has passed since the last batch, and judges these
together with the invoices that the batch brings.  New versions, alerts and the
clock are committed together under the batch's epoch, so a replayed batch
raises nothing twice and a failed one loses nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.operators.constraints import union_all
from finmart.plans.params import ts_literal
from finmart.sources.contracts import RECEIVABLES
from finmart.streaming.jobs import extract_stream, run_until_caught_up
from finmart.streaming.state import EpochStore

COPIED = ["customer", "due_date", "amount", "currency"]
ALERTS = T.StructType([RECEIVABLES.schema["ar_id"], *[RECEIVABLES.schema[c] for c in COPIED], T.StructField("alert_at", T.TimestampNTZType())])
CLOCK = T.StructType([T.StructField("now", T.TimestampNTZType())])


def first_overdue(versions: DataFrame, now: datetime) -> DataFrame:
    """The first moment up to ``now`` at which each invoice was overdue, with its columns as known then.

    A version holds from its extraction until the next one's.  It is overdue from the
    midnight after its due date on, unless it says that the invoice was received.
    """
    until = F.lead("extracted_at").over(Window.partitionBy("ar_id").orderBy("extracted_at"))
    moment = F.greatest(F.col("extracted_at"), F.date_add("due_date", 1).cast("timestamp_ntz"))
    held = versions.select("ar_id", *COPIED, "received_date", moment.alias("alert_at"), until.alias("until"))
    overdue = held.where(F.col("due_date").isNotNull() & F.col("received_date").isNull() & (F.col("alert_at") <= ts_literal(now))
                         & (F.col("until").isNull() | (F.col("alert_at") < F.col("until"))))
    return overdue.groupBy("ar_id").agg(F.min(F.struct("alert_at", *COPIED)).alias("a")).select("ar_id", *[f"a.{c}" for c in COPIED], "a.alert_at")


def raise_alerts(store: EpochStore, batch: DataFrame, epoch: int) -> None:
    """Move the clock on to the latest extraction in ``batch`` and raise what is overdue by then."""
    if epoch <= store.last_epoch():
        return
    key = ["ar_id", "extracted_at"]
    arrived = batch.select(*RECEIVABLES.columns).dropDuplicates(key)
    known, last = store.read("versions"), store.read("clock").first()
    latest = arrived.agg(F.max("extracted_at")).first()[0]
    now = max(t for t in (latest, last and last.now) if t) if latest or last else None
    if now is None:
        return
    fallen_due = known.where(F.col("received_date").isNull() & F.col("due_date").between(
        F.date_sub(ts_literal(last.now).cast("date"), 1), ts_literal(now).cast("date"))) if last else known.limit(0)
    touched = fallen_due.select("ar_id").unionByName(arrived.select("ar_id")).distinct()
    new = arrived.join(known.select(*key), key, "left_anti").select(*RECEIVABLES.columns)
    versions = union_all([known.join(touched, "ar_id", "left_semi").select(*RECEIVABLES.columns), new])
    alerts = first_overdue(versions, now).join(store.read("alerts").select("ar_id"), "ar_id", "left_anti")
    store.commit(epoch, replace={"clock": store.spark.createDataFrame([(now,)], CLOCK)}, append={"versions": new, "alerts": alerts})


def stream_overdue_alerts(spark: SparkSession, path: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the receivables extracts that have arrived at ``path`` and return all alerts raised so far."""
    store = EpochStore(spark, root, {"versions": RECEIVABLES.schema, "alerts": ALERTS, "clock": CLOCK})
    run_until_caught_up(extract_stream(spark, path, RECEIVABLES, files_per_batch), lambda batch, epoch: raise_alerts(store, batch, epoch), checkpoint)
    return store.read("alerts")


# Moment by moment: an invoice may become overdue when a row arrives or at the midnight after a due date.
OVERDUE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (source_file) FROM receivables),
m AS (SELECT DISTINCT ar_id, extracted_at AS moment FROM r
      UNION SELECT ar_id, CAST(due_date + 1 AS TIMESTAMP) FROM r WHERE due_date + 1 <= (SELECT max(extracted_at) FROM r)),
k AS (SELECT m.ar_id, m.moment, arg_max(r, r.extracted_at) AS known FROM m JOIN r ON r.ar_id = m.ar_id AND r.extracted_at <= m.moment GROUP BY 1, 2)
SELECT ar_id, known.customer AS customer, known.due_date AS due_date, known.amount AS amount, known.currency AS currency, moment AS alert_at
FROM k WHERE known.received_date IS NULL AND known.due_date < CAST(moment AS DATE)
QUALIFY row_number() OVER (PARTITION BY ar_id ORDER BY moment) = 1
"""
