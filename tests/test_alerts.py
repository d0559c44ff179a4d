"""Overdue alerts: one per invoice, whatever the batches and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from finmart.sources.contracts import RECEIVABLES
from finmart.sources.storage import scratch_dir
from finmart.streaming import alerts
from finmart.streaming.state import EpochStore
from oracle import assert_same


def at(day, hour=9):
    return dt.datetime(2024, 1, day, hour)


def invoice(i, due, received, extracted, customer="Cobalt"):
    """A made-up version of an invoice."""
    return (f"AR{i}", customer, dt.date(2024, 1, 1), due and dt.date(2024, 1, due), None, "USD", "Open", received and dt.date(2024, 1, received), None, "a", extracted)


DAYS = [
    [invoice(1, 5, None, at(2)), invoice(2, 5, None, at(2)), invoice(3, None, None, at(2)), invoice(4, 1, None, at(2)), invoice(4, 1, None, at(2))],
    [invoice(2, 5, 4, at(4)), invoice(5, 4, None, at(4))],
    [invoice(5, 20, None, at(8), "Moved"), invoice(4, 1, 7, at(8))],
    [invoice(6, 30, None, at(9))],
    [invoice(1, 5, None, at(21)), invoice(6, 30, None, at(21, 0))],
]
#: Invoice 5 was overdue for a while before its due date was put off.
WANTED = {"AR1": dt.datetime(2024, 1, 6), "AR4": at(2), "AR5": dt.datetime(2024, 1, 5)}


@pytest.mark.parametrize("together", [1, 2, 5])
def test_one_alert_per_invoice_whatever_the_batches(spark, together):
    root = scratch_dir(spark, "alerts")
    for start in range(0, len(DAYS), together):
        rows = [r for day in DAYS[start:start + together] for r in day]
        spark.createDataFrame(rows, RECEIVABLES.schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        # Each turn is a restart from the checkpoint.
        found = alerts.stream_overdue_alerts(spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint").collect()
    assert {r.ar_id: r.alert_at for r in found} == WANTED and len(found) == 3
    assert {r.ar_id: r.customer for r in found}["AR5"] == "Cobalt"


def test_time_passing_raises_alerts_and_replays_repeat_none(spark):
    store = EpochStore(spark, scratch_dir(spark, "alerts"), {"versions": RECEIVABLES.schema, "alerts": alerts.ALERTS, "clock": alerts.CLOCK})
    frame = lambda day: spark.createDataFrame(DAYS[day], RECEIVABLES.schema)
    alerts.raise_alerts(store, frame(0), 0)
    assert [r.ar_id for r in store.read("alerts").collect()] == ["AR4"]
    for _ in range(2):
        # The batch brings another invoice only; the first one falls due meanwhile.
        alerts.raise_alerts(store, frame(3), 1)
    assert sorted(r.ar_id for r in store.read("alerts").collect()) == ["AR1", "AR2", "AR4"]
    alerts.raise_alerts(store, frame(0).limit(0), 2)
    assert store.read("alerts").count() == 3


def test_alerts_in_time_order_equal_reference_sql(spark, sf001):
    raw, root = spark.read.parquet(f"{sf001}/receivables.parquet"), scratch_dir(spark, "alerts")
    for year in sorted(r[0] for r in raw.select(F.year("extracted_at")).distinct().collect()):
        raw.where(F.year("extracted_at") == year).coalesce(1).write.mode("append").parquet(f"{root}/in")
        found = alerts.stream_overdue_alerts(spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint")
    assert assert_same(found, sf001, alerts.OVERDUE_ALERTS_SQL) > 10
