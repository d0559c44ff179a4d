"""Jobs without an exact reference: laws, brute-force checks and held-out accuracy."""

import os
import shutil
import tempfile

import duckdb
import pytest

from finmart import jobs
from finmart.operators.latest import latest_per_key
from finmart.plans.analysis import unmatched_ledger_lines
from finmart.plans.history import CurrentStateTable
from finmart.plans.models import fit_late_receipt_model
from finmart.sources.contracts import LEDGER_ENTRIES, PAYABLES
from finmart.sources.extracts import read_table
from finmart.streaming import jobs as S
from finmart.streaming.incremental import apply_batch, current_rows


def exact(base_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payables AS SELECT * FROM read_parquet('{base_dir}/payables.parquet')")
    return con.execute(sql).fetchall()


CURRENT = """WITH p AS (SELECT * FROM payables QUALIFY row_number() OVER (PARTITION BY ap_id ORDER BY extracted_at DESC) = 1)"""


def test_approx_distinct_vendors_within_tolerance(spark, sf01):
    want = dict(exact(sf01, CURRENT + " SELECT year(invoice_date), count(DISTINCT lower(trim(vendor, ' '))) FROM p "
                      "WHERE vendor IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1"))
    got = {r.year: r.approx_vendors for r in jobs.approx_distinct_vendors(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[y] - want[y]) <= 0.05 * want[y] for y in want)


def test_approx_top_vendors_finds_heavy_hitters(spark, sf01):
    counts = exact(sf01, CURRENT + " SELECT min(trim(vendor, ' ')), count(*) FROM p WHERE vendor IS NOT NULL "
                   "GROUP BY lower(trim(vendor, ' ')) ORDER BY 2 DESC")
    total = sum(n for _, n in counts)
    got = {r.vendor: r.est_count for r in jobs.approx_top_vendors(spark, sf01, 10).collect()}
    exact_by_name = dict(counts)
    heavy = [name for name, n in counts if n > 0.02 * total]
    assert len(got) == 10
    if len(heavy) <= 10:
        assert set(heavy) <= set(got)
    tenth = sorted(exact_by_name.values(), reverse=True)[9]
    for name, est in got.items():
        assert abs(est - exact_by_name[name]) <= 0.01 * total
        assert exact_by_name[name] >= tenth - 0.01 * total


def test_payment_day_quantiles_rank_error(spark, sf01):
    rows = exact(sf01, CURRENT + " SELECT year(invoice_date), paid_date - invoice_date FROM p "
                 "WHERE invoice_date IS NOT NULL AND paid_date IS NOT NULL")
    by_year = {}
    for y, days in rows:
        by_year.setdefault(y, []).append(days)
    for r in jobs.approx_payment_days_quantiles(spark, sf01).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_duplicate_clusters_are_consistent(spark, sf01):
    rows = jobs.duplicate_invoice_clusters(spark, sf01).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r.cluster_id, []).append(r)
    for cid, members in by_cluster.items():
        assert min(m.ap_id for m in members) == cid
        assert all(m.cluster_size == len(members) for m in members) and len(members) >= 2


def test_status_history_has_one_current_row_equal_to_latest(spark, sf01):
    hist = jobs.payables_status_history(spark, sf01)
    current = hist.where("is_current")
    staged = jobs.stage_payables(spark, sf01)
    assert current.count() == staged.count() == hist.select("ap_id").distinct().count()
    joined = current.join(staged, "ap_id").where(
        ~current.status.eqNullSafe(staged.status) | ~current.amount.eqNullSafe(staged.amount))
    assert joined.count() == 0


def test_merge_laws(spark, sf001):
    raw = read_table(spark, sf001, "payables")
    root = tempfile.mkdtemp(prefix="finmart-merge-")
    files = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    table = CurrentStateTable(spark, os.path.join(root, "t"), PAYABLES)
    # newest files first, in three uneven runs, then one file again
    order = files[::-1]
    for chunk in (order[:5], order[5:40], order[40:]):
        table.merge(raw.where(raw.source_file.isin(chunk)))
    before = sorted(table.read().collect())
    table.merge(raw.where(raw.source_file == files[0]))
    after = sorted(table.read().collect())
    want = sorted(latest_per_key(raw, "ap_id").collect())
    assert before == after == want


def test_merge_by_extraction_time_keeps_every_invoice(spark, sf001):
    raw = read_table(spark, sf001, "payables")
    want = sorted(latest_per_key(raw, "ap_id").collect())
    middle = raw.selectExpr("percentile_approx(extracted_at, 0.5) AS t").first().t
    halves = [raw.where(raw.extracted_at <= middle), raw.where(raw.extracted_at > middle)]
    for order in (halves, halves[::-1]):
        table = CurrentStateTable(spark, tempfile.mkdtemp(prefix="finmart-merge-") + "/t", PAYABLES)
        for part in order:
            table.merge(part)
        assert sorted(table.read().collect()) == want
    assert sorted(jobs.merge_payables_extracts(spark, sf001).collect()) == want


def test_streams_read_tables_stored_as_folders(spark, sf001):
    folder = tempfile.mkdtemp(prefix="finmart-parts-")
    for name in ("ledger_entries", "receivables", "fx_rates"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.stream_ledger_ingest, jobs.stream_monthly_debit_credit, jobs.stream_open_receivables):
        got = sorted(map(str, job(spark, folder).collect()))
        assert got and got == sorted(map(str, job(spark, sf001).collect()))


def test_missing_column_stops_the_load(spark, sf001):
    folder = tempfile.mkdtemp(prefix="finmart-renamed-")
    spark.read.parquet(f"{sf001}/payables.parquet").withColumnRenamed("amount", "sum").write.parquet(f"{folder}/payables.parquet")
    with pytest.raises(ValueError, match="amount"):
        read_table(spark, folder, "payables")


def test_stream_restart_equals_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="finmart-stream-src-")
    raw = read_table(spark, sf001, "ledger_entries")
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=3)
    root = tempfile.mkdtemp(prefix="finmart-stream-")
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    parts[0].write.parquet(os.path.join(src, "a"))
    for f in os.listdir(os.path.join(src, "a")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, "a", f), os.path.join(src, "1-" + f))
    S.ingest_ledger(spark, f"{src}/*.parquet", state, ckpt, files_per_batch=1)
    for i, p in enumerate(parts[1:], start=2):
        p.write.parquet(os.path.join(src, f"part{i}"))
        for f in os.listdir(os.path.join(src, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f"part{i}", f), os.path.join(src, f"{i}-" + f))
    # restart from the same checkpoint: only new files are read
    got = S.ingest_ledger(spark, f"{src}/*.parquet", state, ckpt, files_per_batch=1)
    want = latest_per_key(raw, "gl_id")
    assert sorted(got.collect()) == sorted(want.select(*LEDGER_ENTRIES.columns).collect())


def test_merging_the_version_log_keeps_the_latest_rows(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "ledger_entries").limit(400)
    store = S.ledger_store(spark, str(tmp_path))
    for epoch, part in enumerate(raw.randomSplit([1.0] * 5, seed=5)):
        apply_batch(store, part, epoch, "gl_id", LEDGER_ENTRIES.columns, merge_parts=2)
        assert len(store.parts("versions")) <= 2
    want = latest_per_key(raw, "gl_id")
    assert sorted(current_rows(store, "gl_id").collect()) == sorted(want.select(*LEDGER_ENTRIES.columns).collect())


def test_stream_monthly_totals_equal_batch(spark, sf001):
    got = {(r.year, r.month): (r.total_debit_usd, r.total_credit_usd)
           for r in jobs.stream_monthly_debit_credit(spark, sf001).collect()}
    m = jobs.model(spark, sf001)
    from pyspark.sql import functions as F
    silver = m.silver("ledger_entries").where(F.col("txn_date").isNotNull())
    want = {(r.y, r.m): (r.d, r.c) for r in silver.groupBy(F.year("txn_date").alias("y"), F.month("txn_date").alias("m"))
            .agg(F.coalesce(F.sum("debit_usd"), F.lit(0)).alias("d"), F.coalesce(F.sum("credit_usd"), F.lit(0)).alias("c"))
            .collect()}
    assert got == want


def test_late_receipt_model_learns_customer_habits_on_held_out_rows(spark):
    import datetime as dt
    import random
    from decimal import Decimal
    rnd = random.Random(2)
    rows = []
    # made-up receivables: customers "Slow *" pay after the due date, "Fast *" before
    for i in range(1200):
        slow = i % 2 == 0
        inv = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        due = inv + dt.timedelta(days=30)
        got = due + dt.timedelta(days=rnd.randint(1, 20) if slow else -rnd.randint(0, 20))
        rows.append((f"AR{i:05d}", f"{'Slow' if slow else 'Fast'} {i % 10}", inv, due,
                     Decimal(rnd.randint(100, 9000)), "USD", "Received", got, "Net 30",
                     Decimal(rnd.randint(100, 9000)), Decimal("1.0000"), "ar.xlsx", dt.datetime(2025, 1, 1)))
    schema = ("ar_id string, customer string, invoice_date date, due_date date, amount decimal(18,2), "
              "currency string, status string, received_date date, terms string, amount_usd decimal(18,2), "
              "applied_rate decimal(10,4), source_file string, load_date timestamp_ntz")
    data = spark.createDataFrame(rows, schema)
    train, test = data.randomSplit([0.75, 0.25], seed=11)
    model = fit_late_receipt_model(train)
    assert model.auc(test) > 0.9
    scored = model.score(test.withColumn("received_date", data.received_date.cast("date")))
    assert scored.count() == test.count()


def test_each_unmatched_ledger_line_is_a_row(spark):
    # Made-up lines: three debits and one credit of the same amount without a date.
    lines = spark.sql("""SELECT id AS gl_id, CAST(NULL AS DATE) AS txn_date, CAST(IF(id < 3, 5, 0) AS DECIMAL(18,2)) AS debit_usd,
                         CAST(IF(id < 3, 0, 5) AS DECIMAL(18,2)) AS credit_usd FROM range(4)""")
    found = unmatched_ledger_lines(lines).select("gl_id", "debit_lines", "credit_lines").collect()
    assert sorted(map(tuple, found)) == [(0, 3, 1), (1, 3, 1), (2, 3, 1)]
