"""Incremental loads end up with the same warehouse as one build of everything."""

import datetime as dt
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.functions.text import fold
from finmart.operators.constraints import ConstraintViolation
from finmart.plans.increment import INCIDENTAL, MEMBER_COLUMNS, load_extracts
from finmart.plans.model import DIMENSIONS, FACTS, FinanceModel
from finmart.plans.warehouse import StoredWarehouse
from finmart.sources.extracts import Extracts
from test_warehouse import LEDGER, PAYABLES, RATES, T1, raw

T2 = dt.datetime(2024, 8, 1, 8, 0, 0)


def without_keys(star, fact):
    """A fact's rows in order, with member names in the place of keys."""
    rows = star.fact(fact)
    rows = rows.select([c for c in rows.columns[1:] if c not in INCIDENTAL])
    for dim, columns in MEMBER_COLUMNS.items():
        members = star.dim(dim)
        key = members.columns[0]
        if key in rows.columns:
            name = F.struct(*[fold(F.col(c).cast("string")) for c in columns]).cast("string")
            rows = rows.join(members.select(key, name.alias(f"{dim}_member")), key).drop(key)
    return sorted(rows.collect(), key=str)


def changes(report):
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


def test_a_cut_load_gives_the_warehouse_of_one_build(spark, sf001, tmp_path):
    at_once = FinanceModel.checkpointed(Extracts(spark, sf001))
    cut, root = dt.datetime(2022, 5, 17, 3), str(tmp_path)
    report = changes(jobs.incremental_warehouse_load(spark, sf001, root, cut))
    stored = StoredWarehouse(spark, root)
    for fact in FACTS.values():
        assert without_keys(stored, fact) == without_keys(at_once, fact)
        rows = stored.fact(fact)
        assert rows.select(rows.columns[0]).distinct().count() == rows.count()
    for dim in DIMENSIONS.values():
        drop = ["load_date"] if dim == "dim_date" else ["load_date", stored.dim(dim).columns[0]]
        assert sorted(stored.dim(dim).drop(*drop).collect(), key=str) == sorted(at_once.dim(dim).drop(*drop).collect(), key=str)
    assert all(after == before + added - removed for before, after, added, _, removed in report.values())
    redelivered = duckdb.sql(f"""
        SELECT count(*) FROM (SELECT claim_id FROM '{sf001}/expense_claims.parquet' GROUP BY claim_id
        HAVING min(extracted_at) < TIMESTAMP '{cut}' AND max(extracted_at) >= TIMESTAMP '{cut}')""").fetchall()[0][0]
    assert report["FactExpenseClaims"][3] + report["FactExpenseClaims"][4] <= redelivered


def test_a_load_adds_changes_and_removes(spark, tmp_path):
    root = str(tmp_path)
    first = changes(load_extracts(spark, root, raw(spark), T1))
    assert first["FactAccountsPayable"] == (0, 4, 4, 0, 0)
    before = {r.vendor_name: r.vendor_key for r in StoredWarehouse(spark, root).dim("dim_vendor").collect()}
    # Made-up redeliveries: AP2 is paid, AP4 loses its due date, AP1 comes again as it was, AP5 is new.
    paid = PAYABLES[1][:6] + ("Paid", dt.date(2024, 7, 2), "Net 30", "ap2.xlsx", T2)
    undated = PAYABLES[3][:3] + (None,) + PAYABLES[3][4:10] + (T2,)
    new = ("AP5", "Aardvark", *PAYABLES[0][2:10], T2)
    arrived = raw(spark, payables=[paid, undated, PAYABLES[0][:10] + (T2,), new, PAYABLES[1]])
    second = changes(load_extracts(spark, root, arrived, T2))
    assert second["FactAccountsPayable"] == (4, 4, 1, 1, 1)
    assert all(second[f][2:] == (0, 0, 0) for f in second if f != "FactAccountsPayable")
    after = {r.vendor_name: r.vendor_key for r in StoredWarehouse(spark, root).dim("dim_vendor").collect()}
    assert {v: after[v] for v in before} == before and after["Aardvark"] not in before.values()
    assert all(c[2:] == (0, 0, 0) for c in changes(load_extracts(spark, root, arrived, T2)).values())


def test_a_new_rate_converts_stored_documents_again(spark, tmp_path):
    root = str(tmp_path)
    load_extracts(spark, root, raw(spark), T1)
    rates = [(c, D("1.1000") if c == "EUR" else r) for c, r in RATES]
    report = changes(load_extracts(spark, root, raw(spark, fx_rates=rates), T2))
    assert report["FactAccountsPayable"] == (4, 4, 0, 1, 0)
    euro = StoredWarehouse(spark, root).fact("fact_payables").where("ap_id = 'AP2'").first()
    assert euro.amount_usd == D("220.00")


def test_a_failed_load_leaves_the_warehouse(spark, tmp_path):
    root = str(tmp_path)
    load_extracts(spark, root, raw(spark), T1)
    renamed = ("GL9", *LEDGER[0][1:3], "Petty cash", *LEDGER[0][4:])
    with pytest.raises(ConstraintViolation):
        load_extracts(spark, root, raw(spark, ledger_entries=[renamed]), T2)
    assert StoredWarehouse(spark, root).fact("fact_ledger").count() == len(LEDGER)


def test_a_first_load_stores_documents_once(spark, tmp_path):
    load_extracts(spark, str(tmp_path), raw(spark), T1)
    assert list(tmp_path.glob("build-*/current/payables")) and not list(tmp_path.glob("build-*/changes"))
