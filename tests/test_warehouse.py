"""The warehouse model on a small made-up extract set, with the traps a load must survive."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.plans import kpis as K
from finmart.plans.dimensions import trimmed_members
from finmart.plans.model import DIMENSIONS, FinanceModel
from finmart.plans.models import cash_forecast, expense_anomalies
from finmart.plans.outlook import year_end_outlook
from finmart.operators.constraints import ConstraintViolation
from finmart.plans.quality import (
    append_quality_log,
    balance_issue,
    check_fact_required,
    check_fact_unique,
    check_foreign_keys,
    fact_dropped_rows,
    possible_duplicates,
)
from finmart.plans.validation import judged
from finmart.plans.warehouse import build_warehouse, stored_tables
from finmart.sources.contracts import BY_NAME

BUDGET_TEXT = ", ".join(f"{c} string" for c in BY_NAME["budget_forecast"].columns)

T0 = dt.datetime(2024, 6, 1, 8, 0, 0)
T1 = dt.datetime(2024, 7, 1, 8, 0, 0)
d = dt.date

# Made-up finance rows for the tests: four payables, three receivables,
# three claims, three ledger lines and three budget rows.
PAYABLES = [
    ("AP1", "Acme", d(2024, 1, 10), d(2024, 2, 9), D("100.00"), "USD", "Paid", d(2024, 1, 30), "Net 30", "ap1.xlsx", T0),
    ("AP2", "Borealis", d(2024, 2, 1), d(2024, 3, 2), D("200.00"), "EUR", "Open", None, "Net 30", "ap1.xlsx", T0),
    ("AP3", "Acme", d(2024, 3, 15), d(2024, 4, 14), D("0.25"), "AUD", "Open", None, "Net 30", "ap1.xlsx", T0),
    ("AP4", "Borealis", d(2024, 4, 5), d(2024, 5, 5), D("50.00"), "GBP", "Paid", d(2024, 5, 10), "Net 30", "ap1.xlsx", T0),
]
RECEIVABLES = [
    ("AR1", "Cobalt", d(2024, 1, 15), d(2024, 2, 14), D("500.00"), "USD", "Received", d(2024, 2, 29), "Net 30", "ar1.xlsx", T0),
    ("AR2", "Dune", d(2024, 3, 1), d(2024, 3, 31), D("300.00"), "GBP", "Open", None, "Net 30", "ar1.xlsx", T0),
    ("AR3", "Cobalt", d(2024, 4, 2), d(2024, 5, 2), D("0.50"), "CAD", "Partial", None, "Net 30", "ar1.xlsx", T0),
]
CLAIMS = [
    ("EC1", "E1", d(2024, 1, 20), "Travel", "Train", D("100.00"), "EUR", "Paid", "M1", d(2024, 1, 27), "ec1.xlsx", T0),
    ("EC2", "E2", d(2024, 2, 10), "Meals", "Lunch", D("42.00"), "USD", "Submitted", None, None, "ec1.xlsx", T0),
    ("EC3", "E1", d(2024, 4, 12), "Travel", "Taxi", D("50.00"), "USD", "Rejected", None, None, "ec1.xlsx", T0),
]
LEDGER = [
    ("GL1", d(2024, 1, 5), 1000, "Cash", D("100.00"), D("0.00"), "Sales", "CC1", "Receipt", "USD", "gl1.xlsx", T0),
    ("GL2", d(2024, 1, 5), 4000, "Revenue", D("0.00"), D("100.00"), "Sales", "CC1", "Sale", "USD", "gl1.xlsx", T0),
    ("GL3", d(2024, 2, 3), 5000, "Supplies", D("50.00"), D("0.00"), "IT", "CC2", "Cables", "EUR", "gl1.xlsx", T0),
]
BUDGET = [
    (2024, "Sales", 1, D("1000.00"), D("1050.00"), D("1100.00"), D("100.00"), None, "bf1.xlsx", T0),
    (2024, "Sales", 2, D("1000.00"), D("950.00"), D("800.00"), D("-200.00"), "Slow quarter", "bf1.xlsx", T0),
    (2024, "HR", 1, D("500.00"), D("500.00"), D("550.00"), D("50.00"), None, "bf1.xlsx", T0),
]
RATES = [("USD", D("1.0000")), ("EUR", D("1.0800")), ("GBP", D("1.2600")), ("CAD", D("0.7300")), ("AUD", D("0.6600"))]


def raw(spark, **overrides):
    data = {"payables": PAYABLES, "receivables": RECEIVABLES, "expense_claims": CLAIMS,
            "ledger_entries": LEDGER, "budget_forecast": BUDGET, "fx_rates": RATES}
    data.update(overrides)
    return {name: spark.createDataFrame(rows, BY_NAME[name].schema) for name, rows in data.items()}


def golden(spark, **overrides):
    return FinanceModel(raw(spark, **overrides), T1)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_usd_amounts_and_balances(spark):
    m = golden(spark)
    assert sorted(r.amount_usd for r in m.silver("payables").collect()) == [D("0.17"), D("63.00"), D("100.00"), D("216.00")]
    cash = one(K.net_cash_position(m.fact("fact_receivables"), m.fact("fact_payables")))
    assert (cash.ar_balance_usd, cash.ap_balance_usd, cash.net_cash_usd) == (D("378.37"), D("216.17"), D("162.20"))


def test_calendar_and_ratios(spark):
    m = golden(spark)
    cal = m.dim("dim_date")
    assert cal.count() == 131 and cal.where("is_weekend").count() == 36
    s = one(K.dso(m.fact("fact_receivables"), cal))
    p = one(K.dpo(m.fact("fact_payables"), cal))
    assert (s.dso_ratio, p.dpo_ratio, s.dso_elapsed, p.dpo_elapsed) == (56.43, 74.68, 45.0, 27.5)
    q1 = K.FilterContext(years=(2024,), quarters=(1,))
    assert one(K.dso(m.fact("fact_receivables"), cal, q1)).dso_ratio == 39.18


def test_budget_measures_and_filters(spark):
    m = golden(spark)
    bf, cal = m.fact("fact_budget"), m.dim("dim_date")
    assert one(K.budget_variance_pct(bf)).variance_pct == -2.0
    ytd = {(r.fiscal_year, r.fiscal_quarter): r.ytd_difference for r in K.ytd_actual_vs_budget(bf, cal).collect()}
    assert ytd[(2024, 1)] == D("150.00") and ytd[(2024, 2)] == D("-50.00")
    summary = one(K.kpi_summary(m.fact("fact_receivables"), m.fact("fact_payables"), bf, cal,
                                K.FilterContext(departments=("sales ",))))
    assert summary.variance_pct == -5.0 and summary.ar_balance_usd == D("378.37")


def test_expenses_by_category_shares(spark):
    m = golden(spark)
    got = {r.category_name: (r.total_usd, r.share_pct) for r in
           K.expenses_by_category(m.fact("fact_expense_claims"), m.dim("dim_expense_category")).collect()}
    assert got == {"Travel": (D("158.00"), 79.0), "Meals": (D("42.00"), 21.0)}


def test_unknown_currency_is_dropped_and_reported(spark):
    ap = [PAYABLES[0], PAYABLES[1][:5] + ("JPY",) + PAYABLES[1][6:], PAYABLES[2], PAYABLES[3]]
    m = golden(spark, payables=ap)
    assert m.silver("payables").count() == 3 and m.staged("payables").count() == 4


def test_leading_space_loses_fact_row_with_reason(spark):
    ap = [PAYABLES[0], PAYABLES[1], PAYABLES[2][:1] + (" Acme",) + PAYABLES[2][2:], PAYABLES[3]]
    m = golden(spark, payables=ap)
    assert m.dim("dim_vendor").count() == 2
    parts = m.fact_parts("fact_payables")
    assert parts.fact.count() == 3
    assert [(r.doc_id, r.reason) for r in parts.dropped.collect()] == [("AP3", "vendor not matched")]


def test_case_and_trailing_space_keep_the_row(spark):
    ap = [PAYABLES[0], PAYABLES[1], PAYABLES[2][:1] + ("ACME ",) + PAYABLES[2][2:], PAYABLES[3]]
    m = golden(spark, payables=ap)
    assert m.dim("dim_vendor").count() == 2 and m.fact("fact_payables").count() == 4


def test_null_amount_is_quarantined(spark):
    ap = [PAYABLES[0][:4] + (None,) + PAYABLES[0][5:]] + PAYABLES[1:]
    parts = golden(spark, payables=ap).fact_parts("fact_payables")
    assert parts.fact.count() == 3 and [r.doc_id for r in parts.quarantine.collect()] == ["AP1"]


def test_account_with_two_names_fails_the_ledger_fact(spark):
    gl = LEDGER[:2] + [LEDGER[2][:2] + (1000, "Petty cash") + LEDGER[2][4:]]
    with pytest.raises(Exception, match="several account members"):
        golden(spark, ledger_entries=gl).fact("fact_ledger").collect()


def test_repeated_budget_period_and_bad_quarter_fail(spark):
    repeated = BUDGET + [(2024, "SALES", 1, D("1.00"), D("1.00"), D("1.00"), D("0.00"), None, "bf2.xlsx", T1)]
    with pytest.raises(Exception, match="occur twice"):
        golden(spark, budget_forecast=repeated).fact("fact_budget").collect()
    copies = BUDGET + [BUDGET[0][:-1] + (T1,)]
    assert golden(spark, budget_forecast=copies).fact("fact_budget").count() == 3
    bad = BUDGET + [(2024, "HR", 5, D("1.00"), D("1.00"), D("1.00"), D("0.00"), None, "bf2.xlsx", T1)]
    with pytest.raises(Exception, match="outside 1 to 4"):
        golden(spark, budget_forecast=bad).dim("dim_date").collect()


def test_empty_inputs_give_empty_calendar(spark):
    m = golden(spark, payables=[], receivables=[], expense_claims=[], ledger_entries=[], budget_forecast=[])
    assert m.dim("dim_date").count() == 0


def test_quality_log_appends_once_per_load(spark):
    m = golden(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="finmart-log-"), "log")
    issue = balance_issue(m.silver("ledger_entries"), T1)
    first = append_quality_log(spark, path, issue).collect()
    second = append_quality_log(spark, path, issue).collect()
    assert len(first) == len(second) == 1
    assert (first[0].log_id, first[0].affected_rows, first[0].issue_type) == (1, 3, "Balance Mismatch")
    later = append_quality_log(spark, path, balance_issue(m.silver("ledger_entries"), T1 + dt.timedelta(days=1)))
    assert sorted(r.log_id for r in later.collect()) == [1, 2]
    balanced = golden(spark, ledger_entries=LEDGER[:2])
    assert balance_issue(balanced.silver("ledger_entries"), T1).count() == 0


def test_rebuild_gives_same_tables(spark):
    a = golden(spark).dim("dim_vendor").collect()
    b = golden(spark).dim("dim_vendor").collect()
    assert sorted(a) == sorted(b)


def test_failed_rebuild_leaves_the_last_warehouse(spark):
    root = tempfile.mkdtemp(prefix="finmart-dw-")
    counts = {(r.layer, r.table_name): r.row_count for r in build_warehouse(spark, raw(spark), root, T1).collect()}
    before = {name: sorted(map(str, t.collect())) for name, t in stored_tables(spark, root).items()}
    assert counts["dw", "fact_ledger"] == len(before["FactGeneralLedger"]) == 3
    two_names = [*LEDGER, ("GL4", d(2024, 2, 4), 1000, "Till", D("1.00"), D("0.00"), "IT", "CC2", "Coins", "USD", "gl1.xlsx", T0)]
    with pytest.raises(ConstraintViolation):
        build_warehouse(spark, raw(spark, ledger_entries=two_names), root, T1)
    assert {name: sorted(map(str, t.collect())) for name, t in stored_tables(spark, root).items()} == before


def test_ambiguous_account_is_reported_and_stops_every_reader(spark):
    two_names = [*LEDGER, ("GL4", d(2024, 2, 4), 1000, "Till", D("1.00"), D("0.00"), "IT", "CC2", "Coins", "USD", "gl1.xlsx", T0)]
    m = golden(spark, ledger_entries=two_names)
    repeated = check_fact_unique({"FactGeneralLedger": m.fact_parts("fact_ledger").fact}).collect()
    assert {(r.grain_value, r.occurrences) for r in repeated} == {("GL1", 2), ("GL4", 2)}
    with pytest.raises(ConstraintViolation):
        m.fact("fact_ledger")


def test_chart_filters(spark):
    m = golden(spark)
    bf, gl, cal = m.fact("fact_budget"), m.fact("fact_ledger"), m.dim("dim_date")
    second = K.FilterContext(years=(2024,), quarters=(2,))
    # the first quarter still counts in the year to date
    ytd = one(K.ytd_actual_vs_budget(bf, cal, second))
    assert (ytd.fiscal_quarter, ytd.ytd_actual, ytd.ytd_budget) == (2, D("2450.00"), D("2500.00"))
    assert one(K.budget_vs_actual(bf, second)).total_actual_usd == D("800.00")
    sales = K.FilterContext(departments=("SALES",))
    month = one(K.monthly_debit_credit(gl, sales, m.dim("dim_department")))
    assert (month.month, month.total_debit_usd, month.total_credit_usd) == (1, D("100.00"), D("100.00"))
    assert {r.fiscal_quarter: r.total_budget_usd for r in K.budget_vs_actual(bf, sales).collect()} == {1: D("1000.00"), 2: D("1000.00")}
    early = K.FilterContext(years=(2024,), quarters=(1,))
    shares = K.expenses_by_category(m.fact("fact_expense_claims"), m.dim("dim_expense_category"), early).collect()
    assert {r.category_name: r.share_pct for r in shares} == {"Travel": 72.0, "Meals": 28.0}


def test_dashboard_reads_the_stored_warehouse(spark):
    root = tempfile.mkdtemp(prefix="finmart-dw-")
    build_warehouse(spark, raw(spark), root, T1)
    rows = jobs.finance_dashboard(spark, "no extracts here", root).collect()
    figures = {(r.view, r.visual, r.fiscal_year, r.period, r.category, r.measure): r.value for r in rows}
    assert len(figures) == len(rows)
    assert figures["all", "kpi_summary", None, None, None, "net_cash_usd"] == D("162.20")
    assert figures["all", "kpi_summary", None, None, None, "dso_ratio"] == D("56.43")
    assert figures["all", "expenses_by_category", None, None, "Travel", "share_pct"] == D("79.00")
    assert figures["department", "monthly_debit_credit", 2024, 1, None, "total_debit_usd"] == D("100.00")
    assert ("department", "monthly_debit_credit", 2024, 2, None, "total_debit_usd") not in figures
    assert one(jobs.kpi_summary(spark, "no extracts here", root)).ap_balance_usd == D("216.17")


def test_fact_checks_find_planted_faults(spark):
    m = golden(spark, payables=[*PAYABLES, ("AP5", " Acme", d(2024, 1, 1), d(2024, 1, 2), D("1.00"), "USD", "Open", None, "Net 30", "ap1.xlsx", T0),
                                ("AP6", "Acme", d(2024, 1, 1), d(2024, 1, 2), None, "USD", "Open", None, "Net 30", "ap1.xlsx", T0)])
    parts = {"FactAccountsPayable": m.fact_parts("fact_payables")}
    lost = {(r.doc_id, r.reason, r.disposition) for r in fact_dropped_rows(parts).collect()}
    assert lost == {("AP5", "vendor not matched", "dropped"), ("AP6", "amount is NULL", "quarantined")}
    fact = parts["FactAccountsPayable"].fact
    broken = fact.withColumn("terms", F.lit(None)).withColumn("due_date_key", F.when(F.col("ap_id") != "AP1", F.col("due_date_key")))
    nulls = {r.column_name: r.null_count for r in check_fact_required({"FactAccountsPayable": broken}).collect()}
    assert nulls.pop("due_date_key") == 1 and set(nulls.values()) == {0}
    dims = {name: m.dim(q) for name, q in DIMENSIONS.items()}
    assert check_foreign_keys({"FactAccountsPayable": fact}, dims).count() == 0
    dims["DimVendor"] = dims["DimVendor"].where("vendor_name <> 'Borealis'")
    orphans = check_foreign_keys({"FactAccountsPayable": fact}, dims).collect()
    assert {(r.grain_value, r.column_name) for r in orphans} == {("AP2", "vendor_key"), ("AP4", "vendor_key")}


def test_possible_duplicates_keep_every_repeated_key(spark):
    # made-up keys: 'a' comes in two spellings, and one key has no name
    rows = spark.createDataFrame([("a", 1), ("A ", 1), ("a", 2), (None, 3), (None, 3), ("b", None)], "name string, n int")
    keys = [F.lower(F.rtrim("name")), F.col("n")]
    assert sorted(map(str, possible_duplicates(rows, keys).collect())) == sorted(
        map(str, rows.where("n = 3 or (n = 1 and name is not null)").collect()))
    assert possible_duplicates(rows, keys, most=1).count() == 6


def test_members_are_counted_before_spellings_are_sorted(spark):
    names = spark.createDataFrame([("Acme",), ("ACME ",), (" acme",), ("Dune",), (None,)], "vendor string")
    members = trimmed_members(names, "vendor", "vendor_name")
    assert {r.vendor_name for r in members.collect()} == {"ACME", "Dune"}
    assert members._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2


def test_outlook_shrugs_off_one_wrong_actual(spark):
    # made-up budgets: ten departments spend about nine tenths of theirs
    def budget(wrong):
        return [(year, f"Dept {i}", q, D("1000.00"), None, None if (year, q) > (2024, 2) else D(880 + 4 * i + q) * (wrong if (i, year, q) == (3, 2023, 2) else 1),
                 None, None, "bf1.xlsx", T0) for i in range(10) for year in (2022, 2023, 2024) for q in (1, 2, 3, 4)]

    seen = []
    for wrong in (1, 1000):
        rows = year_end_outlook(golden(spark, budget_forecast=budget(wrong)).fact("fact_budget")).collect()
        assert len(rows) == 60 and sum(r.is_closed for r in rows) == 40
        seen.append({(r.department_name, r.fiscal_year, r.fiscal_quarter): r.expected_usd for r in rows})
    assert all(850 < v < 950 for v in seen[0].values())
    assert all(abs(seen[1][k] / v - 1) < 0.1 for k, v in seen[0].items())


def test_outlook_expects_a_steady_overspender_to_go_on(spark):
    # made-up budgets: one of ten departments spends half as much again as it may
    rows = [(year, f"Dept {i}", q, D("1000.00"), None, None if (year, q) > (2024, 2) else D(1500 + q if i == 3 else 880 + 4 * i + q), None, None, "bf1.xlsx", T0)
            for i in range(10) for year in (2022, 2023, 2024) for q in (1, 2, 3, 4)]
    found = year_end_outlook(golden(spark, budget_forecast=rows).fact("fact_budget")).where("fiscal_year = 2024 and fiscal_quarter > 2").collect()
    assert all(abs(r.expected_usd - (1502 if r.department_name == "Dept 3" else 900)) < 40 for r in found) and len(found) == 20


def test_cash_forecast_counts_the_time_already_waited(spark):
    # made-up receivables: half of the settled ones took 10 days, half took 40
    def row(i, invoiced, received, due=None):
        return (f"AR{i}", "Cobalt", invoiced, due, D("100.00"), "USD", "Open", received, "Net 30", "ar1.xlsx", T0)

    start, now = d(2024, 1, 1), d(2024, 6, 3)
    settled = [row(i, start, start + dt.timedelta(days=10 if i % 2 else 40)) for i in range(11)]
    waiting = [row(20, now - dt.timedelta(days=20), None), row(21, None, None, d(2024, 7, 1)), row(22, None, None)]
    m = golden(spark, receivables=settled + waiting, payables=[])
    weeks = cash_forecast(m.silver("payables"), m.silver("receivables"), now).collect()
    assert {r.week_start: r.items_in for r in weeks} == {d(2024, 6, 17): 1, d(2024, 7, 1): 1, d(2024, 6, 3): 1}


def test_expense_anomalies_judge_every_claim(spark):
    # made-up claims: lunches of 10 to 14, one of 500, one without an employee
    claims = [(f"EC{i}", None if i == 19 else f"E{i % 2}", d(2024, 1, 20), "Meals", "Lunch", D("500.00") if i == 18 else D(10 + i % 5), "USD",
               "Paid", None, None, "ec1.xlsx", T0) for i in range(20)]
    rows = expense_anomalies(golden(spark, expense_claims=claims).silver("expense_claims")).collect()
    assert len(rows) == 20 and [r.claim_id for r in rows if r.is_anomaly] == ["EC18"]


def test_file_validation_is_the_same_for_text_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="finmart-text-")
    for name in ("payables", "receivables", "expense_claims", "ledger_entries", "budget_forecast"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.options(
            header=True, nullValue="\\N", emptyValue="", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        ).csv(f"{folder}/{name}.csv")
    typed = jobs.validate_extract_files(spark, sf001)
    assert sorted(jobs.validate_extract_files(spark, folder, "csv").collect()) == sorted(typed.collect())


def test_values_that_do_not_fit_are_named(spark):
    # made-up text rows with deliberately wrong values
    good = dict(fiscal_year="2024", dept="IT", quarter="4", budget_usd="10.50", forecast_usd="-3", actual_usd=None, variance_usd="0.100",
                notes="ok", source_file="b.csv", extracted_at="2024-06-01 08:00:00")
    wrong = {"fiscal_year": "40000", "quarter": "256", "budget_usd": "1.005", "actual_usd": "12345678901234567", "variance_usd": "1e3",
             "notes": "é" * 201, "extracted_at": "yesterday"}
    rows = spark.createDataFrame([good, good | wrong], BUDGET_TEXT)
    checked = judged(rows, BY_NAME["budget_forecast"]).collect()
    assert [set(r.bad_columns) for r in checked] == [set(), set(wrong)]
    dates = judged(spark.createDataFrame([("x", "2024-02-30"), (None, "2024-02-29")], "ap_id string, invoice_date string").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in BY_NAME["payables"].columns if c not in ("ap_id", "invoice_date")]), BY_NAME["payables"])
    assert [r.bad_columns for r in dates.collect()] == [["invoice_date"], ["ap_id"]]
