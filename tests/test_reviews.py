"""Reviews of balances, names, settlement, layers and coding, on small rows made up for the tests."""

import hashlib
import hmac
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from finmart.functions.dates import working_day_number
from finmart.operators import compare, similar
from finmart.plans import ledger_review, open_items, parties, settlement, sharing
from finmart.sources.storage import TableStore, scratch_dir

LEDGER = "gl_id string, txn_date date, account_number int, debit_usd decimal(18,2), credit_usd decimal(18,2), dept string, cost_center string"
INVOICES = "invoice_date date, {} date"


def line(i, day, account, net, dept="Sales", cost_center="C1"):
    side = (Decimal(net), None) if net >= 0 else (None, Decimal(-net))
    return (f"G{i:04}", day, account, *side, dept, cost_center)


def test_oldest_lines_are_settled_first(spark):
    rnd = random.Random(2)
    start = date(2026, 1, 1)
    lines = [line(i, start + timedelta(days=rnd.randint(0, 5)), rnd.choice([1, 2, 3, None]), rnd.randint(-9, 9)) for i in range(300)]
    lines += [line(900, start, 7, 5), line(901, start, 7, -5), line(902, date(2027, 1, 1), 8, 5), line(903, None, 8, 5)]
    found = {r.gl_id: r for r in open_items.open_ledger_items(spark.createDataFrame(lines, LEDGER), date(2026, 6, 30)).collect()}
    want = {}
    nets = {x[0]: (x[3] or 0) - (x[4] or 0) for x in lines if x[1] and x[1].year == 2026}
    for account in {x[2] for x in lines}:
        own = sorted((x[1], x[0]) for x in lines if x[2] == account and x[0] in nets)
        balance = sum(nets[i] for _, i in own)
        settling = sum(abs(nets[i]) for _, i in own if nets[i] * balance < 0)
        for day, i in own:
            if nets[i] * balance > 0:
                used = min(settling, abs(nets[i]))
                settling -= used
                if used < abs(nets[i]):
                    want[i] = (nets[i] - used * (1 if nets[i] > 0 else -1), (date(2026, 6, 30) - day).days)
    assert {i: (r.open_usd, r.days_open) for i, r in found.items()} == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_pairs_equal_comparing_all(spark, most):
    rnd = random.Random(5)
    base = ["Sürøya & co", "Harbour ltd", "漢字 trading 12", "abcd", "abc", "a", "", "Nordlight Works V00-1"]
    names = set(base)
    for name in base * 12:
        for _ in range(rnd.randint(1, 3)):
            at = rnd.randint(0, len(name))
            name = name[:at] + rnd.choice(["", "e", "Ø", " "]) + name[at + rnd.randint(0, 1):]
        if name.lower() not in {n.lower() for n in names}:
            names.add(name)
    rows = [(g, n) for g in "xy" for n in names if g == "x" or len(n) % 2]
    found = similar.similar_pairs(spark.createDataFrame([*rows, ("x", None)], "kind string, name string"), "kind", "name", most)
    want = set()
    for g in "xy":
        for a, b in combinations(sorted(n for k, n in rows if k == g), 2):
            d = distance(a.lower(), b.lower())
            if d <= min(most, min(len(a), len(b)) // 4):
                want.add((g, a, b, d))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


def test_settlement_curve_with_open_invoices(spark):
    """A worked example: an open invoice leaves the count after the days it has waited."""
    day = lambda n: date(2026, 6, 1) + timedelta(days=n)
    # Settled after 1, 1, 3 and 3 days (one dated before its invoice counts as 0); open for 2 and 29 days.
    paid = [(day(0), day(1)), (day(5), day(6)), (day(0), day(3)), (day(2), day(5)), (day(27), None), (day(0), date(2026, 7, 9)), (day(9), day(8)),
            (None, day(1)), (date(2026, 7, 2), None)]
    none = spark.createDataFrame([], INVOICES.format("received_date"))
    found = settlement.settlement_curves(spark.createDataFrame(paid, INVOICES.format("paid_date")), none, date(2026, 6, 30)).orderBy("days").collect()
    assert [(r.side, r.days, r.at_risk, r.settled) for r in found] == [("payables", 0, 7, 1), ("payables", 1, 6, 2), ("payables", 3, 3, 2)]
    assert [r.settled_share for r in found] == pytest.approx([1 / 7, 1 - 6 / 7 * 4 / 6, 1 - 6 / 7 * 4 / 6 * 1 / 3])


def test_working_days_equal_counting_day_by_day(spark):
    first = date(1969, 12, 20)
    days = [first + timedelta(days=n) for n in range(40)]
    numbers = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d date").orderBy("d").select(working_day_number("d")).collect()]
    for a in range(40):
        for b in range(a, 40):
            assert numbers[b] - numbers[a] == sum(d.weekday() < 5 for d in days[a + 1:b + 1])


def test_party_estimates_are_close_and_independent(spark):
    rows = spark.range(60_000).selectExpr(
        "date_add(date'2024-01-01', int(id % 500)) AS invoice_date", "concat(' Vendor ', hash(id) % 9000, ' ') AS vendor").withColumn(
        "vendor", F.when(F.rand(1) < 0.5, F.upper("vendor")).otherwise(F.col("vendor")))
    none = spark.createDataFrame([], "invoice_date date, customer string")
    sketches = parties.daily_party_sketches(rows, none)
    asked = [(date(2024, 1, 1), date(2024, 1, 1)), (date(2024, 1, 1), date(2025, 12, 31)), (date(2024, 3, 5), date(2024, 9, 9)), (date(2020, 1, 1), date(2020, 2, 1)),
             (date(2024, 2, 1), date(2024, 1, 1))]
    found = {(r.side, r.first_day, r.last_day): r.approx_parties for r in parties.parties_in_periods(sketches, asked).collect()}
    assert len(found) == 10 and all(n == 0 for (side, *_), n in found.items() if side == "receivables")
    for a, b in asked:
        exact = rows.where(F.col("invoice_date").between(a, b)).select(F.lower(F.trim("vendor"))).distinct().count()
        assert abs(found["payables", a, b] - exact) <= 0.05 * exact
    alone = parties.parties_in_periods(sketches, asked[2:3]).where("side = 'payables'").first()
    assert alone.approx_parties == found["payables", *asked[2]]


def test_row_differences_find_one_changed_value(spark):
    rows = spark.range(5000).selectExpr("id", "string(id % 7) AS a", "IF(id % 5 = 0, null, id) AS b", "IF(id % 5 = 0, id, null) AS c")
    assert compare.row_differences(rows, rows.repartition(9), ["id"], ["a", "b", "c"]).count() == 0
    # A value that moves to a column that was NULL is a change, too.
    new = rows.where("id <> 11").withColumns({"a": F.when(F.col("id") == 42, "x").otherwise(F.col("a")), "b": F.when(F.col("id") == 10, 10).otherwise(F.col("b")),
                                             "c": F.when(F.col("id") == 10, None).otherwise(F.col("c"))}).unionByName(spark.sql("SELECT null AS id, 'q' AS a, 1L AS b, 2L AS c"))
    found = {r.id: (r.difference, r.changed_columns) for r in compare.row_differences(rows, new, ["id"], ["a", "b", "c"]).collect()}
    assert found == {11: ("surplus", []), 42: ("changed", ["a"]), 10: ("changed", ["b", "c"]), None: ("missing", [])}


def test_row_differences_shuffle_rows_once(spark):
    rows = spark.range(100).selectExpr("id", "string(id) AS a")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = compare.row_differences(rows, rows.where("id > 5"), ["id"], ["a"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [line for line in plan.splitlines() if "LeftSemi" in line and "BroadcastHashJoin" not in line] == []
    assert plan.count("LeftSemi") == 2


def stretches(sums, first=0):
    """Every pair of months compared, part by part."""
    size = len(sums)
    u = [abs(sum((b > a) - (b < a) for a in sums[:t] for b in sums[t:])) for t in range(1, size)] or [0]
    k = max(u)
    if 2 * math.exp(-6 * k * k / (size**3 + size**2)) > 0.01:
        return [(first, first + size - 1)]
    t = u.index(k) + 1
    return stretches(sums[:t], first) + stretches(sums[t:], first + t)


def test_level_stretches_equal_comparing_all_months():
    rnd = random.Random(8)
    for _ in range(60):
        sums = [rnd.randint(0, 6) + level for level in rnd.choices([0, 0, 5, 20], k=rnd.randint(1, 4)) for _ in range(rnd.randint(1, 30))]
        assert ledger_review.level_stretches(sums) == stretches(sums)
    assert ledger_review.level_stretches([7] * 90) == [(0, 89)]
    assert [ledger_review.median_cents(x) for x in ([1, 2], [-1, -2], [3], [1, 9, 2, 4])] == [2, -2, 3, 3]


def test_planted_level_shift_is_found(spark):
    months = [date(2020 + m // 12, m % 12 + 1, 15) for m in range(48)]
    lines = [line(i, d, 10, (100 if i < 20 else 400) + i % 3) for i, d in enumerate(months)] + [line(99, None, 10, 5), line(98, months[0], None, 5)]
    found = {(r.side, r.start_month): (r.end_month, r.median_usd) for r in ledger_review.ledger_level_shifts(spark.createDataFrame(lines, LEDGER)).collect()}
    assert found == {("debit", date(2020, 1, 1)): (date(2021, 8, 1), Decimal("101.00")), ("debit", date(2021, 9, 1)): (date(2023, 12, 1), Decimal("401.00")),
                     ("credit", date(2020, 1, 1)): (date(2023, 12, 1), Decimal("0.00"))}


def test_planted_miscoding_is_flagged(spark):
    day = date(2026, 1, 1)
    lines = [line(i, day, 1 + i % 2, 5, (" sales", "IT ")[i % 2], f"c{i % 2}") for i in range(100)]
    lines += [line(200, day, 1, 5, "it", "C0"), line(201, day, 9, 5, "Rare", "C9"), line(202, day, 1, 5, None, None)]
    found = ledger_review.unusual_account_coding(spark.createDataFrame(lines, LEDGER)).collect()
    assert [(r.gl_id, r.dept, r.unusual_pairs) for r in found] == [("G0200", "it", 2)]


def test_shared_copies_hide_names_and_can_be_joined(spark):
    secret = "made up for this test"
    claims = spark.createDataFrame(
        [("C1", " e7", None, "lunch with Ann", Decimal(5), "E9"), ("C2", "E7 ", date(2026, 1, 1), None, None, "E7"), ("C3", None, None, "x", None, None)],
        "claim_id string, employee_id string, submit_date date, description string, amount_usd decimal(18,2), approved_by string")
    silver = {"expense_claims": claims}
    for name, key, party, day in (("payables", "ap_id", "vendor", "invoice_date"), ("receivables", "ar_id", "customer", "invoice_date")):
        silver[name] = spark.createDataFrame([], f"{key} string, {party} string, {day} date, amount_usd decimal(18,2)")
    silver["ledger_entries"] = spark.createDataFrame([line(1, date(2026, 1, 1), 1, -3)], LEDGER).withColumn("description", F.lit("secret"))
    silver["budget_forecast"] = spark.createDataFrame([("Sales", "raise for Bob")], "dept string, notes string")
    publish = lambda s: (store := TableStore(spark, scratch_dir(spark, "shared")), sharing.publish_shareable_copy(silver, store, s).collect())
    store, rows = publish(secret)
    made = lambda kind, value: hmac.new(secret.encode(), f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:32]
    assert {(r.document_token, r.party_token) for r in rows} == {
        (made("expense_claims", "C1"), made("employee", "e7")), (made("expense_claims", "C2"), made("employee", "e7")), (made("expense_claims", "C3"), None),
        (made("ledger_entries", "G0001"), None)}
    assert {r.amount_usd for r in rows} == {Decimal(5), None, Decimal(-3)}
    assert sorted(map(str, rows)) == sorted(map(str, publish(secret)[1]))
    assert not {r.document_token for r in rows} & {r.document_token for r in publish("another")[1]}
    assert store.read_table("silver", "budget_forecast").columns == ["dept"]
    assert "description" not in store.read_table("silver", "ledger_entries").columns
    with pytest.raises(ValueError):
        publish("")
