"""Operator semantics on small rows built here, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart.functions.money import usd
from finmart.operators.clusters import date_chain_clusters
from finmart.operators.constraints import check_foreign_key, check_predicate, guard
from finmart.operators.currency import RateTableError, checked_rates, match_rates, unmatched_rates
from finmart.operators.history import version_intervals
from finmart.operators.keys import assign_keys
from finmart.operators.latest import latest_per_key
from finmart.operators.profiling import duplicates, sigma_outliers
from finmart.plans.dimensions import trimmed_members, untrimmed_members

RATES = [("USD", Decimal("1.0000")), ("EUR", Decimal("1.0800")), ("GBP", Decimal("1.2600")),
         ("CAD", Decimal("0.7300")), ("AUD", Decimal("0.6600"))]


def rates(spark):
    return spark.createDataFrame(RATES, "currency string, rate_to_usd decimal(10,4)")


def test_latest_per_key_keeps_latest_and_collapses_copies(spark):
    ts = dt.datetime
    rows = [("A", "Open", ts(2024, 1, 1)), ("A", "Paid", ts(2024, 2, 1)), ("A", "Paid", ts(2024, 2, 1)),
            ("B", None, ts(2024, 1, 5)), ("B", None, ts(2024, 1, 5))]
    df = spark.createDataFrame(rows, "id string, status string, extracted_at timestamp_ntz")
    got = sorted((r.id, r.status) for r in latest_per_key(df, "id").collect())
    assert got == [("A", "Paid"), ("B", None)]


def test_usd_rounds_half_away_from_zero_and_raises_on_overflow(spark):
    df = spark.createDataFrame([(Decimal("-0.25"), Decimal("0.6600")), (Decimal("0.25"), Decimal("0.6600")),
                                (None, Decimal("1.0800"))], "a decimal(18,2), r decimal(10,4)")
    got = [r.u for r in df.select(usd(F.col("a"), F.col("r")).alias("u")).collect()]
    assert got == [Decimal("-0.17"), Decimal("0.17"), None]
    big = spark.createDataFrame([(Decimal("9999999999999999.99"), Decimal("1.2600"))], "a decimal(18,2), r decimal(10,4)")
    with pytest.raises(Exception, match="overflow"):
        big.select(usd(F.col("a"), F.col("r"))).collect()


def test_rate_matching_ignores_case_and_trailing_spaces_only(spark):
    docs = spark.createDataFrame([("1", "usd"), ("2", "EUR "), ("3", " GBP"), ("4", None), ("5", "JPY"),
                                  ("6", "CAD\t")], "id string, currency string")
    matched = sorted(r.id for r in match_rates(docs, rates(spark)).collect())
    dropped = sorted(r.id for r in unmatched_rates(docs, rates(spark)).collect())
    assert matched == ["1", "2"]
    assert dropped == ["3", "4", "5", "6"]


def test_checked_rates_rejects_bad_tables(spark):
    checked_rates(rates(spark))
    for bad in (RATES + [("eur ", Decimal("1.0"))], RATES + [("CHF", None)], RATES + [("CHF", Decimal("0"))]):
        with pytest.raises(RateTableError):
            checked_rates(spark.createDataFrame(bad, "currency string, rate_to_usd decimal(10,4)"))


def test_trimmed_members_fold_case_and_spaces_but_keep_tabs(spark):
    # made-up vendor spellings for the test
    df = spark.createDataFrame([(" Acme",), ("ACME ",), ("Acme",), ("Acme ",), ("",), (None,)], "vendor string")
    got = sorted(r.name for r in trimmed_members(df, "vendor", "name").collect())
    assert got == ["", "ACME", "Acme "]


def test_untrimmed_members_keep_leading_space(spark):
    df = spark.createDataFrame([(" Travel",), ("Travel",), ("TRAVEL  ",), ("Meals",)], "category string")
    got = sorted(r.name for r in untrimmed_members(df, [], "category", "name").collect())
    assert got == [" Travel", "Meals", "TRAVEL"]


def test_assign_keys_distinct_positive_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("name"))
    a = {r.name: r.k for r in assign_keys(df, ["name"], "k").collect()}
    b = {r.name: r.k for r in assign_keys(df.repartition(13).orderBy(F.rand(7)), ["name"], "k").collect()}
    assert a == b
    assert len(set(a.values())) == len(a) and min(a.values()) > 0


def test_duplicates_group_nulls_and_fold_text(spark):
    rows = [("Acme", 1), ("ACME  ", 1), (" Acme", 1), (None, 2), (None, 2), ("Solo", 3)]
    df = spark.createDataFrame(rows, "vendor string, amount int")
    got = sorted(((r.vendor or ""), r.amount, r.duplicate_count) for r in
                 duplicates(df, ["vendor", "amount"], ["vendor"]).collect())
    assert got == [("", 2, 2), ("ACME", 1, 2)]


def test_sigma_outliers_needs_enough_rows(spark):
    ten = [(10.0,)] * 10 + [(1000.0,)]
    nine = [(10.0,)] * 9 + [(1000.0,)]
    assert sigma_outliers(spark.createDataFrame(ten, "x double"), ["x"]).count() == 1
    assert sigma_outliers(spark.createDataFrame(nine, "x double"), ["x"]).count() == 0
    assert sigma_outliers(spark.createDataFrame([(1.0,)], "x double"), ["x"]).count() == 0


def test_checks_and_guard(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in check_foreign_key(child, "k", parent, "k").collect()] == [2]
    assert check_predicate(spark.createDataFrame([(0.0,), (None,), (1.0,)], "r double"), F.col("r") > 0).count() == 1
    ok = guard(parent, parent.where("k > 5"), "boom")
    assert ok.count() == 1
    with pytest.raises(Exception, match="boom"):
        guard(parent, parent, "boom").collect()


def _brute_clusters(rows, gap):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and abs((a[2] - b[2]).days) <= gap:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_date_chain_clusters_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    base = dt.date(2024, 1, 1)
    rows = [(f"id{i:03d}", rnd.choice(["a", "b", "c"]), base + dt.timedelta(days=rnd.randint(0, 40)))
            for i in range(150)]
    df = spark.createDataFrame(rows, "id string, k string, d date")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in
           date_chain_clusters(df, "id", [F.col("k")], "d", 3).collect()}
    assert got == _brute_clusters(rows, 3)


def test_version_intervals_laws(spark):
    ts = dt.datetime
    rows = [("A", "Open", ts(2024, 1, 1)), ("A", "Open", ts(2024, 1, 2)), ("A", "Paid", ts(2024, 2, 1)),
            ("A", "Paid", ts(2024, 2, 1)), ("A", "Open", ts(2024, 3, 1)), ("B", None, ts(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id string, status string, ts timestamp_ntz")
    got = sorted((r.id, r.status, r.valid_from, r.valid_to, r.is_current) for r in
                 version_intervals(df, "id", "ts", ["status"], ["status"]).collect())
    assert got == [("A", "Open", ts(2024, 1, 1), ts(2024, 2, 1), False),
                   ("A", "Open", ts(2024, 3, 1), None, True),
                   ("A", "Paid", ts(2024, 2, 1), ts(2024, 3, 1), False),
                   ("B", None, ts(2024, 1, 1), None, True)]
