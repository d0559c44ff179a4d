"""Analyses beyond the dashboard: exposure, terms, spending, matching, revaluation, balances and capital."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.money import DIFFERENCE, TOTAL, ratio, total, usd
from finmart.functions.text import currency_code, fold_trimmed, strip_spaces, strip_trailing
from finmart.operators.currency import match_daily_rates
from finmart.plans.dimensions import DIM_DEPARTMENT_SQL
from finmart.plans.facts import FACT_BUDGET_SQL, FACT_LEDGER_SQL, FACT_PAYABLES_SQL, FACT_RECEIVABLES_SQL
from finmart.plans.kpis import key_quarter, key_year
from finmart.plans.params import date_literal
from finmart.plans.silver import SILVER_LEDGER_SQL
from finmart.plans.staging import STAGE_PAYABLES_SQL, STAGE_RECEIVABLES_SQL

def nothing() -> Column:
    return F.lit(0).cast(TOTAL)


def count_of(condition: Column) -> Column:
    return F.count_if(condition).cast("bigint")


def currency_exposure(payables: DataFrame, receivables: DataFrame) -> DataFrame:
    """Open amounts per original currency; codes match ignoring case and spaces around them."""
    def still_open(items: DataFrame, settled: str, owed: bool) -> DataFrame:
        return items.where(F.col(settled).isNull()).select(
            F.upper(strip_spaces("currency")).alias("currency"), "amount", F.lit(owed).alias("owed"))

    items = still_open(payables, "paid_date", True).unionByName(still_open(receivables, "received_date", False))
    sums = items.groupBy("currency").agg(
        total(F.when(F.col("owed"), F.col("amount"))).alias("open_payables"),
        total(F.when(~F.col("owed"), F.col("amount"))).alias("open_receivables"),
        count_of(F.col("owed")).alias("payable_count"), count_of(~F.col("owed")).alias("receivable_count"))
    return sums.select("currency", "open_payables", "open_receivables",
                       (F.col("open_receivables") - F.col("open_payables")).cast(DIFFERENCE).alias("net_exposure"),
                       "payable_count", "receivable_count")


def payment_terms_compliance(payables: DataFrame) -> DataFrame:
    """Per vendor and terms, how many invoices were paid after their due date.

    Invoices are counted first; the spelling shown is then found over the few
    (vendor, terms) groups, so a large vendor is never gathered in one task.
    """
    judged = F.col("paid_date").isNotNull() & F.col("due_date").isNotNull()
    groups = payables.where(F.col("vendor").isNotNull()).groupBy(
        fold_trimmed("vendor").alias("_vendor"), fold_trimmed("terms").alias("_terms")).agg(
        F.min(strip_spaces("vendor")).alias("_v"), F.min(strip_spaces("terms")).alias("_t"),
        F.count(F.lit(1)).cast("bigint").alias("invoice_count"), count_of(judged).alias("paid_count"),
        count_of(judged & (F.col("paid_date") > F.col("due_date"))).alias("late_count"))
    vendors = groups.groupBy("_vendor").agg(F.min("_v").alias("vendor"))
    terms = groups.groupBy("_terms").agg(F.min("_t").alias("terms"))
    paid = F.col("paid_count")
    return groups.join(vendors, "_vendor").join(terms, "_terms", "left").select(
        "vendor", "terms", "invoice_count", "paid_count", "late_count",
        (F.col("late_count") / F.when(paid > 0, paid)).cast("double").alias("late_share"))


def department_spend_vs_budget(fact_gl: DataFrame, fact_bf: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Ledger debits of every department and quarter beside its budget."""
    def per_quarter(fact: DataFrame, day: str, spent: Column, planned: Column) -> DataFrame:
        return fact.groupBy("department_key", key_year(day).cast("smallint").alias("fiscal_year"),
                            key_quarter(day).cast("tinyint").alias("fiscal_quarter")).agg(
            total(spent).alias("_spent"), total(planned).alias("_planned"))

    sums = per_quarter(fact_gl, "transaction_date_key", F.col("debit_usd"), nothing()).unionByName(
        per_quarter(fact_bf, "budget_date_key", nothing(), F.col("budget_usd")))
    sums = sums.groupBy("department_key", "fiscal_year", "fiscal_quarter").agg(
        total(F.col("_spent")).alias("debit_usd"), total(F.col("_planned")).alias("budget_usd"))
    budget = F.col("budget_usd").cast("double")
    return sums.join(dim_department.select("department_key", "department_name"), "department_key").select(
        "department_name", "fiscal_year", "fiscal_quarter", "debit_usd", "budget_usd",
        (F.col("debit_usd") - F.col("budget_usd")).cast(DIFFERENCE).alias("difference_usd"),
        (F.lit(100.0) * F.col("debit_usd").cast("double") / F.when(budget != 0, budget)).alias("used_pct"))


def unmatched_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Lines of the larger side where debit and credit lines of a date and amount don't pair off.

    Each line is a row, with the counts of its date and amount beside it.
    """
    def side(c: str) -> Column:
        return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))

    net = side("debit_usd") - side("credit_usd")
    lines = ledger.select("gl_id", "txn_date", F.abs(net).cast("decimal(19,2)").alias("amount_usd"),
                          (net > 0).alias("is_debit")).where("amount_usd > 0")
    uneven = lines.groupBy("txn_date", "amount_usd").agg(
        count_of(F.col("is_debit")).alias("debit_lines"), count_of(~F.col("is_debit")).alias("credit_lines"),
    ).where("debit_lines <> credit_lines")
    larger = uneven.select(F.col("txn_date").alias("_date"), F.col("amount_usd").alias("_amount"),
                           (F.col("debit_lines") > F.col("credit_lines")).alias("_debit"), "debit_lines", "credit_lines")
    found = lines.join(larger, F.col("txn_date").eqNullSafe(F.col("_date")) & (F.col("amount_usd") == F.col("_amount"))
                       & (F.col("is_debit") == F.col("_debit")))
    return found.select(
        "txn_date", "amount_usd", "debit_lines", "credit_lines",
        ((F.col("debit_lines") - F.col("credit_lines")) * F.col("amount_usd")).cast(DIFFERENCE).alias("difference_usd"),
        "gl_id")


def ledger_imbalance(ledger: DataFrame) -> DataFrame:
    """One row per date and amount whose debit and credit lines don't pair off, with the ids of the larger side."""
    keys = ["txn_date", "amount_usd", "debit_lines", "credit_lines", "difference_usd"]
    return unmatched_ledger_lines(ledger).groupBy(*keys).agg(F.sort_array(F.collect_list("gl_id")).alias("gl_ids"))


def fx_revaluation(payables: DataFrame, receivables: DataFrame, fx_daily: DataFrame, as_of: date) -> DataFrame:
    """Unrealised exchange gain or loss on invoices open at ``as_of``, per side and currency."""
    day = date_literal(as_of)

    def open_at(items: DataFrame, settled: str, side: str) -> DataFrame:
        return items.where(F.col("amount").isNotNull() & (F.col("invoice_date") <= day)
                           & (F.col(settled).isNull() | (F.col(settled) > day))
                           & (currency_code("currency") != "USD")).select(
            F.lit(side).alias("side"), "currency", "invoice_date", "amount")

    items = open_at(payables, "paid_date", "payables").unionByName(open_at(receivables, "received_date", "receivables"))
    closing = fx_daily.where(F.col("rate_date") <= day).groupBy(currency_code("currency").alias("_code")).agg(
        F.min("currency").alias("_shown"), F.max_by("rate_to_usd", "rate_date").cast("decimal(10,4)").alias("closing_rate"))
    booked = match_daily_rates(items, fx_daily, "invoice_date")
    sums = booked.join(closing, currency_code("currency") == F.col("_code")).groupBy("side", "_shown", "closing_rate").agg(
        total(F.col("amount")).alias("open_amount"),
        total(usd(F.col("amount"), F.col("applied_rate"))).alias("booked_usd"),
        total(usd(F.col("amount"), F.col("closing_rate"))).alias("closing_usd"))
    rise = F.col("closing_usd") - F.col("booked_usd")
    return sums.select("side", F.col("_shown").alias("currency"), "open_amount", "closing_rate", "booked_usd", "closing_usd",
                       F.when(F.col("side") == "receivables", rise).otherwise(-rise).cast(DIFFERENCE).alias("gain_usd"))


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Opening balance, movements and closing balance of every account and month, quiet months included.

    Lines are summed per account and month first, so the running balance only
    sorts an account's months.
    """
    moved = ledger.where(F.col("txn_date").isNotNull()).groupBy(
        "account_number", F.trunc("txn_date", "month").alias("month")).agg(
        F.min(strip_trailing("account_name")).alias("_name"),
        total(F.col("debit_usd")).alias("debit_usd"), total(F.col("credit_usd")).alias("credit_usd"))
    first = moved.groupBy("account_number").agg(F.min("month").alias("_first"))
    quiet = first.crossJoin(F.broadcast(moved.agg(F.max("month").alias("_last")))).select(
        "account_number", F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("month"),
        F.lit(None).cast("string").alias("_name"), nothing().alias("debit_usd"), nothing().alias("credit_usd"))
    months = moved.unionByName(quiet).groupBy("account_number", "month").agg(
        F.min("_name").alias("_name"), total(F.col("debit_usd")).alias("debit_usd"),
        total(F.col("credit_usd")).alias("credit_usd"))
    account = Window.partitionBy("account_number")
    until = account.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("debit_usd") - F.col("credit_usd")
    return months.withColumns({
        "closing_usd": F.sum(change).over(until).cast(DIFFERENCE),
        "account_name": F.when(F.col("account_number").isNotNull(), F.min("_name").over(account)),
    }).select("account_number", "month", "account_name", (F.col("closing_usd") - change).cast(DIFFERENCE).alias("opening_usd"),
              "debit_usd", "credit_usd", "closing_usd")


def working_capital_by_month(fact_ar: DataFrame, fact_ap: DataFrame) -> DataFrame:
    """Open receivables and payables at every month end, net cash, and days to collect and to pay.

    An invoice adds its amount in its own month and takes it off in the month of
    settlement; running sums over the months give what is open, so no invoice is
    repeated for the months that it stays open.
    """
    def month_of(key: str) -> Column:
        return F.expr(f"make_date({key} div 10000, ({key} div 100) % 100, 1)")

    def changes(fact: DataFrame, settled: str, side: str) -> DataFrame:
        rows = fact.groupBy(month_of("invoice_date_key").alias("_in"), month_of(settled).alias("_out")).agg(
            total(F.col("amount_usd")).alias("_usd"))
        events = F.array(
            F.struct(F.col("_in").alias("month"), F.col("_usd").alias("open"), F.col("_usd").alias("new"), F.lit(True).alias("dated")),
            F.struct(F.greatest("_in", "_out").alias("month"), (-F.col("_usd")).cast(TOTAL).alias("open"), nothing().alias("new"),
                     F.lit(False).alias("dated")))
        events = F.when(F.col("_out").isNull(), F.slice(events, 1, 1)).otherwise(events)
        return rows.select(F.lit(side).alias("side"), F.explode(events).alias("e")).select("side", "e.*")

    every = changes(fact_ar, "received_date_key", "ar").unionByName(changes(fact_ap, "paid_date_key", "ap"))
    sums = [total(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in ("ar", "ap") for c in ("open", "new")]
    moved = every.groupBy("month").agg(*sums)
    span = every.where("dated").agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo is not null")
    months = span.select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month")).join(moved, "month", "left")
    # One row a month, whatever the number of invoices.
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    end = F.last_day("month")
    running = months.select(end.alias("month_end"), F.dayofmonth(end).alias("_days"), "ar_new", "ap_new", *[
        F.coalesce(F.sum(f"{s}_open").over(until), nothing()).cast(TOTAL).alias(f"{s}_open_usd") for s in ("ar", "ap")])
    return running.select(
        "month_end", "ar_open_usd", "ap_open_usd",
        (F.col("ar_open_usd") - F.col("ap_open_usd")).cast(DIFFERENCE).alias("net_cash_usd"),
        ratio(F.col("ar_open_usd"), F.col("ar_new"), F.col("_days")).alias("dso"),
        ratio(F.col("ap_open_usd"), F.col("ap_new"), F.col("_days")).alias("dpo"))


# --- reference SQL over the raw extracts -----------------------------------

CURRENCY_EXPOSURE_SQL = f"""
WITH i AS (
  SELECT upper(trim(currency, ' ')) AS currency, amount AS p, NULL AS r, 1 AS np, 0 AS nr
  FROM ({STAGE_PAYABLES_SQL}) WHERE paid_date IS NULL
  UNION ALL SELECT upper(trim(currency, ' ')), NULL, amount, 0, 1
  FROM ({STAGE_RECEIVABLES_SQL}) WHERE received_date IS NULL)
SELECT currency, CAST(coalesce(sum(p), 0) AS DECIMAL(28,2)) AS open_payables,
       CAST(coalesce(sum(r), 0) AS DECIMAL(28,2)) AS open_receivables,
       CAST(coalesce(sum(r), 0) - coalesce(sum(p), 0) AS DECIMAL(29,2)) AS net_exposure,
       CAST(sum(np) AS BIGINT) AS payable_count, CAST(sum(nr) AS BIGINT) AS receivable_count
FROM i GROUP BY 1
"""

PAYMENT_TERMS_COMPLIANCE_SQL = f"""
WITH s AS (SELECT *, min(trim(vendor, ' ')) OVER (PARTITION BY lower(trim(vendor, ' '))) AS v,
                  min(trim(terms, ' ')) OVER (PARTITION BY lower(trim(terms, ' '))) AS t
           FROM ({STAGE_PAYABLES_SQL}) WHERE vendor IS NOT NULL)
SELECT v AS vendor, t AS terms, count(*) AS invoice_count, count(paid_date - due_date) AS paid_count,
       count(*) FILTER (WHERE paid_date > due_date) AS late_count,
       count(*) FILTER (WHERE paid_date > due_date) / nullif(count(paid_date - due_date), 0) AS late_share
FROM s GROUP BY 1, 2
"""

DEPARTMENT_SPEND_SQL = f"""
WITH r AS (
  SELECT department_key AS k, transaction_date_key AS d, debit_usd AS s, 0 AS b FROM ({FACT_LEDGER_SQL})
  UNION ALL SELECT department_key, budget_date_key, 0, budget_usd FROM ({FACT_BUDGET_SQL})),
q AS (SELECT k, d // 10000 AS y, ((d // 100) % 100 - 1) // 3 + 1 AS qu, CAST(sum(s) AS DECIMAL(28,2)) AS s,
             CAST(sum(b) AS DECIMAL(28,2)) AS b FROM r GROUP BY ALL)
SELECT department_name, y AS fiscal_year, qu AS fiscal_quarter, s AS debit_usd, b AS budget_usd,
       CAST(s - b AS DECIMAL(29,2)) AS difference_usd, 100.0 * CAST(s AS DOUBLE) / nullif(CAST(b AS DOUBLE), 0) AS used_pct
FROM q JOIN ({DIM_DEPARTMENT_SQL}) ON k = department_key
"""

LEDGER_IMBALANCE_SQL = f"""
WITH l AS (SELECT gl_id, txn_date, coalesce(debit_usd, 0) - coalesce(credit_usd, 0) AS net FROM ({SILVER_LEDGER_SQL})),
g AS (SELECT gl_id, txn_date, net, CAST(abs(net) AS DECIMAL(19,2)) AS amount_usd,
             count(*) FILTER (WHERE net > 0) OVER p AS debit_lines, count(*) FILTER (WHERE net < 0) OVER p AS credit_lines
      FROM l WHERE net <> 0 WINDOW p AS (PARTITION BY txn_date, abs(net)))
SELECT txn_date, amount_usd, debit_lines, credit_lines,
       CAST((debit_lines - credit_lines) * amount_usd AS DECIMAL(29,2)) AS difference_usd, list_sort(list(gl_id)) AS gl_ids
FROM g WHERE debit_lines <> credit_lines AND (net > 0) = (debit_lines > credit_lines) GROUP BY ALL
"""

# Open at 2026-06-30, the packaged date.
FX_REVALUATION_SQL = f"""
WITH i AS (
  SELECT 'payables' AS side, ap_id AS id, currency, invoice_date, amount, paid_date AS settled FROM ({STAGE_PAYABLES_SQL})
  UNION ALL SELECT 'receivables', ar_id, currency, invoice_date, amount, received_date FROM ({STAGE_RECEIVABLES_SQL})),
o AS (SELECT * FROM i WHERE amount IS NOT NULL AND invoice_date <= DATE '2026-06-30'
      AND (settled IS NULL OR settled > DATE '2026-06-30') AND upper(rtrim(currency, ' ')) <> 'USD'),
c AS (SELECT currency, arg_max(rate_to_usd, rate_date) AS closing FROM fx_daily
      WHERE rate_date <= DATE '2026-06-30' GROUP BY 1),
b AS (SELECT o.side, x.currency, o.amount, x.rate_to_usd AS booked
      FROM o JOIN fx_daily x ON upper(rtrim(o.currency, ' ')) = upper(rtrim(x.currency, ' ')) AND x.rate_date <= o.invoice_date
      QUALIFY row_number() OVER (PARTITION BY o.side, o.id ORDER BY x.rate_date DESC) = 1),
s AS (SELECT side, b.currency, sum(amount) AS a, CAST(closing AS DECIMAL(10,4)) AS closing_rate,
             sum(CAST(CAST(amount AS DECIMAL(28,2)) * booked AS DECIMAL(18,2))) AS bu,
             sum(CAST(CAST(amount AS DECIMAL(28,2)) * closing AS DECIMAL(18,2))) AS cu
      FROM b JOIN c ON b.currency = c.currency GROUP BY 1, 2, 4)
SELECT side, currency, CAST(a AS DECIMAL(28,2)) AS open_amount, closing_rate, CAST(bu AS DECIMAL(28,2)) AS booked_usd,
       CAST(cu AS DECIMAL(28,2)) AS closing_usd,
       CAST(CASE side WHEN 'receivables' THEN cu - bu ELSE bu - cu END AS DECIMAL(29,2)) AS gain_usd
FROM s
"""

TRIAL_BALANCE_SQL = f"""
WITH l AS (SELECT account_number AS a, rtrim(account_name, ' ') AS n, date_trunc('month', txn_date)::DATE AS m,
                  coalesce(debit_usd, 0) AS d, coalesce(credit_usd, 0) AS c
           FROM ({SILVER_LEDGER_SQL}) WHERE txn_date IS NOT NULL),
f AS (SELECT a, min(m) AS lo, min(n) AS n FROM l GROUP BY 1),
g AS (SELECT a, n, unnest(generate_series(lo, (SELECT max(m) FROM l), INTERVAL 1 MONTH))::DATE AS m FROM f)
SELECT g.a AS account_number, g.m AS month, CASE WHEN g.a IS NOT NULL THEN g.n END AS account_name,
       CAST(coalesce(sum(d - c) FILTER (WHERE l.m < g.m), 0) AS DECIMAL(29,2)) AS opening_usd,
       CAST(coalesce(sum(d) FILTER (WHERE l.m = g.m), 0) AS DECIMAL(28,2)) AS debit_usd,
       CAST(coalesce(sum(c) FILTER (WHERE l.m = g.m), 0) AS DECIMAL(28,2)) AS credit_usd,
       CAST(sum(d - c) AS DECIMAL(29,2)) AS closing_usd
FROM g JOIN l ON l.a IS NOT DISTINCT FROM g.a AND l.m <= g.m GROUP BY g.a, g.m, g.n
"""

_DAY = "make_date({k} // 10000, ({k} // 100) % 100, {k} % 100)"

WORKING_CAPITAL_SQL = f"""
WITH i AS (
  SELECT 'ar' AS side, {_DAY.format(k='invoice_date_key')} AS d, {_DAY.format(k='received_date_key')} AS s, amount_usd AS u
  FROM ({FACT_RECEIVABLES_SQL})
  UNION ALL SELECT 'ap', {_DAY.format(k='invoice_date_key')}, {_DAY.format(k='paid_date_key')}, amount_usd
  FROM ({FACT_PAYABLES_SQL})),
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(d)), max(d), INTERVAL 1 MONTH))::DATE) AS month_end FROM i),
t AS (SELECT month_end,
        CAST(coalesce(sum(u) FILTER (WHERE side = 'ar' AND (s IS NULL OR s > month_end)), 0) AS DECIMAL(28,2)) AS ro,
        CAST(coalesce(sum(u) FILTER (WHERE side = 'ap' AND (s IS NULL OR s > month_end)), 0) AS DECIMAL(28,2)) AS po,
        CAST(sum(u) FILTER (WHERE side = 'ar' AND last_day(d) = month_end) AS DOUBLE) AS rn,
        CAST(sum(u) FILTER (WHERE side = 'ap' AND last_day(d) = month_end) AS DOUBLE) AS pn
      FROM m JOIN i ON d <= month_end GROUP BY 1)
SELECT month_end, ro AS ar_open_usd, po AS ap_open_usd, CAST(ro - po AS DECIMAL(29,2)) AS net_cash_usd,
       round(CAST(ro AS DOUBLE) / nullif(rn, 0) * day(month_end), 2) AS dso,
       round(CAST(po AS DOUBLE) / nullif(pn, 0) * day(month_end), 2) AS dpo
FROM t
"""
