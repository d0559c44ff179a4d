"""Expected spending of each department for recent and coming quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.plans.kpis import key_quarter, key_year

#: How far a department's own median may move its prediction from the common level, so
#: that a single wrong actual can't shift a prediction by a tenth.
OWN_LEVEL = 0.04
#: With so many closed quarters, a prediction also keeps within the middle half of the
#: department's own shares, which one wrong actual hardly moves.
ENOUGH_QUARTERS = 8
SHOWN_CLOSED_QUARTERS = 4
PERCENTILE_ACCURACY = 10_000


def year_end_outlook(fact_bf: DataFrame) -> DataFrame:
    """Predicted actuals per department for the last four closed quarters and all later ones.

    A quarter is closed once any department has an actual for it.  The prediction
    is the quarter's budget times the usual share of budgets that was spent: the
    median over all departments and earlier quarters, moved a little by the
    department's own median, and as far as needed to be usual for a department that
    has enough closed quarters.  Without any history the budget itself is expected.
    """
    year, quarter = key_year("budget_date_key"), key_quarter("budget_date_key")
    rows = fact_bf.select("department_key", "department_name", year.cast("smallint").alias("fiscal_year"),
                          quarter.cast("tinyint").alias("fiscal_quarter"), "budget_usd", "actual_usd",
                          (year * 4 + quarter).cast("int").alias("_at"))
    closed = rows.where(F.col("actual_usd").isNotNull()).select("_at").distinct()
    start = closed.orderBy(F.desc("_at")).limit(SHOWN_CLOSED_QUARTERS).agg(
        F.coalesce(F.min("_at"), F.lit(0)).alias("_start"))
    shown = rows.crossJoin(F.broadcast(start)).where("_at >= _start").join(
        closed.select("_at", F.lit(True).alias("_closed")), "_at", "left")
    # A row of history serves every shown quarter after its own.
    quarters = shown.agg(F.collect_set("_at").alias("_shown"))
    history = rows.where((F.col("budget_usd") > 0) & F.col("actual_usd").isNotNull()).crossJoin(F.broadcast(quarters)).select(
        "department_key", (F.col("actual_usd") / F.col("budget_usd")).cast("double").alias("_spent"),
        F.explode(F.filter("_shown", lambda q: q > F.col("_at"))).alias("_at"))
    usual = F.percentile_approx("_spent", 0.5, PERCENTILE_ACCURACY)
    common = history.groupBy("_at").agg(usual.alias("_common"))
    own = history.groupBy("_at", "department_key").agg(
        usual.alias("_own"), F.percentile_approx("_spent", [0.25, 0.75], PERCENTILE_ACCURACY).alias("_middle"), F.count("_spent").alias("_quarters"))
    level = F.when(F.col("_common") > 0, F.col("_own") / F.col("_common"))
    level = F.greatest(F.lit(1 - OWN_LEVEL), F.least(F.lit(1 + OWN_LEVEL), F.coalesce(level, F.lit(1.0))))
    share = F.coalesce("_common", F.lit(1.0)) * level
    usual_here = F.greatest(F.col("_middle")[0], F.least(F.col("_middle")[1], share))
    expected = F.col("budget_usd").cast("double") * F.when(F.col("_quarters") >= ENOUGH_QUARTERS, usual_here).otherwise(share)
    return shown.join(common, "_at", "left").join(own, ["_at", "department_key"], "left").select(
        "department_name", "fiscal_year", "fiscal_quarter", "budget_usd",
        F.coalesce("_closed", F.lit(False)).alias("is_closed"), expected.alias("expected_usd"))
