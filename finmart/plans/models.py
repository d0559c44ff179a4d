"""Learned measures: late-receipt risk, unusual expense claims and a cash forecast.

All three learn from the settled history and apply it to what is still open.
Learning runs on Spark: the classifier is MLlib's distributed logistic
regression, and per-party statistics are approximate-percentile sketches
aggregated partially on every task, so a party holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions.money import TOTAL, total
from finmart.functions.text import currency_code, fold, fold_trimmed
from finmart.plans.params import date_literal

# --- late receipts -------------------------------------------------------------

# Pseudo-count that pulls a customer's late rate towards the overall rate.
LATE_RATE_SMOOTHING = 10.0
NUMERIC_FEATURES = ["log_amount", "terms_days", "invoice_month", "invoice_weekday", "customer_late_rate",
                    "customer_invoices"]


def receivable_features(rows: DataFrame, history: DataFrame, in_history: bool = False) -> DataFrame:
    """Model features of receivables; customer late rates are learned from ``history`` (settled rows).

    Rows that are ``in_history`` themselves do not count in their own rate.
    """
    late = F.col("received_date") > F.col("due_date")
    overall = history.agg(F.avg(late.cast("double")).alias("_overall"))
    per_customer = history.groupBy(fold_trimmed("customer").alias("_member")).agg(
        F.sum(late.cast("double")).alias("_late"), F.count(F.lit(1)).alias("_n"))
    own = F.lit(1.0 if in_history else 0.0)
    own_late = own * F.coalesce(late.cast("double"), F.lit(0.0))
    return (
        rows.withColumn("_member", fold_trimmed("customer"))
        .join(per_customer, "_member", "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("customer_late_rate", (F.col("_late") - own_late + F.lit(LATE_RATE_SMOOTHING) * F.col("_overall")) /
                    (F.col("_n") - own + F.lit(LATE_RATE_SMOOTHING)))
        .withColumn("customer_invoices", F.col("_n") - own)
        .select(
            "*",
            F.log1p(F.when(F.col("amount_usd").isNotNull(), F.greatest(F.col("amount_usd").cast("double"), F.lit(0.0)))).alias("log_amount"),
            F.datediff("due_date", "invoice_date").cast("double").alias("terms_days"),
            F.month("invoice_date").cast("double").alias("invoice_month"),
            F.dayofweek("invoice_date").cast("double").alias("invoice_weekday"),
            F.coalesce(currency_code("currency"), F.lit("?")).alias("currency_code"),
        )
        .withColumn("customer_late_rate", F.coalesce("customer_late_rate", "_overall"))
        .withColumn("customer_invoices", F.coalesce("customer_invoices", F.lit(0.0)))
        .drop("_overall")
    )


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("invoice_date").isNotNull() & F.col("due_date").isNotNull()
                      & F.col("amount_usd").isNotNull())


@dataclass
class LateReceiptModel:
    """A fitted late-receipt classifier with the history its features were learned from."""

    pipeline: PipelineModel
    history: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(receivable_features(rows, self.history))
        p = vector_to_array("probability")[1]
        return scored.select("ar_id", "customer", "invoice_date", "due_date", "amount_usd",
                             F.round(p, 6).alias("late_probability"), (p >= 0.5).alias("predicted_late"))

    def auc(self, labelled: DataFrame) -> float:
        """Area under the ROC curve on settled rows (label: received after due)."""
        data = receivable_features(_usable(labelled).where(F.col("received_date").isNotNull()), self.history)
        data = data.withColumn("label", (F.col("received_date") > F.col("due_date")).cast("double"))
        return BinaryClassificationEvaluator(labelCol="label").evaluate(self.pipeline.transform(data))


def fit_late_receipt_model(silver_receivables: DataFrame) -> LateReceiptModel:
    """Learn P(received after due) from settled receivables."""
    history = _usable(silver_receivables).where(F.col("received_date").isNotNull())
    train = receivable_features(history, history, in_history=True).withColumn(
        "label", (F.col("received_date") > F.col("due_date")).cast("double"))
    stages = [
        StringIndexer(inputCol="currency_code", outputCol="currency_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["currency_index"], outputCols=["currency_vec"], handleInvalid="keep"),
        # A missing date or amount counts as the usual one.
        Imputer(strategy="median", inputCols=NUMERIC_FEATURES, outputCols=[f"known_{c}" for c in NUMERIC_FEATURES]),
        VectorAssembler(inputCols=[f"known_{c}" for c in NUMERIC_FEATURES], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["numeric_scaled", "currency_vec"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    return LateReceiptModel(Pipeline(stages=stages).fit(train), history)


def late_receipt_scores(silver_receivables: DataFrame) -> DataFrame:
    """Fit on settled receivables and score every open one."""
    model = fit_late_receipt_model(silver_receivables)
    return model.score(silver_receivables.where(F.col("received_date").isNull()))


# --- expense anomalies ---------------------------------------------------------

# Robust z-score above which a claim is unusual, and the scale factor that
# makes the median absolute deviation comparable to a standard deviation.
ANOMALY_Z = 3.5
MAD_SCALE = 0.6745
# The category's statistics count as much as this many claims of the employee.
CATEGORY_WEIGHT = 5.0
PERCENTILE_ACCURACY = 10_000


def _robust_stats(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    med = rows.groupBy(*keys).agg(
        F.percentile_approx("_size", 0.5, PERCENTILE_ACCURACY).alias(f"{prefix}_median"),
        F.count(F.lit(1)).alias(f"{prefix}_n"))
    dev = rows.join(med, keys).groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("_size") - F.col(f"{prefix}_median")), 0.5, PERCENTILE_ACCURACY)
        .alias(f"{prefix}_mad"))
    return med.join(dev, keys)


def expense_anomalies(silver_expense_claims: DataFrame) -> DataFrame:
    """Usual claim amount per employee and category, and claims far from it.

    Amounts have long tails, so their logarithms are compared (refunds keep their
    sign).  Typical amount = median, spread = median absolute deviation; those of the
    (employee, category) group and of the category are averaged, the group's
    weighing more the more claims it has.  A claim is unusual when its robust
    z-score ``0.6745 x (amount - typical) / spread`` exceeds 3.5 in absolute
    value.  Claims without an employee are judged by their category, those
    without a category form one of their own, and those without an amount are
    never unusual.
    """
    amount = F.col("amount_usd").cast("double")
    rows = silver_expense_claims.withColumns({
        "_employee": F.coalesce(fold_trimmed("employee_id"), F.lit("")), "_category": F.coalesce(fold("category"), F.lit("")),
        "_size": F.signum(amount) * F.log1p(F.abs(amount))})
    known = rows.where(F.col("amount_usd").isNotNull())
    group = _robust_stats(known.where("_employee <> ''"), ["_employee", "_category"], "g")
    category = _robust_stats(known, ["_category"], "c")
    joined = rows.join(group, ["_employee", "_category"], "left").join(category, ["_category"], "left")
    own = F.coalesce("g_n", F.lit(0)) / (F.coalesce("g_n", F.lit(0)) + F.lit(CATEGORY_WEIGHT))

    def blended(stat: str):
        common = F.col(f"c_{stat}")
        return own * F.coalesce(F.col(f"g_{stat}"), common) + (1 - own) * common

    typical, spread = blended("median"), blended("mad")
    z = F.lit(MAD_SCALE) * (F.col("_size") - typical) / F.when(spread > 0, spread)
    return joined.select(
        "claim_id", "employee_id", "category", "amount_usd",
        F.round(F.signum(typical) * F.expm1(F.abs(typical)), 2).cast(TOTAL).alias("typical_usd"), F.round(z, 4).alias("robust_z"),
        F.coalesce(F.abs(z) > ANOMALY_Z, F.lit(False)).alias("is_anomaly"))


# --- cash forecast -------------------------------------------------------------

# Stands for all parties together; a party's name has no leading space.
EVERYONE = " "


def remaining_delays(settled: DataFrame, waiting: DataFrame) -> DataFrame:
    """For each (_member, _age) in ``waiting``: the median ``_delay`` of settled items that took longer than that.

    ``settled`` has ``_member`` and ``_delay``.  Items are first counted by
    delay, so the comparison is between days, not between items.
    """
    counted = settled.groupBy("_member", "_delay").agg(F.count(F.lit(1)).alias("_n"))
    return waiting.distinct().join(counted, "_member").where("_delay > _age").groupBy("_member", "_age").agg(
        F.percentile("_delay", 0.5, F.col("_n")).cast("int").alias("_delay"))


def _expected_flows(silver: DataFrame, party: str, settle_col: str, as_of: date) -> DataFrame:
    start = date_literal(as_of)
    member = F.coalesce(fold_trimmed(party), F.lit(""))
    both = F.explode(F.array(member, F.lit(EVERYONE))).alias("_member")
    settled = silver.where(F.col(settle_col).isNotNull() & F.col("invoice_date").isNotNull()).select(
        both, F.datediff(settle_col, "invoice_date").alias("_delay"))
    open_rows = silver.where(F.col(settle_col).isNull()).withColumns({
        "_party": member, "_age": F.greatest(F.datediff(start, "invoice_date"), F.lit(-1))})
    aged = open_rows.where(F.col("_age").isNotNull())
    delays = remaining_delays(settled, aged.select(F.explode(F.array("_party", F.lit(EVERYONE))).alias("_member"), "_age"))
    own = delays.select(F.col("_member").alias("_party"), "_age", F.col("_delay").alias("_own"))
    common = delays.where(F.col("_member") == EVERYONE).select("_age", F.col("_delay").alias("_common"))
    expected = open_rows.join(own, ["_party", "_age"], "left").join(common, "_age", "left").withColumn(
        "_expected", F.coalesce(F.date_add("invoice_date", F.coalesce("_own", "_common")), F.col("due_date"), start))
    return expected.select(F.date_trunc("week", F.greatest("_expected", start)).cast("date").alias("week_start"), "amount_usd")


def cash_forecast(silver_payables: DataFrame, silver_receivables: DataFrame,
                  as_of: date) -> DataFrame:
    """Weekly expected cash in (open receivables) and out (open payables), in USD.

    An open item is expected after the median delay of its counterparty's
    settled items that took longer than the item has waited by ``as_of``; if
    none did, all parties' items decide.  Items without an invoice date, or
    older than anything ever settled, are expected when due, and in the first
    week if that is past or unknown.
    """
    inflow = _expected_flows(silver_receivables, "customer", "received_date", as_of).groupBy("week_start").agg(
        total(F.col("amount_usd")).alias("cash_in_usd"), F.count(F.lit(1)).cast("bigint").alias("items_in"))
    outflow = _expected_flows(silver_payables, "vendor", "paid_date", as_of).groupBy("week_start").agg(
        total(F.col("amount_usd")).alias("cash_out_usd"), F.count(F.lit(1)).cast("bigint").alias("items_out"))
    zero = F.lit(0).cast(TOTAL)
    weeks = inflow.join(outflow, "week_start", "full")
    return weeks.select(
        "week_start",
        F.coalesce("cash_in_usd", zero).alias("cash_in_usd"),
        F.coalesce("cash_out_usd", zero).alias("cash_out_usd"),
        (F.coalesce("cash_in_usd", zero) - F.coalesce("cash_out_usd", zero)).cast("decimal(29,2)").alias("net_usd"),
        F.coalesce("items_in", F.lit(0).cast("bigint")).alias("items_in"),
        F.coalesce("items_out", F.lit(0).cast("bigint")).alias("items_out"),
    )
