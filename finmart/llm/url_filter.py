"""Allowing and blocking addresses, by rules first and a trained model where none fits.

A rule names a host and the start of a path; it holds for the host's subdomains
too, and the longest fitting rule wins.  All other addresses are judged by a
logistic regression on hashed runs of characters of the host and the path, fitted
to a small table of labelled addresses.

Addresses are taken apart and judged by DataFrame functions and Spark ML
transformers alone.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Host with its subdomains and start of the path, as one text, and what to do with such addresses.
DEFAULT_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
#: At most about this many labelled addresses are used for training.
MAX_LABELLED = 100_000


def host_of(url: Column) -> Column:
    """The part after the first ``://``, ASCII letters in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Runs of characters in the host and the path; those of the host are marked, as they mean something else there."""
    def runs(text: Column, mark: str, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.char_length(text) - size + 1)
        cut = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))
        return F.when(F.char_length(text) >= size, cut).otherwise(F.array().cast("array<string>"))

    ended = F.concat(F.lit("."), host, F.lit("."))
    return F.concat(*[runs(ended, "host:", n) for n in GRAM_SIZES], *[runs(path, "path:", n) for n in GRAM_SIZES])


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the model to addresses labelled true where they are to be blocked.

    Of more than ``max_labelled`` rows, about so many are chosen by a hash of the
    address.  Rows without a label or an address don't count.  Without rows of both
    kinds there is nothing to learn and no model.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(url_col).isNotNull()).select(
        F.col(url_col).alias("url"), F.col(label_col).cast("boolean").cast("double").alias("label"))
    counts = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
    if not 0 < counts.blocked < counts.n:
        return None
    share = min(1.0, max_labelled / counts.n)
    chosen = rows.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
    features = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.01, standardization=False, maxIter=30)
    # So few rows are fitted fastest by a single task.
    examples = features.transform(chosen.coalesce(1).select("label", grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams")))
    return PipelineModel([features, regression.fit(examples)])


def judge_urls(
    pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Mapping[str, str] = DEFAULT_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """``id, host, path, rule, verdict, blocked_probability`` of every address.

    The probability is the model's, also where a rule decides.  Null addresses and
    those without ``://`` have an empty host and path: no rule fits, and with nothing
    against them they are allowed.  Repeated rows are judged alike.  Without a model, whatever no rule blocks is allowed.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = split.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("rule"), grams(F.col("host"), F.col("path")).alias("grams"))
    model = train(labelled)
    if model is None:
        judged = judged.withColumn("blocked_probability", F.lit(0.0))
    else:
        judged = model.transform(judged).withColumn("blocked_probability", F.get(vector_to_array("probability"), F.lit(1)))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when((F.col("host") != "") & (F.col("blocked_probability") >= threshold), BLOCK).otherwise(ALLOW)
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "blocked_probability")
