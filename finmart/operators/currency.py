"""Currency conversion to USD.

Two rate sources exist: a static table with one rate per currency, and daily
rates per weekday.  Both are reference data bounded by the number of
currencies (and, for daily rates, of days), never by the documents, so they
are broadcast to the document scan and the documents are never shuffled for
conversion.  Their size is checked before broadcasting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.money import RATE, usd
from finmart.functions.text import currency_code


class RateTableError(ValueError):
    """The rate table breaks its rules (repeated currency, missing or non-positive rate)."""


def checked_rates(rates: DataFrame) -> DataFrame:
    """Validate the static rate table and return it as (currency, rate_to_usd).

    Fails on a currency given twice (also when two spellings differ only in
    case or trailing spaces), a NULL rate or a rate not above zero.  The
    check reads one aggregated row.
    """
    stats = rates.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(currency_code("currency")).alias("codes"),
        F.count_if(F.col("currency").isNull()).alias("null_codes"),
        F.count_if(F.col("rate_to_usd").isNull()).alias("null_rates"),
        F.count_if(F.col("rate_to_usd") <= 0).alias("bad_rates"),
    ).first()
    problems = []
    if stats["null_codes"]:
        problems.append(f"{stats['null_codes']} NULL currencies")
    if stats["codes"] + (1 if stats["null_codes"] else 0) < stats["n"]:
        problems.append("a currency appears more than once")
    if stats["null_rates"]:
        problems.append(f"{stats['null_rates']} NULL rates")
    if stats["bad_rates"]:
        problems.append(f"{stats['bad_rates']} rates not above zero")
    if problems:
        raise RateTableError("invalid exchange-rate table: " + "; ".join(problems))
    return rates.select("currency", F.col("rate_to_usd").cast(RATE).alias("rate_to_usd"))


def _rate_lookup(rates: DataFrame) -> DataFrame:
    return rates.select(currency_code("currency").alias("_rate_code"),
                        F.col("rate_to_usd").cast(RATE).alias("applied_rate"))


def match_rates(df: DataFrame, rates: DataFrame, currency_col: str = "currency") -> DataFrame:
    """Inner-join the static rate: adds ``applied_rate``; unmatched rows drop out.

    Codes match ignoring case and trailing spaces; a leading space or other
    white space prevents a match, and a NULL currency never matches.
    """
    lookup = _rate_lookup(rates)
    return df.join(lookup, currency_code(currency_col) == F.col("_rate_code"), "inner").drop("_rate_code")


def unmatched_rates(df: DataFrame, rates: DataFrame, currency_col: str = "currency") -> DataFrame:
    """The rows :func:`match_rates` drops: NULL currency or no rate for it."""
    lookup = _rate_lookup(rates)
    return df.join(lookup, currency_code(currency_col) == F.col("_rate_code"), "left_anti")


def convert_currency(
    df: DataFrame, rates: DataFrame, amounts: Sequence[tuple[str, str]], currency_col: str = "currency"
) -> DataFrame:
    """Convert amounts at the static rate.

    ``amounts`` pairs an input column with its USD output column.  Each is
    ``amount x rate`` rounded per row to cents, halves away from zero; a NULL
    amount stays NULL; overflow raises.
    """
    out = match_rates(df, rates, currency_col)
    for src, dst in amounts:
        out = out.withColumn(dst, usd(F.col(src), F.col("applied_rate"), src))
    return out


def daily_rate_table(fx_daily: DataFrame) -> DataFrame:
    """Dense table of the rate in force on every day, per currency.

    For each currency, one row per day from its first to its last rate date:
    the rate of the latest ``rate_date`` on or before that day, and that
    ``rate_date``.  Columns: _rate_code, _lookup_date, rate_date, applied_rate.
    Its size is bounded by currencies x days covered, independent of documents.
    """
    rates = fx_daily.select(
        currency_code("currency").alias("_rate_code"),
        F.col("rate_date"),
        F.col("rate_to_usd").cast(RATE).alias("rate_to_usd"),
    )
    days = (
        rates.groupBy("_rate_code")
        .agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
        .select("_rate_code", F.explode(F.sequence("first", "last")).alias("_lookup_date"))
    )
    filled = days.join(
        rates.withColumnRenamed("rate_date", "_lookup_date").withColumn("_rate_date", F.col("_lookup_date")),
        ["_rate_code", "_lookup_date"],
        "left",
    )
    w = Window.partitionBy("_rate_code").orderBy("_lookup_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "_rate_code",
        "_lookup_date",
        F.last("_rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("rate_to_usd", ignorenulls=True).over(w).alias("applied_rate"),
    )


def match_daily_rates(
    df: DataFrame,
    fx_daily: DataFrame,
    date_col: str,
    currency_col: str = "currency",
    base_currency: str = "USD",
) -> DataFrame:
    """As-of join: add the latest daily rate on or before ``date_col``.

    Adds ``rate_date`` and ``applied_rate``.  The base currency has rate
    1.0000 on every date (its rate_date is the document date).  Rows with a
    NULL date, a NULL or unknown currency, or a date before the currency's
    first rate are dropped.  A date after the last rate takes the last rate.

    Implemented as two equi-joins against bounded reference tables (each
    currency's rate span, and the dense daily table clamped to it), so no
    document is compared with more than one rate row.
    """
    dense = daily_rate_table(fx_daily)
    span = fx_daily.groupBy(currency_code("currency").alias("_rate_code")).agg(
        F.min("rate_date").alias("_first_rate"), F.max("rate_date").alias("_last_rate")
    )
    code = currency_code(currency_col)
    d = F.col(date_col)
    is_base = code == F.lit(base_currency)
    base = (
        df.where(d.isNotNull() & is_base)
        .withColumn("rate_date", d)
        .withColumn("applied_rate", F.lit(1).cast(RATE))
    )
    other = (
        df.where(d.isNotNull() & code.isNotNull() & ~is_base)
        .withColumn("_rate_code", code)
        .join(span, "_rate_code", "inner")
        .where(d >= F.col("_first_rate"))
        .withColumn("_lookup_date", F.least(d, F.col("_last_rate")))
        .join(dense, ["_rate_code", "_lookup_date"], "inner")
        .drop("_rate_code", "_lookup_date", "_first_rate", "_last_rate")
    )
    return base.unionByName(other)
