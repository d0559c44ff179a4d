"""Calendar expressions: date keys and the attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer of a date; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def checked_quarter(c: str | Column, what: str = "quarter") -> Column:
    """The quarter number; raises when it lies outside 1 to 4 (NULL passes)."""
    q = _col(c)
    return F.when(q.isNull() | q.between(1, 4), q.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} outside 1 to 4: "), q.cast("string"))).cast("int")
    )


def quarter_start(year: str | Column, quarter: str | Column) -> Column:
    """First day of a fiscal quarter (fiscal years equal calendar years).

    Raises on a quarter outside 1 to 4; NULL year or quarter gives NULL.
    """
    q = checked_quarter(quarter)
    return F.make_date(_col(year).cast("int"), q * 3 - 2, F.lit(1))


def working_day_number(c: str | Column) -> Column:
    """How many days from Monday to Friday lie between a fixed Monday and a date, both included.

    The difference of two dates' numbers is the number of working days after the
    first, up to and including the second.
    """
    days = F.datediff(_col(c), F.lit("1970-01-05").cast("date"))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))).cast("int")


def calendar_attributes(full_date: str | Column) -> list[Column]:
    """The date dimension's columns for one day (without ``load_date``)."""
    d = _col(full_date)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("tinyint").alias("day_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).cast("tinyint").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter_number"),
        F.year(d).cast("smallint").alias("year_number"),
        F.quarter(d).cast("tinyint").alias("fiscal_quarter"),
        F.year(d).cast("smallint").alias("fiscal_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]
