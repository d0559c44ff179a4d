"""Checking delivered extract files against the declared types, precision and lengths.

Files may be typed or delimited text; both are judged by the same rules, so a
value's verdict does not depend on how it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.sources.contracts import EXTRACT_CONTRACTS, Contract

#: Smallest and largest value of whole-number columns in the source system.
WHOLE_NUMBERS = {"account_number": (-(1 << 31), (1 << 31) - 1), "fiscal_year": (-(1 << 15), (1 << 15) - 1), "quarter": (0, 255)}
#: Money as text: at most 16 digits before the point and 2 after it, zeros at either end aside.
MONEY = r"^[+-]?0*([0-9]{1,16}(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)$"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE = r"^[+-]?[0-9]+$"


def fits(name: str, delivered: T.DataType, declared: T.DataType, max_length: int | None) -> Column:
    """Whether a value that is not NULL has its column's declared type and length."""
    c, is_text = F.col(name), isinstance(delivered, T.StringType)
    if isinstance(declared, T.StringType):
        return F.length(c.cast("string")) <= max_length if max_length else F.lit(True)
    if isinstance(declared, T.DateType):
        return c.rlike(DAY) & c.try_cast("date").isNotNull() if is_text else c.try_cast("date").isNotNull()
    if isinstance(declared, T.DecimalType):
        if is_text:
            return c.rlike(MONEY)
        value = c.try_cast("decimal(38,10)")
        return value.isNotNull() & (value == F.round(value, 2)) & (F.abs(value) < F.lit(10 ** 16))
    if name in WHOLE_NUMBERS:
        value = c.try_cast("decimal(38,10)")
        whole = c.rlike(WHOLE) if is_text else value == F.floor(value)
        return value.isNotNull() & whole & value.between(*WHOLE_NUMBERS[name])
    return c.try_cast(declared).isNotNull()


def judged(raw: DataFrame, contract: Contract) -> DataFrame:
    """The rows of ``raw`` with ``bad_columns``: the columns whose values don't fit.

    Raises when a declared column is missing.
    """
    missing = set(contract.columns) - set(raw.columns)
    if missing:
        raise ValueError(f"{contract.name}: the extract lacks {', '.join(sorted(missing))}")
    verdicts = []
    for f in contract.schema.fields:
        good = F.coalesce(fits(f.name, raw.schema[f.name].dataType, f.dataType, contract.max_lengths.get(f.name)), F.lit(False))
        absent = F.col(f.name).isNull()
        bad = (absent | ~good) if f.name == contract.key else (~absent & ~good)
        verdicts.append(F.when(bad, F.lit(f.name)))
    return raw.withColumn("bad_columns", F.filter(F.array(*verdicts), lambda name: name.isNotNull()))


def file_report(rows: DataFrame, contract: Contract) -> DataFrame:
    """Per file of :func:`judged` rows: all rows, rows that don't fit, and values that don't."""
    bad = F.size("bad_columns")
    return rows.groupBy(F.lit(contract.name).alias("table_name"), "source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), F.count_if(bad > 0).cast("bigint").alias("bad_rows"),
        F.sum(bad).cast("bigint").alias("bad_values"))


# --- reference SQL over the raw extracts -----------------------------------

def _typed_file_sql(contract: Contract) -> str:
    """Typed files can only break lengths, the quarter's range and the id's presence."""
    broken = [f"coalesce(length({c}) > {n}, false)::INT" for c, n in contract.max_lengths.items()]
    broken += [f"({contract.key} IS NULL)::INT"] if contract.key else ["coalesce(quarter NOT BETWEEN 0 AND 255, false)::INT"]
    return (f"SELECT '{contract.name}' AS table_name, source_file, count(*) AS row_count, count(*) FILTER (WHERE n > 0) AS bad_rows, "
            f"CAST(sum(n) AS BIGINT) AS bad_values FROM (SELECT source_file, {' + '.join(broken)} AS n FROM {contract.name}) GROUP BY 2")


VALIDATE_FILES_SQL = " UNION ALL ".join(_typed_file_sql(c) for c in EXTRACT_CONTRACTS)
