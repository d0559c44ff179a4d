"""Default parameters of the packaged jobs.

Jobs take the load time as a parameter so that a rebuild with the same inputs
gives identical tables; the packaged jobs use a fixed load time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOAD_TS = datetime(2026, 9, 1, 0, 0, 0)
DEFAULT_AS_OF = date(2026, 6, 30)


def ts_literal(ts: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")
