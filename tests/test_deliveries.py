"""Delimited extracts: columns are matched by name, and files with other columns are turned away."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finmart import jobs
from finmart.sources.contracts import PAYABLES
from finmart.sources.extracts import ColumnMismatch, read_source
from finmart.sources.storage import TableStore, scratch_dir

#: Made-up values with everything that delimited text can trip over.
ODD = ['a, "quoted" b', " spaces ", "line\nbreak", "", None, "é 漢字", "back\\slash"]
FORMAT = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@pytest.fixture(scope="module")
def rows(spark):
    made = [(f"AP{i}", v, date(2024, 1, 1 + i), None, Decimal(i) / 4, "USD", v, None, "Net 30", "a.csv", datetime(2024, 5, 1, 8, 0, i, 250)) for i, v in enumerate(ODD)]
    return spark.createDataFrame(made + made[:2], PAYABLES.schema)


def written(df, spark):
    path = scratch_dir(spark, "delivered")
    df.write.options(**FORMAT).csv(path)
    return path


def test_text_columns_are_matched_by_name(spark, rows):
    for columns in (PAYABLES.columns, PAYABLES.columns[::-1], sorted(PAYABLES.columns)):
        found = read_source(spark, written(rows.select(*columns), spark), PAYABLES, "csv")
        assert found.schema == rows.schema and found.exceptAll(rows).isEmpty() and rows.exceptAll(found).isEmpty()


def test_other_columns_stop_the_load(spark, rows):
    for wrong, missing, unknown in ((rows.withColumnRenamed("vendor", "Vendor"), ["vendor"], ["Vendor"]), (rows.drop("terms"), ["terms"], []),
                                    (rows.withColumn("extra", F.lit(1)), [], ["extra"])):
        with pytest.raises(ColumnMismatch) as problem:
            read_source(spark, written(wrong, spark), PAYABLES, "csv")
        assert (problem.value.missing, problem.value.unknown) == (missing, unknown)
    with pytest.raises(Exception, match="MALFORMED_RECORD|Malformed"):
        read_source(spark, written(rows.withColumn("amount", F.lit("ten")), spark), PAYABLES, "csv").collect()


def test_staging_reports_long_values_beside_the_table(spark, sf001, monkeypatch):
    folder = scratch_dir(spark, "known")
    monkeypatch.setattr(jobs, "scratch_dir", lambda *_: folder)
    jobs.stage_payables(spark, sf001)
    report = TableStore(spark, folder).read_table("reports", "text_lengths_payables")
    want = jobs.check_text_lengths(spark, sf001).where("table_name = 'payables'")
    assert report.count() > 0 and sorted(report.collect()) == sorted(want.collect())
