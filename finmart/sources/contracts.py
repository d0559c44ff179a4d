"""Declared schemas of the five finance extracts and the two rate tables.

A *contract* ties a dataset to its Spark schema, its document key, the
maximum text lengths of the source system and the dataset's name in the
warehouse.  Extracts are read with these schemas, never inferred, so a file
whose columns do not fit fails the read instead of loading wrong types.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Contract:
    """Schema and rules of one raw extract."""

    name: str                      # extract table name, e.g. "payables"
    dataset: str                   # warehouse dataset name, e.g. "AccountsPayable"
    schema: T.StructType           # columns as delivered, including extracted_at
    key: str | None                # document id column; None when there is no key
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def business_columns(self) -> list[str]:
        """Columns that describe the document, without load lineage."""
        return [c for c in self.columns if c not in ("source_file", "extracted_at")]


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``"name type, ..."`` without needing a Spark session."""
    fields = []
    for name, typ in re.findall(r"(\w+)\s+(\w+(?:\(\d+,\d+\))?)", spec):
        dec = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        dtype = T.DecimalType(int(dec.group(1)), int(dec.group(2))) if dec else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


PAYABLES = Contract(
    name="payables",
    dataset="AccountsPayable",
    schema=_schema(
        "ap_id string, vendor string, invoice_date date, due_date date, amount decimal(18,2), "
        "currency string, status string, paid_date date, terms string, source_file string, "
        "extracted_at timestamp_ntz"
    ),
    key="ap_id",
    # declared column lengths of the source system
    max_lengths={"ap_id": 20, "vendor": 50, "currency": 3, "status": 10, "terms": 10},
)

RECEIVABLES = Contract(
    name="receivables",
    dataset="AccountsReceivable",
    schema=_schema(
        "ar_id string, customer string, invoice_date date, due_date date, amount decimal(18,2), "
        "currency string, status string, received_date date, terms string, source_file string, "
        "extracted_at timestamp_ntz"
    ),
    key="ar_id",
    # declared column lengths of the source system
    max_lengths={"ar_id": 10, "customer": 50, "currency": 3, "status": 10, "terms": 10},
)

EXPENSE_CLAIMS = Contract(
    name="expense_claims",
    dataset="ExpenseClaims",
    schema=_schema(
        "claim_id string, employee_id string, submit_date date, category string, "
        "description string, amount decimal(18,2), currency string, status string, "
        "approved_by string, pay_date date, source_file string, extracted_at timestamp_ntz"
    ),
    key="claim_id",
    # declared column lengths of the source system
    max_lengths={
        "claim_id": 10, "employee_id": 10, "category": 20, "description": 50,
        "currency": 3, "status": 15, "approved_by": 10,
    },
)

LEDGER_ENTRIES = Contract(
    name="ledger_entries",
    dataset="GeneralLedger",
    schema=_schema(
        "gl_id string, txn_date date, account_number int, account_name string, "
        "debit decimal(18,2), credit decimal(18,2), dept string, cost_center string, "
        "description string, currency string, source_file string, extracted_at timestamp_ntz"
    ),
    key="gl_id",
    # declared column lengths of the source system
    max_lengths={
        "gl_id": 10, "account_name": 30, "dept": 20, "cost_center": 10,
        "description": 50, "currency": 3,
    },
)

BUDGET_FORECAST = Contract(
    name="budget_forecast",
    dataset="BudgetForecast",
    schema=_schema(
        "fiscal_year smallint, dept string, quarter tinyint, budget_usd decimal(18,2), "
        "forecast_usd decimal(18,2), actual_usd decimal(18,2), variance_usd decimal(18,2), "
        "notes string, source_file string, extracted_at timestamp_ntz"
    ),
    key=None,
    # declared column lengths of the source system
    max_lengths={"dept": 20, "notes": 200},
)

FX_RATES = Contract(
    name="fx_rates",
    dataset="ExchangeRate",
    schema=_schema("currency string, rate_to_usd decimal(10,4)"),
    key="currency",
)

FX_DAILY = Contract(
    name="fx_daily",
    dataset="ExchangeRateDaily",
    schema=_schema("currency string, rate_date date, rate_to_usd decimal(10,4)"),
    key=None,
)

DOCUMENT_CONTRACTS = (PAYABLES, RECEIVABLES, EXPENSE_CLAIMS, LEDGER_ENTRIES)
EXTRACT_CONTRACTS = (PAYABLES, RECEIVABLES, EXPENSE_CLAIMS, LEDGER_ENTRIES, BUDGET_FORECAST)
ALL_CONTRACTS = EXTRACT_CONTRACTS + (FX_RATES, FX_DAILY)
BY_NAME = {c.name: c for c in ALL_CONTRACTS}

# Schema of the data-quality log kept in the silver layer.
QUALITY_LOG_SCHEMA = _schema(
    "log_id bigint, table_name string, issue_type string, description string, "
    "affected_rows bigint, detected_date timestamp_ntz"
)
