"""Copies of the silver layer without confidential names and free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.functions.text import fold_trimmed
from finmart.operators.constraints import union_all
from finmart.sources.contracts import BY_NAME, DOCUMENT_CONTRACTS
from finmart.sources.storage import TableStore

#: Columns that name a party, and the kind of party: equal names of one kind get equal tokens.
PARTIES = {
    "payables": {"vendor": "vendor"},
    "receivables": {"customer": "customer"},
    "expense_claims": {"employee_id": "employee", "approved_by": "employee"},
    "ledger_entries": {},
    "budget_forecast": {},
}
FREE_TEXT = ("description", "notes")
DATES = {"payables": "invoice_date", "receivables": "invoice_date", "expense_claims": "submit_date", "ledger_entries": "txn_date"}
BLOCK = 64


def token(value: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a value under ``secret``, as 32 hexadecimal digits; NULL stays NULL."""
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")), 256))
    return F.substring(F.sha2(F.concat(outer, first), 256), 1, 32)


def shareable(silver: DataFrame, name: str, secret: bytes) -> DataFrame:
    """One silver table with tokens for ids and parties, and without free text."""
    key = BY_NAME[name].key
    tokens = {column: token(fold_trimmed(column), kind, secret) for column, kind in PARTIES[name].items()}
    if key:
        tokens[key] = token(F.col(key), name, secret)
    return silver.drop(*FREE_TEXT).withColumns(tokens)


def publish_shareable_copy(silver: Mapping[str, DataFrame], store: TableStore, secret: str) -> DataFrame:
    """Write shareable copies of all silver tables to ``store`` and list the documents in them.

    The same secret gives the same tokens in every copy, so copies can be joined; without
    it, no token can be traced to a name, not even by trying all names.
    """
    if not secret or len(secret.encode()) > BLOCK:
        raise ValueError(f"the secret must have 1 to {BLOCK} bytes")
    copies = {name: store.write_then_read("silver", name, shareable(df, name, secret.encode())) for name, df in silver.items()}
    cents = lambda c: F.coalesce(c, F.lit(0).cast("decimal(18,2)"))
    rows = []
    for contract in DOCUMENT_CONTRACTS:
        party = next(iter(PARTIES[contract.name]), None)
        amount = F.col("amount_usd") if party else cents("debit_usd") - cents("credit_usd")
        rows.append(copies[contract.name].select(
            F.lit(contract.dataset).alias("table_name"), F.col(contract.key).alias("document_token"),
            (F.col(party) if party else F.lit(None).cast("string")).alias("party_token"),
            F.col(DATES[contract.name]).alias("document_date"), amount.cast("decimal(19,2)").alias("amount_usd")))
    return union_all(rows)
