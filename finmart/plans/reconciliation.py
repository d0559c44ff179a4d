"""Which documents and budget periods differ between two silver layers, and in which columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.operators.compare import multiset_digest, row_differences
from finmart.operators.constraints import union_all
from finmart.plans.silver import SILVER_SQL
from finmart.sources.contracts import BUDGET_FORECAST, DOCUMENT_CONTRACTS

LINEAGE = ("source_file", "load_date")
PERIOD = ("fiscal_year", "quarter", "dept")


def layer_differences(stored: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """One row per document, or group of budget rows of one period and department, that differs.

    Both layers map extract names to silver tables.  Budget rows have no id: a group's
    columns are compared as a whole, repeats counted, and where they come from doesn't count.
    """
    def located(found: DataFrame, table: str, **columns: str) -> DataFrame:
        places = {"document_id": "string", "fiscal_year": "smallint", "quarter": "tinyint", "dept": "string"}
        return found.select(F.lit(table).alias("table_name"), *[
            (F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in places.items()], "difference", "changed_columns")

    reports = []
    for contract in DOCUMENT_CONTRACTS:
        compared = [c for c in stored[contract.name].columns if c not in (*LINEAGE, contract.key)]
        found = row_differences(stored[contract.name], current[contract.name], [contract.key], compared)
        reports.append(located(found, contract.dataset, document_id=contract.key))
    measures = [c for c in BUDGET_FORECAST.business_columns if c not in PERIOD]
    periods = [layer["budget_forecast"].groupBy(*PERIOD).agg(*[multiset_digest(c).alias(c) for c in measures]) for layer in (stored, current)]
    reports.append(located(row_differences(*periods, PERIOD, measures), BUDGET_FORECAST.dataset, **{c: c for c in PERIOD}))
    return union_all(reports)


def _differences_sql() -> str:
    parts = []
    for contract in DOCUMENT_CONTRACTS:
        silver, key = SILVER_SQL[contract.name], contract.key
        early = silver.replace(f"FROM {contract.name}\n", f"FROM {contract.name} WHERE extracted_at < TIMESTAMP '2026-01-01'\n")
        extra = ["debit_usd", "credit_usd"] if contract.name == "ledger_entries" else ["amount_usd"]
        columns = sorted([c for c in contract.business_columns if c != key] + extra + ["applied_rate"])
        changed = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in columns)
        parts.append(f"""
SELECT '{contract.dataset}' AS table_name, coalesce(o.{key}, n.{key}) AS document_id, NULL::SMALLINT AS fiscal_year, NULL::TINYINT AS quarter,
       NULL AS dept, CASE WHEN o.{key} IS NULL THEN 'missing' WHEN n.{key} IS NULL THEN 'surplus' ELSE 'changed' END AS difference,
       CASE WHEN o.{key} IS NULL OR n.{key} IS NULL THEN [] ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({early}) o FULL JOIN ({silver}) n ON o.{key} = n.{key}""")
    measures = sorted(c for c in BUDGET_FORECAST.business_columns if c not in PERIOD)
    lists = ", ".join(f"list_sort(list({c})) AS {c}" for c in measures)
    changed = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in measures)
    groups = "SELECT fiscal_year, quarter, dept, 1 AS one, {} FROM budget_forecast {} GROUP BY ALL"
    parts.append(f"""
SELECT 'BudgetForecast', NULL, coalesce(o.fiscal_year, n.fiscal_year), coalesce(o.quarter, n.quarter), coalesce(o.dept, n.dept),
       CASE WHEN o.one IS NULL THEN 'missing' WHEN n.one IS NULL THEN 'surplus' ELSE 'changed' END,
       CASE WHEN o.one IS NULL OR n.one IS NULL THEN [] ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END
FROM ({groups.format(lists, "WHERE extracted_at < TIMESTAMP '2026-01-01'")}) o FULL JOIN ({groups.format(lists, "")}) n
ON (o.fiscal_year, o.quarter, o.dept) IS NOT DISTINCT FROM (n.fiscal_year, n.quarter, n.dept)""")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE difference <> 'changed' OR len(changed_columns) > 0"


# A layer of what was extracted before 2026, the packaged cut, against all of it.
LAYER_DIFFERENCES_SQL = _differences_sql()
