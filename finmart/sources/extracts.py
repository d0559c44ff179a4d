"""Reading raw extracts with their declared schemas.

Extracts arrive as Parquet (the default) or CSV exports of the operational
systems.  Both are read with the contract's schema: Parquet fails when a
declared column is missing or cannot be read as its type.  CSV columns are matched
by name, and an unparseable value stops the load instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finmart.operators.constraints import union_all
from finmart.sources.contracts import BY_NAME, Contract


#: How delimited extracts are written: a header line, quoted text that may hold line breaks, and ``\\N`` for NULL.
TEXT_FORMAT = {
    "header": True, "nullValue": "\\N", "emptyValue": "", "escape": '"', "multiLine": True,
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS][.SSS]",
}


class ColumnMismatch(ValueError):
    """A file's columns aren't those of its dataset."""

    def __init__(self, contract: Contract, path: str, found: Sequence[str]):
        self.missing = [c for c in contract.columns if c not in found]
        self.unknown = [c for c in found if c not in contract.columns]
        super().__init__(f"{contract.name}: {path} lacks {self.missing} and has unknown columns {self.unknown}")


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names of a delimited file, or folder of such files with one header; reads the first line only."""
    return spark.read.options(**TEXT_FORMAT).csv(path).columns


def read_text(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Delimited extract rows with their declared types, whatever the order of the columns.

    Raises :class:`ColumnMismatch` unless the header names exactly the declared columns.
    Reading fails on a value that can't be read as its type, and on a folder whose
    files differ in their headers.
    """
    found = header_of(spark, path)
    if sorted(found) != sorted(contract.columns):
        raise ColumnMismatch(contract, path, found)
    schema = T.StructType([contract.schema[c] for c in found])
    return spark.read.options(**TEXT_FORMAT, mode="FAILFAST", enforceSchema=False).schema(schema).csv(path).select(*contract.columns)


def read_source(
    spark: SparkSession,
    paths: str | Sequence[str],
    contract: Contract,
    fmt: str = "parquet",
) -> DataFrame:
    """Read extract files of one dataset with its declared schema."""
    if isinstance(paths, str):
        paths = [paths]
    if fmt == "parquet":
        missing = set(contract.columns) - set(spark.read.parquet(*paths).columns)
        if missing:
            raise ValueError(f"{contract.name}: the extract lacks {', '.join(sorted(missing))}")
        return spark.read.schema(contract.schema).parquet(*paths)
    if fmt == "csv":
        return union_all(read_text(spark, path, contract) for path in paths)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_as_delivered(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Extract files with the columns and types they have; delimited files give text, ``\\N`` standing for NULL."""
    if fmt == "csv":
        return spark.read.options(**TEXT_FORMAT).csv(path)
    return spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the contract of ``name``."""
    return read_source(spark, f"{base_dir.rstrip('/')}/{name}.parquet", BY_NAME[name])


class Extracts:
    """Lazily read raw tables of one extract folder, each once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BY_NAME:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
