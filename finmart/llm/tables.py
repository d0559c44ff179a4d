"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.sources.storage import scratch_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Layout of tables whose rows have megabytes each.  Readers hold up to 4,096 rows of a row group
#: at once, so the rows in a group are what bounds their memory.
LARGE_ROWS = {"parquet.block.row.count.limit": 4}


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop each query's shuffle files when it ends; its result is in a table by then."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, purpose: str, layout: Mapping[str, int] = MappingProxyType({})) -> DataFrame:
    """Write ``df`` to a new shared table, with the Parquet options in ``layout``, and read it back.

    The table cuts the lineage: work that a lost executor takes with it starts
    again from the table, not from the input.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    with brief_shuffles(spark):
        df.write.options(compression="zstd", **layout).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever characters its name has."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns]


def schema_with(columns: str, **types: T.DataType) -> T.StructType:
    """The schema in ``columns``, where those in ``types`` have the type given there, whatever the names inside it."""
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in T.StructType.fromDDL(columns)])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
