"""Layered table storage on the cluster's shared file system.

A warehouse lives under one root folder with a sub-folder per layer
(``staging``, ``silver``, ``dw``, plus ``reports`` for profiling and check
results; ``current`` and ``changes`` hold what incremental loads merge) and one
Parquet table per name.  Every
build writes to a folder of its own and is recorded when it is complete;
readers open the last complete build, so a build that fails leaves the
previous one in place.

Scratch data (checkpoints, stream state, fresh query results) goes under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session may
go without one; it uses a folder inside ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "silver", "dw", "reports", "current", "changes")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from its configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


class TableStore:
    """Parquet tables in layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def write_table(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))

    def read_table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def write_then_read(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` and continue from the stored table (cuts the lineage)."""
        self.write_table(df, layer, name)
        return self.read_table(layer, name)


def record_build(spark: SparkSession, root: str, build: str) -> None:
    """Make the complete ``build`` the current one of the warehouse at ``root``."""
    line = json.dumps({"number": len(_builds(spark, root)) + 1, "path": build})
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{root.rstrip('/')}/_builds")


def has_build(spark: SparkSession, root: str) -> bool:
    """Whether a complete build is at ``root``."""
    return bool(_builds(spark, root))


def current_build(spark: SparkSession, root: str) -> str:
    """Folder of the last complete build at ``root``."""
    builds = _builds(spark, root)
    if not builds:
        raise FileNotFoundError(f"no complete build at {root}")
    return max(builds, key=lambda b: b["number"])["path"]


def _builds(spark: SparkSession, root: str) -> list[dict]:
    try:
        return [json.loads(r.value) for r in spark.read.text(f"{root.rstrip('/')}/_builds").collect()]  # one line per build
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
