"""Exactly-once state for ``foreachBatch`` streaming sinks.

A micro-batch may be replayed after a restart (its output was written but the
stream's checkpoint did not record it).  :class:`EpochStore` makes each batch
atomic and idempotent: the batch writes every table it changes to fresh
folders, then appends one commit line naming the epoch and those folders.
Readers open, for each table, its last version and the parts added since; a batch whose epoch is already
committed is skipped; a batch that failed before its commit line left nothing
visible.  All folders live under one root on the shared file system.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EpochStore:
    """Tables whose versions advance together, one commit per streaming epoch."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def _commits(self) -> list[dict]:
        try:
            lines = self.spark.read.text(f"{self.root}/_commits").collect()  # one line per committed epoch
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((json.loads(r.value) for r in lines), key=lambda c: c["epoch"])

    def last_epoch(self) -> int:
        commits = self._commits()
        return commits[-1]["epoch"] if commits else -1

    def parts(self, name: str) -> list[str]:
        """Folders that hold the table as of the last commit."""
        paths: list[str] = []
        for commit in self._commits():
            paths = commit["replaced"].get(name, paths) + commit["added"].get(name, [])
        return paths

    def read(self, name: str) -> DataFrame:
        """The table as of the last commit (all its appended parts)."""
        paths = self.parts(name)
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def commit(self, epoch: int, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None) -> None:
        """Record ``epoch``: ``replace`` tables get a new version, ``append`` tables a new part.

        A committed epoch is skipped.
        """
        if epoch <= self.last_epoch():
            return
        written = {"epoch": epoch, "replaced": {}, "added": {}}
        for mode, tables in (("replaced", replace or {}), ("added", append or {})):
            for name, df in tables.items():
                path = f"{self.root}/{name}/epoch-{epoch:09d}-{uuid.uuid4().hex[:8]}"
                typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields])
                typed.write.mode("errorifexists").parquet(path)
                written[mode][name] = [path]
        line = json.dumps(written)
        self.spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(
            f"{self.root}/_commits")
