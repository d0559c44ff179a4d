"""Streaming ingestion of extract files with Structured Streaming.

Extract files landing in a folder are read as a file stream with the
declared schema.  Each micro-batch goes through ``foreachBatch`` into an
:class:`~finmart.streaming.state.EpochStore`, which commits the batch's
changes atomically under the stream's epoch, and the stream's checkpoint
records which files were consumed.  Stopping and restarting at any point
neither loses nor doubles lines, and late lines (arriving years after their
date) are simply applied when they arrive: no watermark drops them, because
the stored state is keyed by document, not by time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.functions.money import TOTAL, usd
from finmart.functions.text import fold_trimmed, strip_spaces
from finmart.operators.currency import match_rates
from finmart.sources.contracts import LEDGER_ENTRIES, RECEIVABLES, Contract
from finmart.streaming.incremental import apply_batch, current_rows
from finmart.streaming.state import EpochStore

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.ShortType()), T.StructField("month", T.ByteType()),
    T.StructField("total_debit_usd", T.DecimalType(28, 2)), T.StructField("total_credit_usd", T.DecimalType(28, 2)),
    T.StructField("_count", T.LongType()),
])
OPEN_SCHEMA = T.StructType([
    T.StructField("_member", T.StringType()), T.StructField("_spelling", T.StringType()),
    T.StructField("open_usd", T.DecimalType(28, 2)), T.StructField("open_count", T.LongType()),
    T.StructField("_count", T.LongType()),
])


def extract_stream(spark: SparkSession, path: str, contract: Contract, files_per_batch: int | None = None) -> DataFrame:
    """New extract rows from Parquet files landing at ``path``, with the declared schema.

    ``path`` is a folder, or a pattern whose matches may be files or folders of part files.
    """
    reader = spark.readStream.schema(contract.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- ledger ----------------------------------------------------------------

def ledger_store(spark: SparkSession, root: str) -> EpochStore:
    return EpochStore(spark, root, {"versions": LEDGER_ENTRIES.schema, "aggregate": MONTHLY_SCHEMA})


def ingest_ledger(spark: SparkSession, path: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert ledger extract files into the staging ledger; returns the latest line per gl_id."""
    store = ledger_store(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_batch(store, batch, epoch, "gl_id", LEDGER_ENTRIES.columns)

    run_until_caught_up(extract_stream(spark, path, LEDGER_ENTRIES, files_per_batch), handle, checkpoint)
    return current_rows(store, "gl_id")


def monthly_contribution(rates: DataFrame):
    """A current ledger line's share of its month: converted debit and credit, one line."""
    def contribution(lines: DataFrame) -> DataFrame:
        converted = match_rates(lines.where(F.col("txn_date").isNotNull()), rates)
        return converted.select(
            F.year("txn_date").cast("smallint").alias("year"), F.month("txn_date").cast("tinyint").alias("month"),
            F.coalesce(usd(F.col("debit"), F.col("applied_rate"), "debit"), F.lit(0)).cast(TOTAL)
            .alias("total_debit_usd"),
            F.coalesce(usd(F.col("credit"), F.col("applied_rate"), "credit"), F.lit(0)).cast(TOTAL)
            .alias("total_credit_usd"),
            F.lit(1).cast("bigint").alias("_count"))
    return contribution


def stream_monthly_debit_credit(spark: SparkSession, path: str, rates: DataFrame, root: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Maintain monthly USD debit and credit over current ledger lines as extracts arrive."""
    store = ledger_store(spark, root)
    contribution = monthly_contribution(rates)

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_batch(store, batch, epoch, "gl_id", LEDGER_ENTRIES.columns, contribution,
                    ["year", "month"], ["total_debit_usd", "total_credit_usd", "_count"])

    run_until_caught_up(extract_stream(spark, path, LEDGER_ENTRIES, files_per_batch), handle, checkpoint)
    return store.read("aggregate").select("year", "month", F.col("total_debit_usd").cast(TOTAL),
                                          F.col("total_credit_usd").cast(TOTAL))


# --- receivables -------------------------------------------------------------

def open_contribution(rates: DataFrame):
    """An open receivable's share of its customer's balance (received ones contribute nothing)."""
    def contribution(rows: DataFrame) -> DataFrame:
        open_rows = rows.where(F.col("customer").isNotNull() & F.col("received_date").isNull())
        converted = match_rates(open_rows, rates)
        return converted.select(
            fold_trimmed("customer").alias("_member"), strip_spaces("customer").alias("_spelling"),
            F.coalesce(usd(F.col("amount"), F.col("applied_rate")), F.lit(0)).cast(TOTAL).alias("open_usd"),
            F.lit(1).cast("bigint").alias("open_count"), F.lit(1).cast("bigint").alias("_count"))
    return contribution


def stream_open_receivables(spark: SparkSession, path: str, rates: DataFrame, root: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Keep the outstanding receivables balance per customer current as extracts arrive."""
    store = EpochStore(spark, root, {"versions": RECEIVABLES.schema, "aggregate": OPEN_SCHEMA})
    contribution = open_contribution(rates)

    def handle(batch: DataFrame, epoch: int) -> None:
        apply_batch(store, batch, epoch, "ar_id", RECEIVABLES.columns, contribution,
                    ["_member", "_spelling"], ["open_usd", "open_count", "_count"])

    run_until_caught_up(extract_stream(spark, path, RECEIVABLES, files_per_batch), handle, checkpoint)
    per_member = store.read("aggregate").groupBy("_member").agg(
        F.min("_spelling").alias("customer"), F.sum("open_usd").cast(TOTAL).alias("open_usd"),
        F.sum("open_count").cast("bigint").alias("open_count"))
    return per_member.where(F.col("open_count") > 0).select("customer", "open_usd", "open_count")
