"""Streaming ingest of ledger extracts: clean, drop repeats, store exactly once, keep customer state.

Each batch drops the rows that it or an earlier batch already holds, however
late they arrive. All copies of a row carry the same extract_ts, so only stored
rows of the batch's own extract times are compared. A batch writes its own folder,
and a replay after a stop overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.config import CUSTOMER_KEY
from ledgerlens.operators.cleaning import prepare_ledger_rows, row_digest

#: Size in bytes of the files that one batch takes.
BATCH_BYTES = 2**30


def ledger_stream(spark: SparkSession, source_dir: str, schema: StructType, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ledger extracts in a folder, read as a stream with a declared schema.

    A batch takes the files that have arrived, up to BATCH_BYTES, or `files_per_batch` of them. Each
    batch is compared with the stored rows of its extract times, so a backlog of
    many small files should not become as many batches.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option("pathGlobFilter", pattern).option(*limit).parquet(source_dir)


def new_rows(batch: DataFrame, batch_id: int, stored: str) -> DataFrame:
    """Cleaned distinct rows of a batch that no earlier batch stored."""
    rows = prepare_ledger_rows(batch)
    if not batch_id:
        return rows.distinct()
    first, last = batch.agg(F.min("extract_ts"), F.max("extract_ts")).first()
    earlier = batch.sparkSession.read.schema(StructType([*rows.schema, StructField("batch_id", LongType())])).parquet(stored)
    moment = lambda value: F.lit(value).cast(batch.schema["extract_ts"].dataType)
    same_time = F.col("extract_ts").between(moment(first), moment(last))
    known = earlier.where((F.col("batch_id") < batch_id) & same_time).select(rows.columns)
    fresh = rows.distinct()
    # Of the stored rows only digests move, as they may be many times those of the batch.
    fresh = fresh.select("*", *row_digest(fresh)).join(known.select(*row_digest(known)), ["_first", "_second"], "left_anti")
    return fresh.select(rows.columns)


def run_ledger_ingest(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Store new cleaned rows of every batch under batch_id=N; processes what is available, then stops."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new_rows(batch, batch_id, sink).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stored_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that the ingest has stored."""
    return spark.read.parquet(sink).drop("batch_id")


def customer_activity(clean: DataFrame) -> DataFrame:
    """Spend aggregates per customer."""
    return (
        clean.where(F.col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("amount").alias("total_spend"),
            F.count("amount").alias("txn_count"),
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
        )
    )


def run_customer_activity(raw: DataFrame, sink: str, checkpoint: str) -> None:
    """Store every batch's new rows and their aggregates per customer."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = f"{sink}/rows/batch_id={batch_id}"
        new_rows(batch, batch_id, f"{sink}/rows").write.mode("overwrite").parquet(rows)
        customer_activity(batch.sparkSession.read.parquet(rows)).write.mode("overwrite").parquet(f"{sink}/activity/batch_id={batch_id}")

    raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def latest_activity(spark: SparkSession, sink: str) -> DataFrame:
    """Current state per customer: the aggregates of all batches merged."""
    return spark.read.parquet(f"{sink}/activity").groupBy(CUSTOMER_KEY).agg(
        F.coalesce(F.sum("total_spend"), F.lit(0.0)).cast("double").alias("total_spend"),
        F.sum("txn_count").alias("txn_count"),
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("last_txn_date").alias("last_txn_date"),
    )
