"""Streaming jobs over the card ledger: incremental cleaning and customer activity state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.ledger import LEDGER_TABLE, raw_ledger
from ledgerlens.plans.sqlparts import with_cleaned
from ledgerlens.session import work_path
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming.ledger_stream import latest_activity, ledger_stream, run_customer_activity, run_ledger_ingest, stored_ledger


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = raw_ledger(spark, data_dir).schema
    # As a pattern, the path may be one file or a folder of part files; a plain path must be a folder.
    return ledger_stream(spark, table_path(data_dir, LEDGER_TABLE)[:-1] + "[t]", schema)


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger through cleaning and de-duplication into a cleaned table."""
    out = work_path(spark, "stream_cleaned")
    run_ledger_ingest(_source(spark, data_dir), out, out + "_checkpoint")
    return stored_ledger(spark, out)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend state kept current from the streamed, cleaned ledger."""
    out = work_path(spark, "stream_activity")
    run_customer_activity(_source(spark, data_dir), out, out + "_checkpoint")
    return latest_activity(spark, out)


CUSTOMER_ACTIVITY_SQL = with_cleaned("""
SELECT customer_id_mask, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_spend, count(amount) AS txn_count,
  min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM cleaned WHERE customer_id_mask IS NOT NULL GROUP BY customer_id_mask
""")
