"""Ledger jobs: cleaning, customer features and the audits of both."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CUSTOMER_KEY, CleaningConfig, FeatureConfig
from ledgerlens.operators.cleaning import cleaning_audit as audit_cleaning
from ledgerlens.operators.cleaning import clean_ledger, prepare_ledger_rows
from ledgerlens.operators.features import FEATURE_COLUMNS, FEATURE_INPUTS
from ledgerlens.operators.features import customer_features as build_customer_features
from ledgerlens.plans.sqlparts import CLEANED_LEDGER_SQL, CONVERTED_LEDGER_SQL, CUSTOMER_FEATURES_SQL
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

LEDGER_TABLE = "card_ledger"


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw card ledger as delivered."""
    return read_table(spark, table_path(data_dir, LEDGER_TABLE))


def repeated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ledger with its repeated rows, which change no smallest or largest value and save a shuffle."""
    return prepare_ledger_rows(raw_ledger(spark, data_dir))


def cleaned_ledger(
    spark: SparkSession, data_dir: str, cfg: CleaningConfig = CleaningConfig(), columns: Sequence[str] | None = None
) -> DataFrame:
    """The cleaned ledger, lazily: converted, age-filtered and de-duplicated; all columns or those that a job needs."""
    raw = raw_ledger(spark, data_dir)
    return clean_ledger(raw, cfg, columns, rows=raw.count() if columns else 0)


def customer_features_of(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig(), spending: bool = True) -> DataFrame:
    """Customer features over the cleaned ledger; as_of is read before de-duplication (same maximum).

    Only sums, counts and means of amounts depend on repeated rows. For jobs without
    `spending` the optimizer can therefore leave out the de-duplication.
    """
    raw = raw_ledger(spark, data_dir)
    cleaned = clean_ledger(raw, columns=FEATURE_INPUTS, rows=raw.count()) if spending else clean_ledger(raw)
    return build_customer_features(cleaned, cfg, as_of_source=prepare_ledger_rows(raw))


def materialized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features written once under the checkpoint folder and read back."""
    out = work_path(spark, "customers")
    write_table(customer_features_of(spark, data_dir), out)
    return read_table(spark, out)


def clean_card_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ledger, write it as a table (replacing earlier output) and return it.

    The audit of rows in, dropped for age, dropped as duplicates and rows out
    is written beside the table and logged.
    """
    out = work_path(spark, "cleaned_ledger")
    raw = raw_ledger(spark, data_dir)
    write_table(clean_ledger(raw), out)
    # The audit follows from counts: one scan of the raw ledger for rows in and
    # age drops, the written table for rows out; duplicates are the rest.
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(~F.coalesce(F.col("age") <= 120, F.lit(False))).alias("dropped_age")
    ).first()
    rows_out = read_table(spark, out).count()
    audit = {
        "rows_in": int(counts["rows_in"]),
        "dropped_age": int(counts["dropped_age"]),
        "dropped_duplicates": int(counts["rows_in"] - counts["dropped_age"] - rows_out),
        "rows_out": int(rows_out),
    }
    spark.createDataFrame([audit]).coalesce(1).write.mode("overwrite").json(out + "_audit")
    log.info("cleaning audit: %s", json.dumps(audit))
    return read_table(spark, out)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows dropped for age, surplus duplicates and rows out of the cleaning rules."""
    return audit_cleaning(raw_ledger(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer feature table, write it (replacing earlier output) and return it."""
    out = work_path(spark, "customer_features")
    write_table(customer_features_of(spark, data_dir), out)
    return read_table(spark, out).select(*FEATURE_COLUMNS)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier audit of the raw ledger: distinct codes and customers, surplus copies, largest customer."""
    raw = raw_ledger(spark, data_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("m"))
    copies = per_row.agg(
        F.sum("m").cast("bigint").alias("n_rows"), F.sum(F.col("m") - 1).cast("bigint").alias("surplus_duplicates")
    )
    per_customer = (
        raw.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY).count().agg(F.max("count").alias("mx"))
    )
    ids = raw.agg(
        F.count_distinct("txn_id").alias("n_txn_id"), F.count_distinct(CUSTOMER_KEY).alias("n_customers")
    )
    return copies.select(
        "n_rows",
        ids.select("n_txn_id").scalar().cast("bigint").alias("n_txn_id"),
        ids.select("n_customers").scalar().cast("bigint").alias("n_customers"),
        "surplus_duplicates",
        per_customer.scalar().cast("bigint").alias("txn_rows_max"),
    )


CLEAN_CARD_LEDGER_SQL = CLEANED_LEDGER_SQL

CUSTOMER_FEATURES_TABLE_SQL = CUSTOMER_FEATURES_SQL

CLEANING_AUDIT_SQL = f"""
WITH g AS (SELECT *, count(*) AS m FROM ({CONVERTED_LEDGER_SQL}) c GROUP BY ALL)
SELECT CAST(sum(m) AS BIGINT) AS rows_in,
  CAST(COALESCE(sum(m) FILTER (WHERE age IS NULL OR age > 120), 0) AS BIGINT) AS dropped_age,
  CAST(COALESCE(sum(m - 1) FILTER (WHERE age <= 120), 0) AS BIGINT) AS dropped_duplicates,
  CAST(count(*) FILTER (WHERE age <= 120) AS BIGINT) AS rows_out
FROM g
"""

KEY_AUDIT_SQL = """
WITH g AS (SELECT *, count(*) AS m FROM card_ledger GROUP BY ALL)
SELECT (SELECT CAST(sum(m) AS BIGINT) FROM g) AS n_rows,
  (SELECT count(DISTINCT txn_id) FROM card_ledger) AS n_txn_id,
  (SELECT count(DISTINCT customer_id_mask) FROM card_ledger) AS n_customers,
  (SELECT CAST(sum(m - 1) AS BIGINT) FROM g) AS surplus_duplicates,
  (SELECT max(c) FROM (SELECT count(*) AS c FROM card_ledger WHERE customer_id_mask IS NOT NULL
     GROUP BY customer_id_mask)) AS txn_rows_max
"""
