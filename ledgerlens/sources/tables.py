"""Parquet scans and overwriting sinks for stage outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet table; a column list is projected so the scan reads only those columns."""
    df = spark.read.parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> str:
    """Write a DataFrame as Parquet, replacing any earlier output at that path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
