"""Shared steps of the corpus operators: tables written once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import work_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet in the shared work folder and read it back.

    Later steps start from the files, so a lost executor repeats none of the
    work before them, and several readers don't compute it several times.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
