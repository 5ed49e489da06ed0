"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, with all their
columns, and the data folder for side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import near_copies, packing, secrets, toxicity
from ledgerlens.llm.tables import stored
from ledgerlens.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, stays below 0.3."""
    labels = read_table(spark, table_path(data_dir, "labels"), ["doc_id", "toxic"])
    scored = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < 0.3).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.redact_secrets(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is written and read again."""
    docs = read_table(spark, table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
