"""ledgerlens: card-transaction ledger analytics on Spark.

Operators take and return DataFrames; plans wire them into end-to-end jobs
that read a folder of Parquet tables and write their results next to the
session's checkpoint folder.
"""

__version__ = "0.1.0"
