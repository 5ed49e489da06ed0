"""End-to-end jobs: each reads a folder of Parquet tables and returns a DataFrame.

Every job takes (spark, data_dir). Jobs that persist results write under the
session's shared checkpoint folder and return what they wrote, read back.
"""
