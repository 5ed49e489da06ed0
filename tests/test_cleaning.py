import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from ledgerlens.operators.cleaning import (
    clean_ledger,
    distinct_rows_of,
    cleaning_audit,
    dummy_encode,
    dummy_encode_long,
    filter_max_age,
    normalize_columns,
    tidy_columns,
)

SCHEMA = (
    "CUSTOMER_ID_MASK bigint, TXN_ID int, TXN_DATE string, POSTING_DATE string, AMOUNT double, MERCHANT_GROUP string, "
    "TXN_COUNTRY string, CREDIT_LIMIT double, MONTH_END_BAL double, MONTHLY_PAYMENT double, AGE int, "
    "CARD_TYPE string, DATE_OPENED string, TOTAL_CARDS int, RELATIONSHIP string, GENDER string, CUSTOMER_POSTCODE string"
)
TAIL = (2, "PRIMARY", "F", "1234")


def test_age_filter_drops_missing(spark):
    df = spark.createDataFrame([(0,), (120,), (121,), (None,)], "age int")
    assert sorted(r[0] for r in filter_max_age(df, 120).collect()) == [0, 120]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "A int, `a ` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_fourteen_copies_with_null_collapse(spark):
    row = (1, 1, "2014090", None, 10.0, None, "IE", 100.0, 50.0, 5.0, 30, "GOLD", "2010001")
    other = (2, 3, "2014091", "2014092", 5.0, "NA", "FR", 0.0, 10.0, 1.0, 130, "GOLD", "2010001")
    raw = spark.createDataFrame([row + TAIL] * 14 + [other + TAIL], SCHEMA)
    cleaned = clean_ledger(raw)
    assert cleaned.count() == 1
    audit = cleaning_audit(raw).first().asDict()
    assert audit == {"rows_in": 15, "dropped_age": 1, "dropped_duplicates": 13, "rows_out": 1}


def test_tokens_equal_after_cleaning_collapse(spark):
    # "NA" and "NULL" both become NULL, so these two rows become copies.
    a = (1, 1, "2014090", None, 10.0, "NA", "IE", 100.0, 50.0, 5.0, 30, "GOLD", "2010001")
    b = (1, 1, "2014090.0", None, 10.0, "NULL", "IE", 100.0, 50.0, 5.0, 30, "GOLD", "2010001")
    raw = spark.createDataFrame([a + TAIL, b + TAIL], SCHEMA)
    assert clean_ledger(raw).count() == 1


def test_jobs_shuffle_only_the_columns_they_need(spark):
    # Made-up rows; the second and third differ only in which of two columns is NULL.
    rows = [(1, 5.0, "x", "x"), (1, 5.0, "x", None), (1, 5.0, None, "x"), (1, 5.0, None, "x"), (1, 0.0, None, None), (1, -0.0, None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id_mask long, amount double, long_text string, other_text string")
    for columns in (["customer_id_mask", "amount"], ["amount"]):
        slim = distinct_rows_of(df, columns)
        plan = slim._jdf.queryExecution().executedPlan().toString()
        assert slim.columns == columns and sorted(str(r["amount"]).lstrip("-") for r in slim.collect()) == ["0.0", "5.0", "5.0", "5.0", "None"]
        assert plan.count("Exchange hashpartitioning") == 1 and "long_text" not in plan.split("Exchange hashpartitioning")[0]


def test_a_task_takes_no_more_rows_of_a_larger_ledger(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 50)
    df = spark.range(1000).selectExpr("id AS customer_id_mask", "id % 7 AS amount", "id AS other")
    df = df.unionByName(df)
    slim = distinct_rows_of(df, ["customer_id_mask", "amount"], rows=df.count())
    assert slim.rdd.getNumPartitions() == 40 and slim.count() == 1000


def test_dummy_encode_drops_first_level(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "k int, t string")
    got = {(r["k"], r["level"]): r["flag"] for r in dummy_encode_long(df, "k", "t").collect()}
    assert got == {(1, "b"): 1, (1, "c"): 0, (2, "b"): 0, (2, "c"): 0, (3, "b"): 0, (3, "c"): 0, (4, "b"): 0, (4, "c"): 1}


def test_dummy_encode_replaces_the_column(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "k int, t string")
    out = dummy_encode(df, "t")
    assert out.columns == ["k", "t_b", "t_c"]
    assert {tuple(r) for r in out.collect()} == {(1, 1, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)}
    assert dummy_encode(df, "t", drop_first=False).columns == ["k", "t_a", "t_b", "t_c"]


def test_tidy_columns_drops_empty_and_standardises(spark):
    df = spark.createDataFrame([(" Petrol", None), ("petrol", None), ("PETROL", None)], "merchant_group string, empty string")
    out = tidy_columns(df, ["merchant_group"])
    assert out.columns == ["merchant_group"]
    assert {r[0] for r in out.collect()} == {"PETROL"}
    assert out.where(F.col("merchant_group").isNull()).count() == 0
