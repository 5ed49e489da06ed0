import datetime as dt
import random
import re

from pyspark.sql import functions as F

from ledgerlens.functions import clip, equal_width_bin, null_tokens, ordinal_date, safe_ratio, standardize_text
from ledgerlens.functions.dates import ordinal_number
from ledgerlens.config import LEDGER_MISSING_TOKENS


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_ordinal_dates_valid(spark):
    df = _one_col(spark, ["2012092", "2003172", "2012092.0", "2012366", "2013366", " 2019001 "])
    got = [r[0] for r in df.select(ordinal_date("v")).collect()]
    assert got == [
        dt.date(2012, 4, 1),
        dt.date(2003, 6, 21),
        dt.date(2012, 4, 1),
        dt.date(2012, 12, 31),
        dt.date(2014, 1, 1),
        dt.date(2019, 1, 1),
    ]


def test_ordinal_dates_invalid_are_null(spark):
    df = _one_col(spark, [None, "0", "201292", "2012000", "2012367", "abc", "", "20191", "12345678"])
    assert [r[0] for r in df.select(ordinal_date("v")).collect()] == [None] * 9


def test_ordinal_number_matches_plain_number_rule(spark):
    # Random short texts over digits, dots, signs, spaces and letters, plus edge cases.
    rng = random.Random(5)
    alphabet = "0123456789.  +-eE x"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    values = [v for v in values if not re.fullmatch(r" *\.[0-9]* *", v)]  # ".5" is no date in any reading
    values += ["2.019001e6", "2019001.5E+0", "1e400", "5.", ".", "..", "1..2", "1.2.3", " 2019001.000 ", "2019001e0", "+2019001", "-2019001", "\t2019001", None]
    rows = _one_col(spark, values).select("v", ordinal_number("v").alias("n")).collect()

    def rule(v):
        if v is None:
            return None
        text = v.strip(" ")
        number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        return int(float(text)) if number and abs(float(text)) < 2**63 else None

    for r in rows:
        assert r["n"] == rule(r["v"]), r["v"]


def test_null_tokens_keep_other_text(spark):
    df = _one_col(spark, ["NA", " null ", "", "n/a", "None", "nan", "NaN", " Petrol", "RETAIL ", " ", None])
    got = [r[0] for r in df.select(null_tokens("v", LEDGER_MISSING_TOKENS)).collect()]
    assert got == [None, None, None, None, None, None, None, " Petrol", "RETAIL ", None, None]


def test_standardize_text(spark):
    df = _one_col(spark, [" Petrol", "petrol", "PETROL", "  travel   agent ", "   ", None])
    got = [r[0] for r in df.select(standardize_text("v")).collect()]
    assert got == ["PETROL", "PETROL", "PETROL", "TRAVEL AGENT", None, None]


def test_safe_ratio_and_clip(spark):
    df = spark.createDataFrame([(50.0, 0.0), (-50.0, 100.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, -0.5, None]
    assert [r[0] for r in df.select(clip("a", -10.0, 10.0)).collect()] == [10.0, -10.0, None]


def test_equal_width_bin_keeps_max_in_last_bin(spark):
    df = _one_col(spark, [0.0, 0.5, 1.0, None], "double")
    got = [r[0] for r in df.select(equal_width_bin("v", F.lit(0.0), F.lit(1.0), 4)).collect()]
    assert got == [1, 3, 4, None]
