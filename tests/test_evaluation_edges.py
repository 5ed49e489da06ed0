"""Edge cases of clustering evaluation and of the CSV sink, on small rows made up for the tests."""

from ledgerlens.operators.cleaning import dummy_encode_long
from ledgerlens.operators.prep import fit_levels
from ledgerlens.operators.profiling import describe_numeric, quantile_summary
from ledgerlens.plans.streams import stream_ledger_ingest

SHAPE = "customer_id_mask long, method string, segment int, pc1 double, pc2 double"


def test_ledger_stored_as_a_folder_streams(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/card_ledger.parquet").limit(200)
    raw.repartition(3).write.parquet(str(tmp_path / "card_ledger.parquet"))
    assert stream_ledger_ingest(spark, str(tmp_path)).count() > 0


def test_columns_without_values_keep_their_row(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    assert {r["column_name"]: (r["n"], r["mean"]) for r in describe_numeric(rows, ["a", "b"]).collect()} == {"a": (2, 2.0), "b": (0, None)}
    assert {r["measure"]: r["n"] for r in quantile_summary(rows, {"x": "a", "y": "b"}, [0.5]).collect()} == {"x": 2, "y": 0}


def test_every_level_gets_an_indicator(spark):
    many = spark.range(10_050).selectExpr("id", "cast(id AS string) AS level_of")
    assert len(fit_levels(many, "level_of").getOrDefault("levels")) == 10_050
    few = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "c")], "k long, c string")
    flags = {(r["k"], r["level"]): r["flag"] for r in dummy_encode_long(few, "k", "c").collect()}
    assert flags == {(k, level): int((k, level) in {(1, "b"), (4, "c")}) for k in range(1, 5) for level in "bc"}
