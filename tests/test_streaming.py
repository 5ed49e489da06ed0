import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_ledger
from ledgerlens.streaming.ledger_stream import latest_activity, ledger_stream, new_rows, run_customer_activity, run_ledger_ingest, stored_ledger


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_matches_batch_across_batches_and_restart(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "card_ledger.parquet"))
    # Split the extract by arrival into three files and deliver the newest one
    # first, more than a year ahead; one file comes a second time.
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy("extract_ts")))
    src = tmp_path / "src"
    for i in (3, 1, 2):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(src / f"part{i}"))
    files = sorted(str(p) for p in src.rglob("*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        os.link(f, flat / f"extract_{i}.parquet")
    # Repeat the first file under a new name: every row in it is a copy.
    os.link(files[0], flat / "extract_9_repeat.parquet")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream = ledger_stream(spark, str(flat), raw.schema, files_per_batch=1)
    run_ledger_ingest(stream, sink, ckpt)
    run_ledger_ingest(ledger_stream(spark, str(flat), raw.schema, files_per_batch=1), sink, ckpt)
    got = stored_ledger(spark, sink)
    assert _rows(got) == _rows(clean_ledger(raw))

    asink, ackpt = str(tmp_path / "asink"), str(tmp_path / "ackpt")
    run_customer_activity(ledger_stream(spark, str(flat), raw.schema, files_per_batch=2), asink, ackpt)
    state = {r["customer_id_mask"]: r for r in latest_activity(spark, asink).collect()}
    batch = clean_ledger(raw).where("customer_id_mask is not null").groupBy("customer_id_mask").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("s"), F.count("amount").alias("n")
    )
    for r in batch.collect():
        assert abs(state[r["customer_id_mask"]]["total_spend"] - r["s"]) < 1e-6
        assert state[r["customer_id_mask"]]["txn_count"] == r["n"]


def test_a_backlog_of_small_files_is_one_batch(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "card_ledger.parquet")).limit(400)
    raw.repartition(4).write.parquet(str(tmp_path / "src"))
    sink = str(tmp_path / "sink")
    run_ledger_ingest(ledger_stream(spark, str(tmp_path / "src"), raw.schema), sink, str(tmp_path / "ckpt"))
    assert [f for f in os.listdir(sink) if f.startswith("batch_id=")] == ["batch_id=0"]
    assert _rows(stored_ledger(spark, sink)) == _rows(clean_ledger(spark.read.parquet(str(tmp_path / "src"))))


def test_a_later_batch_is_compared_by_digests(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "card_ledger.parquet")).limit(300).cache()
    new_rows(raw.limit(200), 0, str(tmp_path)).write.parquet(f"{tmp_path}/batch_id=0")
    later = new_rows(raw, 1, str(tmp_path))
    plan = later._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "<=>" not in plan
    assert _rows(later.unionByName(spark.read.parquet(f"{tmp_path}/batch_id=0"))) == _rows(clean_ledger(raw))
