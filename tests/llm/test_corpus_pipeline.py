"""The whole pipeline and its stages on documents made up for the test."""

import corpus_pipeline
from tests.llm.test_toxicity import texts


def test_documents_go_through_all_stages(spark, tmp_path):
    toxic, clean = texts(60, True, 1), texts(120, False, 2)
    docs = [*toxic, *clean, clean[0], clean[1] + " ta", None, "", "the login has password: hunter2222 in it"]
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k < 60)) for k in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == columns
        seen[name] = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert len(set(seen["toxicity"]) & set(range(60))) <= 2 and set(range(60, 185)) <= set(seen["toxicity"])
    assert set(seen["toxicity"]) - set(seen["near copies"]) == {180, 181}
    assert seen["secrets"] == seen["near copies"] | {184: "the login has [secret] in it"}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(seen["secrets"])
    assert sum(r["length"] for r in packed if r["doc_id"] in (182, 183)) == 2  # an end id each
