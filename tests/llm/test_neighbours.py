"""Nearest vectors against brute force on small made-up vectors."""

import numpy as np

from ledgerlens.llm.neighbours import nearest


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0.5) for i, v in vectors]


SHAPE = "vec_id long, embedding array<float>, vector string, score double"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(2000, 32)).astype(np.float32)
    base[500:700] = base[3]  # one vector holds a tenth of the rows
    base[800:1000] = base[:200] + 0.05 * rng.normal(size=(200, 32))
    got = nearest(spark.createDataFrame(rows_of(enumerate(base)), SHAPE), "vec_id % 20 = 0").toPandas()
    assert len(got) == 500 and got.groupby("query_id")["rank"].apply(lambda r: sorted(r) == [1, 2, 3, 4, 5]).all()
    wide = base.astype(np.float64)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for query, own in got.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(len(score)), -np.round(score, 12)))[:5]
        own = own.sort_values("rank")
        assert np.allclose(own["score"], score[own["vec_id"]]) and (np.diff(own["score"]) <= 1e-12).all()
        hits += len(set(best) & set(own["vec_id"]))
        if query == 600:
            assert own["vec_id"].tolist() == [3, 500, 501, 502, 503]
    assert hits >= 0.9 * 500


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, [1, 0]), (20, None), (40, [0, 0]), (60, [1, None]), (80, [nan, 1]), (100, [inf, 1]), (120, []), (1, [2, 0]), (2, [0, 1]), (140, [1, 2, 3]), (160, [3e38, 3e38])]
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 6)) for r in nearest(spark.createDataFrame(rows_of(odd), SHAPE), "vec_id % 20 = 0").collect()}
    assert got == {(0, 1): (1, 1.0), (0, 2): (160, 0.707107), (0, 3): (2, 0.0), (160, 1): (0, 0.707107), (160, 2): (1, 0.707107), (160, 3): (2, 0.707107)}
    assert nearest(spark.createDataFrame([], SHAPE), "vec_id % 20 = 0").count() == 0


def test_few_vectors_are_all_compared(spark):
    """Five vectors that point away from the query are its five nearest ones all the same."""
    rng = np.random.default_rng(3)
    query = rng.normal(size=32)
    others = -query + 0.1 * rng.normal(size=(5, 32))
    many = rng.normal(size=(300, 8))  # of another length, with full results
    rows = rows_of([(0, query), *enumerate(others, 1), *enumerate(many, 20)])
    got = nearest(spark.createDataFrame(rows, SHAPE), "vec_id % 20 = 0").toPandas()
    assert set(got.loc[got["query_id"] == 0, "vec_id"]) == {1, 2, 3, 4, 5}
    assert (got.groupby("query_id").size() == 5).all() and got["query_id"].nunique() == 16


def test_parallel_vectors_tie(spark):
    rng = np.random.default_rng(5)
    one = rng.normal(size=16)
    rows = rows_of([(k, one * (k + 1) * 0.37) for k in range(60)])
    got = nearest(spark.createDataFrame(rows, SHAPE), "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4, 0, 1, 2, 3, 4]
