"""Centroid clusters against plain k-means in Python integers."""

import hashlib
import math

import numpy as np

from ledgerlens.llm.centroids import centroid_clusters, clustered_embeddings, nearest_centroids, whole_vectors


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))


def test_nearest_centroid_equals_a_full_search():
    rng = np.random.default_rng(3)
    for dims, many, spread in [(1, 1, 5), (1, 7, 4), (3, 9, 3), (8, 20, 2), (64, 16, 9), (5, 40, 1 << 27)]:
        vectors, centroids = rng.integers(-spread, spread, (300, dims)), rng.integers(-spread, spread, (many, dims))
        centroids[-1] = centroids[0]  # a tie for every vector
        number, distance = nearest_centroids(vectors, centroids)
        assert [(d, k) for d, k in zip(distance.tolist(), number.tolist())] == [nearest(v, centroids.tolist()) for v in vectors.tolist()]


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1e300, 0.0]), (7, [-0.01, 0.5]), (7, [-0.01, 0.5]), (None, [3.0, 3.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string")
    kept = whole_vectors(frame, 2, 64)
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, [-1, 32]), (7, [-1, 32]), (None, [192, 192])]
    found, centroids = centroid_clusters(kept, [[0, 0], [200, 200], [-5000, 0]], 2)
    assert centroids.tolist() == [[-1, 32], [192, 192], [-5000, 0]]  # the last one has no vectors
    assert sorted(map(tuple, found.collect()), key=str) == [(7, 0, 0), (7, 0, 0), (None, 1, 0)]
    assert centroid_clusters(kept.limit(0), [], 2)[0].collect() == []


def test_clustered_embeddings_equal_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(4)
    table = [(k, [float(x) for x in np.float32(rng.normal(k % 5, 0.3, 64))]) for k in range(400)] + [(400, None), (401, [1.0] * 63)]
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = {k: [math.floor(64 * x) for x in v] for k, v in table[:400]}
    ranked = sorted(vectors, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centroids = [vectors[k] for k in ranked[:16]]
    for _ in range(3):
        groups = [[] for _ in centroids]
        for v in vectors.values():
            groups[nearest(v, centroids)[1]].append(v)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    want = {k: nearest(v, centroids) for k, v in vectors.items()}
    got = clustered_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in got} == want
    for row in got:
        assert row["inertia"] == sum(d for d, _ in want.values())
        assert row["cluster_inertia"] == sum(d for d, k in want.values() if k == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()
