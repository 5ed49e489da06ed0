"""Clustering of vectors around centroids, with the threshold algorithm for the nearest one.

For every dimension the centroids are sorted by their value. A vector enters each of
these lists at its own value and walks outward, one centroid a step; a centroid that
turns up anywhere gets its exact distance. A centroid that hasn't turned up yet is, in
every dimension, at least as far away as that walk has come. Once the distances
reached sum up to more than the best exact distance, no other centroid can be nearest,
nor as near with a smaller number.

Vectors are turned into integers first, so distances, sums and means are exact and
don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

FAR = np.iinfo(np.int64).max
#: Vectors whose centroids are looked up together.
BLOCK = 4096


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each integer vector's nearest centroid; the smaller number wins ties."""
    many, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # One place more at both ends, where a walk stops.
    ranked = np.pad(np.take_along_axis(centroids, order, 0), ((1, 1), (0, 0)))
    order = np.pad(order, ((1, 1), (0, 0)))
    column = np.arange(dims)
    right = 1 + np.stack([np.searchsorted(ranked[1:-1, d], vectors[:, d]) for d in column], 1)
    left = right - 1
    best, number = np.full(len(vectors), FAR), np.zeros(len(vectors), np.int64)
    seen = np.zeros((len(vectors), many), bool)
    live = np.arange(len(vectors))
    while len(live):
        own, low, high = vectors[live], left[live], right[live]
        down = np.where(low > 0, own - ranked[low, column], FAR)
        up = np.where(high <= many, ranked[high, column] - own, FAR)
        rising = up <= down
        met = np.zeros((len(live), many), bool)
        met[np.arange(len(live))[:, None], order[np.where(rising, high, low), column]] = True
        right[live], left[live] = high + rising, low - ~rising
        fresh = met & ~seen[live]
        seen[live] |= met
        for k in np.flatnonzero(fresh.any(axis=0)).tolist():
            rows = np.flatnonzero(fresh[:, k])
            gaps = own[rows] - centroids[k]
            distance = (gaps * gaps).sum(axis=1)
            at = live[rows]
            nearer = (distance < best[at]) | (distance == best[at]) & (k < number[at])
            best[at[nearer]], number[at[nearer]] = distance[nearer], k
        reached = np.minimum(down, up)
        live = live[((reached * reached).sum(axis=1) <= best[live]) & ~seen[live].all(axis=1)]
    return number, best


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) of all vectors with `dims` components, none null or non-finite.

    Vectors so large that a squared distance could leave 64 bits are left out: with
    64 components, those with a scaled component from 2^27 on.
    """
    limit = int((2**62 / dims) ** 0.5 / 2)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            right = np.array([v.is_valid and len(v.values) == dims and not v.values.null_count for v in column], bool)
            own = batch.filter(pa.array(right, pa.bool_()))
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(scale * own.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, dims)
                fit = (np.abs(values) < limit).all(axis=1)
            whole = values[fit].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1) * dims, pa.int32()), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([own.column("vec_id").filter(pa.array(fit)), lists], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, "vec_id long, vector array<int>")


def blocks(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(at, BLOCK)
            yield batch, batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it; one without vectors stays."""
    dims = centroids.shape[1]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, values in blocks(batches, dims):
            number, _ = nearest_centroids(values, centroids)
            np.add.at(total, number, values)
            count += np.bincount(number, minlength=len(centroids))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.mapInArrow(sums, "cluster long, n long, total array<long>")
    parts = parts.select("cluster", "n", F.posexplode("total").alias("dim", "value"))
    moved = centroids.copy()
    # One row per centroid and dimension.
    for row in parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect():
        moved[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
    return moved


def centroid_clusters(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster integer vectors (vec_id, vector) around centroids that begin at `starts`, and give the final centroids.

    Each round assigns every vector to its nearest centroid, then moves the
    centroids to the floored means. The rows returned, one per vector, hold vec_id,
    cluster and distance, the squared distance to the final centroid. Repeated rows
    each count. Without starts there are no vectors to cluster and no rows.
    """
    ship_package(vectors.sparkSession)
    shape = "vec_id long, cluster int, distance long"
    if not starts:
        return vectors.sparkSession.createDataFrame([], shape), np.zeros((0, 0), np.int64)
    centroids = np.array(starts, np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, centroids.shape[1]):
            number, distance = nearest_centroids(values, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, shape), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str, k: int = 16, dims: int = 64, scale: int = 64, rounds: int = 3) -> DataFrame:
    """Every embedding's cluster and distance, the distances summed per cluster and over all, and a digest of its centroid.

    The clusters start at the k vectors whose ids hash lowest, so reruns agree.
    """
    embeddings = read_table(spark, table_path(data_dir, "embeddings"), ["vec_id", "embedding"])
    ship_package(spark)
    vectors = stored(whole_vectors(embeddings, dims, scale), "whole-vectors")
    lot = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.orderBy(lot.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    found, centroids = centroid_clusters(vectors, [r["vector"] for r in starts], rounds)
    found = stored(found, "clusters")
    digests = [(j, ",".join(map(str, c))) for j, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(digests, "cluster int, centroid string").select("cluster", F.sha2("centroid", 256).alias("centroid_sha256"))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = F.broadcast(sums.join(digests, "cluster").crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia"))))  # k rows
    return found.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
