"""Nearest vectors by cosine through multiprobe p-stable hashing.

A table cuts the space by random projections into cells of a fixed width. A
query visits the cells that most likely hold its neighbours, in order of that
chance, until the visited chance reaches `reach`. A query that finds too few
vectors this way then visits all cells. Vectors and visiting queries
meet by cell, in blocks of bounded size, and the candidates of all tables are
ranked by their exact cosine. Equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

TABLES, CUTS, WIDTH, EDGE = 4, 2, 0.8, 4
LIKELY_COSINES = (0.4, 0.7, 0.95)
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
#: Cosines that agree to so many digits tie; parallel vectors differ in the last bits.
DIGITS, TIE = 12, 1e-11


@lru_cache(maxsize=8)
def projections(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and shifts of all tables for vectors of this length."""
    rng = np.random.default_rng(dims)
    return rng.normal(size=(dims, TABLES * CUTS)), rng.uniform(0, WIDTH, TABLES * CUTS)


def projected(vectors: np.ndarray) -> np.ndarray:
    """Where the unit vectors fall on each table's directions: rows, tables, cuts."""
    directions, _ = projections(vectors.shape[1])
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    unit = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return (unit @ directions).reshape(-1, TABLES, CUTS)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell number of each vector in each table; the outermost cells are open."""
    shifts = projections(vectors.shape[1])[1].reshape(TABLES, CUTS)
    steps = np.clip(np.floor((projected(vectors) + shifts) / WIDTH), -EDGE, EDGE).astype(np.int64) + EDGE
    return steps @ ((2 * EDGE + 1) ** np.arange(CUTS))


def below(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to four digits."""
    return 1 / (1 + np.exp(-1.5976 * z - 0.07056 * z**3))


def visits(vectors: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each table, the pairs of query row and cell to visit."""
    shifts = projections(vectors.shape[1])[1].reshape(TABLES, CUTS)
    edges = np.arange(-EDGE + 1, EDGE + 1) * WIDTH
    at = projected(vectors)
    for table in range(TABLES):
        chance = np.zeros((len(vectors), (2 * EDGE + 1) ** CUTS))
        for cosine in LIKELY_COSINES:
            each = np.ones((len(vectors), 1))
            for cut in range(CUTS):
                z = (edges - shifts[table, cut] - cosine * at[:, table, cut, None]) / np.sqrt(1 - cosine**2)
                share = np.diff(below(np.clip(z, -8, 8)), axis=1, prepend=0, append=1)
                each = (share[:, :, None] * each[:, None, :]).reshape(len(vectors), -1)
            chance += each / len(LIKELY_COSINES)
        order = np.argsort(-chance, axis=1)
        visited = np.cumsum(np.take_along_axis(chance, order, 1), 1)
        row, rank = np.nonzero(np.append(np.zeros((len(vectors), 1)), visited[:, :-1], axis=1) < reach)
        yield table, row, order[row, rank]


def matrix(raw: Iterable[bytes], dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(raw), np.float64).reshape(-1, dims)


def usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with finite components that aren't all zero, as 64-bit floats."""
    for batch in batches:
        ids, raw = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            values = np.zeros(0) if not vector.is_valid else vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
            if vec_id is not None and np.isfinite(values).all() and values.any():
                ids.append(vec_id)
                raw.append(values.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(raw, pa.binary())], ["vec_id", "vector"])


def nearest(vectors: DataFrame, is_query: str, k: int = 5, reach: float = 0.72) -> DataFrame:
    """The k nearest other rows of every row that satisfies the SQL condition `is_query`.

    `vectors` has vec_id and embedding. Returns query_id, rank, vec_id and score,
    the cosine in double precision; ties, to twelve digits, go to the smaller vec_id. Vectors that
    are null, zero or hold a null or non-finite component take no part, and only
    vectors of equal length are compared. A query gets fewer rows if there are
    fewer others. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(usable, "vec_id long, vector binary"), "vectors")
    queries = rows.where(is_query)
    found = stored(visited_nearest(rows, queries, k, reach), "nearest")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    kept = found.join(full.select(F.col("vec_id").alias("query_id")).distinct(), "query_id", "left_semi")
    return kept.unionByName(visited_nearest(rows, short, k, float("inf")))


def visited_nearest(rows: DataFrame, queries: DataFrame, k: int, reach: float) -> DataFrame:
    """The k nearest of the rows that each query meets in the cells it visits; fewer if it meets fewer."""
    # Equal vectors count once, with their k + 1 smallest ids: a query among them needs k others. A second round keeps lists short.
    smallest = F.slice(F.sort_array(F.collect_set("vec_id")), 1, k + 1)
    salted = rows.groupBy("vector", F.expr("vec_id div 1000 % 64").alias("part")).agg(smallest.alias("ids"))
    merged = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1)
    texts = salted.groupBy("vector").agg(merged.alias("ids"))
    asked = queries.select("vector").distinct().withColumn("asks", F.lit(True))
    index = stored(texts.join(asked, "vector", "left").select(F.col("ids")[0].alias("key"), "ids", "vector", F.coalesce("asks", F.lit(False)).alias("asks")), "vector-index")

    def placed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Row numbers and vectors of a batch by vector length."""
        sizes = np.array([len(v) // 8 for v in batch.column("vector").to_pylist()], np.int64)
        for dims in np.unique(sizes):
            own = np.flatnonzero(sizes == dims)
            yield int(dims), own, matrix(batch.column("vector").take(pa.array(own)).to_pylist(), int(dims))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            for dims, own, values in placed(batch):
                found = [(t, c, 1, 0) for t, column in enumerate(cells(values).T) for c in column]
                if asks[own].any():
                    found += [(t, c, 0, 1) for t, _, cell in visits(values[asks[own]], reach) for c in cell]
                sums = pd.DataFrame(found, columns=["t", "cell", "n", "q"]).groupby(["t", "cell"], as_index=False).sum()
                yield pa.RecordBatch.from_pandas(sums.assign(dims=dims)[["dims", "t", "cell", "n", "q"]], preserve_index=False)

    # One row for each of a fixed number of cells.
    sums = index.select("vector", "asks").mapInArrow(count, "dims long, t long, cell long, n long, q long").groupBy("dims", "t", "cell").agg(F.sum("n"), F.sum("q")).collect()
    blocks = {tuple(r[:3]): (-(-r[3] // VECTOR_BLOCK), -(-r[4] // QUERY_BLOCK)) for r in sums if r[3] and r[4]}

    def deal(query: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy()
                for dims, own, values in placed(batch):
                    found = visits(values, reach) if query else ((t, np.arange(len(own)), c) for t, c in enumerate(cells(values).T))
                    for table, row, cell in found:
                        place, which = [], []
                        for r, c in zip(row, cell):
                            many, asking = blocks.get((dims, table, int(c)), (0, 0))
                            mine = int(keys[own[r]]) * 0x9E3779B1 >> 16
                            pairs = ((b, mine % asking) for b in range(many)) if query else ((mine % many, q) for q in range(asking if many else 0))
                            place += [f"{dims} {table} {c} {b} {q}" for b, q in (pairs if many and asking else ())]
                            which += [own[r]] * (len(place) - len(which))
                        got = batch.take(pa.array(which, pa.int64()))
                        yield pa.RecordBatch.from_arrays([pa.array(place, pa.string()), got.column("key"), got.column("vector")], ["place", "key", "vector"])

        return run

    def rank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            dims = int(asking["place"].iloc[0].split()[0])
            held = held.sort_values("key")
            ours, theirs, keys = matrix(asking["vector"], dims), matrix(held["vector"], dims), held["key"].to_numpy()
            unit = lambda m: (s := m / np.abs(m).max(axis=1, keepdims=True)) / np.sqrt((s * s).sum(axis=1, keepdims=True))
            ours, theirs = unit(ours), unit(theirs)
            asked = asking["key"].to_numpy()
            take = min(k + 1, len(keys))
            for at in range(0, len(ours), 256):
                near = ours[at : at + 256] @ theirs.T
                last = np.partition(near, len(keys) - take, axis=1)[:, len(keys) - take]
                # All that tie with the last place count; of these, the smallest keys stay.
                row, held_at = np.nonzero(near >= last[:, None] - TIE)
                # Summed along one row each, equal pairs give equal scores in every block.
                score = np.concatenate([(ours[at + row[b : b + 65_536]] * theirs[held_at[b : b + 65_536]]).sum(axis=1) for b in range(0, len(row), 65_536)])
                found = pd.DataFrame({"query": asked[at + row], "key": keys[held_at], "score": np.clip(score, -1, 1)})
                order = np.lexsort((found["key"], -np.round(found["score"], DIGITS), row))
                out.append(found.iloc[order].groupby("query", sort=False).head(take))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "key": [], "score": []}).astype({"query": "int64", "key": "int64"})

    shape = "place string, key long, vector binary"
    seeking = index.where("asks").select("key", "vector").mapInArrow(deal(True), shape).groupBy("place")
    pairs = seeking.cogroup(index.select("key", "vector").mapInArrow(deal(False), shape).groupBy("place")).applyInPandas(rank, "query long, key long, score double")
    order = Window.partitionBy("query").orderBy(F.round("score", DIGITS).desc(), "key")
    texts = pairs.groupBy("query", "key").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    found = texts.join(index.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id"))
    who = queries.join(index.where("asks").select("vector", F.col("key").alias("query")), "vector").select(F.col("vec_id").alias("query_id"), "query")
    # Only the first k + 1 rows of each distinct query can be among a query's k nearest others.
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.round("score", DIGITS).desc(), "vec_id"))).where(F.col("n") <= k + 1).drop("n")
    result = who.join(found, "query").where("vec_id != query_id").withColumn("rank", best).where(F.col("rank") <= k)
    return result.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    return nearest(read_table(spark, table_path(data_dir, "embeddings"), ["vec_id", "embedding"]), "vec_id % 50 = 0")
