"""Order statistics without a single-task global sort.

An unpartitioned window or a big `orderBy().limit()` funnels every row
through one task. These helpers find order statistics by repeated
histograms instead: each pass is a distributed aggregate whose result has
at most `bins` + 2 rows, and the driver only narrows an interval. Infinite
values and NaN take their places at the ends of the order, NaN last.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, write_table


@dataclass(frozen=True)
class KthLargest:
    """The k-th largest value, with the count and sum of the values strictly above it."""

    value: float | None
    count_above: int
    sum_above: float


def _bucket(lo: Column, hi: Column, bins: int) -> Column:
    """Histogram bucket of v between lo and hi, which are unequal.

    Both ends have a bucket of their own, so every pass narrows the interval, whatever
    the values are. Infinite values and NaN (the largest of all) can only be ends.
    """
    v, most = F.col("v"), sys.float_info.max
    low, high = F.greatest(lo, F.lit(-most)), F.least(hi, F.lit(most))
    step = F.floor(F.try_divide(v / 2 - low / 2, (high / bins - low / bins) / 2))
    inner = F.greatest(F.lit(0), F.least(F.coalesce(step, F.lit(0)), F.lit(bins - 1))) + 1
    return F.when(v <= lo, 0).when(v >= hi, bins + 1).otherwise(inner).cast("int")


def _settled(lo: float, hi: float) -> bool:
    return lo == hi or math.isnan(lo) and math.isnan(hi)


def _between(lo: float, hi: float, share: float) -> float:
    """The value at `share` of the way from lo to hi; both may be infinite."""
    return lo if share == 0 or _settled(lo, hi) else lo + share * (hi - lo)


def _histogram(weighted: DataFrame, lo: float, hi: float, bins: int) -> list:
    return (
        weighted.where(F.col("v").between(lo, hi))
        .groupBy(_bucket(F.lit(lo), F.lit(hi), bins).alias("b"))
        .agg(
            F.sum("w").alias("n"),
            F.sum(F.col("v") * F.col("w")).alias("s"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        .collect()
    )


def kth_largest(df: DataFrame, col: str, k: int, bins: int = 4096) -> KthLargest:
    """Exact k-th largest non-NULL value of a column (counting repeats), k >= 1.

    Values are first collapsed to (value, weight) pairs map-side. Each pass
    histograms the interval that still holds the k-th value, until that
    interval holds a single distinct value.
    """
    weighted = (
        df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w"))
    )
    weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = weighted.agg(F.sum("w"), F.min("v"), F.max("v")).first()
        total, lo, hi = stats[0] or 0, stats[1], stats[2]
        if k < 1 or total < k:
            return KthLargest(None, int(total), 0.0)
        above_n, above_s = 0, 0.0
        while not _settled(lo, hi):
            rows = sorted(_histogram(weighted, lo, hi, bins), key=lambda r: r["b"], reverse=True)
            for r in rows:
                if above_n + r["n"] >= k:
                    lo, hi = r["lo"], r["hi"]
                    break
                above_n += r["n"]
                above_s += r["s"]
        return KthLargest(lo, above_n, above_s)
    finally:
        weighted.unpersist()


def sum_of_largest(df: DataFrame, col: str, k: int) -> float:
    """Sum of the k largest non-NULL values; equal values at the boundary are taken only as k needs."""
    kth = kth_largest(df, col, k)
    if kth.value is None:
        return float(df.agg(F.coalesce(F.sum(col), F.lit(0.0))).first()[0])
    return kth.sum_above + (k - kth.count_above) * kth.value


def running_sums(
    df: DataFrame, part: list[str], order: str, sums: dict[str, str], descending: bool = False, buckets: int = 64
) -> DataFrame:
    """Add inclusive running sums by `order` within each `part` group, without a one-task window.

    `sums` maps an output name to the column it accumulates. The values of
    `order` are cut into `buckets` ranges per group at approximate quantiles
    (one distributed aggregate); totals per (group, range) give each range's
    offset, so a window only ever orders the rows of one range. The groups
    must be few (their bounds are broadcast, `buckets` values each), and
    `order` should be distinct within a group: tied rows fall in one range
    and are summed in an arbitrary order among themselves. NULLs of `order`
    come first ascending and last descending, as in Spark's sort.
    """
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df if part else df.withColumn("_all", F.lit(0))
    keys = list(part) if part else ["_all"]
    bounds = keyed.groupBy(*keys).agg(F.percentile_approx(order, probs, 10000).alias("_bounds"))
    v = F.col(order)
    below = F.coalesce(F.size(F.filter("_bounds", lambda b: b < v)), F.lit(0))
    rng = (F.lit(buckets - 1) - below) if descending else below
    # One row of bounds per group: bounded by the number of groups.
    x = keyed.join(F.broadcast(bounds), keys, "left").withColumn("_rb", rng).drop("_bounds")
    tot = x.groupBy(*keys, "_rb").agg(*[F.sum(src).alias(f"_t_{name}") for name, src in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(
        *keys, "_rb", *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums]
    )
    # At most `buckets` rows per group.
    x = x.join(F.broadcast(offsets), [*keys, "_rb"])
    within = Window.partitionBy(*keys, "_rb").orderBy(F.desc(order) if descending else F.asc(order))
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    return x.select(
        *df.columns, *[(F.col(f"_o_{name}") + F.sum(src).over(within)).alias(name) for name, src in sums.items()]
    )


def hash_rank_split(
    df: DataFrame, key: str, n_test_col: str, seed: int, strata: tuple[str, ...] = (), bits: int = 16
) -> DataFrame:
    """Mark the rows with the smallest seeded key hashes as 'test', exactly `n_test_col` per stratum.

    The hash of (seed, key) orders rows independently of row order and
    partitioning. Rows are bucketed by the top `bits` of the hash; bucket
    counts (at most 2**bits per stratum) give each bucket's offset, so only
    the rows of one boundary bucket per stratum are ranked individually.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    shift = 64 - bits
    # Map the signed hash onto an order-preserving unsigned bucket.
    bucket = F.shiftrightunsigned(h.bitwiseXOR(F.lit(-(2**63))), shift)
    x = df.withColumn("_h", h).withColumn("_b", bucket)
    part = list(strata)
    counts = x.groupBy(*part, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(*part).orderBy("_b") if part else Window.orderBy("_b")
    offsets = counts.withColumn("_before", F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1))).fillna(
        0, subset=["_before"]
    )
    # At most 2**bits rows per stratum: a proven bound, so the offsets are broadcast.
    x = x.join(F.broadcast(offsets), on=[*part, "_b"], how="inner")
    inner = Window.partitionBy(*part, "_b").orderBy("_h", key)
    full = F.col("_before") + F.col("_bn") <= F.col(n_test_col)
    none = F.col("_before") >= F.col(n_test_col)
    edge_rank = F.col("_before") + F.row_number().over(inner)
    boundary = x.where(~full & ~none).withColumn("_test", edge_rank <= F.col(n_test_col))
    settled = x.where(full | none).withColumn("_test", full)
    out = settled.unionByName(boundary)
    return out.withColumn("role", F.when(F.col("_test"), "test").otherwise("train")).drop(
        "_h", "_b", "_bn", "_before", "_test"
    )


def order_statistics(df: DataFrame, col: str, ks: list[int], bins: int = 4096) -> dict[int, float]:
    """Exact k-th smallest non-NULL values (1-based, repeats counted) for several k at once.

    Like `kth_largest`, but every pass histograms the open interval of each
    target in one grouped aggregate (a value joins the targets whose interval
    holds it), so a handful of ranks costs the same passes as one.
    """
    spark = df.sparkSession
    weighted = (
        df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w"))
    )
    weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = weighted.agg(F.sum("w"), F.min("v"), F.max("v")).first()
        total = stats[0] or 0
        targets = {k: [stats[1], stats[2], 0] for k in set(ks) if 1 <= k <= total}  # lo, hi, count below lo
        found: dict[int, float] = {}
        while True:
            open_ = {k: t for k, t in targets.items() if k not in found}
            for k, (lo, hi, _) in list(open_.items()):
                if _settled(lo, hi):
                    found[k] = lo
                    del open_[k]
            if not open_:
                break
            spec = spark.createDataFrame(
                [(k, float(lo), float(hi)) for k, (lo, hi, _) in open_.items()], "k long, lo double, hi double"
            )
            b = _bucket(F.col("lo"), F.col("hi"), bins)
            rows = (
                weighted.join(F.broadcast(spec), (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                .groupBy("k", b.alias("b"))
                .agg(F.sum("w").alias("n"), F.min("v").alias("blo"), F.max("v").alias("bhi"))
                .collect()
            )
            per: dict[int, list] = {}
            for r in rows:
                per.setdefault(r["k"], []).append(r)
            for k, (lo, hi, below) in open_.items():
                acc = below
                for r in sorted(per.get(k, []), key=lambda r: r["b"]):
                    if acc + r["n"] >= k:
                        targets[k] = [r["blo"], r["bhi"], acc]
                        break
                    acc += r["n"]
        return found
    finally:
        weighted.unpersist()


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles at positions q * (n - 1), from exact order statistics."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    pos = [q * (n - 1) for q in probs]
    ks = sorted({int(p) + 1 for p in pos} | {min(int(p) + 2, n) for p in pos})
    vals = order_statistics(df, col, ks)
    out = []
    for p in pos:
        i = int(p)
        lo, hi = vals[i + 1], vals[min(i + 2, n)]
        out.append(_between(lo, hi, p - i))
    return out


def grouped_quantiles(
    long: DataFrame, group: str, value: str, probs: list[float], bins: int = 1024
) -> dict:
    """Exact interpolated quantiles (positions q * (n - 1)) of `value` within each `group`.

    Returns {group value: [quantile per prob]} (None for an empty group).
    All groups and ranks share the same passes: each pass is one grouped
    histogram over the (group, value, weight) table restricted to the open
    intervals, with at most targets x bins rows reaching the driver. No task
    ever holds all distinct values of a group.
    """
    spark = long.sparkSession
    weighted = (
        long.where(F.col(value).isNotNull())
        .groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {r["g"]: r for r in weighted.groupBy("g").agg(F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
        state: dict = {}
        for g, r in stats.items():
            n = int(r["n"])
            for p in probs:
                pos = p * (n - 1)
                for k in (int(pos) + 1, min(int(pos) + 2, n)):
                    state[(g, k)] = [r["lo"], r["hi"], 0]
        found: dict = {}
        gtype = long.schema[group].dataType.simpleString()
        while True:
            for key, (lo, hi, _) in state.items():
                if key not in found and _settled(lo, hi):
                    found[key] = lo
            open_ = {key: st for key, st in state.items() if key not in found}
            if not open_:
                break
            spec = spark.createDataFrame(
                [(g, k, float(lo), float(hi)) for (g, k), (lo, hi, _) in open_.items()],
                f"g {gtype}, k long, lo double, hi double",
            )
            b = _bucket(F.col("lo"), F.col("hi"), bins)
            cond = (weighted["g"] == spec["g"]) & (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
            rows = (
                weighted.join(F.broadcast(spec), cond)
                .groupBy(spec["g"].alias("g"), "k", b.alias("b"))
                .agg(F.sum("w").alias("n"), F.min("v").alias("blo"), F.max("v").alias("bhi"))
                .collect()
            )
            per: dict = {}
            for r in rows:
                per.setdefault((r["g"], r["k"]), []).append(r)
            for key, (lo, hi, below) in open_.items():
                acc = below
                for r in sorted(per.get(key, []), key=lambda r: r["b"]):
                    if acc + r["n"] >= key[1]:
                        state[key] = [r["blo"], r["bhi"], acc]
                        break
                    acc += r["n"]
        out: dict = {}
        for g, r in stats.items():
            n = int(r["n"])
            vals = []
            for p in probs:
                pos = p * (n - 1)
                i = int(pos)
                lo, hi = found[(g, i + 1)], found[(g, min(i + 2, n))]
                vals.append(_between(lo, hi, pos - i))
            out[g] = vals
        return out
    finally:
        weighted.unpersist()


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict:
    """Exact interpolated quantiles of several columns at once: {column: [value per prob or None]}."""
    sel = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = sel.unpivot([], list(cols), "c", "x")
    got = grouped_quantiles(long, "c", "x", probs)
    return {c: got.get(c, [None] * len(probs)) for c in cols}


def with_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in the given order, which must tell any two rows apart.

    Rows are dealt into ranges of that order and written, so the ranges stay as they
    are. A row's rank is its place in its range after the rows of earlier ranges;
    no task sorts more than one range.
    """
    out = work_path(df.sparkSession, "ranges")
    write_table(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), out)
    rows = read_table(df.sparkSession, out)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return rows.join(F.broadcast(sizes), "_range").select(*df.columns, (F.col("_before") + place).cast("bigint").alias(name))


def keyed_quantiles(df: DataFrame, key: str, value: str, middles: dict[str, float]) -> DataFrame:
    """For each key, the values on both sides of every interpolated quantile position q * (n - 1), as a table.

    `middles` names the quantiles. Returns the key and for each name a struct (low, high,
    part): the quantile lies that part of the way from low to high. Works for any number of
    keys, and a key may hold any share of the rows: equal values are counted first,
    then dealt into ranges of (key, value), so a task sees a range and never a whole
    key. Rows without key or value don't count.
    """
    counted = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    out = work_path(df.sparkSession, "value_ranges")
    write_table(counted.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id()), out)
    counted = read_table(df.sparkSession, out)
    of_key = Window.partitionBy(key)  # a row per range that the key reaches into
    parts = counted.groupBy(key, "_range").agg(F.sum("_n").alias("_in_range")).select(
        key, "_range",
        F.coalesce(F.sum("_in_range").over(of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(of_key).alias("_rows"),
    )
    up_to = F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.withColumn("_up_to", up_to).join(parts, [key, "_range"]).withColumn("_up_to", F.col("_up_to") + F.col("_before"))
    position = {name: F.lit(q) * (F.col("_rows") - 1) for name, q in middles.items()}
    at = lambda place: F.min(F.when(F.col("_up_to") > place, F.col(value)))  # the value in that place, counted from 0
    return placed.groupBy(key).agg(*[
        F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high"), F.first(p - F.floor(p)).alias("part")).alias(name)
        for name, p in position.items()
    ])
