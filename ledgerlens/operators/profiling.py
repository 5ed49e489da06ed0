"""Data-quality and distribution profiling.

Each profile is one or two distributed aggregates. Wide tables are unpivoted
into (column, value) pairs so one grouped aggregate covers every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import clip, equal_width_bin
from ledgerlens.operators.ranking import column_quantiles, exact_quantiles


def _long(df: DataFrame, cols: Sequence[str], value_type: str = "double", name: str = "column_name") -> DataFrame:
    """Unpivot the listed columns into (column_name, value), casting values to one type."""
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in cols])
    return cast.unpivot([], list(cols), name, "value")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-NULL count; plus row and column counts on every row."""
    counts = df.agg(F.count(F.lit(1)).alias("_n_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = counts.unpivot(["_n_rows"], list(df.columns), "column_name", "non_null")
    type_col = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])[F.col("column_name")]
    return long.select(
        "column_name",
        type_col.alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("_n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def date_spans(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Earliest and latest non-NULL value of each date column."""
    agg = df.agg(*[F.struct(F.min(c).alias("min_date"), F.max(c).alias("max_date")).alias(c) for c in cols])
    long = agg.unpivot([], list(cols), "column_name", "s")
    return long.select("column_name", "s.min_date", "s.max_date")


def missingness(df: DataFrame) -> DataFrame:
    """Percent missing per column, for columns with any missing value, largest first."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns]
    )
    long = agg.unpivot(["_n"], list(df.columns), "column_name", "nulls")
    return (
        long.where(F.col("nulls") > 0)
        .select("column_name", (F.lit(100.0) * F.col("nulls") / F.col("_n")).alias("pct_missing"))
        .orderBy(F.desc("pct_missing"), "column_name")
    )


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Median and maximum rows per non-NULL key, and the number of keys."""
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        med = column_quantiles(per, ["rows"], [0.5])["rows"][0]
        found = per.agg(F.max("rows"), F.count(F.lit(1))).first()
    finally:
        per.unpersist()
    return df.sparkSession.createDataFrame([(med, *found)], "median_rows double, max_rows bigint, n_customers bigint")


def categorical_dictionary(df: DataFrame, cols: Sequence[str], top: int = 5) -> DataFrame:
    """Per text column: distinct non-NULL count, percent missing and its `top` commonest values.

    NULL counts as a value among the top values. The ranking filter on
    row_number lets Spark keep only the top rows per column before sorting.
    """
    long = _long(df, cols, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        (F.lit(100.0) * F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "pct_missing"
        ),
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_first("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(per_col, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("n").cast("bigint"), "n_distinct", "pct_missing"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str], percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated percentiles and maximum per column.

    Moments come from one grouped aggregate; the exact percentiles from
    bounded histogram passes shared by all columns.
    """
    long = _long(df, cols)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = column_quantiles(df, list(cols), list(percentiles))
    qdf = df.sparkSession.createDataFrame(
        [(c, *q[c]) for c in cols], "column_name string, " + ", ".join(f"{nm} double" for nm in names)
    )
    return agg.join(F.broadcast(qdf), "column_name").select(
        "column_name", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", *names, "max"
    )


def histogram(
    df: DataFrame, col: Column | str, bins: int, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Equal-width histogram over [lo, hi]; bounds default to the data's minimum and maximum.

    Equal bounds are widened by 0.5 on each side. Every bin appears, empty
    ones with n = 0; the right-most bin also holds hi. Bounds are scalar
    subqueries, and the at-most-`bins` counts are joined to a bin spine.
    """
    spark = df.sparkSession
    x = df.select((F.col(col) if isinstance(col, str) else col).cast("double").alias("x")).where(F.col("x").isNotNull())
    if lo is None or hi is None:
        b = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        lo_raw, hi_raw = b.select("lo").scalar(), b.select("hi").scalar()
        lo_c = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
        hi_c = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    else:
        lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    counts = x.groupBy(equal_width_bin("x", lo_c, hi_c, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (hi_c - lo_c) / F.lit(bins)
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (lo_c + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo_c + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def clipped_histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Histogram after clipping to [lo, hi]; NULLs stay out."""
    return histogram(df.select(clip(col, lo, hi).alias(col)), col, bins, lo, hi)


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outlier and value counts."""
    x = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    # Ledger-sized input: exact quartiles from bounded histogram passes, never
    # one task holding every distinct value.
    x.persist(StorageLevel.MEMORY_AND_DISK)
    qs = exact_quantiles(x, "x", [0.25, 0.5, 0.75])
    if qs[0] is None:
        x.unpersist()
        return df.sparkSession.createDataFrame(
            [(None, None, None, None, None, 0, 0)],
            "q1 double, median double, q3 double, whisker_lo double, whisker_hi double, n_outliers bigint, n bigint",
        )
    q1, med, q3 = (F.lit(v) for v in qs)
    iqr = qs[2] - qs[0]
    lo_fence, hi_fence = qs[0] - 1.5 * iqr, qs[2] + 1.5 * iqr
    w = x.agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_hi"),
        F.count(F.lit(1)).alias("n"),
    )
    wl, wh = w.select("whisker_lo").scalar(), w.select("whisker_hi").scalar()
    outl = x.agg(F.count_if((F.col("x") < wl) | (F.col("x") > wh)).alias("n_outliers"))
    out = w.select(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        "whisker_lo",
        "whisker_hi",
        outl.select("n_outliers").scalar().cast("bigint").alias("n_outliers"),
        F.col("n").cast("bigint").alias("n"),
    )
    rows = out.collect()
    x.unpersist()
    return df.sparkSession.createDataFrame(rows, out.schema)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair on pairwise-complete rows, in long form.

    Each row emits one (pair, x, y) element per unordered pair; a grouped
    aggregate of co-moments per pair (partial on the map side) keeps the
    shuffle at one row per pair and task. The matrix is symmetric by
    construction; a zero-variance side gives NULL.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    elems = F.array(
        *[
            F.struct(F.lit(i).alias("p"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(F.inline(elems)).groupBy("p").agg(
        F.regr_sxy("b", "a").alias("sxy"),
        F.regr_sxx("b", "a").alias("sxx"),
        F.regr_syy("b", "a").alias("syy"),
        F.regr_count("b", "a").alias("n"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in pairs])
    out = long.select(
        names[F.col("p")]["x"].alias("x"),
        names[F.col("p")]["y"].alias("y"),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        F.col("n").cast("bigint").alias("n"),
    )
    mirror = out.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "r", "n")
    return out.unionByName(mirror)


def sentinel_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Count rows matching each named condition (NULL never matches), as (check, n) rows."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    return agg.unpivot([], list(checks), "check", "n").select("check", F.col("n").cast("bigint"))


def quantile_summary(df: DataFrame, measures: dict[str, str], percentiles: Sequence[float]) -> DataFrame:
    """n, mean and exact interpolated percentiles per named measure (alias -> source column)."""
    sel = df.select(*[F.col(src).cast("double").alias(name) for name, src in measures.items()])
    long = sel.unpivot([], list(measures), "measure", "value")
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    agg = long.groupBy("measure").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    q = column_quantiles(sel, list(measures), list(percentiles))
    qdf = df.sparkSession.createDataFrame(
        [(m, *q[m]) for m in measures], "measure string, " + ", ".join(f"{nm} double" for nm in names)
    )
    return agg.join(F.broadcast(qdf), "measure").select("measure", "n", "mean", *names)
