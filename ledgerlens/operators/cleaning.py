"""Cleaning: column names, ordinal dates, missing tokens, age filter and exact de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CUSTOMER_KEY, CleaningConfig
from ledgerlens.functions import iso_date_text, null_tokens, standardize_text
from ledgerlens.functions.dates import date_from_ordinal, ordinal_number

#: Tasks that may share the rows of one customer, so that a very large one doesn't fill a single task.
CUSTOMER_PARTS = 16
#: Rows that one task takes of a ledger whose size is known.
TASK_ROWS = 500_000


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; two columns that collide are an error."""
    names = [c.strip().lower() for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalising: {dupes}")
    return df.toDF(*names)


def parse_ordinal_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each listed YYYYDDD column that exists by a parsed date."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    # Parse each value once into its own column; the optimizer keeps that
    # projection because the number is referenced several times below.
    nums = df.withColumns({f"__{c}_n": ordinal_number(c) for c in present})
    return nums.withColumns({c: date_from_ordinal(f"__{c}_n") for c in present}).drop(*[f"__{c}_n" for c in present])


def null_missing_tokens(df: DataFrame, tokens: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """In every string column, values that trim to a missing-value token become NULL."""
    cols = {
        f.name: null_tokens(f.name, tokens)
        for f in df.schema.fields
        if f.dataType.typeName() == "string" and f.name not in exclude
    }
    return df.withColumns(cols) if cols else df


def filter_max_age(df: DataFrame, max_age: int | None = 120) -> DataFrame:
    """Keep rows with age <= max_age, so missing ages go too. No-op without the column or limit."""
    if max_age is None or "age" not in df.columns:
        return df
    return df.filter(F.col("age") <= F.lit(max_age))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (NULL equals NULL).

    Spark plans this as a hash aggregate over all columns with a map-side
    partial step, so copies collapse before the shuffle and no single key
    can dominate a task.
    """
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> list[Column]:
    """A 128-bit digest of the whole row in two columns, `_first` and `_second`; NULL equals NULL only."""
    flags = [F.col(c).isNull() for c in df.columns]  # the hash passes over NULL
    return [F.xxhash64(*df.columns, *flags).alias("_first"), F.xxhash64(F.lit(1), *df.columns, *flags).alias("_second")]


def distinct_rows_of(df: DataFrame, columns: Sequence[str], rows: int = 0) -> DataFrame:
    """Some columns of one row of each group of rows equal in every column (NULL equals NULL).

    Only these columns and a 128-bit digest of the whole row are shuffled. Rows of
    a customer meet in few tasks, so that sums per customer hardly move again. Where
    `rows`, the number of rows, is given, a large table is dealt to more tasks, so that
    the memory of one doesn't grow with it.
    """
    slim = df.select(*columns, *row_digest(df))
    by = ["_first"]
    if CUSTOMER_KEY in columns:
        slim = slim.withColumn("_part", F.pmod("_first", F.lit(CUSTOMER_PARTS)))
        by = [CUSTOMER_KEY, "_part"]
    tasks = -(-rows // TASK_ROWS)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        by = [tasks, *by]
    # Few rows are copies, so collapsing them before the shuffle would only fill memory.
    return slim.repartition(*by).distinct().select(*columns)


def prepare_ledger_rows(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Row-wise part of cleaning: names, dates, tokens and the age filter (no shuffle)."""
    df = normalize_columns(raw)
    df = filter_max_age(df, cfg.max_age)
    df = parse_ordinal_dates(df, cfg.date_columns)
    return null_missing_tokens(df, cfg.missing_tokens, exclude=cfg.date_columns)


def clean_ledger(raw: DataFrame, cfg: CleaningConfig = CleaningConfig(), columns: Sequence[str] | None = None, rows: int = 0) -> DataFrame:
    """The cleaning stage: prepared rows, then exact de-duplication (one shuffle).

    Jobs that name their `columns` shuffle less, and need less memory where `rows` tells the size of `raw`.
    """
    df = prepare_ledger_rows(raw, cfg)
    if not cfg.drop_duplicates:
        return df.select(*columns) if columns else df
    return distinct_rows_of(df, columns, rows) if columns else drop_exact_duplicates(df)


def cleaning_audit(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Rows in, dropped for age, dropped as duplicates and rows out, in one row.

    One pass: rows are grouped by all their converted columns, and the group
    sizes are summed conditionally on whether the group survives the age rule.
    """
    df = normalize_columns(raw)
    df = parse_ordinal_dates(df, cfg.date_columns)
    df = null_missing_tokens(df, cfg.missing_tokens, exclude=cfg.date_columns)
    if cfg.max_age is not None and "age" in df.columns:
        keep = F.coalesce(F.col("age") <= F.lit(cfg.max_age), F.lit(False))
    else:
        keep = F.lit(True)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("m")).withColumn("keep", keep)
    dup = (F.col("m") - 1) if cfg.drop_duplicates else F.lit(0)
    kept = F.lit(1) if cfg.drop_duplicates else F.col("m")
    return groups.agg(
        F.sum("m").cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(~F.col("keep"), F.col("m"))), F.lit(0)).cast("bigint").alias("dropped_age"),
        F.coalesce(F.sum(F.when(F.col("keep"), dup)), F.lit(0)).cast("bigint").alias("dropped_duplicates"),
        F.coalesce(F.sum(F.when(F.col("keep"), kept)), F.lit(0)).cast("bigint").alias("rows_out"),
    )


def format_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add <col>_normal with the date as yyyy-MM-dd text for each listed date column."""
    return df.withColumns({f"{c}_normal": iso_date_text(c) for c in cols if c in df.columns})


def dummy_encode_long(df: DataFrame, key: str, col: str, drop_first: bool = True) -> DataFrame:
    """Indicator per remaining level in long form: (key, level, flag); NULL gives 0 everywhere.

    The sorted levels reach the rows as one array, a scalar subquery, so every
    row is expanded where it is, without a join.
    """
    levels = F.array_sort(F.collect_set(F.col(col).cast("string")))
    levels = df.agg((F.slice(levels, 2, F.greatest(F.size(levels), F.lit(1))) if drop_first else levels).alias("levels")).scalar()
    return df.select(key, F.col(col).cast("string").alias("_v"), F.explode(levels).alias("level")).select(
        key, "level", F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("flag")
    )


def dummy_encode(df: DataFrame, col: str, drop_first: bool = True) -> DataFrame:
    """Replace a column by <col>_<level> 0/1 columns, one per level (the first sorted dropped); NULL gives 0 everywhere."""
    text = F.col(col).cast("string")
    levels = sorted(r[0] for r in df.select(text).where(F.col(col).isNotNull()).distinct().collect())  # a column each
    cols = {f"{col}_{v}": F.coalesce((text == F.lit(v)).cast("int"), F.lit(0)) for v in levels[drop_first:]}
    return df.withColumns(cols).drop(col)


def tidy_columns(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Drop columns with no non-NULL value and standardise the listed category columns.

    One aggregate finds the empty columns; the text rule trims, collapses
    inner white space and upper-cases, so ' Petrol' and 'PETROL' agree.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    empty = [c for c, n in counts.items() if n == 0]
    out = df.withColumns({c: standardize_text(c) for c in categorical if c in df.columns and c not in empty})
    return out.drop(*empty)
