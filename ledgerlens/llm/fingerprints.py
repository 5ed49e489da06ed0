"""Document fingerprints that tell how much two texts differ: invertible Bloom lookup sketches.

A text's paragraphs (its sentences and lines, long ones cut after a word) are hashed
into the cells of a small table, three cells each. Subtracting two tables leaves the paragraphs that
only one text holds, and peeling recovers their digests one cell after another.
Where a table is too small for the difference, the pair is tried again with
eight tables in its place, each for an eighth of the digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.sources.tables import read_table, table_path

ROWS, CELLS = 3, 8
EMPTY = "struct(0 AS n, 0L AS digest, 0 AS proof)"
#: All up to a line's or sentence's end, or 100 characters and at most 50 more of the last word; white space after it is left out.
#: Every quantifier is possessive, so matching takes linear time.
PARAGRAPH = r"((?:[^\n.!?]|[.!?](?=\S)){1,100}+[^\s.!?]{0,50}+[.!?]*+|[.!?]++)\s*+"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; none for null."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), 1)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def sketch(digests: str) -> str:
    """SQL for the cells of an array of digests: how many, and the exclusive or of digests and of their proofs."""
    return (
        f"transform(sequence(0, {ROWS * CELLS - 1}), i -> aggregate(filter({digests}, x -> (shiftright(x, 3 * (i div {CELLS})) & 7) = i % {CELLS}), {EMPTY},"
        " (a, x) -> struct(a.n + 1 AS n, a.digest ^ x AS digest, a.proof ^ hash(x) AS proof)))"
    )


def difference(one: str, two: str) -> str:
    return f"zip_with({one}, {two}, (a, b) -> struct(a.n - b.n AS n, a.digest ^ b.digest AS digest, a.proof ^ b.proof AS proof))"


def peeled(cells: str, rounds: int = 8) -> str:
    """SQL that peels cells: the number of recovered digests and whether nothing is left.

    A cell that holds one digest proves it. Each round takes all digests that are
    alone somewhere out of their other cells.
    """
    alone = "array_distinct(filter(s.cells, c -> abs(c.n) = 1 AND hash(c.digest) = c.proof))"
    taken = (
        f"transform(s.cells, (c, i) -> aggregate(filter(s.alone, p -> (shiftright(p.digest, 3 * (i div {CELLS})) & 7) = i % {CELLS}), c,"
        " (a, p) -> struct(a.n - p.n AS n, a.digest ^ p.digest AS digest, a.proof ^ p.proof AS proof)))"
    )
    start = f"transform(array(struct({cells} AS cells, 0 AS found)), s -> struct(s.cells AS cells, s.found AS found, {alone} AS alone))[0]"
    step = f"transform(array(struct({taken} AS cells, s.found + size(s.alone) AS found)), s -> struct(s.cells AS cells, s.found AS found, {alone} AS alone))[0]"
    return (
        f"aggregate(sequence(1, {rounds}), {start}, (s, r) -> if(size(s.alone) = 0, s, {step}),"
        " s -> struct(s.found AS found, forall(s.cells, c -> c.n = 0 AND c.digest = 0) AS whole))"
    )


def written(cells: str) -> str:
    return f"array_join(transform({cells}, c -> concat(c.n, ':', lower(hex(c.digest)), ':', lower(hex(c.proof)))), ' ')"


def likeness(pairs: DataFrame) -> DataFrame:
    """The share of common paragraphs, from 0 to 1; two empty texts are alike.

    `pairs` has key, the digests one and two, and cells, the difference of their sketches.
    """
    pairs = pairs.withColumn("both", F.size("one") + F.size("two"))
    work, level, done = pairs, 0, None
    while True:
        tried = work.withColumn("got", F.expr(peeled("cells")))
        tried = tried.select("key", "both", F.when(F.col("got.whole"), F.col("got.found")).alias("found"), *[F.when(~F.col("got.whole"), F.col(c)).alias(c) for c in ("one", "two")])
        tried = stored(tried, "sketch-attempts")
        solved = tried.where("found IS NOT NULL").select("key", "both", "found")
        done = solved if done is None else done.unionByName(solved)
        failed = tried.where("found IS NULL")
        if failed.isEmpty():
            break
        # The next three bits of a digest choose its table.
        part = lambda c: F.expr(f"filter({c}, x -> (shiftright(x, {3 * (ROWS + level)}) & 7) = part)").alias(c)
        work = failed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(7)))).select("key", "both", part("one"), part("two")).where("size(one) + size(two) > 0")
        work = work.withColumn("cells", F.expr(difference(sketch("one"), sketch("two"))))
        level += 1
    return done.groupBy("key").agg(F.first("both").alias("both"), F.sum("found").alias("apart")).select("key", F.when(F.col("both") == 0, 1.0).otherwise((F.col("both") - F.col("apart")) / (F.col("both") + F.col("apart"))).alias("likeness"))


def with_next(rows: DataFrame, column: str) -> DataFrame:
    """Add next_<column> of the row with the next larger doc_id (after the last: the first).

    `part` numbers consecutive ranges of doc_id. Only each range's first row meets
    those of other ranges.
    """
    name = f"next_{column}"
    within = Window.partitionBy("part").orderBy("doc_id")
    firsts = rows.groupBy("part").agg(F.min_by(F.struct(column), "doc_id").alias("first"))
    over = Window.orderBy("part")  # one row per range
    following = firsts.select("part", F.coalesce(F.lead("first").over(over), F.first("first").over(over)).alias("first"))
    lead = F.lead(F.struct(column)).over(within)
    return rows.withColumn("following", lead).join(following, "part").withColumn(name, F.coalesce("following", "first")[column]).drop("following", "first")


def ranged(docs: DataFrame) -> DataFrame:
    """Add part, the number of the doc_id range, for about as many equal ranges as Spark has shuffle partitions."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or [0]
    bounds = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds))])
    return docs.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))


def fingerprints_and_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare them and neighbours.

    The edited text has its last quarter replaced by the beginning of the next
    document, by doc_id, which must be unique. Null texts count as empty; an empty
    table gives no rows; other columns are ignored.
    """
    texts = ranged(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_next(texts, "text").select("doc_id", "part", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    rows = stored(rows.select("doc_id", "part", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed")), "digests")
    sketched = lambda c: F.struct(F.col(c).alias("digests"), F.expr(sketch(c)).alias("cells"))
    rows = stored(rows.withColumn("own", sketched("own")).withColumn("changed", sketched("changed")), "sketches")
    pair = lambda kind, two: [F.struct("doc_id", F.lit(kind).alias("kind")).alias("key"), F.col("own.digests").alias("one"), F.col(f"{two}.digests").alias("two"), F.expr(difference("own.cells", f"{two}.cells")).alias("cells")]
    # Only a text's own sketch moves to its neighbour.
    pairs = rows.select(*pair("edited", "changed")).unionByName(with_next(rows.select("doc_id", "part", "own"), "own").select(*pair("next", "next_own")))
    shares = likeness(pairs)
    side = lambda kind: F.max(F.when(F.col("key.kind") == kind, F.col("likeness"))).alias(f"near_{kind}")
    shares = shares.groupBy(F.col("key.doc_id").alias("doc_id")).agg(side("edited"), side("next"))
    prints = rows.select("doc_id", "n_chars", "edited_sha256", F.expr(written("own.cells")).alias("fingerprint"), F.expr(written("changed.cells")).alias("edited_fingerprint"))
    return prints.join(shares, "doc_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with the likeness to these and to the next document."""
    return fingerprints_and_edits(read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"]))
