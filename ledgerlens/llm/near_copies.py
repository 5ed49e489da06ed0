"""Near-duplicate documents through order MinHash and banded alignment.

A document is its sequence of overlapping five-word runs (shingles), each
labelled with how often it occurred before. Every sketch holds the few smallest
labelled shingles under one hash, in text order, so documents share a sketch when
they agree in content and order. An alignment decides on a pair: aligned words
over all words must reach the threshold. Linked documents form one class.

Documents with a common sketch are first compared with two of that group, which
settles most groups. Where a group still holds several classes, all pairs of
documents from different classes are compared, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.tokens import text_bytes, text_slices
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

WORDS, SKETCHES, HELD, SIMILAR = 5, 16, 3, 0.8
#: Bits of the filter that keeps texts in no pair from being moved (8 MB).
FILTER_BITS = 1 << 26
#: Words in a block of a group's texts; two blocks are compared in one task.
BLOCK = 1 << 16
ODD = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A random number per byte; ASCII capitals count as small letters."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
    values[65:91] = values[97:123]
    return values


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's offsets into them. Words are parted by white space."""
    flat, ends = text_bytes(texts)
    ink = flat > 32
    before, after = np.append(False, ink[:-1])[: len(flat)], np.append(ink[1:], False)[: len(flat)]
    before[ends[:-1][ends[:-1] < len(flat)]] = False  # no word spans two texts
    after[ends[1:][ends[1:] > 0] - 1] = False
    first, stop = np.flatnonzero(ink & ~before), np.flatnonzero(ink & ~after) + 1
    base = 0x100000001B3
    sums = np.append(np.uint64(0), np.cumsum(byte_values()[flat] * powers(len(flat), base)))
    return mixed((sums[stop] - sums[first]) * powers(len(flat) + 1, pow(base, -1, 1 << 64))[first]), np.searchsorted(first, ends)


def shingles(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts, and each text's offsets into them.

    A text of fewer words is one shingle, and a text without words has none.
    """
    counts = np.diff(at)
    wide = np.append(words, np.zeros(WORDS, np.uint64))
    left = np.repeat(at[1:], counts) - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        total = total * np.uint64(ODD) + np.where(left > k, wide[k : k + len(words)], np.uint64(k))
    keep = (left >= WORDS) | (left == np.repeat(counts, counts))
    return mixed(total[keep]), np.append(0, np.cumsum(keep))[at]


def sketches(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All sketches of every text that has shingles, a row per text."""
    starts = ends[:-1]
    sizes = np.diff(ends)
    text = np.repeat(np.arange(len(sizes)), sizes)
    key = values ^ mixed(text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order[1:]] != key[order[:-1]])
    run = np.flatnonzero(fresh)
    before = np.empty(len(values), np.uint64)
    before[order] = np.arange(len(values)) - np.repeat(run, np.diff(np.append(run, len(values))))
    labelled = mixed(values + before * np.uint64(ODD))
    out = np.zeros((len(sizes), SKETCHES), np.uint64)
    for k in range(SKETCHES):
        hashed = mixed(labelled + np.uint64(k + 1) * np.uint64(0xD1B54A32D192ED03))
        places = np.zeros((HELD, len(sizes)), np.int64)
        for held in range(HELD):
            least = np.minimum.reduceat(hashed, starts)
            at = np.flatnonzero(hashed == np.repeat(least, sizes))
            places[held, text[at]] = at
            hashed[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
        places.sort(axis=0)
        for row in places:
            out[:, k] = mixed(out[:, k] * np.uint64(ODD) + labelled[row])
    return out


def aligned_share(one: np.ndarray, two: np.ndarray, least: float) -> float:
    """Aligned words over all words of two sequences, or 0 if it can't reach `least`.

    The alignment is the longest common subsequence within a band as wide as the
    unmatched words that `least` allows, so the band never hides a match.
    """
    both = len(one) + len(two)
    spare = int(both - 2 * np.ceil(least / (1 + least) * both - 1e-9))
    if spare < abs(len(one) - len(two)):
        return 0.0
    short = min(len(one), len(two))
    unlike = np.flatnonzero(one[:short] != two[:short])
    head = int(unlike[0]) if len(unlike) else short
    rest = short - head
    unlike = np.flatnonzero(one[::-1][:rest] != two[::-1][:rest])
    tail = int(unlike[0]) if len(unlike) else rest
    matched = head + tail
    a, b = one[head : len(one) - tail].tolist(), two[head : len(two) - tail].tolist()
    if a and b:
        places: dict[int, int] = {}
        for k, value in enumerate(a):
            places[value] = places.get(value, 0) | 1 << k
        full = (1 << len(a)) - 1
        band, row = (1 << (2 * spare + 1)) - 1, full
        for k, value in enumerate(b):
            if own := places.get(value):
                own &= band << (k - spare) if k >= spare else band >> (spare - k)
                met = row & own
                row = (row + met | row - met) & full
        matched += len(a) - row.bit_count()
    return matched / max(both - matched, 1)


def sketch_table(docs: DataFrame) -> DataFrame:
    """Per document its text's digest, number of words and sketches (none without words)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                words, at = word_values(batch.column("text"))
                values, ends = shingles(words, at)
                sizes = np.diff(at)
                full = sizes > 0
                found = sketches(values, np.append(0, np.cumsum(np.diff(ends)[full]))) if full.any() else np.zeros((0, SKETCHES), np.uint64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full * SKETCHES)), pa.int32()), pa.array(found.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(sizes), lists], ["doc_id", "digest", "size", "sketches"])

    rows = docs.select("doc_id", F.coalesce(F.md5(F.encode("text", "UTF-8")), F.concat(F.lit("null "), "doc_id")).alias("digest"), "text")
    return rows.mapInArrow(run, "doc_id long, digest string, size long, sketches array<long>")


def candidate_pairs(heads: DataFrame) -> DataFrame:
    """Pairs of documents to compare first: each with the smallest and the largest doc_id of every group that shares a sketch, or two sketches in a row.

    The share of common words can't pass the ratio of the sizes, which drops
    pairs of unlike length.
    """
    numbers = F.sequence(F.lit(0), F.lit(SKETCHES - 1))
    one = F.transform(numbers, lambda k: F.xxhash64(k, F.get("sketches", k)))
    two = F.transform(numbers, lambda k: F.xxhash64(k, F.get("sketches", k), F.get("sketches", (k + 1) % SKETCHES)))
    groups = heads.where("size > 0").select("doc_id", F.explode(F.concat(one, two)).alias("group"))
    firsts = groups.groupBy("group").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    pairs = groups.join(firsts, "group").select("doc_id", F.explode(F.array("a", "b")).alias("first")).where("doc_id != first")
    pairs = pairs.select(F.least("doc_id", "first").alias("one"), F.greatest("doc_id", "first").alias("two")).distinct()
    sizes = heads.select("doc_id", "size")
    sized = pairs.join(sizes.toDF("one", "a"), "one").join(sizes.toDF("two", "b"), "two")
    return sized.where(F.least("a", "b") >= SIMILAR * F.greatest("a", "b")).select("one", "two")


def membership_bits(ids: DataFrame, column: str) -> np.ndarray:
    """A bit map of fixed size that is set for all these ids, and for few others while they are fewer than its bits."""
    number = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    rows = ids.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():  # 8 MB at most
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def spelled_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The words of these documents' texts, in order, as hashes; and of few others."""
    asked = membership_bits(ids, "doc_id")

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            bit = whole.column("bit").to_numpy()
            for batch in text_slices(whole.filter(pa.array((asked[bit >> 3] >> (bit & 7) & 1).astype(bool)))):
                values, ends = word_values(batch.column("text"))
                short = values.astype(np.uint32)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends * 4), pa.py_buffer(short)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), raw.cast(pa.binary())], ["doc_id", "spelled"])

    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    return stored(docs.where("doc_id IS NOT NULL").select("doc_id", "text", bit).mapInArrow(spell, "doc_id long, spelled binary"), "spelled")


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts align well enough."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name, k: np.frombuffer(batch.column(name)[k].as_buffer(), np.uint32)
            good = [aligned_share(read("a", k), read("b", k), SIMILAR) >= SIMILAR for k in range(batch.num_rows)]
            yield batch.select(["one", "two"]).filter(pa.array(good, pa.bool_()))

    texts = spelled_texts(docs, pairs.select(F.explode(F.array("one", "two")).alias("doc_id")))
    both = pairs.join(texts.toDF("one", "a"), "one").join(texts.toDF("two", "b"), "two")
    return both.select("one", "two", "a", "b").mapInArrow(align, "one long, two long")


def open_cells(heads: DataFrame, classes: DataFrame) -> DataFrame:
    """Deal the groups that hold several classes into cells where any two documents of different classes meet.

    Documents outside a group's largest class (`minor`) are compared with all of the
    group. They are the left side of a cell, and all documents the right side; both
    sides are cut into blocks.
    """
    members = heads.where("size > 0").join(classes, "doc_id", "left")
    members = members.select("doc_id", "size", F.coalesce("class_id", "doc_id").alias("class_id"), F.posexplode("sketches").alias("number", "sketch"))
    sums = members.groupBy("number", "sketch", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = F.max(F.struct("n", "class_id", "size")).alias("largest")
    groups = sums.groupBy("number", "sketch").agg(F.sum("n").alias("n"), F.sum("size").alias("whole"), largest)
    # Of up to three documents all pairs are compared already.
    groups = groups.where("n > largest.n AND n > 3").select(
        "number", "sketch", F.col("largest.class_id").alias("main"), F.ceil(F.col("whole") / BLOCK).alias("rights"), F.ceil((F.col("whole") - F.col("largest.size")) / BLOCK).alias("lefts")
    )
    rows = members.join(groups, ["number", "sketch"]).withColumn("minor", F.col("class_id") != F.col("main"))
    block = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = lambda left, at, to: F.struct(F.lit(left).alias("is_left"), at.alias("left"), to.alias("right"))
    rights = F.transform(every("lefts"), lambda k: place(False, k, block("rights")))
    lefts = F.when(F.col("minor"), F.transform(every("rights"), lambda k: place(True, block("lefts"), k))).otherwise(F.array().cast("array<struct<is_left:boolean,left:bigint,right:bigint>>"))
    return rows.select("number", "sketch", "doc_id", "class_id", "minor", F.explode(F.concat(rights, lefts)).alias("place")).select("number", "sketch", "doc_id", "class_id", "minor", "place.*")


def cell_links(cell: pa.Table) -> pa.Table:
    """Links between a cell's left and right documents that join different classes."""
    cell = cell.combine_chunks()
    ids, known, number = cell["doc_id"].to_numpy(), cell["class_id"].to_numpy().copy(), cell["number"][0].as_py()
    minor, is_left = (cell[c].to_numpy(zero_copy_only=False) for c in ("minor", "is_left"))
    own = np.array(cell["sketches"].to_pylist(), np.int64)[:, :number]
    texts = [np.frombuffer(text.as_buffer(), np.uint32) for text in cell["spelled"]]
    sizes = np.array([len(text) for text in texts])
    ends = np.append(0, np.cumsum(sizes))
    values, codes = np.unique(np.concatenate(texts), return_inverse=True)
    marked = np.zeros(len(values), bool)
    links = []
    for i in np.flatnonzero(is_left):
        # Documents that share an earlier sketch meet in that group, and two of the left side meet twice.
        ask = ~is_left & (known != known[i]) & (~minor | (ids > ids[i])) & ~(own == own[i]).any(axis=1)
        ask &= np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i])
        if not ask.any():
            continue
        marked[codes[ends[i] : ends[i + 1]]] = True
        common = np.add.reduceat(marked[codes], ends[:-1], dtype=np.int64)  # no alignment holds more
        marked[codes[ends[i] : ends[i + 1]]] = False
        for j in np.flatnonzero(ask & (common >= SIMILAR * (sizes + sizes[i] - common) - 1e-6)):
            if known[j] != known[i] and aligned_share(texts[i], texts[j], SIMILAR) >= SIMILAR:
                links.append((ids[i], ids[j]))
                known[known == known[j]] = known[i]
    one, two = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"one": one, "two": two})


def links_between_classes(docs: DataFrame, heads: DataFrame, classes: DataFrame) -> DataFrame:
    """Links that join classes, found by comparing all documents that share a sketch but no class."""
    cells = stored(open_cells(heads, classes), "cells")
    texts = spelled_texts(docs, cells.select("doc_id")).join(heads.select("doc_id", "sketches"), "doc_id")
    return cells.join(texts, "doc_id").groupBy("number", "sketch", "left", "right").applyInArrow(cell_links, "one long, two long")


def components(links: DataFrame) -> DataFrame:
    """The smallest document connected to each linked document, as doc_id and class_id.

    Alternates two steps until nothing changes: every document hands its larger
    neighbours, then its smaller ones, to the smallest it knows.
    """
    state = None
    edges = stored(links.select(F.greatest("one", "two").alias("high"), F.least("one", "two").alias("low")).distinct(), "links")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("doc_id", "class_id")
        state = now
        ways = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("to"))
        larger = ways.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("to").alias("low")).distinct()
        to = larger.groupBy("high").agg(F.min("low").alias("to"))
        smaller = larger.join(to, "high").where("low != to").select("low", "to").union(to)
        edges = stored(smaller.toDF("high", "low").distinct(), "links")


def share_out(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join `facts`, a row per digest with n, its number of rows, to all rows with that digest.

    The rows of a digest that holds over a thousandth of them stay where they are;
    there are fewer than a thousand such digests.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0
    much = F.col("n") * 1000 > total
    met = rows.join(F.broadcast(facts.where(much)), "digest", "left")
    others = met.where("n IS NULL").select(*rows.columns).join(facts.where(~much), "digest")
    return met.where("n IS NOT NULL").unionByName(others)


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id of its near copies.

    Equal texts share a class, empty ones too. A null text is a class of its own;
    texts without words match only equal texts. Repeated rows give repeated results,
    an empty table none. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    table = stored(sketch_table(docs), "sketches")
    equal = stored(table.groupBy("digest").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")), "equal-texts")
    first = equal.select("digest", F.col("head").alias("doc_id"))
    heads = stored(table.join(first, ["doc_id", "digest"]).dropDuplicates(["doc_id"]).select("doc_id", "size", "sketches"), "heads")
    classes = components(linked(docs, stored(candidate_pairs(heads), "pairs")))
    more = stored(links_between_classes(docs, heads, classes), "more-links")
    if not more.isEmpty():
        classes = components(classes.toDF("one", "two").union(more))
    classes = equal.join(classes.toDF("head", "class_id"), "head", "left").select("digest", "n", F.coalesce("class_id", "head").alias("class_id"))
    return share_out(table.select("doc_id", "digest"), stored(classes, "classes")).select("doc_id", "class_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep of each class of near copies the document with the smallest doc_id, with all its columns.

    Rows without a doc_id stay: nothing tells which of them would be the first.
    """
    dropped = near_copy_classes(docs).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("class_id")).alias("first")).where("NOT first")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_copy_classes(read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"]))
