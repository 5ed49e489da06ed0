"""Token-id files in a compact format: canonical Huffman codes of limited length.

A folder of this format holds two Parquet tables. `codes` lists the code length
of every id in use; lengths alone fix the canonical codes. `documents` has a row
per document, in ascending doc_id order over its numbered file groups: its
number of ids, its bits, and the bit offset of every block of ids. Blocks are
independent: a reader decodes many side by side, one table look-up per id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.tokens import encoder, gather, text_slices
from ledgerlens.session import ship_package, work_path
from ledgerlens.sources.tables import read_table, table_path

BLOCK_IDS = 512
FILE_IDS = 64_000_000


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code lengths of at most `limit` bits for these positive counts (package-merge)."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} ids don't fit in codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    merged, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        is_leaf.append(by_weight < len(leaves))
    lengths, chosen = np.zeros(len(leaves), np.int64), 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:chosen].sum())
        lengths[:own] += 1
        chosen = 2 * (chosen - own)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ids: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.sizes = ids[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.limit = int(self.sizes[-1]) if len(ids) else 1
        spans = 1 << (self.limit - self.sizes)
        self.firsts = np.cumsum(spans) - spans
        self.spans = spans

    def writer(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length of every id up to the largest."""
        codes, sizes = np.zeros((2, int(self.ids.max()) + 1 if len(self.ids) else 1), np.int64)
        codes[self.ids] = self.firsts >> (self.limit - self.sizes)
        sizes[self.ids] = self.sizes
        return codes, sizes

    def reader(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and code length that every run of `limit` bits starts with."""
        return np.repeat(self.ids, self.spans), np.repeat(self.sizes, self.spans)


def encode_bits(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of all documents as 32-bit words, each document's first word, and each id's bit offset in its document."""
    bits = sizes[ids]
    after = np.append(0, np.cumsum(bits))
    totals = after[ends[1:]] - after[ends[:-1]]
    words = np.append(0, np.cumsum(-(-totals // 32)))
    inside = after[:-1] - np.repeat(after[ends[:-1]], np.diff(ends))
    at = inside + 32 * np.repeat(words[:-1], np.diff(ends))
    out = np.zeros(int(words[-1]) + 1, np.uint64)
    if len(ids):
        shifted = codes[ids].astype(np.uint64) << (64 - bits - (at & 31)).astype(np.uint64)
        word = at >> 5
        runs = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[runs]] += np.add.reduceat(shifted >> np.uint64(32), runs)
        out[word[runs] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), runs)
    return out[:-1].astype(">u4"), words, inside


def decode_blocks(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, reader: tuple[np.ndarray, np.ndarray], limit: int) -> np.ndarray:
    """Ids of all blocks in order; `starts` are bit offsets into `words`, `counts` the ids of each block."""
    symbols, sizes = reader
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order], counts[order]
    begins = (np.cumsum(counts) - counts)[order]
    out = np.zeros(int(counts.sum()), np.uint32)
    wide = np.append(words, [0, 0]).astype(np.uint64)
    wide = wide[:-1] << np.uint64(32) | wide[1:]
    active = len(left)
    for step in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left[:active], -step, "left"))
        now = at[:active]
        seen = (wide[now >> 5] >> (64 - limit - (now & 31)).astype(np.uint64)).astype(np.int64) & ((1 << limit) - 1)
        out[begins[:active] + step] = symbols[seen]
        at[:active] += sizes[seen]
    return out


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, as little-endian integers of 16 or 32 bits."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        kind = "<u2" if max(code.tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4"
        for whole in batches:
            for batch in text_slices(whole, size=8 << 20):
                ids, at = code.encode(batch.column("text"))
                ids = np.insert(ids, at[1:], end_id).astype(kind)
                ends = (at + np.arange(len(at))) * ids.itemsize
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                width = pa.array(np.full(len(at) - 1, ids.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), width, raw.cast(pa.binary())], ["doc_id", "width", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenize, "doc_id long, width int, ids binary")


def joined(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes and offsets."""
    raw = batch.column(column).cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, limit: int = 16) -> str:
    """Tokenize all documents and write their ids in this format to a new folder.

    Null texts count as empty: such a document holds the end id alone. Repeated
    rows are written as often as they occur. Extra columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokens = stored(token_table(docs, tokenizer, end_id), "token-ids", compression="zstd")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for whole in batches:
            for batch in text_slices(whole, "ids", 8 << 20):
                if batch.num_rows:
                    found = np.bincount(joined(batch, "ids")[0].view(f"<u{batch.column('width')[0].as_py()}"))
                    short, total = sorted((total, found), key=len)
                    total = total.copy()
                    total[: len(short)] += short
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids, n = counted["id"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    limit = max(limit, int(np.ceil(np.log2(max(len(ids), 2)))))
    lengths = code_lengths(n, limit)
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(f"{path}/codes")
    files = int(n.sum()) // FILE_IDS + 1
    cuts = tokens.agg(F.percentile_approx("doc_id", [k / files for k in range(1, files)], 10_000)).first()[0] if files > 1 else []
    bounds = np.array(cuts or [], np.int64)
    codes, sizes = Codebook(ids, lengths).writer()
    codes, sizes = codes.astype(np.uint32), sizes.astype(np.uint8)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "ids", 8 << 20):
                data, ends = joined(batch, "ids")
                width = batch.column("width")[0].as_py()
                ends = ends // width
                bits, words, inside = encode_bits(data.view(f"<u{width}"), ends, codes, sizes.astype(np.int64))
                numbers = np.diff(ends)
                blocks = -(-numbers // BLOCK_IDS)
                firsts = gather(np.zeros(len(blocks), np.int64), blocks) * BLOCK_IDS + np.repeat(ends[:-1], blocks)
                marks = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(blocks)), pa.int32()), pa.array(inside[firsts]))
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(words * 4), pa.py_buffer(bits)])
                doc_ids = batch.column("doc_id")
                group = np.searchsorted(bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "left").astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(group), doc_ids, pa.array(numbers), marks, raw.cast(pa.binary())], ["file_group", "doc_id", "n_tokens", "blocks", "bits"])

    coded = tokens.mapInArrow(encode, "file_group int, doc_id long, n_tokens long, blocks array<long>, bits binary")
    ordered = coded.repartition(files, "file_group").sortWithinPartitions("file_group", "doc_id")
    ordered.write.partitionBy("file_group").option("compression", "none").parquet(f"{path}/documents")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of this format: file_group, doc_id, n_tokens and the ids as little-endian 32-bit integers."""
    ship_package(spark)
    lengths = spark.read.parquet(f"{path}/codes").toPandas()  # one row per id of the vocabulary
    book = Codebook(lengths["id"].to_numpy(np.int64), lengths["length"].to_numpy(np.int64))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = book.reader()
        for whole in batches:
            for batch in text_slices(whole, "bits", 4 << 20):
                data, ends = joined(batch, "bits")
                numbers = batch.column("n_tokens").to_numpy()
                blocks = -(-numbers // BLOCK_IDS)
                starts = batch.column("blocks").flatten().to_numpy() + 8 * np.repeat(ends[:-1], blocks)
                counts = np.full(len(starts), BLOCK_IDS)
                counts[np.cumsum(blocks)[blocks > 0] - 1] = ((numbers - 1) % BLOCK_IDS + 1)[blocks > 0]
                ids = decode_blocks(data.view(">u4"), starts, counts, reader, book.limit).astype("<u4")
                at = np.append(0, np.cumsum(numbers)) * 4
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("file_group", "doc_id", "n_tokens")), raw.cast(pa.binary())], ["file_group", "doc_id", "n_tokens", "ids"])

    # The ids and bits of a document are read in the file group's doc_id order.
    files = spark.read.schema("doc_id long, n_tokens long, blocks array<long>, bits binary, file_group int").parquet(f"{path}/documents")
    return files.mapInArrow(decode, "file_group int, doc_id long, n_tokens long, ids binary")


def id_positions(tokens: DataFrame) -> DataFrame:
    """Each document's place in the concatenated ids: doc_id, start, n_tokens and the ids' CRC-32."""
    sums = stored(tokens.select("file_group", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-sums")
    by_group = sums.groupBy("file_group").agg(F.sum("n_tokens").alias("n"))  # one row per file group
    earlier = Window.orderBy("file_group").rowsBetween(Window.unboundedPreceding, -1)
    base = by_group.select("file_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("file_group").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return sums.join(base, "file_group").select(
        "doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Huffman-coded files, read them back and locate each document."""
    docs = read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"])
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return id_positions(read_token_files(spark, write_token_files(docs, work_path(spark, "token-files"), tokenizer, end_id=1)))
