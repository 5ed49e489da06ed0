"""Packing of tokenized documents into sequences of fixed length.

Documents enter whole; only one longer than a sequence is cut. Pieces of equal
length are interchangeable, so the packing is decided on the counts of each
length, at most `capacity` numbers however large the corpus is. Martello and
Toth's dominance rules first fix the piece sets that some best packing
contains; the rest is packed best-fit, longest first. Every piece then finds its
place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.llm.tokens import encoder, text_slices
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most `capacity` tokens, with its rank among the task's pieces of that length.

    A null text is an empty document, which holds its end id alone. Of a
    document that is cut, all pieces but the first are full.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task, seen = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for batch in text_slices(whole):
                ids, at = code.encode(batch.column("text"))
                rows = []
                for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    own = np.append(ids[at[k] : at[k + 1]], end_id).astype("<u4")
                    start, stop = 0, (len(own) - 1) % capacity + 1
                    for piece in range(-(-len(own) // capacity)):
                        size = stop - start
                        rows.append((doc_id, piece, start, size, zlib.crc32(own[start:stop]), task, seen[size]))
                        seen[size] += 1
                        start, stop = stop, stop + capacity
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class Layout:
    """Sequences planned on counts by length: runs of `n` sequences that all hold the same lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = Counter({s: n for s, n in counts.items() if n}), capacity
        self.placed: Counter[int] = Counter()
        self.slots: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and how many

    def put(self, size: int, first: int, n: int, offset: int) -> None:
        self.slots.append((size, self.placed[size], first, offset))
        self.placed[size] += n
        self.left[size] -= n
        if not self.left[size]:
            del self.left[size]

    def fix(self, sizes: tuple[int, ...], n: int) -> None:
        """Fill `n` new sequences with these lengths and close them."""
        offset = 0
        for size in sizes:
            self.put(size, self.sequences, n, offset)
            offset += size
        self.sequences += n

    def dominating(self, size: int, sizes: np.ndarray) -> tuple[int, ...] | None:
        """The piece set around `size` that some best packing holds, if a dominance rule names one.

        `sizes`: the other lengths left, each as often as it matters (three
        times at most), ascending.
        """
        room = self.capacity - size
        fits = sizes[: np.searchsorted(sizes, room, "right")]
        if not len(fits):
            return (size,)
        best = int(fits[-1])
        if best == room or len(fits) == 1 or fits[0] + fits[1] > room:
            return size, best
        if len(fits) == 2 or fits[0] + fits[1] + fits[2] > room:  # at most two pieces go beside this one
            partner = np.searchsorted(fits, room - fits, "right") - 1
            partner -= partner == np.arange(len(fits))
            pairs = np.where(partner >= 0, fits + fits[partner], 0)
            if best >= pairs.max():
                return size, best
        return None

    def reduce(self) -> None:
        """Fix dominating sets, longest pieces first, until no rule applies."""
        again = True
        while again:
            again = False
            for size in sorted(self.left, reverse=True):
                while self.left[size]:
                    others = np.array(sorted(s for s, n in self.left.items() for _ in range(min(3, n - (s == size)))), np.int64)
                    found = self.dominating(size, others)
                    if found is None:
                        break
                    self.fix(found, min(self.left[s] // found.count(s) for s in found))
                    again = True

    def best_fit(self) -> None:
        """Pack what is left, longest first, each piece where the least room remains."""
        for size in sorted(self.left, reverse=True):
            while n := self.left[size]:
                room = min((r for r in self.open if r >= size), default=None)
                if room is None:
                    per = self.capacity // size
                    runs = [(n // per, per), (1, n % per)] if n % per else [(n // per, per)]
                    for many, each in runs:
                        if many:
                            for k in range(each):
                                self.put(size, self.sequences, many, k * size)
                            self.open.setdefault(self.capacity - each * size, []).append((self.sequences, many))
                            self.sequences += many
                    continue
                first, many = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room]
                take = min(n, many)
                self.put(size, first, take, self.capacity - room)
                self.open.setdefault(room - size, []).append((first, take))
                if take < many:
                    self.open.setdefault(room, []).append((first + take, many - take))


def pack_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for pieces counted by length, as sorted rows of length, first rank, first sequence and offset.

    The pieces of one length from a row's first rank on, up to the next row's,
    take that offset in one sequence each, from the first sequence on.
    """
    layout = Layout(counts, capacity)
    layout.reduce()
    layout.best_fit()
    return np.array(sorted(layout.slots), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start (tokens of its document before
    it), length, ids_crc32, sequence_id and offset. Pieces fill a sequence from
    0 on without gaps. Null texts are empty documents; repeated rows are packed
    as often as they occur; an empty table gives no rows; other columns of
    `docs` are ignored.
    """
    ship_package(docs.sparkSession)
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(by_task.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), ["length", "task"])
    slots = pack_lengths({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity)
    keys = slots[:, 0] << 44 | slots[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1].reshape(-1, 4)
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("base")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens for training."""
    docs = read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"])
    return pack_documents(docs, default_tokenizer())
