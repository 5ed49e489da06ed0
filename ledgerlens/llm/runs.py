"""Periodic runs of words: passages that repeat themselves at once, and texts without the repeats.

A suffix automaton holds all passages of a text; its links form a tree in which
the way from a prefix to the root passes every passage that ends there. Appending a
word accesses that way as a link-cut tree does: the way is recoloured with the new
end, and each recoloured segment tells where its passages ended before. If both ends
lie no further apart than the segment's longest passage is long, a square ends here,
a passage followed by itself. A square is extended to the run that it belongs to.
The tree is known before the first access, so the segments of a heavy path form a
stack with the segment nearest to the root on top.

Only stretches where short word sequences recur can hold a run, so the automaton is
built for each such stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import text_slices
from ledgerlens.session import ship_package

ODD = np.uint64(0x9E3779B97F4A7C15)
SHAPE = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def link_tree(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Links and longest passage of a suffix automaton's states (0 is the root), and the state of every prefix."""
    moves: list[dict] = [{}]
    link, longest, prefixes = [-1], [0], []
    last = 0
    for size, word in enumerate(words, 1):
        state = len(moves)
        moves.append({})
        longest.append(size)
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            to = moves[at][word]
            if longest[to] > longest[at] + 1:
                copy = len(moves)
                moves.append(moves[to].copy())
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                to = copy
            link[state] = to
        last = state
        prefixes.append(state)
    return link, longest, prefixes


def heavy_tops(link: list[int], longest: list[int]) -> list[int]:
    """The top state of each state's heavy path, which follows the child with the most states below it."""
    order = np.argsort(np.array(longest), kind="stable")[1:].tolist()
    below, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order):
        below[link[state]] += below[state]
    for state in order:
        if not heavy[link[state]] or below[state] > below[heavy[link[state]]]:
            heavy[link[state]] = state
    tops = list(range(len(link)))
    for state in order:
        if link[state] and heavy[link[state]] == state:
            tops[state] = tops[link[state]]
    return tops


def all_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run that holds its period at least twice."""
    link, longest, prefixes = link_tree(words)
    tops = heavy_tops(link, longest)
    segments: list[list[tuple[int, int]]] = [[] for _ in tops]  # by path: last end and longest passage of each segment
    done: dict[int, int] = {}
    found = []
    for end, state in enumerate(prefixes):
        while state:
            top, size = tops[state], longest[state]
            path = segments[top]
            recoloured, shorter = [], 0
            while path and path[-1][1] <= size:
                recoloured.append(path.pop())
                shorter = recoloured[-1][1]
            if path and shorter < size:
                recoloured.append((path[-1][0], size))
            path.append((end, size))
            for before, length in recoloured:
                period = end - before
                if period <= length and done.get(period, -1) < end:
                    stop = end + 1
                    while stop < len(words) and words[stop] == words[stop - period]:
                        stop += 1
                    start = before - length + 1
                    done[period] = stop - 1
                    found.append((start, stop - start, period))
            state = link[top]
    return found


def recurring(words: Sequence, size: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, stop) that sequences of `size` words cover which occur more than once."""
    n = len(words) - size + 1
    if n < 2:
        return
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = hashed[:n].copy()
    for k in range(1, size):
        grams = grams * ODD + hashed[k : k + n]
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return
    steps = np.zeros(len(words) + 1, np.int64)
    places = np.unique(np.concatenate([order[same], order[same + 1]]))
    steps[places] += 1
    steps[places + size] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def long_runs(words: Sequence, least: int) -> list[tuple[int, int, int]]:
    """All runs of at least `least` words, by start, then period.

    A run's words recur one period later, over at least half of `least` words and
    at least one period, so recurring sequences of that many words cover all of it.
    """
    runs = []
    for start, stop in recurring(words, least - least // 2):
        if stop - start >= least:
            runs += [(start + at, length, period) for at, length, period in all_runs(words[start:stop]) if length >= least]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row doc_id, the runs of at least `least` words in its text, and the text collapsed.

    Words are parted by ASCII white space and numbered from 0. A run is a longest
    stretch in which every word equals the one `period` words before it; it holds its
    smallest period at least twice. The collapsed text keeps each run's first period,
    with one space between words. Null and empty texts have no runs and an empty
    collapsed text. Repeated rows give repeated results, an empty table none; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.string()]
        for whole in batches:
            for batch in text_slices(whole):
                runs, texts = [], []
                for text in batch.column("text").cast(pa.binary()):
                    words = (text.as_py() or b"").split()
                    own = long_runs(words, least)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    texts.append(b" ".join(without_repeats(words, own)).decode())
                columns = [batch.column("doc_id"), pa.array(runs, kinds[1]), pa.array(texts, kinds[2])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SHAPE)
