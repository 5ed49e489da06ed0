"""Token ids of whole Arrow text columns, encoding each distinct word once.

Prose repeats its words, and a byte-pair tokenizer never joins text across the
border between a visible character and the space after it. A column is cut at
these borders, every distinct cut is encoded once by the tokenizers library,
and the ids are put back in text order. The ids equal those of encoding each
text as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A Python worker remembers so many recent words (about 200 bytes each), and as many older ones.
CACHED_WORDS = 200_000


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's byte offsets; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def word_cuts(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and the number of the first word of each text.

    A word starts at a text's first byte, at every space or line break that
    follows a visible character, and after a line break that stands alone
    between visible characters. Other white space starts no word.
    """
    starts = np.zeros(len(flat) + 1, bool)
    if len(flat):
        visible = (flat > 32) & (flat != 127)
        gap = (flat == 32) | (flat == 10)
        wide = np.flatnonzero((flat[:-1] >= 128) & gap[1:])
        second, third = flat[np.maximum(wide - 1, 0)], flat[np.maximum(wide - 2, 0)]
        # White space outside ASCII: U+0085 and U+00A0 are C2 xx, the others E1 9A xx, E2 80 xx, E2 81 xx and E3 80 xx.
        blank = (second == 0xC2) | (((third >= 0xE1) & (third <= 0xE3)) & np.isin(second, (0x9A, 0x80, 0x81)))
        opens = visible & (flat != 0xC2) & ~((flat >= 0xE1) & (flat <= 0xE3))
        visible[wide[blank]] = False
        starts[1:-1] = visible[:-1] & gap[1:]
        starts[2:-1] |= starts[1:-2] & (flat[1:-1] == 10) & opens[2:]
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cuts = np.flatnonzero(starts[:-1])
    return cuts, np.searchsorted(cuts, offsets)


def distinct_words(flat: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The number of each word's text among the distinct words, and these words."""
    bounds = np.append(cuts, len(flat)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(flat)))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


#: Byte-level vocabularies write these bytes as characters from U+0100 on, and all others as the character of their number.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(HIDDEN_BYTES)}
PROBES = ["word", " word", " Word.", " naïve,", " ÉTÉ", "Straße;", " señor!", " тест?", " 語彙", "I", " a:%%%"]


class WordEncoder:
    """Encodes Arrow text columns with one tokenizer file and remembers recent words.

    A plain word, letters and closing marks, goes straight to the
    tokenizer's byte-pair model; everything else takes the tokenizer's full
    path. A tokenizer that treats the probe words otherwise gets no such shortcut.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        full = self._full(PROBES)
        for self.lower in (False, True):
            self.known = {}
            self.shortcut = [self._plain(w) for w in PROBES] == full
            if self.shortcut:
                break
        self.known = {}

    def _full(self, words: list[str]) -> list[bytes]:
        return [array("i", got.ids).tobytes() for got in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, letters: str) -> bytes:
        ids = self.older.get(letters)
        if ids is None:
            raw = letters.replace(" ", "Ġ") if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = array("i", [token.id for token in self.model.tokenize(raw)]).tobytes()
        if len(self.known) >= CACHED_WORDS:
            self.known, self.older = {}, self.known
        self.known[letters] = ids
        return ids

    def _plain(self, word: str) -> bytes | None:
        """A plain word's ids as 32-bit integers, or None if the word is not plain."""
        body = word.rstrip(punctuation)
        bare = body[1:] if body[:1] == " " else body
        if not bare.isalpha():
            return self.known.get(word)
        if self.lower:
            if not bare.isascii() and ("Σ" in bare or "İ" in bare or not is_normalized("NFC", bare)):
                return None
            body = bare.lower()
            ending = word[len(word.rstrip(punctuation)) :]
        else:
            ending = word[len(body) :]
        ids = self.known.get(body) or self._letters(body)
        return ids + (self.known.get(ending) or self._letters(ending)) if ending else ids

    def _ids(self, words: list[str]) -> list[bytes]:
        out = list(map(self._plain, words)) if self.shortcut else [None] * len(words)
        rest = [k for k, ids in enumerate(out) if ids is None]
        for at in range(0, len(rest), 20_000):
            part = rest[at : at + 20_000]
            for k, ids in zip(part, self._full([words[k] for k in part])):
                out[k] = ids
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in order, and each row's offsets into them."""
        flat, offsets = text_bytes(column)
        cuts, first = word_cuts(flat, offsets)
        if not len(cuts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        codes, words = distinct_words(flat, cuts)
        ids = self._ids(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lengths = sizes[codes]
        out = np.frombuffer(b"".join(ids), np.int32)[gather((np.cumsum(sizes) - sizes)[codes], lengths)]
        return out, np.append(0, np.cumsum(lengths))[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for later batches of the same Python worker."""
    return WordEncoder(path)


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about `size` bytes, so that working copies stay small.

    A single text larger than that is a run of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = int(ends[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop
