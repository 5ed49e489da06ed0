"""Secrets in texts, found through a trigram index and verified by regex.

Each rule's regex yields a Boolean query of trigrams that every match must hold.
Texts are indexed in segments of some megabytes: posting lists of the trigrams
that the rules ask for. Intersecting them leaves the texts that may match, and
only those are searched. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as codes
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import text_bytes
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

#: Kind, pattern, the group whose length counts, and its least length; in the order that breaks ties.
RULES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    # Up to the end line, or without one over the lines of base64 that follow. The body holds no five dashes, so no text is searched twice.
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----|(?:\s+[A-Za-z0-9+/=]{16,})*)", 0, 1),
    ("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}", 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SEGMENT = 4 << 20

#: Letters outside ASCII that a pattern takes for ASCII ones where it ignores case.
ALSO = {"\u017f": "s", "\u212a": "k", "\u0130": "i", "\u0131": "i"}

#: A query: any one of these sets must be present as a whole. The empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
MOST_STRINGS = 16


def both(one: Query, two: Query) -> Query:
    return frozenset(a | b for a in one for b in two) if len(one) * len(two) <= 64 else max(one, two, key=lambda q: min(map(len, q)))


def of_strings(strings: Iterable[str]) -> Query:
    return frozenset(frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings)


def sequence_query(items: Iterable) -> tuple[set[str] | None, Query]:
    """What a parsed regex matches: all its strings if they are few, and the trigrams they must hold."""
    strings, need, whole = {""}, ANYTHING, True
    for kind, value in items:
        own, asks = None, ANYTHING
        if kind is codes.LITERAL:
            own = {chr(value).lower()}
        elif kind is codes.IN and all(k is codes.LITERAL for k, _ in value) and len(value) <= 4:
            own = {chr(c).lower() for _, c in value}
        elif kind is codes.SUBPATTERN:
            own, asks = sequence_query(value[3])
        elif kind is codes.BRANCH:
            parts = [sequence_query(part) for part in value[1]]
            own = set().union(*(s for s, _ in parts)) if all(s is not None for s, _ in parts) else None
            asks = frozenset().union(*(q for _, q in parts))
        elif kind in (codes.MAX_REPEAT, codes.MIN_REPEAT):
            least, most, inner = value
            own, asks = sequence_query(inner) if least else (None, ANYTHING)
            if least == 0 and most == 1 and (once := sequence_query(inner)[0]) is not None:
                own = once | {""}
            elif (least, most) != (1, 1):
                own = None
        elif kind is codes.AT:
            own = {""}
        joined = {a + b for a in strings for b in own} if own is not None else None
        if joined is None or len(joined) > MOST_STRINGS:
            need, whole = both(both(need, of_strings(strings)), asks), False
            joined = own if own is not None and len(own) <= MOST_STRINGS else {""}
        strings = joined
    need = both(need, of_strings(strings))
    return (strings if whole else None), need


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of a regex must hold."""
    found = sequence_query(regex_parser.parse(pattern))[1]
    return ANYTHING if frozenset() in found else found


class SecretScanner:
    """Searches Arrow text columns segment by segment."""

    def __init__(self):
        self.rules = []
        for kind, pattern, group, least in RULES:
            # For a run of one character class, asking for the length at once gives the same matches sooner.
            quick = f"{pattern[:-1]}{{{least},}}" if re.fullmatch(r"\[[^\]]+\]\+", pattern) else pattern
            self.rules.append((kind, re.compile(quick), group, least, trigram_query(pattern)))
        asked = sorted({t for *_, query in self.rules for part in query for t in part if t.isascii()})
        self.number = {t: k for k, t in enumerate(asked)}
        self.slot = np.zeros(1 << 21, np.uint8 if len(asked) < 255 else np.uint16)  # by three 7-bit characters
        for trigram, k in self.number.items():
            self.slot[ord(trigram[0]) << 14 | ord(trigram[1]) << 7 | ord(trigram[2])] = k + 1
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def postings(self, texts: pa.Array) -> np.ndarray:
        """For each asked trigram, which texts hold it."""
        for letter, plain in ALSO.items():
            texts = pc.replace_substring(texts, letter, plain)
        flat, ends = text_bytes(texts)
        held = np.zeros((len(self.number) + 1, len(texts)), bool)
        if len(flat) > 2:
            low = self.lower[flat].astype(np.int32)
            ascii_only = (low[:-2] | low[1:-1] | low[2:]) < 128
            found = self.slot[(low[:-2] << 14 | low[1:-1] << 7 | low[2:]) & 0x1FFFFF] * ascii_only
            at = np.flatnonzero(found)
            text = np.searchsorted(ends, at, "right") - 1
            inside = at + 2 < ends[text + 1]
            held[found[at[inside]], text[inside]] = True
        return held[1:]

    def segment(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Spans of each text as start, rule number and end, in order."""
        held = self.postings(texts)
        words = texts.fill_null("").to_pylist()
        out: list[list[tuple[int, int, int]]] = [[] for _ in words]
        for rule, (_, pattern, group, least, query) in enumerate(self.rules):
            may = np.zeros(len(words), bool)
            for part in query:
                lists = [held[self.number[t]] for t in part if t in self.number]
                may |= np.logical_and.reduce(lists) if lists else True
            for k in np.flatnonzero(may):
                for match in pattern.finditer(words[k]):
                    if match.end(group) - match.start(group) >= least:
                        out[k].append((match.start(), rule, match.end()))
        return [sorted(spans) for spans in out]

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        ends, at, out = text_bytes(texts)[1], 0, []
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SEGMENT, "right")) - 1)
            out += self.segment(texts.slice(at, stop - at))
            at = stop
        return out


def secret_spans(text: Column) -> Column:
    """Kind, start and end (code points, end exclusive) of every secret in a text, by start, then in the rules' order; none for null."""
    kept: list[SecretScanner] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(SecretScanner())
        found = [[{"kind": RULES[rule][0], "start": start, "end": end} for start, rule, end in spans] for spans in kept[0].scan(texts)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, SPANS)(text.cast("string"))


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by a mask; overlapping secrets become one mask."""
    kept: list[SecretScanner] = []

    def cover(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(SecretScanner())
        out = []
        for value, spans in zip(texts, kept[0].scan(texts)):
            whole = value.as_py()
            if spans:
                parts, done = [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [whole[done:start], mask]
                    done = max(done, end)
                whole = "".join([*parts, whole[done:]])
            out.append(whole)
        return pa.array(out, pa.string())

    return F.arrow_udf(cover, "string")(text.cast("string"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and its secret spans for every document; a document without text has none."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their secrets masked and n_chars, where present, counted anew."""
    ship_package(docs.sparkSession)
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans as text, and a digest of the basic kinds' spans."""
    found = find_secrets(read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
