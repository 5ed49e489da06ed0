"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel of two strings counts the sequences of four letters that both hold,
also with other characters in between; each gap lowers the weight. An insult
with inserted characters or another ending thus stays close to the plain one.
Landmark strings (words that toxic training texts prefer, and common words) give
each phrase its Nystroem features, and a linear machine learns on them. Labels
belong to texts, so each round trains on the most toxic phrase of every toxic
text and on the phrases of clean texts that look most toxic so far.

The machine is linear in the kernel, so its landmarks fold into one weight per
letter sequence. Scoring a text is a table look-up per sequence, and the text's
score is that of its worst phrase. A text with spaced-out words is also scored
with their letters closed up.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored
from ledgerlens.session import ship_package
from ledgerlens.sources.tables import read_table, table_path

LETTERS, SPAN, DECAY = 4, 7, 0.8
#: Phrases are this many characters and the next as many, so they overlap by half.
HALF_PHRASE = 12
LANDMARKS = 150
MOST_BETWEEN = 3
WORDS = re.compile(r"[^\W\d_]{4,}")
#: Places of the second to fourth letter after the first.
STEPS = [(a, b, c) for a in range(1, SPAN - 2) for b in range(a + 1, SPAN - 1) for c in range(b + 1, SPAN)]


@lru_cache(maxsize=1)
def alphabet() -> np.ndarray:
    """A letter code from 1 to 31 for every character below U+10000, 0 for what isn't a letter; case and accents don't count."""
    out = np.zeros(1 << 16, np.int32)
    for point in [*range(0xD800), *range(0xE000, 1 << 16)]:
        if chr(point).isalpha():
            base = unicodedata.normalize("NFKD", chr(point).lower())[0]
            out[point] = ord(base) - 96 if "a" <= base <= "z" else 27 + ord(base) % 5
    return out


def letter_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return alphabet()[np.minimum(points, 0xFFFF)]


def closed_up(codes: np.ndarray) -> np.ndarray | None:
    """The codes without what stands between lone letters (up to `MOST_BETWEEN` characters); None if no four of them follow each other."""
    at = np.flatnonzero(codes)
    steps = np.diff(at)
    apart = np.concatenate([[True], steps > 1, [True]])
    lone = apart[:-1] & apart[1:]
    joins = lone[:-1] & lone[1:] & (steps <= MOST_BETWEEN + 1)
    if len(joins) < LETTERS - 1 or not (joins[:-2] & joins[1:-1] & joins[2:]).any():
        return None
    keep = np.ones(len(codes), bool)
    keep[at[0] : at[-1]] = np.repeat(~joins, steps)
    keep[at] = True
    return codes[keep]


def sequences(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and weight of all sequences of four letters within `SPAN` characters that start at the first n."""
    wide = np.append(codes, np.zeros(SPAN, np.int32))
    number, weight = [], []
    for a, b, c in STEPS:
        letters = wide[:n], wide[a : a + n], wide[b : b + n], wide[c : c + n]
        whole = np.flatnonzero((letters[0] > 0) & (letters[1] > 0) & (letters[2] > 0) & (letters[3] > 0))
        number.append((letters[0] << 15 | letters[1] << 10 | letters[2] << 5 | letters[3])[whole])
        weight.append(np.full(len(whole), DECAY ** (c - LETTERS + 1), np.float32))
    return np.concatenate(number), np.concatenate(weight)


def weight_tables(numbers: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """A weight for every sequence number, by how many characters lie between the letters."""
    flat = np.zeros(1 << 20, np.float32)
    flat[numbers] = weights
    return [flat * np.float32(DECAY**gap) for gap in range(SPAN - LETTERS + 1)]


def phrase_values(codes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Sum of the weights of each phrase's sequences; an empty text has one phrase of value 0."""
    halves = []
    for begin in range(0, len(codes), HALF_PHRASE << 13):  # long texts part by part
        wide = np.append(codes[begin : begin + (HALF_PHRASE << 13) + SPAN], np.zeros(SPAN, np.int32))
        size = min(HALF_PHRASE << 13, len(codes) - begin)
        total = np.zeros(size, np.float32)
        one = wide[:size] << 15
        for a in range(1, SPAN - 2):
            two = one | wide[a : a + size] << 10
            for b in range(a + 1, SPAN - 1):
                three = two | wide[b : b + size] << 5
                for c in range(b + 1, SPAN):
                    total += tables[c - LETTERS + 1].take(three | wide[c : c + size])
        halves.append(np.add.reduceat(total, np.arange(0, size, HALF_PHRASE)))
    all_halves = np.concatenate(halves) if halves else np.zeros(1, np.float32)
    return all_halves + np.append(all_halves[1:], np.float32(0))


@dataclass
class ToxicityModel:
    """Weights of letter sequences, the machine's offset, and the line that turns its output into log-odds."""

    numbers: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    intercept: float

    def margin(self, text: str, tables: list[np.ndarray]) -> float:
        """The machine's output for a text's worst phrase."""
        codes = letter_codes(text)
        closed = closed_up(codes)
        worst = phrase_values(codes, tables).max()
        return float(worst if closed is None else max(worst, phrase_values(closed, tables).max())) + self.offset

    def chance(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30))))


def choose_landmarks(toxic: Sequence[str], clean: Sequence[str]) -> dict[str, float]:
    """Word beginnings that toxic texts hold more often than clean ones, with that contrast, and as many common ones with 0."""
    words = lambda text: {w[:8] for w in WORDS.findall(text.lower())}
    seen = [Counter(w for text in texts for w in words(text)) for texts in (toxic, clean)]
    sizes = max(len(toxic), 1), max(len(clean), 1)
    spread = lambda w: np.sqrt((seen[0][w] + seen[1][w] + 1) / sum(sizes) * (1 / sizes[0] + 1 / sizes[1]))
    contrast = {w: (n / sizes[0] - seen[1][w] / sizes[1]) / spread(w) for w, n in seen[0].items()}
    telling = sorted(contrast, key=lambda w: (-contrast[w], w))[:LANDMARKS]
    common = sorted(seen[1], key=lambda w: (-seen[1][w], w))[:LANDMARKS]
    return dict.fromkeys(common, 0.0) | {w: max(contrast[w], 0.0) for w in telling}


def machine(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss, both classes counting alike."""
    wide = np.append(features, np.ones((len(features), 1)), axis=1)
    cost = np.where(signs > 0, (signs < 0).sum() / max((signs > 0).sum(), 1), 1.0)
    ridge = np.diag(np.append(np.ones(features.shape[1]), 1e-6))
    weights = np.zeros(wide.shape[1])
    for _ in range(30):
        inside = signs * (wide @ weights) < 1
        scaled = wide[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + scaled.T @ wide[inside], scaled.T @ signs[inside])
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights


def train(toxic: Sequence[str], clean: Sequence[str], share: float, rounds: int = 6) -> ToxicityModel:
    """Fit on labelled texts; `share` is the part of texts that are toxic where the model will be used."""
    landmarks = choose_landmarks(toxic, clean)
    spelled = [sequences(letter_codes(w), len(w)) for w in landmarks]
    numbers = np.unique(np.concatenate([number for number, _ in spelled]))
    near = np.zeros((len(numbers), len(landmarks)))
    for k, (number, weight) in enumerate(spelled):
        np.add.at(near[:, k], np.searchsorted(numbers, number), weight)
    near /= np.maximum(np.sqrt((near * near).sum(axis=0)), 1e-9)
    values, vectors = np.linalg.eigh(near.T @ near)
    kept = values > 1e-3 * max(values.max(), 1e-9)
    to_features = near @ (vectors[:, kept] / np.sqrt(values[kept]))
    row_of = np.full(1 << 20, -1, np.int32)
    row_of[numbers] = np.arange(len(numbers))

    def features(codes: np.ndarray, phrase: int) -> np.ndarray:
        begin = phrase * HALF_PHRASE
        own = codes[begin : begin + 2 * HALF_PHRASE + SPAN]
        number, weight = sequences(own, min(2 * HALF_PHRASE, len(own)))
        row = row_of[number]
        return weight[row >= 0] @ to_features[row[row >= 0]]

    bad, good = [letter_codes(t) for t in toxic], [letter_codes(t) for t in clean]
    rng = np.random.default_rng(0)
    pool = {(k, int(p)) for k, codes in enumerate(good) for p in rng.integers(0, len(codes) // HALF_PHRASE + 1, 5)}
    known: dict[tuple[int, int], np.ndarray] = {}
    # The first round looks for the few words with the strongest contrast.
    contrast = np.array(list(landmarks.values()))
    weights, offset, picks = near @ (contrast / max(contrast.max(), 1e-9)) ** 4, 0.0, None
    for _ in range(rounds):
        tables = weight_tables(numbers, weights)
        new = [int(phrase_values(codes, tables).argmax()) for codes in bad]
        pool |= {(k, int(p)) for k, codes in enumerate(good) for p in np.argsort(-phrase_values(codes, tables))[:3]}
        if new == picks:
            break
        picks = new
        known |= {key: features(good[key[0]], key[1]) for key in pool if key not in known}
        rows = np.array([*(features(codes, p) for codes, p in zip(bad, picks)), *known.values()])
        solved = machine(rows, np.repeat([1.0, -1.0], (len(bad), len(known))))
        weights, offset = to_features @ solved[:-1], float(solved[-1])
    tables = weight_tables(numbers, weights)
    margins = np.array([phrase_values(codes, tables).max() for codes in bad + good]) + offset
    slope, intercept = fit_odds(margins, np.repeat([1.0, 0.0], (len(bad), len(good))), share)
    return ToxicityModel(numbers.astype(np.int32), weights.astype(np.float32), offset, slope, intercept)


def fit_odds(margins: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic fit of labels on margins, with the classes weighted to `share`, labels held off 0 and 1."""
    target = np.where(toxic > 0, 1 - 1 / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
    weight = np.where(toxic > 0, share / toxic.sum(), (1 - share) / (1 - toxic).sum()) * len(toxic)
    wide, line = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(wide @ line, -30, 30)))
        curve = (wide * (weight * chance * (1 - chance))[:, None]).T @ wide + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, wide.T @ (weight * (target - chance)) - 1e-3 * line)
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 20_000) -> ToxicityModel | None:
    """Train on the texts of `docs` that `labels` (doc_id, toxic 0 or 1) marks.

    The training sample is bounded: from each class the `per_class` texts of at
    most `longest` characters that come first by a hash of doc_id. It is chosen from
    ids and lengths, so only the sample's texts are moved. Without texts of
    both classes there is no model.
    """
    sizes = docs.select("doc_id", F.length("text").alias("size"))
    rows = stored(sizes.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id"), "labelled")
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    fits = lambda size: (size > 0) & (size <= longest)
    first = lambda chosen: chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    texts = []
    for toxic in (1, 0):
        ids = F.broadcast(first(rows.where((F.col("toxic") == toxic) & fits(F.col("size")))).select("doc_id").distinct())  # per_class rows
        found = first(docs.where(fits(F.length("text"))).join(ids, "doc_id").select("doc_id", "text"))
        texts.append([r["text"] for r in found.collect()])
    return train(*texts, totals[1] / (totals[0] + totals[1])) if all(texts) else None


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add toxicity, from 0 to 1, of every whole text; null and empty texts score as texts without any insult.

    Without a model all texts score 0. All rows and other columns are kept; a
    column named toxicity is replaced.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    ship_package(docs.sparkSession)
    kept: list[list[np.ndarray]] = []

    def scores(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(weight_tables(model.numbers, model.weights))
        return pa.array([model.chance(model.margin(t.as_py() or "", kept[0])) for t in texts], pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(scores, "double")(F.col("text").cast("string")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others' documents are held out."""
    docs = read_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"])
    labels = read_table(spark, table_path(data_dir, "labels"), ["doc_id", "toxic"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
