"""Near-duplicate classes against comparing all pairs, on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import near_copies as nc


def runs(text):
    words = text.lower().split()
    return [tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))] if words else []


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        old = row[:]
        for j, y in enumerate(b):
            row[j + 1] = old[j] + 1 if x == y else max(old[j + 1], row[j])
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.lists(st.tuples(st.integers(0, 40), st.integers(0, 6)), max_size=6))
def test_alignment_equals_full_table(a, edits):
    b = list(a)
    for at, value in edits:
        b[at % (len(b) + 1) : at % (len(b) + 1) + value % 2] = [value]
    got = nc.aligned_share(np.array(a, np.uint32), np.array(b, np.uint32), 0.8)
    common = longest_common(a, b)
    want = common / max(len(a) + len(b) - common, 1)
    assert got == want if want >= 0.8 else got < 0.8


def test_shingles_are_runs_of_five_words():
    texts = ["a b c d e f g", "A b\nc  d e F", None, "", "   ", "a b", "b c d e f", "x" * 5, "a b c d e f g"]
    values, ends = nc.shingles(*nc.word_values(pa.array(texts)))
    seen = {}
    for k, text in enumerate(texts):
        own = values[ends[k] : ends[k + 1]].tolist()
        assert len(own) == len(runs(text or ""))
        for value, run in zip(own, runs(text or "")):
            assert seen.setdefault(run, value) == value
    assert len(set(seen.values())) == len(seen)


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    shared = " ".join(word() for _ in range(40))
    for _ in range(60):
        base = [word() for _ in range(rng.randint(30, 160))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 3])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 30)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 2)] = [word()]
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:20]) + " " + shared)
    texts += ["", "", None, None, "  ", "one two", "one two", "One two", "tie " * 500, "tie " * 480]
    n = len(texts)
    parent = list(range(n))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    spelled = [(t or "").lower().split() for t in texts]
    for i in range(n):
        for j in range(i):
            if texts[i] is None or texts[j] is None:
                continue
            a, b = spelled[i], spelled[j]
            same = texts[i] == texts[j]
            if not same and a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(set(a) & set(b)) >= 0.5 * min(len(set(a)), len(set(b))):
                common = longest_common(a, b)
                same = common / (len(a) + len(b) - common) >= 0.8
            if same:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, digest string, size int")
    got = {r["doc_id"]: r["class_id"] for r in nc.near_copy_classes(docs).collect()}
    assert got == {k: root(k) for k in range(n)}
    kept = nc.without_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(got.values())
    assert nc.near_copy_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [nc.BLOCK, 5000])
def test_versions_of_one_text_form_one_class(spark, monkeypatch, block):
    """Every version is like the original only, whose doc_id lies in the middle of theirs."""
    monkeypatch.setattr(nc, "BLOCK", block)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    original = [word() for _ in range(200)]
    texts = []
    for _ in range(300):
        version = list(original)
        at = rng.randrange(11) * 18
        version[at : at + 18] = [word() for _ in range(18)]
        texts.append(" ".join(version))
    texts.insert(150, " ".join(original))
    texts += [" ".join(word() for _ in range(200)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in nc.near_copy_classes(docs).collect()}
    assert got == {k: 0 if k <= 300 else k for k in range(len(texts))}


def test_lightly_edited_copies_are_found(spark):
    """Of texts with 3 to 5 percent of their words changed, added or left out, at least nine tenths join the original."""
    rng = random.Random(11)
    common = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(400)]
    texts = []
    for _ in range(150):
        original = rng.choices(common, k=rng.choice([60, 100, 300]))
        version = list(original)
        for at in sorted(rng.sample(range(len(original)), round(len(original) * rng.uniform(0.03, 0.05))), reverse=True):
            version[at : at + 1] = rng.choices(common, k=rng.choice([0, 1, 1, 1, 2]))
        texts += [" ".join(original), " ".join(version)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in nc.near_copy_classes(docs).collect()}
    assert sum(got[k + 1] == k for k in range(0, 300, 2)) >= 0.95 * 150
    assert all(got[k] == k for k in range(0, 300, 2)) and all(got[k] in (k - 1, k) for k in range(1, 300, 2))


def test_a_very_long_text_and_much_copied_ones(spark):
    long = " ".join(f"w{k * k % 9973}" for k in range(150_000))
    texts = [long, long + " end", *["the same text in every row"] * 400, *[None] * 3, *[""] * 50]
    got = {r["doc_id"]: r["class_id"] for r in nc.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 0} | {k: 2 for k in range(2, 402)} | {k: k for k in range(402, 405)} | {k: 405 for k in range(405, 455)}
