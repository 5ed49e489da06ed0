"""Toxicity on texts made up for the tests, with mild invented insults."""

import itertools
import random

import numpy as np
import pytest

from ledgerlens.llm import toxicity

INSULTS = ["blockhead", "numbskull", "dimwit"]


def texts(n, toxic, seed):
    rng = random.Random(seed)
    syllables = ["ta", "ren", "mo", "lis", "ve", "por", "ka", "din", "sel", "fu"]
    out = []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = rng.choice(INSULTS)
        out.append(" ".join(words) + ".")
    return out


def test_held_out_accuracy_and_altered_insults(spark):
    rows = [(i, t, k, "x") for i, (t, k) in enumerate([(t, 1) for t in texts(150, True, 1)] + [(t, 0) for t in texts(300, False, 2)] + [(None, 1), ("", 0), ("odd", None)])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    new = [(t, 1) for t in texts(60, True, 3)] + [(t, 0) for t in texts(200, False, 4)]
    new += [("ta ren block-head mo", 1), ("ta numb.skulls ren", 1), ("DIMWÍT", 1), ("ta ren b.l.o.c.k.h.e.a.d mo", 1), ("n u m b s k u l l", 1), ("ta d - i - m - w - i - t ren", 1), ("r.e.n.m.o.l.i.s", 0), (None, 0), ("", 0), ("ta " * 60_000, 0), ("ta " * 60_000 + "blockhead", 1)]
    docs = spark.createDataFrame([(i, t, k, 5.0) for i, (t, k) in enumerate(new)], "doc_id long, text string, truth int, toxicity double")
    got = toxicity.toxicity_scores(docs, model).collect()
    assert len(got) == len(new) and all(0 <= r["toxicity"] <= 1 for r in got)
    assert sum((r["toxicity"] >= 0.3) == r["truth"] for r in got) >= 0.98 * len(got)
    assert all((r["toxicity"] >= 0.3) == r["truth"] for r in got[260:])


def test_no_labels_of_a_class_mean_no_model(spark):
    rows = spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(rows, rows) is None and toxicity.fit_toxicity(rows.limit(0), rows) is None
    assert toxicity.toxicity_scores(rows, None).first()["toxicity"] == 0.0


def test_phrase_values_are_the_kernel_with_the_landmarks():
    landmarks = {"blockhead": 0.7, "dimwit": -0.4, "heading": 1.1}

    def spelled(text):  # every sequence of four letters within seven characters, and its weight
        codes = toxicity.letter_codes(text).tolist()
        for places in itertools.combinations(range(len(codes)), 4):
            if places[3] - places[0] < toxicity.SPAN and all(codes[p] for p in places):
                yield tuple(codes[p] for p in places), toxicity.DECAY ** (places[3] - places[0] - 3)

    kernel = lambda one, two: sum(v * w for a, v in spelled(one) for b, w in spelled(two) if a == b)
    weights = np.zeros(1 << 20)
    for landmark, share in landmarks.items():
        np.add.at(weights, *[part * scale for part, scale in zip(toxicity.sequences(toxicity.letter_codes(landmark), len(landmark)), (1, share))])
    tables = toxicity.weight_tables(np.arange(1 << 20), weights)
    for text in ["blockhead", "b.lock-head", "a dim wit reads", "DIMWIT heads", "nothing here", "abc"]:
        want = sum(share * kernel(text, landmark) for landmark, share in landmarks.items())
        assert toxicity.phrase_values(toxicity.letter_codes(text), tables)[0] == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("text", ["", "a", "é" * 30, "word " * 5000])
def test_phrases_cover_the_text(text):
    tables = toxicity.weight_tables(np.arange(1 << 20), np.ones(1 << 20))
    assert len(toxicity.phrase_values(toxicity.letter_codes(text), tables)) == max(1, -(-len(text) // toxicity.HALF_PHRASE))


def test_only_runs_of_lone_letters_are_closed_up():
    closed = lambda text: toxicity.closed_up(toxicity.letter_codes(text))
    same = lambda one, two: one.tolist() == toxicity.letter_codes(two).tolist()
    assert same(closed("you a.b--c d, or. "), "you abcd, or. ") and same(closed("a b c d"), "abcd")
    assert all(closed(text) is None for text in ["", "a", "1.2.", "a b c", "ab cd ef gh", "a    b    c    d"])
