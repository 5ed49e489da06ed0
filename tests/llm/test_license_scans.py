"""License scans against a plain search for the phrases, and notices with altered words."""

import random
import re

from ledgerlens.llm.license_scans import NOTICES, PHRASES, license_scans

NOTICE = next(text for text, label in NOTICES.items() if label == "bsd" and len(text) > 50)


def plain(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    hits = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
    return len(words), [k for k, _ in hits], sorted({label for _, label in hits})


def scan(spark, texts):
    rows = license_scans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: r for r in rows}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["GNU", "General", "public", "license", "MIT", "Apache", "CC", "by", "BY-NC", "4.0", "é", "x", "mİt", "K", ",", "\n"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["MIT License " * 5000, "the gnu general public license", "GNU General Public, License!"]
    got = scan(spark, texts)
    for k, text in enumerate(texts):
        n, places, labels = plain(text)
        assert (got[k]["n_words"], got[k]["places"], got[k]["phrase_labels"]) == (n, places, labels), text[:200]
        assert set(labels) <= set(got[k]["labels"]) and 0 <= got[k]["score"] <= 1


def test_altered_notices_are_found(spark):
    words = NOTICE.split()
    added, dropped = words[:9] + ["both"] + words[9:], words[:5] + words[6:]
    texts = [NOTICE.upper(), " ".join(["some", "code", *added]), " ".join(dropped), " ".join(words[:6]), " ".join(reversed(words)), f"{NOTICE} and then {NOTICE}"]
    got = scan(spark, texts)
    assert [got[k]["labels"] for k in range(6)] == [["bsd"], ["bsd"], ["bsd"], [], [], ["bsd"]]
    assert got[0]["score"] == 1 and got[1]["score"] > got[3]["score"] > got[4]["score"] == 0


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "?!"), (4, "MIT License"), (4, "MIT License"), (None, "CC BY-SA"), (5, "."), (6, "license")]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, label string, words string")
    got = {r["doc_id"]: tuple(r)[1:] for r in license_scans(frame).collect()}
    none = (0, [], [], [], 0.0)
    assert got == {1: none, 2: none, 3: none, 5: none, 4: (2, [0], ["mit"], ["mit"], 1.0), None: (3, [0], ["cc-by"], ["cc-by", "cc-by-sa"], 1.0), 6: (1, [], [], [], 0.0)}
    assert license_scans(frame.limit(0)).collect() == []
