"""Fingerprints against plain sets of paragraphs, on texts made up for the tests."""

import hashlib
import re

from ledgerlens.llm import fingerprints


def paragraphs(text):
    return set(re.findall(r"((?:[^\n.!?]|[.!?](?=\S)){1,100}+[^\s.!?]{0,50}+[.!?]*+|[.!?]++)\s*+", text, re.ASCII))


def share(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_that_of_paragraph_sets(spark):
    lines = [f"Line {k} says {k * k}." for k in range(400)]
    texts = [None, "", "One. Two!\nThree", "One. Two!\nThree", "\n".join(lines), "\n".join(lines[:390]), "é" * 9, "same\n" * 30, " ".join(lines[5:60]), "x", "語 b. c" * 3]
    docs = spark.createDataFrame([(7 * k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, part string, key int")
    got = {r["doc_id"]: r for r in fingerprints.fingerprints_and_edits(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        text, following, row = text or "", texts[(k + 1) % len(texts)] or "", got[7 * k]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row["near_edited"] - share(paragraphs(text), paragraphs(edited))) < 1e-12
        assert abs(row["near_next"] - share(paragraphs(text), paragraphs(following))) < 1e-12
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (paragraphs(text) == paragraphs(edited))
    assert got[14]["fingerprint"] == got[21]["fingerprint"]
    assert fingerprints.fingerprints_and_edits(docs.limit(0)).count() == 0


def test_paragraphs_end_with_lines_and_sentences_and_are_never_long():
    assert paragraphs("One is 1.5. Two!! Three\n\n  four? . five") == {"One is 1.5.", "Two!!", "Three", "four?", ".", "five"}
    for text in ["word " * 900, "x" * 5000, "a.b" * 900, "." * 9 + "語" * 900]:
        found = re.findall(fingerprints.PARAGRAPH, text, re.ASCII)
        assert max(map(len, found)) <= 160 and "".join(found).replace(" ", "") == text.replace(" ", "")


def test_three_equal_quarters_are_seen_without_sentence_ends(spark):
    texts = [" ".join(f"{name}{k}" for k in range(900)) for name in ("left", "right")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprints.fingerprints_and_edits(docs).collect():
        assert 0.55 < row["near_edited"] < 0.65 and row["near_next"] == 0
