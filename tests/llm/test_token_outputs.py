"""Tokenization by distinct words, packing and Huffman files against direct computation on small rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import huffman, packing, tokens


def direct(path, text, end_id):
    tok = Tokenizer.from_file(path)
    tok.encode_special_tokens = True
    return np.array([*tok.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_word_equal_ids_of_whole_texts(tokenizer_dir, name):
    code = tokens.encoder(os.path.join(tokenizer_dir, name))
    pieces = st.sampled_from(["a", "The", " ", "\n", "  ", "\t", "é", " ", " ", "'s", "'", "1", "%", "ß", "Σ", "́", "…", "。", "\x85", "word", ".", "<|endoftext|>"])

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=4))
    def check(texts):
        ids, at = code.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert ids[at[k] : at[k + 1]].tolist() == code.tokenizer.encode(text, add_special_tokens=False).ids

    check()


def test_packing_keeps_every_token_once(spark, odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, path, capacity=64).toPandas()
    for row in odd_docs.collect():
        ids = direct(path, row["text"], 2)
        own = rows[rows.doc_id == row["doc_id"]].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert [zlib.crc32(ids[a : a + n]) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    check_layout(rows, 64)
    assert packing.pack_documents(odd_docs.limit(0), path).count() == 0


def check_layout(rows, capacity):
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= capacity


def fewest(sizes, capacity):
    """Fewest bins by trying every way to place the pieces."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best and k < len(sizes) or len(rooms) > best:
            return
        if k == len(sizes):
            best = min(best, len(rooms))
            return
        for j in {r: i for i, r in enumerate(rooms) if r >= sizes[k]}.values():
            place(k + 1, [r - sizes[k] * (i == j) for i, r in enumerate(rooms)])
        place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_dominance_rules_never_cost_a_sequence(sizes):
    counts = {s: sizes.count(s) for s in set(sizes)}
    layout = packing.Layout(counts, 20)
    layout.reduce()
    rest = [s for s, n in layout.left.items() for _ in range(n)]
    assert layout.sequences + (fewest(sorted(rest, reverse=True), 20) if rest else 0) == fewest(sorted(sizes, reverse=True), 20)
    slots = packing.pack_lengths(counts, 20)
    assert set(slots[:, 0]) == set(sizes)


def test_packing_is_tight_on_many_lengths():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 1024, 20_000)
    layout = packing.Layout(dict(zip(*map(np.ndarray.tolist, np.unique(sizes, return_counts=True)))), 1024)
    layout.reduce()
    layout.best_fit()
    assert layout.sequences <= 1.01 * np.ceil(sizes.sum() / 1024)


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    out = huffman.read_token_files(spark, huffman.write_token_files(odd_docs, str(tmp_path / "ids"), path, 1))
    got = {r["doc_id"]: r["ids"] for r in out.collect()}
    start = 0
    places = {r["doc_id"]: r for r in huffman.id_positions(out).collect()}
    for row in odd_docs.orderBy("doc_id").collect():
        ids = direct(path, row["text"], 1)
        assert bytes(got[row["doc_id"]]) == ids.tobytes()
        place = places[row["doc_id"]]
        assert (place["start"], place["n_tokens"], place["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    empty = huffman.write_token_files(odd_docs.limit(0), str(tmp_path / "none"), path, 1)
    assert huffman.id_positions(huffman.read_token_files(spark, empty)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 10_000), min_size=1, max_size=60), st.integers(6, 12))
def test_codes_are_prefix_free_and_within_the_limit(counts, limit):
    lengths = huffman.code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (0.5 ** lengths.astype(float)).sum() <= 1
    ids = np.arange(len(counts)) * 3
    codes, sizes = huffman.Codebook(ids, lengths).writer()
    texts = [format(codes[i], f"0{sizes[i]}b") for i in ids]
    assert not any(a != b and b.startswith(a) for a in texts for b in texts)
    if limit == 12:  # generous: equals Huffman's total without a limit
        import heapq

        heap, total = list(counts), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            total += pair
            heapq.heappush(heap, pair)
        if len(counts) > 1 and max(counts) / min(counts) < 30:
            assert total == int((lengths * np.array(counts)).sum())
