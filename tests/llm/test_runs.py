"""Periodic runs against a search of all periods, and texts without their repeats."""

import random
import time

from ledgerlens.llm.runs import all_runs, long_runs, periodic_runs, without_repeats


def searched_runs(words, least):
    """Every maximal stretch with a period, by trying all periods; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(least, 2 * period):
                found.setdefault((start, stop), period)
            start = max(start + 1, stop - period + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(600):
        letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
        words = [rng.choice(letters) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):  # plant repeats with a broken last period
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 9)
            words[at:at] = (words[at : at + size] or ["x"]) * rng.randrange(1, 5)
        assert sorted(all_runs(words)) == searched_runs(words, 2)
        for least in (4, 7, 12):
            assert sorted(long_runs(words, least)) == searched_runs(words, least)


def test_repeats_are_dropped_but_the_first_period_stays():
    words = "so it goes on and on and on and on and on and on and on until it ends".split()
    runs = long_runs(words, 12)
    assert runs == [(3, 13, 2)]
    assert without_repeats(words, runs) == "so it goes on and until it ends".split()


def test_very_long_texts_take_linear_time():
    begin = time.time()
    assert long_runs(["again"] * 200_000, 12) == [(0, 200_000, 1)]
    words = [f"w{k % 5_000}" for k in range(100_000)]
    assert long_runs(words, 12) == [(0, 100_000, 5_000)]
    assert time.time() - begin < 30


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "na " * 20), (4, "na " * 20), (None, "é\x0bé " * 6), (5, "one two " * 12)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted((tuple(r) for r in periodic_runs(frame).collect()), key=str)
    none = [(k, [], "") for k in (1, 2, 3)]
    assert got == sorted([*none, *[(4, [(0, 20, 1)], "na")] * 2, (None, [(0, 12, 1)], "é"), (5, [(0, 12, 1)], "one two")], key=str)
    assert periodic_runs(frame.limit(0)).collect() == []
