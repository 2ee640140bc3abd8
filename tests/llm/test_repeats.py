"""Periodic runs against a search over every period, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from framewise.llm import repeats


def every_run(s: list, least: int, repetitions: int) -> list[tuple[int, int, int]]:
    """Runs by comparing all words ``period`` apart, for every period from small to large."""
    found = []
    for period in range(1, len(s) // repetitions + 1):
        begin = 0
        while begin < len(s) - period:
            end = begin
            while end < len(s) - period and s[end] == s[end + period]:
                end += 1
            length = end - begin + period
            whole = s[begin:begin + length]
            smaller = any(whole[q:] == whole[:-q] for q in range(1, period))
            if end > begin and length >= max(least, repetitions * period) and not smaller:
                found.append((begin, length, period))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,repetitions", [(2, 2), (6, 3), (9, 3), (24, 3), (8, 4)])
def test_runs_equal_brute_force(least, repetitions):
    rng = random.Random(least)
    for _ in range(500):
        letters = rng.choice([1, 2, 3, 5])
        s = [rng.randrange(letters) for _ in range(rng.randrange(1, 60))]
        period = [rng.randrange(letters) for _ in range(rng.randrange(1, 6))]
        s[len(s) // 3:len(s) // 3] = period * rng.randrange(9)
        words, expected = np.array(s), every_run(s, least, repetitions)
        assert list(map(tuple, repeats.runs(words, least, repetitions).tolist())) == expected
        stretches = repeats.repeating_stretches(words, np.zeros(len(s), dtype=np.int64), least, repetitions)
        assert [(b + start, length, p) for b, e in stretches for start, length, p in repeats.runs(words[b:e], least, repetitions).tolist()] == expected


def test_texts_lose_what_only_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    rng = random.Random(5)
    words = [f"w{rng.randrange(3000)}" for _ in range(4000)]
    long = words[:2000] + words[2000:2100] * 30 + words[3000:]
    texts = {1: None, 2: "", 3: " \t", 4: "a b\tc\n" * 8, 5: "no  repetition here", 6: " ".join(long), 7: "x " * 23, 8: "x " * 24, 9: "a\u00a0b " * 30}
    rows = [(0, t, i) for i, t in texts.items()] + [(0, "x " * 24, 8), (0, "x " * 30, None)]
    got = repeats.periodic(spark.createDataFrame(rows, "runs int, text string, doc_id long")).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert {i: [tuple(x) for x in r.runs] for i, r in by_id.items()} == {
        1: [], 2: [], 3: [], 4: [(0, 24, 3)], 5: [], 6: [(2000, 3000, 100)], 7: [], 8: [(0, 24, 1)], 9: [(0, 30, 1)], None: [(0, 30, 1)]}
    assert [by_id[i].collapsed for i in (1, 3, 4, 5, 8, 9)] == ["", "", "a b c", "no repetition here", "x", "a\u00a0b"]
    assert by_id[6].collapsed.split() == words[:2100] + words[3000:]
    assert by_id[5].densest is None and tuple(by_id[4].densest) == (0, 24, 3)
    assert repeats.periodic(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_densest_run_is_exact_and_first_among_equals(spark):
    text = " ".join(["a"] * 25 + list("xyz") * 25 + ["b"] * 25 + ["q"])
    row = repeats.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 25, 1, 25000)
