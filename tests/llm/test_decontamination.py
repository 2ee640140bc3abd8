"""Benchmark items that documents hold with small changes. All texts are made up for the tests."""

import random

import numpy as np

from framewise.llm import decontamination


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_items_with_a_changed_word_or_other_punctuation_are_found(spark):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (12, 20, 30, 40, 60, 150) for _ in range(25)]
    docs, want = [], {"changed": set(), "commas": set()}
    for i, item in enumerate(items):
        changed = [*item]
        changed[rng.randrange(len(item))] = "other"
        for kind, words in (("changed", changed), ("commas", [f"{w}," for w in item])):
            want[kind].add((len(docs), i))
            docs.append(" ".join([*sentence(rng, 40), *words, *sentence(rng, 40)]))
    clean = len(docs)
    for item in items:  # half of an item, or its words in another order, isn't the item
        docs += [" ".join([*sentence(rng, 40), *item[:len(item) // 2], *sentence(rng, 40)]), " ".join(rng.sample(item, len(item)))]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(frame, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()}
    assert want["commas"] <= got
    assert len(want["changed"] & got) >= 0.95 * len(items)
    assert not {d for d, _ in got if d >= clean}


def test_short_items_must_be_the_same(spark):
    benchmark = spark.createDataFrame([(1, "Name the capital of France"), (2, "...")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Name the capital of France!"), (2, "Name the capital of Spain!"), (3, "..."), (4, None)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, 1)]
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_only_places_with_enough_of_an_items_words_are_compared():
    rng = np.random.default_rng(4)
    skipped = 0
    for n in (3, 5, 9, 10, 30, 120):
        for changes in (0, 1, 2, n // 5, n // 2, n):
            words = rng.integers(1, 1 << 60, n).astype(np.uint64)
            item = decontamination.Item(1, words, decontamination.shingle_forms(words, 5, n >= 10), 1 + rng.random(max(1, n - 4)))
            other = words.copy()
            other[rng.permutation(n)[:changes]] = 7
            value = decontamination.similarity(item, other, {}, 5)
            for least in (0.3, 0.8, value or 1.0):
                possible = decontamination.may_reach(item, other, 5, least)
                assert possible or value < least
                skipped += not possible
            assert changes < n or not decontamination.may_reach(item, other, 5, 0.3)
    assert skipped > 30
