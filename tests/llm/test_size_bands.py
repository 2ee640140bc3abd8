"""Candidate groups of the near-duplicate join. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from framewise.llm import jaccard_join


@pytest.mark.parametrize("percent", [60, 80, 90, 100])
def test_sets_that_can_link_share_a_band(spark, percent):
    sizes = spark.range(1, 3001).select(F.col("id").alias("set"), F.col("id").alias("n_shingles"))
    bands = {r.set: set(r.bands) for r in jaccard_join.in_bands(sizes, percent).groupBy("set").agg(F.collect_set("band").alias("bands")).collect()}
    assert max(map(len, bands.values())) <= 2
    for n in bands:
        for least in range(-(-percent * n // 100), n + 1):
            assert bands[least] & bands[n]


def test_quoted_passages_do_not_chain_texts_of_different_sizes(spark):
    sizes = [40, 80, 160, 320, 640]
    passages = [[f"p{i}w{k}" for k in range(n)] for i, n in enumerate(sizes)]
    texts = [" ".join(passages[i] + (passages[i - 1] if i else [])) for i in range(len(sizes))]
    texts += [texts[3] + " end", texts[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = jaccard_join.shingled(docs, "doc_id", "text", 3, 90)
    groups = jaccard_join.sharing_groups(sets, 90)
    assert groups.join(jaccard_join.in_bands(sets, 90), "member").select("doc_id").distinct().count() == 3
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, words=3, percent=90).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 3, 6: 3}
