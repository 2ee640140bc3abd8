"""Functions that work on parts of a table at a time, against pandas and plain Python. All rows and files are made up for the tests."""

from __future__ import annotations

import time
import unicodedata

import numpy as np
import pandas as pd
import pytest

from framewise.operators import user_functions
from framewise.operators.stats import table_quantiles
from framewise.plans import colleges, movies
from framewise.sources.text_files import read_delimited_with_preamble
from framewise.streaming.incremental import read_totals, start_running_totals


def test_quantiles_of_whole_columns(spark):
    rng = np.random.default_rng(4)
    df = pd.DataFrame({"a": rng.integers(0, 7, 500).astype(float), "b": rng.normal(size=500), "c": [3.0] + [None] * 499, "d": [None] * 500})
    probs = [0, 0.1, 0.25, 0.5, 0.999, 1]
    got = {(r.column_name, r.p): r.quantile for r in table_quantiles(spark.createDataFrame(df.astype(object).where(df.notna(), None), "a double, b double, c double, d double"), list(df), probs).collect()}
    assert got == {(c, p): pytest.approx(df[c].quantile(p), rel=1e-12) for c in "abc" for p in probs}


def test_column_profile_equals_pandas(spark, sf_tiny):
    film = spark.read.parquet(f"{sf_tiny}/movies.parquet").toPandas()
    got = {r.column_name: r for r in movies.column_profile(spark, sf_tiny).collect()}
    assert set(got) == set(film.columns)
    for c in film.columns:
        if film[c].dtype == object or str(film[c].dtype) in ("str", "string"):
            counts = film[c].value_counts()
            top = min((v for v in counts.index if counts[v] == counts.max()), key=lambda v: v.encode())
            assert (got[c]["count"], got[c].n_unique, got[c].top, got[c].freq) == (film[c].count(), film[c].nunique(), top, counts.max())
        else:
            told = film[c].astype(float).describe()
            assert [got[c][k] for k in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")] == pytest.approx(told.tolist(), rel=1e-9)


def test_user_aggregate_equals_pandas_whatever_the_pieces(spark, sf_tiny, monkeypatch):
    c = spark.read.parquet(f"{sf_tiny}/colleges.parquet").toPandas()
    inside = c.assign(share=c.ugds.between(500, 9000).astype(float)).groupby(["stabbr", "relaffil"], dropna=False).share.mean()
    expected = {(k[0], None if pd.isna(k[1]) else int(k[1])): v for k, v in inside.items()}
    for held in (50_000, 0):  # with 0, every batch hands its states on
        monkeypatch.setattr(user_functions, "HELD_GROUPS", held)
        got = {(r.stabbr, None if r.relaffil is None else int(r.relaffil)): r.share_between for r in colleges.user_aggregate(spark, sf_tiny, 500, 9000).collect()}
        assert got == {k: pytest.approx(v) for k, v in expected.items()}


def test_rows_go_through_a_user_function(spark, sf_tiny):
    for r in colleges.college_name_keys(spark, sf_tiny).collect():
        words = unicodedata.normalize("NFKD", r.instnm).encode("ascii", "ignore").decode().lower()
        if r.instnm.isascii():
            assert r.match_key.split(" | ")[0] == " ".join(sorted("".join(x if x.isalnum() else " " for x in words).split()))
    assert colleges.name_keys(pd.Series(["Universität, of  ÉVRY", "evry of Universitat", None])).tolist() == ["evry of universitat", "evry of universitat", None]
    with pytest.raises(Exception, match="rows became"):
        user_functions.apply_rows(spark.range(5), lambda rows: rows.head(1), "id long").collect()


def test_one_file_with_a_preamble_is_read_by_several_tasks(spark, tmp_path):
    head = "Extract\nfor the report\n\nid,name\n"
    for name, first in (("a.csv", 0), ("b.csv", 5000)):
        body = "".join(f'{i},"name, {i}"\n' + ("# note\n\n" if i % 50 == 0 else "") for i in range(first, first + 4000))
        (tmp_path / name).write_text(head + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_delimited_with_preamble(spark, str(tmp_path), "id long, name string", skip_rows=3)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.id, r.name) for r in rows) == [(i, f"name, {i}") for first in (0, 5000) for i in range(first, first + 4000)]


def test_totals_survive_a_stop_between_batches(spark, tmp_path):
    source, totals, progress = (str(tmp_path / name) for name in ("in", "totals", "progress"))
    for i in range(6):
        spark.createDataFrame([("a", 1), ("b", i)], "k string, n long").coalesce(1).write.mode("append").parquet(source)

    def start(available_now: bool):
        return start_running_totals(spark, source, "k string, n long", lambda s: s.groupBy("k").agg({"n": "sum", "*": "count"}).toDF("k", "x", "y"),
                                    totals, progress, files_per_batch=1, available_now=available_now)

    def read() -> dict:
        return {r.k: sorted((r.x, r.y)) for r in read_totals(spark, totals).collect()}

    with pytest.raises(ValueError, match="no batch"):
        read_totals(spark, totals)
    first = start(available_now=False)
    for _ in range(600):
        if first.lastProgress:
            break
        time.sleep(0.1)
    first.stop()
    some = read()
    assert set(some) == {"a", "b"} and some["a"][0] == some["a"][1] < 6  # whole totals of the batches so far
    (tmp_path / "totals" / "batch=99" / "attempt=broken").mkdir(parents=True)  # a write that never finished
    start(available_now=True).awaitTermination()
    assert read() == {"a": [6, 6], "b": [6, 15]}
    start(available_now=True).awaitTermination()
    assert read() == {"a": [6, 6], "b": [6, 15]}
