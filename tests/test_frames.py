"""Whole-table operators and the college jobs built on them, against pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.operators import frames
from framewise.plans import colleges


def _eq(a, b):
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA:
        return a is None or (isinstance(a, float) and math.isnan(a))
    if isinstance(b, (float, np.floating)):
        return a is not None and math.isclose(a, float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def test_share_row_stats_match_pandas(spark, sf_tiny):
    got = colleges.share_row_stats(spark, sf_tiny).toPandas().set_index("unitid").sort_index()
    raw = pd.read_parquet(os.path.join(sf_tiny, "colleges.parquet")).set_index("unitid").sort_index()
    shares = raw[colleges.SHARES]
    present = shares.notna()
    want = pd.DataFrame({
        "share_sum": shares.sum(axis=1, skipna=True),
        "share_mean": shares.mean(axis=1, skipna=True),
        "share_min": shares.min(axis=1, skipna=True),
        "share_max": shares.max(axis=1, skipna=True),
        "n_shares": shares.count(axis=1),
        "any_majority": ((shares >= 0.5) & present).any(axis=1),
        "all_below_majority": ((shares < 0.5) | ~present).all(axis=1),
    })
    assert list(got.index) == list(want.index)
    for col in want.columns:
        for g, w in zip(got[col], want[col]):
            assert _eq(g, w), col


def test_column_type_narrowing_matches_pandas(spark, sf_tiny):
    got = {r.column_name: r.narrowest_type for r in colleges.column_type_narrowing(spark, sf_tiny).collect()}
    raw = pd.read_parquet(os.path.join(sf_tiny, "colleges.parquet"))
    for name in raw.columns:
        s = raw[name].dropna()
        if s.dtype == object:
            num = pd.to_numeric(s, errors="coerce")
            if num.isna().any() or len(s) == 0:
                assert got[name] == "string", name
                continue
        else:
            num = s.astype(float)
        if len(num) == 0:
            continue
        if (num == np.floor(num)).all():
            want = pd.to_numeric(num.astype("int64"), downcast="integer").dtype
            assert got[name] == {"int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint"}[str(want)], name
        else:
            assert got[name] == "double", name


def test_wide_to_long_and_stack_match_pandas(spark):
    # Made-up wide rows: two families, one missing a member, and missing cells.
    pdf = pd.DataFrame({"id": [1, 2, 3], "score_1": [1.0, None, 3.0], "score_2": [4.0, 5.0, None],
                        "weight_1": [0.1, 0.2, 0.3], "weight_3": [0.7, None, 0.9]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    got = frames.wide_to_long(df, ["score", "weight"], ["id"], "k").toPandas()
    want = pd.wide_to_long(pdf, ["score", "weight"], i="id", j="k", sep="_").reset_index()
    g = got.sort_values(["id", "k"]).reset_index(drop=True)
    w = want.sort_values(["id", "k"]).reset_index(drop=True)
    assert g[["id", "k"]].values.tolist() == w[["id", "k"]].values.tolist()
    for col in ("score", "weight"):
        assert np.allclose(g[col].astype(float), w[col].astype(float), equal_nan=True)

    stacked = frames.stack_columns(df, ["id"], ["score_1", "score_2"]).toPandas()
    want_s = pdf.set_index("id")[["score_1", "score_2"]].stack().reset_index()
    assert sorted(map(tuple, stacked.values.tolist())) == sorted(map(tuple, want_s.values.tolist()))


def test_alignment_helpers_match_pandas(spark):
    # Made-up keyed tables with one-sided keys and a repeated key.
    a = pd.DataFrame({"k": ["a", "b", "c", "c"], "x": [1.0, 2.0, None, 4.0]})
    b = pd.DataFrame({"k": ["b", "c", "d"], "x": [10.0, 20.0, 30.0]})
    da, db = (spark.createDataFrame(t.astype(object).where(t.notna(), None), "k string, x double") for t in (a, b))
    targets = spark.createDataFrame([("a",), ("d",), ("e",)], "k string")
    got = frames.reindex(da, targets, ["k"], fill={"x": 0.0}).orderBy("k").collect()
    assert [(r.k, r.x) for r in got] == [("a", 1.0), ("d", 0.0), ("e", 0.0)]

    got = frames.combine_with(da.where(F.col("k") != "c"), db, ["k"], ["x"], lambda l, r: F.greatest(l, r),
                              fill_value=0.0).orderBy("k").collect()
    want = a[a.k != "c"].set_index("k")["x"].combine(b.set_index("k")["x"], max, fill_value=0.0)
    assert [(r.k, r.x) for r in got] == list(want.items())

    side = frames.concat_side_by_side({"left": da.where(F.col("k") != "c"), "right": db}, ["k"]).orderBy("k").collect()
    assert [(r.k, r.left_x, r.right_x) for r in side] == [("a", 1.0, None), ("b", 2.0, 10.0), ("c", None, 20.0),
                                                         ("d", None, 30.0)]

    vec = da.agg(F.avg("x").alias("x"))
    centred = frames.broadcast_apply(da, vec, ["x"], lambda c, v: c - v).orderBy("k", "x").collect()
    mean = a["x"].mean()
    want_c = sorted(((k, None if pd.isna(x) else x - mean) for k, x in a.values.tolist()),
                    key=lambda t: (t[0], float("-inf") if t[1] is None else t[1]))
    assert [(r.k, r.x) for r in centred] == want_c

    members = {r.k: r.members for r in frames.group_members(da, ["k"], "x").collect()}
    assert members["c"] == [4.0] and members["a"] == [1.0]
    long = frames.group_members(da, ["k"], "x", long=True).where(F.col("k") == "c").collect()
    assert sorted((r.x, r.group_size) for r in long if r.x is not None) == [(4.0, 2)]


def test_column_choice_and_sparse_columns_match_pandas(spark):
    pdf = pd.DataFrame({"i": [1, 2, 3], "f": [1.5, None, 2.5], "s": ["a", "b", None], "full": [1.0, 2.0, 3.0],
                        "empty": [None, None, None]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "i long, f double, s string, full double, empty double")
    assert frames.columns_of_type(df, ["number"]) == ["i", "f", "full", "empty"]
    assert frames.columns_of_type(df, exclude=["float"]) == ["i", "s"]
    assert frames.columns_matching(df, regex="^f") == ["f", "full"]
    assert frames.drop_sparse_columns(df).columns == pdf.dropna(axis=1).columns.tolist()
    assert frames.drop_sparse_columns(df, how="all").columns == pdf.dropna(axis=1, how="all").columns.tolist()
    assert frames.drop_sparse_columns(df, thresh=3).columns == pdf.dropna(axis=1, thresh=3).columns.tolist()


def test_andrews_curves_match_per_college_curves(spark, sf_tiny):
    got = colleges.andrews_curves(spark, sf_tiny, samples=50).toPandas()
    raw = pd.read_parquet(os.path.join(sf_tiny, "colleges.parquet"))
    raw = raw.dropna(subset=["stabbr", *colleges.SHARES])
    t = np.linspace(-np.pi, np.pi, 50)
    x = raw[colleges.SHARES].to_numpy(float)
    # Each college's own curve, evaluated point by point, then averaged per region.
    curves = x[:, [0]] / np.sqrt(2.0)
    for k, col in enumerate(range(1, x.shape[1], 2), start=1):
        curves = curves + x[:, [col]] * np.sin(k * t) + x[:, [col + 1]] * np.cos(k * t)
    per_region = pd.DataFrame(curves).groupby(raw["stabbr"].to_numpy()).mean()
    assert sorted(got["stabbr"].unique()) == sorted(per_region.index)
    for r in got.itertuples():
        assert math.isclose(r.t, t[r.sample], abs_tol=1e-12)
        assert math.isclose(r.mean_curve, per_region.loc[r.stabbr, r.sample], rel_tol=1e-9, abs_tol=1e-12)


def test_rolling_mean_abs_dev_matches_pandas_rolling_apply(spark, sf_tiny):
    from framewise.plans import sensors

    got = sensors.rolling_mean_abs_dev(spark, sf_tiny, n=5).toPandas().set_index("reading_id").sort_index()
    raw = pd.read_parquet(os.path.join(sf_tiny, "readings.parquet")).drop_duplicates()
    raw = raw.sort_values(["sensor_id", "reading_time", "reading_id"])
    want = raw.groupby("sensor_id")["reading_value"].transform(
        lambda s: s.rolling(5, min_periods=5).apply(lambda v: np.mean(np.abs(v - v.mean())), raw=True))
    want = pd.Series(want.to_numpy(), index=raw["reading_id"]).sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got["mad"].to_numpy(float), want.to_numpy(float), equal_nan=True, rtol=1e-9, atol=1e-12)
    assert got["mad"].notna().sum() > 0


@pytest.mark.parametrize("method", ["average", "min", "max", "dense", "first"])
@pytest.mark.parametrize("ascending,pct", [(False, False), (True, True)])
def test_value_ranks_match_pandas(spark, sf_tiny, method, ascending, pct):
    from framewise.plans import movies

    got = movies.value_ranks(spark, sf_tiny, method, ascending, pct).toPandas().set_index("movie_id").sort_index()
    raw = pd.read_parquet(os.path.join(sf_tiny, "movies.parquet"),
                          columns=["movie_id", "title_year", "imdb_score"]).drop_duplicates().sort_values("movie_id")
    want = raw.groupby("title_year", dropna=False)["imdb_score"].rank(method=method, ascending=ascending, pct=pct)
    want = pd.Series(want.to_numpy(), index=raw["movie_id"]).sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got["rank"].to_numpy(float), want.to_numpy(float), equal_nan=True, rtol=1e-12)
