"""String functions and the film-title job, checked against Python's own string methods."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.functions import strings
from framewise.plans import movies

# Made up for the test: mixed case, digits after letters, apostrophes, no-break spaces,
# non-ASCII letters, signs, empty and null values.
ODD = ["hello world", "HELLO", "Hello World", "they're 1st", " Çà va ", "", None, "-42", "+7",
       "ab-CD ef", "x", "  spaced  ", "123", "Éclair Über", "mIxEd CaSe 2024 and 99"]


def _py(fn, v):
    return None if v is None else fn(v)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "i int, s string")


def test_case_and_strip_match_python(spark, odd):
    got = odd.select("i", strings.title("s").alias("t"), strings.swapcase("s").alias("w"),
                     strings.capitalize("s").alias("c"), strings.strip("s").alias("p"),
                     strings.strip("s", " -+", "left").alias("l")).orderBy("i").collect()
    for r, v in zip(got, ODD):
        assert r.t == _py(str.title, v)
        assert r.w == _py(str.swapcase, v)
        assert r.c == _py(str.capitalize, v)
        assert r.p == _py(str.strip, v)
        assert r.l == _py(lambda x: x.lstrip(" -+"), v)


def test_classes_and_measures_match_python(spark, odd):
    kinds = ["alpha", "alnum", "decimal", "digit", "numeric", "space", "lower", "upper", "title"]
    got = odd.select("i", *[strings.is_class("s", k).alias(k) for k in kinds],
                     strings.find("s", "l").alias("find"), strings.count_matches("s", "[0-9]+").alias("runs"),
                     F.array_join(strings.extract_all("s", "[0-9]+"), ",").alias("all"),
                     strings.center("s", 9, "*").alias("ctr"), strings.center("s", 10, "*").alias("ctr10"),
                     strings.zfill("s", 5).alias("z"), strings.pad("s", 4, "right", ".").alias("rp"),
                     strings.char_at("s", -1).alias("last"), strings.char_at("s", 2).alias("third"),
                     strings.delete_chars("s", "lo ").alias("del")).orderBy("i").collect()
    for r, v in zip(got, ODD):
        for k in kinds:
            assert r[k] == _py(getattr(str, f"is{k}"), v), (k, v)
        assert r.find == _py(lambda x: x.find("l"), v)
        assert r.runs == _py(lambda x: len(pd.Series([x]).str.findall("[0-9]+")[0]), v)
        assert r["all"] == _py(lambda x: ",".join(pd.Series([x]).str.findall("[0-9]+")[0]), v)
        assert r.ctr == _py(lambda x: x.center(9, "*"), v)
        assert r.ctr10 == _py(lambda x: x.center(10, "*"), v)
        assert r.z == _py(lambda x: x.zfill(5), v)
        assert r.rp == _py(lambda x: x.ljust(4, "."), v)
        assert r.last == _py(lambda x: x[-1] if x else None, v)
        assert r.third == _py(lambda x: x[2] if len(x) > 2 else None, v)
        assert r["del"] == _py(lambda x: x.translate({ord(c): None for c in "lo "}), v)


def test_element_matches_pandas_get(spark):
    df = spark.createDataFrame([(1, "a|b|c"), (2, "a"), (3, None)], "i int, g string")
    got = df.select("i", strings.element(F.split("g", "\\|"), 0).alias("f"),
                    strings.element(F.split("g", "\\|"), -1).alias("l"),
                    strings.element(F.split("g", "\\|"), 5).alias("x")).orderBy("i").collect()
    s = pd.Series(["a|b|c", "a", None]).str.split("|")
    for r, f, l, x in zip(got, s.str.get(0), s.str.get(-1), s.str.get(5)):
        assert r.f == (None if pd.isna(f) else f)
        assert r.l == (None if pd.isna(l) else l)
        assert r.x is None and pd.isna(x)


def test_title_text_measures_match_pandas(spark, sf_tiny):
    got = movies.title_text_measures(spark, sf_tiny).toPandas().set_index("movie_id").sort_index()
    raw = pd.read_parquet(os.path.join(sf_tiny, "movies.parquet"),
                          columns=["movie_id", "movie_title", "genres", "director_name"]).drop_duplicates()
    raw = raw.set_index("movie_id").sort_index()
    assert list(got.index) == list(raw.index)
    t = raw["movie_title"].str.strip()
    tags = raw["genres"].str.split("|")
    want = pd.DataFrame({
        "title": t,
        "title_titled": t.str.title(),
        "title_swapped": t.str.swapcase(),
        "title_capitalized": t.str.capitalize(),
        "n_vowels": t.str.count("[aeiouAEIOU]"),
        "the_at": t.str.lower().str.find("the"),
        "digit_runs": t.str.findall("[0-9]+").str.join(","),
        "title_is_upper": t.str.isupper(),
        "title_is_title": t.str.istitle(),
        "title_centered": t.str.center(40, "."),
        "first_genre": tags.str.get(0),
        "last_genre": tags.str.get(-1),
        "genres_desc": tags.apply(lambda xs: "|".join(sorted(xs, reverse=True))),
        "director_initial": raw["director_name"].str.get(0),
        "director_is_alpha": raw["director_name"].str.translate({ord(c): None for c in " .-'"}).str.isalpha(),
        "id_text": pd.Series(raw.index.astype(str), index=raw.index).str.zfill(8),
    })
    for col in want.columns:
        for mid, g, w in zip(want.index, got[col], want[col]):
            if w is None or (not isinstance(w, str) and pd.isna(w)):
                assert g is None or pd.isna(g), (col, mid)
            else:
                assert g == w, (col, mid, g, w)


def test_text_cleanup_matches_python(spark, sf_small):
    import re

    got = movies.text_cleanup(spark, sf_small).toPandas().set_index("movie_id").sort_index()
    raw = pd.read_parquet(os.path.join(sf_small, "movies.parquet"),
                          columns=["movie_id", "movie_title", "plot_keywords", "director_name"]).drop_duplicates()
    raw = raw.set_index("movie_id").sort_index()
    assert list(got.index) == list(raw.index)
    year = re.compile("(?<![0-9])([0-9]{4})(?![0-9])")
    for mid, r in raw.iterrows():
        g = got.loc[mid]
        t = r.movie_title.strip()
        assert g.title_clean == t and g.title_upper == t.upper() and g.title_len == len(t)
        kw = r.plot_keywords
        assert g.n_keywords == (0 if kw is None or kw == "" else len(kw.split("|")))
        d = r.director_name
        assert (g.director_last is None) if d is None else g.director_last == d.split(" ")[-1]
        found = year.search(t)
        assert (g.year_in_title is None) if found is None else g.year_in_title == found.group(1)
