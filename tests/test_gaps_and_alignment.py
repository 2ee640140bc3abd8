"""Filled gaps against pandas, times in several notations, reconciled tables and values chosen per row. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.functions.datetimes import parse_mixed_timestamp, parse_signed_duration
from framewise.operators import gaps
from framewise.operators.align import reconcile
from framewise.operators.frames import row_lookup
from framewise.plans.colleges import SHARES, leading_group_gap
from framewise.sources.ingest import ingest_mixed_times

MINUTE = 60_000_000
START = dt.datetime(2024, 3, 1)


def test_gaps_are_filled_as_pandas_does(spark, monkeypatch):
    monkeypatch.setattr(gaps, "BLOCK_PLACES", 4)  # gaps and series then span several blocks
    rng = np.random.default_rng(6)
    series = {0: [None] * 7, 1: [None, None, 5.0], 2: [1.0, None, None, None, None, None, None, None, None, 10.0, None, None, None]}
    series |= {i: [float(rng.integers(9)) if rng.random() < 0.3 else None for _ in range(30)] for i in range(3, 12)}
    rows = [(i, START + dt.timedelta(minutes=k, seconds=20), v) for i, values in series.items() for k, v in enumerate(values)
            if v is not None or k in (0, len(values) - 1)]  # bins between have no row at all
    df = spark.createDataFrame(rows, "s int, t timestamp_ntz, x double").cache()
    for direction, area, limit in itertools.product(gaps.DIRECTIONS, gaps.AREAS, (None, 1, 3)):
        got = {(r.s, r.bin_start): (r.value, r.source) for r in gaps.regular_grid(df, "s", "t", "x", MINUTE, limit, direction, area).collect()}
        assert len(got) == sum(map(len, series.values()))
        for i, values in series.items():
            whole = pd.Series(values, dtype=float)
            filled = whole.interpolate(limit=limit, limit_direction=direction, limit_area=area) if whole.notna().any() else whole
            for k, (read, want) in enumerate(zip(whole, filled, strict=True)):
                value, source = got[i, START + dt.timedelta(minutes=k)]
                assert source == ("read" if read == read else "filled" if want == want else "empty"), (direction, area, limit, i, k)
                assert value is None if want != want else value == pytest.approx(want)
    with pytest.raises(ValueError):
        gaps.regular_grid(df, "s", "t", "x", MINUTE, area="between")


def test_each_notation_of_time_is_found(spark):
    texts = {"2017-09-30 13:05:09": ("iso", dt.datetime(2017, 9, 30, 13, 5, 9)), "2017-09-30T03:05:09": ("iso", dt.datetime(2017, 9, 30, 3, 5, 9)),
             "30/9/2017 13:05": ("day_first", dt.datetime(2017, 9, 30, 13, 5)), "Sep 30, 2017 1:05 pm": ("month_name", dt.datetime(2017, 9, 30, 13, 5)),
             "Oct 1, 2017 12:05AM": ("month_name", dt.datetime(2017, 10, 1, 0, 5)), "1506776709": ("epoch", dt.datetime(2017, 9, 30, 13, 5, 9)),
             "-1": ("epoch", dt.datetime(1969, 12, 31, 23, 59, 59)), "40/23/2017": (None, None), "30/2/2017 10:00": (None, None), "2017-13-01 00:00:00": (None, None),
             "soon": (None, None), "": (None, None), None: (None, None)}
    time, notation = parse_mixed_timestamp("t")
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", time.alias("time"), notation.alias("notation")).collect()
    assert {r.t: (r.notation, r.time) for r in got} == texts


def test_durations_by_clock_and_by_units(spark):
    texts = {"67:15:45": 242145, "-0:00:05": -5, "2 days 19 hours 15 minutes 45 seconds": 242145, "-1 day 1 second": -86401, "3 hours": 10800, "0:61:00": None, "days": None, "-": None, "": None, None: None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_signed_duration("t").alias("s")).collect()
    assert {r.t: r.s for r in got} == texts


def test_unreadable_lines_are_set_apart_with_their_text(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.txt").write_text("1\t30/9/2017 13:05\t1:00:00\n2\tyesterday\t2 hours\n3\t1506776709\tlong\nbroken line\n")
    rows = ingest_mixed_times(spark, str(tmp_path / "log"), str(tmp_path / "table"), str(tmp_path / "bad")).collect()
    assert {(r.id, r.took_seconds, r.readable) for r in rows} == {(1, 3600, True), (2, 7200, False), (3, None, True), (None, None, False)}
    assert {r.line for r in spark.read.json(str(tmp_path / "bad")).collect()} == {"2\tyesterday\t2 hours", "broken line"}


def test_reconciled_tables_keep_keys_of_one_side(spark):
    left = spark.createDataFrame([("a", 1, 2.0, None), ("b", 1, 5.0, "x"), (None, 1, 1.0, "n")], "k string, day int, x double, y string")
    right = spark.createDataFrame([("a", 1, 3.0, None), ("c", 1, 7.0, "z"), (None, 1, 1.0, "m")], "k string, day int, x double, y string")
    got = reconcile(left, right, ["k", "day"], {"x": F.greatest, "y": None}).collect()
    assert {(r.k, r.side, r.x, None if r.differing is None else tuple(r.differing)) for r in got} == {
        ("a", "both", 3.0, ("x",)), ("b", "left", 5.0, None), ("c", "right", 7.0, None), (None, "both", 1.0, ("y",))}
    assert got[0].__fields__ == ["k", "day", "side", "x", "differing"]


def test_the_leading_group_chooses_the_column(spark, tmp_path):
    none = [None] * 7
    rows = [(1, "AA", 100.0, 0.3, 0.3, *none), (2, "AA", 0.0, 0.9, float("nan"), *none), (3, "AA", None, None, 0.5, *none),
            (4, "BB", 0.0, None, 1.0, *none), (5, "CC", None, 0.4, None, *none)]
    spark.createDataFrame(rows, "unitid long, stabbr string, ugds double, " + ", ".join(f"{s} double" for s in SHARES)).write.parquet(str(tmp_path / "colleges.parquet"))
    got = {r.unitid: tuple(r)[2:] for r in leading_group_gap(spark, str(tmp_path)).collect()}
    white, black = SHARES[:2]
    assert got == {1: (white, 0.3, 0.3, 0.0), 2: (white, 0.3, 0.9, pytest.approx(0.6)), 3: (white, 0.3, None, None), 4: (black, None, 1.0, None), 5: (None, None, None, None)}
    pick = spark.createDataFrame([("a", 1, 2), ("b", 1, 2), ("z", 1, 2), (None, 1, 2)], "c string, a int, b int").select(row_lookup(F.col("c"), ["a", "b"]).alias("v"))
    assert [r.v for r in pick.collect()] == [1, 2, None, None]
