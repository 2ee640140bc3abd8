"""Operators checked against brute force on small made-up rows (nulls, ties, hot keys and edge times included)."""

from __future__ import annotations

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.functions import offsets
from framewise.functions.zones import localize_to_utc
from framewise.operators import labels, scan, tables, windows
from framewise.operators.asof import asof_join
from framewise.functions.strings import title as title_case
from framewise.sources.html_tables import page_cells


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


# ---------------------------------------------------------------- windows

def test_ewm_matches_pandas(spark):
    rng = random.Random(3)
    rows = []
    for key in ("a", "b"):
        for i in range(300):
            leading_gap = key == "a" and i < 3
            rows.append((key, i, None if leading_gap or rng.random() < 0.1 else rng.gauss(100, 10)))
    df = spark.createDataFrame(rows, "k string, t int, x double")
    # Large alphas give short blocks, so the carry between blocks is exercised many times.
    alphas = (windows.ewm_alpha(span=10), windows.ewm_alpha(com=0.5), windows.ewm_alpha(halflife=30),
              windows.ewm_alpha(alpha=0.95), windows.ewm_alpha(alpha=1.0))
    for alpha in alphas:
        got = windows.with_ewm_mean(df, "x", "k", "t", alpha).toPandas().sort_values(["k", "t"])
        pdf = pd.DataFrame(rows, columns=["k", "t", "x"]).sort_values(["k", "t"])
        want = pdf.groupby("k")["x"].transform(lambda s: s.ewm(alpha=alpha, adjust=True, ignore_na=False).mean())
        for g, w in zip(got["ewm"], want):
            assert _close(g, w, 1e-9)


def test_window_weights_match_numpy():
    for n in (1, 4, 5, 10):
        assert np.allclose(windows.weighted_window("hamming", n), np.hamming(n))
        assert np.allclose(windows.weighted_window("blackman", n), np.blackman(n), atol=1e-12)
        assert np.allclose(windows.weighted_window("bartlett", n), np.bartlett(n))
    assert windows.weighted_window("triang", 4) == [0.25, 0.75, 0.75, 0.25]
    assert np.allclose(windows.weighted_window("triang", 5), [1 / 3, 2 / 3, 1, 2 / 3, 1 / 3])


def test_fill_directional_limit(spark):
    vals = [1.0, None, None, None, 5.0, None]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "k string, t int, x double")
    out = df.select("t", windows.fill_directional("x", "k", "t", "forward", 2).alias("f")).orderBy("t").collect()
    assert [r.f for r in out] == [1.0, 1.0, 1.0, None, 5.0, 5.0]
    out = df.select("t", windows.fill_directional("x", "k", "t", "backward", 1).alias("f")).orderBy("t").collect()
    assert [r.f for r in out] == [1.0, None, None, 5.0, 5.0, None]


def test_blocked_scans_equal_plain_windows(spark):
    rng = random.Random(7)
    # One hot key holds most rows; values include nulls.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", i, rng.randint(0, 50),
             None if rng.random() < 0.3 else float(rng.randint(0, 9))) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, blk int, x double")
    df = df.withColumn("blk", (F.col("t") / 97).cast("int"))
    got = scan.blocked_running_sum(df, "k", ["t"], F.col("blk"), F.coalesce("x", F.lit(0.0)), "s").toPandas()
    filled = scan.blocked_ffill(df, "k", ["t"], F.col("blk"), ["x"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "blk", "x"]).sort_values("t")
    pdf["s"] = pdf.groupby("k")["x"].transform(lambda s: s.fillna(0).cumsum())
    pdf["f"] = pdf.groupby("k")["x"].transform(lambda s: s.ffill())
    m = got.merge(pdf[["t", "s"]], on="t", suffixes=("", "_w"))
    assert np.allclose(m["s"], m["s_w"])
    m = filled.merge(pdf[["t", "f"]], on="t")
    assert all(_close(a, b) for a, b in zip(m["x"], m["f"]))


def test_global_positions_follow_the_order(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    order = [F.col("g").asc_nulls_last(), F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = scan.global_positions(df, order).toPandas().sort_values("position")
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2] is None, -(r[2] or 0), r[0]))
    assert list(got["position"]) == list(range(500))
    assert list(got["id"]) == [r[0] for r in want]


# ---------------------------------------------------------------- as-of joins

def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_asof_directions_ties_and_blocks(spark):
    # Made-up quotes and trades; quotes tie on time and one ask is null.
    quotes = [(1, "X", _ts("2016-05-25 13:30:00.023"), 51.95, 51.96), (2, "X", _ts("2016-05-25 13:30:00.023"), 51.97, None),
              (3, "X", _ts("2016-05-25 13:30:00.048"), 51.99, 52.0), (4, "Y", _ts("2016-05-25 13:30:00.030"), 720.5, 720.9),
              (5, "X", _ts("2016-05-25 15:00:00.000"), 52.5, 52.6)]
    trades = [(10, "X", _ts("2016-05-25 13:30:00.023")), (11, "X", _ts("2016-05-25 13:30:00.038")),
              (12, "Y", _ts("2016-05-25 13:30:00.048")), (13, "Z", _ts("2016-05-25 13:30:00.048")),
              (14, "X", _ts("2016-05-25 14:59:00.000")), (15, "X", _ts("2016-05-25 13:00:00.000"))]
    q = spark.createDataFrame(quotes, "quote_id long, ticker string, quote_time timestamp_ntz, bid double, ask double")
    t = spark.createDataFrame(trades, "trade_id long, ticker string, trade_time timestamp_ntz")
    for parts in (1, 2, 7):
        back = {r.trade_id: r for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id", "bid", "ask"],
                                                 "backward", right_order="quote_id", tie="last",
                                                 partitions=parts).collect()}
        assert [back[i].quote_id for i in (10, 11, 12, 13, 14, 15)] == [2, 2, 4, None, 3, None]
        assert back[10].ask is None
        fwd = {r.trade_id: r.quote_id for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id"],
                                                         "forward", right_order="quote_id", tie="first",
                                                         partitions=parts).collect()}
        assert [fwd[i] for i in (10, 11, 12, 13, 14, 15)] == [1, 3, None, None, 5, 1]
        near = {r.trade_id: r.quote_id for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id"],
                                                          "nearest", right_order="quote_id", tie="first",
                                                          partitions=parts).collect()}
        assert [near[i] for i in (10, 11, 12, 13, 14, 15)] == [1, 3, 4, None, 5, 1]
    tol = {r.trade_id: r.quote_id for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id"],
                                                     "backward", tolerance_us=2000, right_order="quote_id").collect()}
    assert tol[10] == 2 and tol[11] is None
    strict = {r.trade_id: r.quote_id for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id"],
                                                        "backward", allow_exact_matches=False,
                                                        right_order="quote_id").collect()}
    assert strict[10] is None


@pytest.mark.parametrize("parts", [1, 6])
def test_asof_of_one_hot_key_within_an_hour(spark, parts):
    # Made-up trades and quotes of one ticker, some without a ticker or a time.
    rng, start = random.Random(5), _ts("2016-05-25 13:00:00")
    at = lambda: None if rng.random() < 0.02 else start + dt.timedelta(seconds=rng.randrange(3000))
    name = lambda: None if rng.random() < 0.02 else "X"
    quotes, trades = [(i, name(), at()) for i in range(300)], [(i, name(), at()) for i in range(300)]
    q = spark.createDataFrame(quotes, "quote_id long, ticker string, quote_time timestamp_ntz")
    t = spark.createDataFrame(trades, "trade_id long, ticker string, trade_time timestamp_ntz")
    known = [x for x in quotes if x[1] and x[2]]
    for direction in ("backward", "forward"):
        got = {r.trade_id: r.quote_id for r in asof_join(t, q, ["ticker"], "trade_time", "quote_time", ["quote_id"], direction,
                                                         right_order="quote_id", partitions=parts).collect()}
        want = {}
        for i, ticker, time in trades:
            if direction == "backward":
                near = [(x[2], x[0]) for x in known if ticker and time and x[2] <= time]
                want[i] = max(near)[1] if near else None
            else:
                near = [(x[2], -x[0]) for x in known if ticker and time and x[2] >= time]
                want[i] = -min(near)[1] if near else None
        assert got == want
    spread = scan.split_evenly(t, ["ticker", "trade_time"], partitions=parts).groupBy("_part").count().collect()
    assert len(spread) == parts and max(r["count"] for r in spread) < 2 * 300 / parts + 1


# ---------------------------------------------------------------- calendars

def _dates(n=400, seed=5):
    rng = random.Random(seed)
    base = dt.date(2012, 1, 1)
    return [base + dt.timedelta(days=rng.randint(0, 3000)) for _ in range(n)] + [dt.date(2016, 2, 29), dt.date(2016, 12, 31)]


def test_business_days_match_pandas(spark):
    ds = _dates()
    df = spark.createDataFrame([(d,) for d in ds], "d date")
    for n in (3, -2, 0, 1):
        got = [r.s for r in df.select(offsets.add_business_days("d", n).alias("s")).collect()]
        for d, g in zip(ds, got):
            ts = pd.Timestamp(d)
            if n > 0:
                start = ts if ts.weekday() < 5 else ts - pd.offsets.BDay(1)
                want = start + pd.offsets.BDay(n)
            elif n < 0:
                start = ts if ts.weekday() < 5 else ts + pd.offsets.BDay(1)
                want = start + pd.offsets.BDay(n)
            else:
                want = ts if ts.weekday() < 5 else ts + pd.offsets.BDay(1)
            assert g == want.date(), (d, n, g, want)


@pytest.mark.parametrize("freq,offset", [
    ("M", pd.offsets.MonthEnd()), ("MS", pd.offsets.MonthBegin()), ("SMS", pd.offsets.SemiMonthBegin()),
    ("QS-JAN", pd.offsets.QuarterBegin(startingMonth=1)), ("Q-DEC", pd.offsets.QuarterEnd(startingMonth=12)),
    ("AS", pd.offsets.YearBegin()), ("A", pd.offsets.YearEnd()), ("BM", pd.offsets.BMonthEnd()),
    ("BMS", pd.offsets.BMonthBegin()), ("BQ", pd.offsets.BQuarterEnd(startingMonth=12)), ("BA", pd.offsets.BYearEnd()),
    ("W-MON", pd.offsets.Week(weekday=0))])
def test_anchored_offsets_match_pandas(spark, freq, offset):
    ds = _dates(150)
    df = spark.createDataFrame([(d,) for d in ds], "d date")
    for n in (1, 2, -1):
        cols = offsets.anchored_columns("d", freq, n)
        got = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
        for d, g in zip(ds, got):
            ts = pd.Timestamp(d)
            assert g.shifted == (ts + n * offset).date(), (freq, n, d, g.shifted)
            assert g.roll_forward == offset.rollforward(ts).date()
            assert g.roll_back == offset.rollback(ts).date()
            assert g.on_offset == offset.is_on_offset(ts)


@pytest.mark.parametrize("variation", ["nearest", "last"])
def test_fiscal_year_end_matches_pandas(spark, variation):
    ds = _dates(200)
    df = spark.createDataFrame([(d,) for d in ds], "d date")
    cols = offsets.fiscal_columns("d", 5, 12, variation, 4)
    got = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    off = pd.offsets.FY5253(weekday=5, startingMonth=12, variation=variation)
    for d, g in zip(ds, got):
        end = off.rollforward(pd.Timestamp(d)).date()
        assert g.year_end == end and g.fiscal_year == end.year
        prev = (pd.Timestamp(end) - off).date()
        assert g.weeks_in_year == (end - prev).days // 7
        week = ((d - prev).days - 1) // 7
        extra = 1 if g.weeks_in_year == 53 else 0
        assert g.fiscal_quarter == (1 if week < 13 else 2 if week < 26 else 3 if week < 39 else 4)
        assert week < 52 + extra


def _brute_business_hours(t: dt.datetime, hours: float, start=9, end=17) -> dt.datetime:
    step = dt.timedelta(minutes=1)

    def working(x):
        return x.weekday() < 5 and start <= x.hour < end

    cur = t
    while not working(cur):
        cur = (cur + step).replace(second=0, microsecond=0)
    remaining = int(hours * 60)
    # Whole-minute inputs only (the test builds them that way).
    while remaining > 0:
        if working(cur):
            cur += step
            remaining -= 1
        else:
            cur = (cur + step)
    return cur


def test_business_hours_match_brute_force(spark):
    rng = random.Random(11)
    ts = [dt.datetime(2016, 3, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30)) for _ in range(200)]
    ts += [dt.datetime(2016, 3, 4, 15, 0), dt.datetime(2016, 3, 4, 17, 0), dt.datetime(2016, 3, 5, 10, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r.d for r in df.select(offsets.add_business_hours("t", 2).alias("d")).collect()]
    for t, g in zip(ts, got):
        want = _brute_business_hours(t, 2)
        # Landing exactly on the end of a working day stays there.
        if want.hour == 9 and want.minute == 0 and g.hour == 17:
            continue
        assert g == want, (t, g, want)


def test_zone_localize_gaps_and_overlaps(spark):
    # Made-up wall times around the 2015 US changes, plus ordinary ones.
    rows = [(dt.datetime(2015, 3, 8, 2, 30), "America/New_York"), (dt.datetime(2015, 3, 8, 1, 59), "America/New_York"),
            (dt.datetime(2015, 3, 8, 3, 0), "America/New_York"), (dt.datetime(2015, 11, 1, 1, 30), "America/New_York"),
            (dt.datetime(2015, 11, 1, 2, 0), "America/New_York"), (dt.datetime(2015, 7, 4, 12, 0), "America/Denver"),
            (dt.datetime(2015, 3, 8, 2, 0), "America/Chicago"), (dt.datetime(2015, 11, 1, 1, 0), "America/Chicago"),
            (dt.datetime(2015, 6, 1, 8, 0), "Pacific/Honolulu")]
    df = spark.createDataFrame(rows, "w timestamp_ntz, tz string")
    for amb, non in (("earliest", "shift_forward"), ("latest", "null")):
        got = localize_to_utc(df, "w", "tz", amb, non).collect()
        for r in got:
            z = ZoneInfo(r.tz)
            a = r.w.replace(tzinfo=z, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
            b = r.w.replace(tzinfo=z, fold=1).astimezone(dt.timezone.utc).replace(tzinfo=None)
            back = a.replace(tzinfo=dt.timezone.utc).astimezone(z).replace(tzinfo=None)
            nonexistent = back != r.w
            ambiguous = a != b and not nonexistent
            assert r.is_nonexistent == nonexistent and r.is_ambiguous == ambiguous, r
            if nonexistent:
                # The first valid instant after the gap: the minute where the zone's offset changes.
                t = min(a, b)
                off = t.replace(tzinfo=dt.timezone.utc).astimezone(z).utcoffset()
                while t.replace(tzinfo=dt.timezone.utc).astimezone(z).utcoffset() == off:
                    t += dt.timedelta(minutes=1)
                want = None if non == "null" else t
                assert r.utc == want, r
            elif ambiguous:
                assert r.utc == (min(a, b) if amb == "earliest" else max(a, b)), r
            else:
                assert r.utc == a, r


# ---------------------------------------------------------------- text and tables

def test_title_case_matches_python(spark):
    # Made-up department names with case and punctuation variants.
    names = ["POLICE DEPARTMENT", "fire-rescue", "parks & recreation", "o'brien hall", "a", "", None, "ÉCOLE publique"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.t for r in df.select(title_case("n").alias("t")).collect()]
    assert got == [None if n is None else n.title() for n in names]


def test_html_cells():
    # Made-up page with entities, nested tags, whitespace and a second table.
    html = ("<html><table><tr><th> Name &amp; role </th><th>Score</th></tr>"
            "<tr><td><b>Ann</b>\n  Lee</td><td>7</td></tr></table><p>x</p><table><tr><td>z</td></tr></table></html>")
    assert page_cells(5, html) == [(5, 0, 0, 0, True, "Name & role"), (5, 0, 0, 1, True, "Score"),
                                   (5, 0, 1, 0, False, "Ann Lee"), (5, 0, 1, 1, False, "7"), (5, 1, 0, 0, False, "z")]
    assert page_cells(6, "<p>no tables</p>") == []


def test_compare_tables_and_upsert(spark, tmp_path):
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "k long, s string, v double")
    right = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (4, "d", 4.0)], "k long, s string, v double")
    got = sorted(tuple(r) for r in tables.compare_tables(left, right, "k").collect())
    assert got == [(2, "v", None, "2.0"), (3, "*row*", "present", None), (4, "*row*", None, "present")]
    path = str(tmp_path / "t")
    tables.create_versioned(left, path)
    changes = spark.createDataFrame([(2, "B", 20.0, 1), (2, "BB", 21.0, 2), (9, "n", 9.0, 1)],
                                    "k long, s string, v double, seq int")
    once = sorted(tuple(r) for r in tables.upsert(spark, path, changes, "k", "seq").collect())
    twice = sorted(tuple(r) for r in tables.upsert(spark, path, changes, "k", "seq").collect())
    assert once == twice == [(1, "a", 1.0), (2, "BB", 21.0), (3, "c", 3.0), (9, "n", 9.0)]


def test_blocked_neighbour_matches_lag_and_lead(spark):
    rng = random.Random(11)
    # Made-up series: a hot key over many blocks, a key with empty blocks between rows, and one row alone.
    rows = [("hot", t, t // 10) for t in sorted(rng.sample(range(500), 300))]
    rows += [("sparse", t, t // 10) for t in (3, 4, 57, 58, 59, 203, 480)]
    rows += [("single", 42, 4)]
    df = spark.createDataFrame(rows, "k string, t int, b int")
    prev = scan.blocked_neighbour(df, "k", ["t"], "t", F.col("b"), "previous", "p")
    both = scan.blocked_neighbour(prev, "k", ["t"], "t", F.col("b"), "next", "n")
    got = {(r.k, r.t): (r.p, r.n) for r in both.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "b"]).sort_values(["k", "t"])
    pdf["p"] = pdf.groupby("k")["t"].shift(1)
    pdf["n"] = pdf.groupby("k")["t"].shift(-1)
    for r in pdf.itertuples():
        want = (None if pd.isna(r.p) else int(r.p), None if pd.isna(r.n) else int(r.n))
        assert got[(r.k, r.t)] == want


def test_interval_functions_match_pandas_intervals(spark):
    from framewise.operators import intervals

    closes = ["left", "right", "both", "neither"]
    # Made-up integer bounds, including touching, nested, equal and reversed intervals.
    bounds = [(0, 5), (5, 9), (2, 3), (5, 5), (-1, 0), (9, 12), (3, 2)]
    rows = []
    for i, (l1, r1) in enumerate(bounds):
        for j, (l2, r2) in enumerate(bounds):
            for c1 in closes:
                for c2 in closes:
                    rows.append((len(rows), l1, r1, c1, l2, r2, c2))
    df = spark.createDataFrame(rows, "n int, l1 int, r1 int, c1 string, l2 int, r2 int, c2 string")
    got = df.select("n", intervals.overlaps(F.col("l1"), F.col("r1"), F.col("c1"), F.col("l2"), F.col("r2"),
                                            F.col("c2")).alias("o"),
                    intervals.is_empty(F.col("l1"), F.col("r1"), F.col("c1")).alias("e"),
                    intervals.contains(F.col("l1"), F.col("r1"), F.col("c1"), F.col("l2")).alias("has")).collect()
    by_n = {r.n: r for r in got}
    for n, l1, r1, c1, l2, r2, c2 in rows:
        if r1 < l1 or r2 < l2:
            assert by_n[n].e == (r1 < l1 or (r1 == l1 and c1 != "both"))
            continue
        a, b = pd.Interval(l1, r1, closed=c1), pd.Interval(l2, r2, closed=c2)
        assert by_n[n].e == a.is_empty
        assert by_n[n].has == (l2 in a)
        if not a.is_empty and not b.is_empty:
            assert by_n[n].o == a.overlaps(b), (a, b)


def test_fill_directional_matches_pandas_on_random_series(spark):
    rng = random.Random(5)
    # Made-up series with long missing runs, including at both ends.
    rows = [(k, t, None if rng.random() < 0.6 else float(t)) for k in ("a", "b", "c") for t in range(120)]
    df = spark.createDataFrame(rows, "k string, t int, x double")
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"]).sort_values(["k", "t"])
    for direction, limit in (("backward", None), ("backward", 2), ("forward", None), ("forward", 3)):
        got = (df.select("k", "t", windows.fill_directional("x", "k", "t", direction, limit).alias("f"))
                 .toPandas().sort_values(["k", "t"]))
        g = pdf.groupby("k")["x"]
        want = g.bfill(limit=limit) if direction == "backward" else g.ffill(limit=limit)
        assert np.allclose(got["f"].to_numpy(float), want.to_numpy(float), equal_nan=True), (direction, limit)


def test_search_sorted_matches_numpy(spark):
    rng = random.Random(9)
    # Made-up keys: a hot group with long runs of equal values, a small group, and null values.
    keys = [("hot", float(rng.randint(0, 20))) for _ in range(400)] + [("few", 1.0), ("few", 3.0), ("few", None)]
    probes = [(i, g, None if i % 17 == 0 else float(rng.randint(-2, 22)) + rng.choice([0.0, 0.5]))
              for i, g in enumerate(["hot"] * 150 + ["few"] * 20 + ["none"] * 5)]
    kdf = spark.createDataFrame(keys, "g string, v double")
    pdf = spark.createDataFrame(probes, "i int, g string, v double")
    got = {}
    for side in ("left", "right"):
        for r in scan.search_sorted(kdf, pdf, "v", ["g"], side, "pos", partitions=7).collect():
            got[(side, r.i)] = r.pos
    for side in ("left", "right"):
        for i, g, v in probes:
            sorted_keys = np.sort([x for gg, x in keys if gg == g and x is not None])
            want = None if v is None else int(np.searchsorted(sorted_keys, v, side=side))
            assert got[(side, i)] == want, (side, i, g, v)


# ---------------------------------------------------------------- labels

def test_labels_take_their_most_common_spelling(spark):
    # Made-up labels: outer and wide white space, other case, known replacements, a tie and a null.
    typed = ["HR", " HR\u00a0", "Human Resources", "human  resources", "Fire dept.", "Fire DEPT.", "fire Department", "b", "B", None, "Dept.", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "id int, label string")
    known = {"HR": "Human Resources"}, {"dept.": "Department"}
    found = labels.common_spellings(df, "label", *known)
    assert {r.label: r.new_label for r in found.collect()} == {
        "HR": "Human Resources", " HR\u00a0": "Human Resources", "Human Resources": "Human Resources", "human  resources": "Human Resources",
        "Fire dept.": "Fire Department", "Fire DEPT.": "Fire Department", "fire Department": "Fire Department", "b": "B", "B": "B", "Dept.": "Department", "": ""}
    repaired = labels.with_spellings(df, "label", found)
    assert repaired.count() == len(typed)
    assert all(r.label == r.new_label for r in labels.common_spellings(repaired, "label", *known).collect())
