"""Numeric and date functions, and the flight jobs built on them, against NumPy, pandas and zoneinfo."""

from __future__ import annotations

import datetime as dt
import math
import os
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.functions import datetimes, numbers
from framewise.plans import flights


def _same(a, b):
    if a is None or b is None:
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(b, float) and math.isnan(b):
        return isinstance(a, float) and math.isnan(a)
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12))


def test_floor_division_and_clip_match_numpy(spark):
    # Made-up operands: signs, zero divisors, inexact decimals and missing values.
    pairs = [(7.0, 2.0), (-7.0, 2.0), (7.0, -2.0), (-7.0, -2.0), (1.0, 0.1), (-5.0, 60.0), (0.0, 0.0),
             (3.0, 0.0), (-3.0, 0.0), (None, 2.0), (2.0, None), (5.5, 1.5), (-0.5, 0.25), (1e17, 3.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a double, b double")
    got = df.select("i", numbers.floor_div("a", "b").alias("q"), numbers.floor_mod("a", "b").alias("r"),
                    numbers.true_divide("a", "b").alias("d"), numbers.clip("a", -1.0, "b").alias("c")
                    ).orderBy("i").collect()
    with np.errstate(divide="ignore", invalid="ignore"):
        for r, (a, b) in zip(got, pairs):
            if a is None or b is None:
                assert r.q is None and r.r is None and r.d is None
                assert r.c == (None if a is None else max(a, -1.0))
                continue
            assert _same(r.q, float(np.floor_divide(a, b))), (a, b, r.q)
            assert _same(r.r, float(np.mod(a, b))), (a, b, r.r)
            assert _same(r.d, float(np.divide(a, b))), (a, b, r.d)
            assert _same(r.c, float(np.clip(a, -1.0, b)) if b >= -1.0 else min(max(a, -1.0), b))


def test_snap_and_periods_match_pandas(spark):
    # Made-up times, including exact ties for rounding and ends of months, quarters and years.
    texts = ["2016-05-23 13:07:30", "2016-05-23 13:22:30", "2016-05-23 13:15:00", "2016-12-31 23:59:59.999999",
             "2015-03-08 02:52:29", "2016-02-29 00:00:00", "1999-12-31 23:52:30", "2016-05-29 10:00:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string") \
        .withColumn("t", F.col("s").cast("timestamp_ntz"))
    step = 15 * datetimes.US_PER_MINUTE
    cols = [datetimes.snap_micros("t", step, h).alias(h) for h in ("floor", "ceil", "round")]
    for freq in ("H", "D", "W", "M", "Q", "A"):
        start, end = datetimes.period_bounds("t", freq)
        cols += [start.alias(f"s_{freq}"), end.alias(f"e_{freq}")]
    got = df.select("i", *cols).orderBy("i").collect()
    pandas_freq = {"H": "h", "D": "D", "W": "W-SUN", "M": "M", "Q": "Q-DEC", "A": "Y-DEC"}
    for r, text in zip(got, texts):
        ts = pd.Timestamp(text)
        assert r["floor"] == ts.floor("15min").to_pydatetime()
        assert r["ceil"] == ts.ceil("15min").to_pydatetime()
        assert r["round"] == ts.round("15min").to_pydatetime()
        for freq, pf in pandas_freq.items():
            p = ts.to_period(pf)
            assert r[f"s_{freq}"] == p.start_time.to_pydatetime(), (text, freq)
            assert r[f"e_{freq}"] == p.end_time.floor("us").to_pydatetime(), (text, freq)


def test_parsing_ignores_the_session_zone(spark):
    # Made-up text in two layouts; 02:30 on 2016-03-13 does not exist in New York's zone.
    texts = ["2016-03-13 02:30:00", "13/03/2016 02:30", "2016-07-04 18:00:05", "not a time", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select("i", datetimes.parse_timestamp("s", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"])
                            .alias("t")).orderBy("i").collect()
            assert [r.t for r in got] == [dt.datetime(2016, 3, 13, 2, 30), dt.datetime(2016, 3, 13, 2, 30),
                                          dt.datetime(2016, 7, 4, 18, 0, 5), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_durations_offsets_and_zones_match_pandas(spark):
    # Made-up duration texts in both layouts, and one that fits neither.
    texts = ["3 days 04:05:06.5", "04:05:06", "-1 days", "90min", "1.5h", "2 d", "250ms", "banana"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = [r.us for r in df.select("i", datetimes.parse_duration("s").alias("us")).orderBy("i").collect()]
    want = [int(pd.to_timedelta(t) / pd.Timedelta(microseconds=1)) for t in texts[:-1]] + [None]
    assert got == want

    base = spark.createDataFrame([(dt.datetime(2016, 1, 31, 22, 15),), (dt.datetime(2016, 3, 12, 23, 0),)],
                                 "t timestamp_ntz")
    got = base.select(datetimes.add_relative("t", months=1, days=1, hours=3, minutes=5).alias("x"),
                      datetimes.convert_zone("t", "UTC", "America/Denver").alias("z")).collect()
    for r, t in zip(got, [dt.datetime(2016, 1, 31, 22, 15), dt.datetime(2016, 3, 12, 23, 0)]):
        assert r.x == (pd.Timestamp(t) + pd.DateOffset(months=1, days=1, hours=3, minutes=5)).to_pydatetime()
        local = t.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo("America/Denver")).replace(tzinfo=None)
        assert r.z == local


def test_delay_clock_parts_match_numpy(spark, sf_tiny):
    got = flights.delay_clock_parts(spark, sf_tiny).toPandas().set_index("flight_id").sort_index()
    raw = pd.read_parquet(os.path.join(sf_tiny, "flights.parquet")).drop_duplicates().set_index("flight_id").sort_index()
    assert list(got.index) == list(raw.index)
    dep, arr = raw["dep_delay"].to_numpy(float), raw["arr_delay"].to_numpy(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        want = {
            "dep_delay_hours": np.floor_divide(dep, 60),
            "dep_delay_minutes": np.mod(dep, 60),
            "dep_delay_clipped": np.clip(dep, -15, 180),
            "arr_delay_capped": np.where(np.isnan(dep), np.maximum(arr, -15), np.minimum(np.maximum(arr, -15), dep)),
            "made_up_steps": np.floor_divide(dep - arr, 5),
            "minutes_per_100_miles": raw["air_time"].to_numpy(float) * 100 / raw["dist"].to_numpy(float),
        }
    for col, w in want.items():
        g = got[col].to_numpy(float)
        assert np.allclose(g, w, equal_nan=True, rtol=1e-12, atol=1e-12), col


def test_arrival_local_times_match_zoneinfo(spark, sf_tiny):
    got = flights.arrival_local_times(spark, sf_tiny).toPandas().set_index("flight_id")
    raw = pd.read_parquet(os.path.join(sf_tiny, "flights.parquet")).drop_duplicates().set_index("flight_id")
    zones = pd.read_parquet(os.path.join(sf_tiny, "airports.parquet")).set_index("airport_code")["time_zone"]
    assert sorted(got.index) == sorted(raw.index)
    checked = 0
    for fid, row in raw.iterrows():
        g = got.loc[fid]
        minutes = row["dep_delay"] + row["air_time"]
        if pd.isna(minutes):
            assert pd.isna(g["arr_utc"]) and pd.isna(g["arr_local"])
            continue
        arr_utc = g["sched_dep_utc"] + pd.Timedelta(microseconds=round(minutes * 60_000_000))
        assert g["arr_utc"] == arr_utc
        local = (arr_utc.tz_localize("UTC").tz_convert(ZoneInfo(zones[row["dest_air"]])).tz_localize(None))
        assert g["arr_local"] == local
        assert g["arr_floor"] == local.floor("15min") and g["arr_ceil"] == local.ceil("15min")
        assert g["arr_round"] == local.round("15min")
        week = local.to_period("W-SUN")
        assert g["arr_week_start"] == week.start_time and g["arr_week_end"] == week.end_time.floor("us")
        checked += 1
    assert checked > 0


def test_delay_propagation_matches_pandas(spark, sf_small):
    got = flights.delay_propagation(spark, sf_small).toPandas().set_index("flight_id").sort_index()
    utc = flights.zone_localize(spark, sf_small).toPandas().set_index("flight_id")["sched_dep_utc"]
    utc = utc[~utc.index.duplicated()]  # the feed's repeated rows are identical copies
    raw = pd.read_parquet(os.path.join(sf_small, "flights.parquet")).drop_duplicates()
    raw = raw[raw["cancelled"] == 0].set_index("flight_id")
    # Legs without a tail number keep their rows, with everything about the previous leg unknown.
    unchained = got[got["tail_number"].isna()]
    assert sorted(unchained.index) == sorted(raw.index[raw["tail_number"].isna()])
    assert unchained[["leg_no", "prev_flight_id", "turn_minutes", "carried_delay"]].isna().all(axis=None)
    got, raw = got[got["tail_number"].notna()], raw[raw["tail_number"].notna()].copy()
    raw["dep_utc"] = utc.reindex(raw.index)
    raw["arr_utc"] = raw["dep_utc"] + pd.to_timedelta((raw["dep_delay"] + raw["air_time"]) * 60, unit="s").round("us")
    raw["day"] = raw["sched_dep"].dt.date
    raw = raw.reset_index().sort_values(["tail_number", "day", "dep_utc", "flight_id"])
    grp = raw.groupby(["tail_number", "day"], sort=False)
    raw["leg_no"] = grp.cumcount() + 1
    raw["prev_flight_id"] = grp["flight_id"].shift(1)
    raw["turn"] = (raw["dep_utc"] - grp["arr_utc"].shift(1)).dt.total_seconds() / 60
    late = (-raw["turn"]).clip(lower=0)
    raw["carried"] = np.where(raw["prev_flight_id"].isna(), 0.0,
                              np.minimum(late, raw["dep_delay"].clip(lower=0)))
    raw = raw.set_index("flight_id").sort_index()
    assert list(got.index) == list(raw.index)
    assert (got["leg_no"].to_numpy() == raw["leg_no"].to_numpy()).all()
    assert got["prev_flight_id"].fillna(-1).astype("int64").tolist() == raw["prev_flight_id"].fillna(-1).astype("int64").tolist()
    for col, w in (("turn_minutes", raw["turn"]), ("carried_delay", raw["carried"]),
                   ("own_delay", raw["dep_delay"] - raw["carried"])):
        assert np.allclose(got[col].to_numpy(float), w.to_numpy(float), equal_nan=True, rtol=1e-9, atol=1e-6), col
    assert (got["carried_delay"] > 0).any()
