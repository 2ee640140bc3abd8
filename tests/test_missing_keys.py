"""Rows without a key keep their own series in blocked scans, and conditions treat comparisons with null as false. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from framewise.functions.expressions import filter_text
from framewise.plans import flights, markets

START = dt.datetime(2016, 5, 23, 14)


def test_trades_without_a_ticker_have_a_price_before_them_too(spark, tmp_path):
    rows = [(i, START + dt.timedelta(seconds=i), None if i % 2 else "AAA", float(i + 1), 1) for i in range(12)]
    spark.createDataFrame(rows, "trade_id long, trade_time timestamp_ntz, ticker string, price double, quantity long").write.parquet(str(tmp_path / "trades.parquet"))
    got = {r.trade_id: r.prev_vwap for r in markets.previous_vwap(spark, str(tmp_path), n=2).collect()}
    assert got == {i: None if i < 2 else float(i - 1) if i < 4 else float(i - 2) for i in range(12)}


@pytest.mark.parametrize("late", ["streak", "max_streak"])
def test_flights_without_an_airline_have_streaks(spark, tmp_path, late):
    delays = [50, 50, 0, 50, 50, 50, 0, 0, 0, 0, 50]
    rows = [(i, START + dt.timedelta(days=i), airline, origin, float(d)) for k, (airline, origin) in enumerate([(None, "XAA"), ("QJ", None), (None, None)])
            for i, d in enumerate(delays, 100 * k)]
    spark.createDataFrame(rows, "flight_id long, sched_dep timestamp_ntz, airline string, org_air string, arr_delay double").write.parquet(str(tmp_path / "flights.parquet"))
    job, longest = (flights.longest_late_streaks, 3) if late == "streak" else (flights.on_time_streaks, 4)
    assert {(r.airline, r.org_air, r[late]) for r in job(spark, str(tmp_path)).collect()} == {(None, "XAA", longest), ("QJ", None, longest), (None, None, longest)}


def test_negated_comparisons_keep_rows_with_null(spark):
    df = spark.createDataFrame([(1, 9.0, "A"), (2, 1.0, "not (set)"), (3, None, None)], "i int, x double, s string")
    cases = {"not x > 5": {2, 3}, "not (x > 5)": {2, 3}, "NOT x > 5 and i < 3": {2}, "not x between 0 and 5 or i = 2": {1, 2, 3}, "not not x > 5": {1},
             "s = 'not (set)'": {2}, "not s = 'not (set)'": {1, 3}, "x is not null": {1, 2}, "s not in ('A')": {2}, "not (x > 5 or not s = 'A')": set(),
             "not x > @limit and i in @few": {3}, "s = 'me@limit'": set()}
    for text, expected in cases.items():
        assert {r.i for r in filter_text(spark, df, text, {"limit": 5, "few": [1, 3]}).collect()} == expected, text


def test_no_ticker_is_correlated_with_itself(spark, sf_tiny):
    got = markets.rolling_correlation(spark, sf_tiny, n=5).toPandas()
    closes = spark.read.parquet(f"{sf_tiny}/daily_prices.parquet").toPandas().sort_values("price_date")
    returns = closes.assign(ret=closes.groupby("ticker").close.transform(lambda c: c / c.shift() - 1)).pivot(index="price_date", columns="ticker", values="ret")
    assert "QZX" not in set(got.ticker_a) and set(got.ticker_a) == set(returns.columns) - {"QZX"}
    stored = closes.pivot(index="price_date", columns="ticker", values="volume").notna()
    for ticker, own in got.groupby("ticker_a"):
        both = returns.loc[stored[ticker] & stored["QZX"], [ticker, "QZX"]]
        expected = both[ticker].rolling(5).cov(both["QZX"])
        own = own.sort_values("price_date").set_index("price_date").roll_cov
        assert (own.isna().to_numpy() == expected.isna().to_numpy()).all()
        assert own.dropna().to_numpy() == pytest.approx(expected.dropna().to_numpy(), rel=1e-6, abs=1e-12)
