"""Feature preparation on any table, and rows taken by position. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from framewise.operators.features import scaled_features, usable_features
from framewise.plans.flights import position_slice


def test_features_of_another_table_and_why_columns_are_dropped(spark):
    nan = float("nan")
    rows = [(1, "a", 1.0, None, 5, nan, "x"), (2, "a", None, None, 5, 2.0, "y"), (3, None, 4.0, None, 5, 3.0, "z"), (4, None, nan, 1.0, 5, 4.0, None), (5, "b", None, 2.0, 5, nan, None)]
    df = spark.createDataFrame(rows, "id int, g string, p double, sparse double, same int, q float, name string")
    kept, dropped = usable_features(df, exclude=["id"], max_missing=0.6)
    assert kept == ["p", "sparse", "q"] and dropped == {"same": "fewer than two different values"}
    kept, dropped = usable_features(df, exclude=["id"], max_missing=0.5)
    assert kept == ["q"] and dropped["sparse"] == dropped["p"] == "3 of 5 rows are missing"
    got = {(r.id, r.feature): (r.value, r.was_filled) for r in scaled_features(df, "id", "g", ["p", "q"]).collect()}
    assert got == {(1, "p"): (1.0, False), (2, "p"): (1.0, True), (3, "p"): (4.0, False), (4, "p"): (4.0, True), (5, "p"): (2.5, True),
                   (1, "q"): (2.0, True), (2, "q"): (2.0, False), (3, "q"): (3.0, False), (4, "q"): (4.0, False), (5, "q"): (3.0, True)}


def test_positions_mean_what_they_mean_in_a_slice(spark, sf_tiny):
    flights = spark.read.parquet(f"{sf_tiny}/flights.parquet").toPandas().drop_duplicates().sort_values(["sched_dep", "flight_id"])
    ids = list(enumerate(flights.flight_id.tolist()))
    n = len(ids)
    for start, stop, step in [(4, None, 10), (-5, None, 1), (-1, None, -97), (n + 50, 3, -60), (n, None, 1), (-n - 9, 40, 7), (10, -n + 2, 1)]:
        got = [(r.position, r.flight_id) for r in position_slice(spark, sf_tiny, start, stop, step).collect()]
        assert sorted(got) == sorted(ids[start:stop:step]), (start, stop, step)
    with pytest.raises(ValueError):
        position_slice(spark, sf_tiny, step=0)
