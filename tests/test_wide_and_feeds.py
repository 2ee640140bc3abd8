"""Wide tables of many columns and validated feeds. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from framewise.plans import markets
from framewise.sources import ingest

DAY = datetime.date(2020, 1, 1)


def prices(spark, folder, rows):
    spark.createDataFrame(rows, "ticker string, price_date date, close double").write.parquet(f"{folder}/daily_prices.parquet")
    return str(folder)


def test_pivot_does_not_compute_every_column_for_every_row(spark, tmp_path, capsys):
    names = [f"T.{i:02d}" for i in range(60)]
    days = [DAY + datetime.timedelta(d) for d in range(3)]
    closes = {(t, d): None if i == 7 else float(i + 100 * k) for i, t in enumerate(names) for k, d in enumerate(days) if (i + k) % 5}
    wide = markets.pivot_wide(spark, prices(spark, tmp_path, [(t, d, c) for (t, d), c in closes.items()]))
    assert wide.columns == ["price_date", *names]
    assert {r[0]: r[1:] for r in wide.collect()} == {d: tuple(closes.get((t, d)) for t in names) for d in days}
    wide.explain(True)
    assert capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("max(") < 5


def test_pivot_fails_on_two_rows_of_a_listed_ticker_only(spark, tmp_path):
    folder = prices(spark, tmp_path, [("A", DAY, 1.0), ("A", DAY, 2.0), ("B", DAY, 3.0)])
    assert [tuple(r) for r in markets.pivot_wide(spark, folder, ["B"]).collect()] == [(DAY, 3.0)]
    with pytest.raises(Exception, match="two rows for one date and ticker A"):
        markets.pivot_wide(spark, folder).collect()


def test_rows_of_one_large_file_are_stored_by_several_tasks(spark, tmp_path):
    parsed = spark.range(0, 40_000, 1, 1).select(
        F.col("id").cast("string").alias("_line"), "id", F.when(F.col("id") % 100 == 0, "XX").otherwise("AA").alias("code"),
        (F.col("id") % 12 + 1).alias("month"), F.lit(None).cast("string").alias("_reason"))
    codes = spark.createDataFrame([("AA",)], "code string")
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = [spark.conf.get(k) for k in sizes]
    for k in sizes:
        spark.conf.set(k, "16k")
    try:
        stored = ingest.ingest_with_quarantine(spark, parsed, codes, ["code"], f"{tmp_path}/table", f"{tmp_path}/bad", "month")
    finally:
        for k, v in zip(sizes, before, strict=True):
            spark.conf.set(k, v)
    assert stored.count() == 39_600
    assert len({re.search(r"/part-(\d+)", file)[1] for file in stored.inputFiles()}) > 1
    assert spark.read.json(f"{tmp_path}/bad").count() == 400
