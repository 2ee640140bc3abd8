"""Results that must hold for every row: full histograms, negated conditions, table cells, written text and copies."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewise.functions.expressions import filter_text
from framewise.operators.frames import replace_values
from framewise.plans import colleges, flights, markets
from framewise.sources.html_tables import page_cells
from framewise.sources.ingest import validate_delimited


@pytest.mark.parametrize("by", [None, "airline"])
def test_histogram_counts_every_delay(spark, sf_tiny, by):
    total = spark.read.parquet(f"{sf_tiny}/flights.parquet").distinct().where("arr_delay is not null").count()
    assert flights.delay_histogram(spark, sf_tiny, by=by).agg(F.sum("n")).first()[0] == total
    assert flights.delay_histogram(spark, sf_tiny, cumulative=True).agg(F.max("n")).first()[0] == total


def test_negation_keeps_rows_whose_comparison_meets_a_null(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 1.0), (3, None)], "id int, dist double")
    kept = lambda text: sorted(r.id for r in filter_text(spark, df, text, {}).collect())
    assert kept("not (dist > 5)") == [2, 3]
    assert kept("not (id = 2 or not (dist > 5))") == [1]
    assert kept("dist > 5") == [1]


def test_cells_without_end_tags_and_around_inner_tables():
    page = "<table><tr><td>a<td>b<tr><td>outer<table><tr><th>inner</table> text</td></table>"
    assert page_cells(7, page) == [(7, 0, 0, 0, False, "a"), (7, 0, 0, 1, False, "b"), (7, 0, 1, 0, False, "outer text"), (7, 1, 0, 0, True, "inner")]


def test_written_text_keeps_outer_spaces_and_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("  a ", "x\ny"), ("b", 'q"|')], "one string, two string")
    colleges.write_delimited(df, str(tmp_path / "out"))
    options = {"sep": "|", "header": True, "multiLine": True, "escape": "\\", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    assert sorted(map(tuple, spark.read.options(**options).csv(str(tmp_path / "out")).collect())) == [("  a ", "x\ny"), ("b", 'q"|')]


def test_sampling_with_replacement_has_no_limit_on_copies(spark, sf_tiny):
    n = spark.read.parquet(f"{sf_tiny}/flights.parquet").count()
    drawn = flights.sample_rows(spark, sf_tiny, frac=80, replace=True).count()
    assert abs(drawn - 80 * n) < 4 * (80 * n) ** 0.5


def test_legs_without_a_tail_number_keep_their_row(spark, sf_tiny):
    flown = spark.read.parquet(f"{sf_tiny}/flights.parquet").distinct().where("cancelled = 0")
    out = flights.delay_propagation(spark, sf_tiny)
    assert out.count() == flown.count()
    assert out.where("tail_number is null").count() == flown.where("tail_number is null").count() > 0


def test_trailing_windows_longer_than_a_block(spark, sf_tiny):
    one = markets.rolling_duration_stats(spark, sf_tiny, 5400, block_seconds=3600)
    other = markets.rolling_duration_stats(spark, sf_tiny, 5400, block_seconds=86400)
    rounded = lambda df: df.withColumn("mean_price", F.round("mean_price", 6))
    assert rounded(one).exceptAll(rounded(other)).isEmpty() and one.count() == other.count()


def test_feed_with_a_special_separator_and_quoted_fields(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('id|name\n1|"a|b"\n2|c\n3|d|e\n')
    rows = validate_delimited(spark, str(tmp_path / "feed.csv"), StructType.fromDDL("id long, name string"), "id|name", "|").collect()
    assert [(r.id, r.name, r._reason) for r in rows] == [(1, "a|b", None), (2, "c", None), (3, "d", "field_count")]


def test_replacing_values_then_patterns(spark):
    df = spark.createDataFrame([("HR",), ("Fire dept.",), (None,)], "d string")
    out = df.select(replace_values(F.col("d"), {"HR": "Human Resources"}, {"(?i)dept\\.$": "Department"}).alias("d"))
    assert [r.d for r in out.collect()] == ["Human Resources", "Fire Department", None]
