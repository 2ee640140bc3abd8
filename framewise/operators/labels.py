"""Repair of labels that people typed in several ways."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_values(label: Column, values: Mapping[str, str]) -> Column:
    """The value that ``values`` holds for a whole label; other labels stay."""
    if not values:
        return label
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, label), label)


def replace_last_word(label: Column, words: Mapping[str, str]) -> Column:
    """The label with its last word replaced where ``words`` holds it in lower case."""
    last = F.regexp_extract(label, r"(?U)(\S+)$", 1)
    new = replace_values(F.lower(last), words)
    return F.when(new != F.lower(last), F.concat(F.substr(label, F.lit(1), F.length(label) - F.length(last)), new)).otherwise(label)


def common_spellings(df: DataFrame, column: str, values: Mapping[str, str], last_words: Mapping[str, str]) -> DataFrame:
    """(label, new_label, n_rows) for each label in ``column``; nulls are no labels.

    Labels are stripped of outer white space and given the known replacements. Those that then
    differ only in case or in the width of white space are spellings of one label, and take
    the spelling with the most rows, or the first in code point order among equals.
    """
    label = F.regexp_replace(column, r"(?U)^\s+|\s+$", "")
    clean = replace_last_word(replace_values(label, values), last_words)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label"), clean.alias("_clean")).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = counts.withColumn("_key", F.lower(F.regexp_replace("_clean", r"(?U)\s+", " ")))
    best = (counts.groupBy("_key", "_clean").agg(F.sum("n_rows").alias("_n"))
                  .groupBy("_key").agg(F.min(F.struct(-F.col("_n"), F.col("_clean").alias("new_label")))["new_label"].alias("new_label")))
    return counts.join(best, "_key").select("label", "new_label", "n_rows")


def with_spellings(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with each label in ``column`` replaced by its ``new_label``."""
    new = spellings.select(F.col("label").alias(column), F.col("new_label").alias("_new_label"))
    return df.join(new, column, "left").withColumn(column, F.col("_new_label")).select(df.columns)
