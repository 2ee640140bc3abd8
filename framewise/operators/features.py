"""Complete, scaled numbers for models from any table: choose columns, fill gaps by group, scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.operators.frames import columns_of_type
from framewise.operators.scan import join_keys
from framewise.operators.stats import table_quantiles


def usable_features(df: DataFrame, exclude: Sequence[str] = (), max_missing: float = 0.5) -> tuple[list[str], dict[str, str]]:
    """Number columns fit for a model, and why each other number column was dropped.

    A column is dropped if more than ``max_missing`` of its rows are missing (null or NaN), or if it
    has fewer than two different values. One aggregate decides for all columns.
    """
    names = [c for c in columns_of_type(df, ["number"]) if c not in exclude]
    values = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)) for c in names}
    facts = df.agg(F.count(F.lit(1)).alias("rows"), *[f(v).alias(f"{f.__name__} {c}") for c, v in values.items() for f in (F.count, F.min, F.max)]).first()
    dropped = {}
    for c in names:
        missing = facts["rows"] - facts[f"count {c}"]
        if missing > max_missing * facts["rows"]:
            dropped[c] = f"{missing} of {facts['rows']} rows are missing"
        elif facts[f"min {c}"] == facts[f"max {c}"]:
            dropped[c] = "fewer than two different values"
    return [c for c in names if c not in dropped], dropped


def scaled_features(df: DataFrame, key: str, by: str, features: Sequence[str]) -> DataFrame:
    """(key, feature, value, was_filled, scaled) for each row and feature.

    A missing value becomes the feature's median within the row's group, or over the whole table if the
    group has none. ``scaled`` is the filled value less its mean, over its sample standard deviation.
    """
    wide = df.select(key, F.col(by).alias("_by"), *[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(c) for c in features])
    long = wide.unpivot([key, "_by"], list(features), "feature", "value")
    medians = long.groupBy("_by", "feature").agg(F.median("value").alias("_median"))
    overall = table_quantiles(wide, features, [0.5]).select(F.col("column_name").alias("feature"), F.col("quantile").alias("_overall"))
    known = join_keys(long, medians, ["_by", "feature"], "left").join(overall, "feature", "left")
    filled = known.select(key, "feature", F.coalesce("value", "_median", "_overall").alias("value"), F.col("value").isNull().alias("was_filled"))
    spread = filled.groupBy("feature").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    return filled.join(spread, "feature").select(key, "feature", "value", "was_filled", F.when(F.col("_sd") > 0, (F.col("value") - F.col("_mean")) / F.col("_sd")).alias("scaled"))
