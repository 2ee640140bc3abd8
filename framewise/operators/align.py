"""Label alignment: arithmetic, patching and updating between tables that share keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _binary(op: str, a: Column, b: Column) -> Column:
    a, b = a.cast("double"), b.cast("double")
    if op == "add":
        return a + b
    if op == "sub":
        return a - b
    if op == "mul":
        return a * b
    if op == "div":
        return F.when(b != 0, a / b)
    raise ValueError(f"unknown op {op!r}")


def aligned_binary(left: DataFrame, right: DataFrame, keys: list[str], left_value: str, right_value: str,
                   op: str = "add", fill_value: float | None = None) -> DataFrame:
    """Full join on ``keys`` and combine the two values; ``fill_value`` stands in for a missing side.

    The fill applies only when exactly one side is missing, as for aligned tables.
    """
    j = left.join(right, keys, "full")
    a, b = F.col(left_value), F.col(right_value)
    if fill_value is not None:
        fv = F.lit(float(fill_value))
        a2 = F.when(a.isNull() & b.isNotNull(), fv).otherwise(a)
        b2 = F.when(b.isNull() & a.isNotNull(), fv).otherwise(b)
    else:
        a2, b2 = a, b
    return j.withColumn("result", _binary(op, a2, b2))


def combine_first(primary: DataFrame, other: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keep each primary cell unless null, then take the other table's cell; add rows only in other."""
    o = other.select(key, *[F.col(c).alias(f"_o_{c}") for c in columns])
    j = primary.select(key, *columns).join(o, key, "full")
    return j.select(key, *[F.coalesce(F.col(c), F.col(f"_o_{c}")).alias(c) for c in columns])


def update_from(primary: DataFrame, other: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite primary cells with the other table's non-null cells for matching keys; add no rows."""
    o = other.select(key, *[F.col(c).alias(f"_o_{c}") for c in columns])
    j = primary.select(key, *columns).join(o, key, "left")
    return j.select(key, *[F.coalesce(F.col(f"_o_{c}"), F.col(c)).alias(c) for c in columns])


def reconcile(left: DataFrame, right: DataFrame, on: list[str], rules: Mapping[str, Callable[[Column, Column], Column] | None],
              names: tuple[str, str] = ("left", "right"), side: str = "side", differing: str = "differing") -> DataFrame:
    """One row per key of either table: merged fields, and which fields disagree.

    ``rules`` gives for each field, which both tables hold, how its two values become one; a
    field with None is compared only. ``side`` says whether both tables have the key or which one
    has. ``differing`` lists the fields, in their order, whose values are unequal, where missing
    equals missing; it is null for keys of one table. Null keys match each other, and a key
    repeated in a table repeats.
    """
    a = left.select(*[F.col(c).alias(f"_lk_{c}") for c in on], *[F.col(c).alias(f"_l_{c}") for c in rules], F.lit(True).alias("_in_l"))
    b = right.select(*[F.col(c).alias(f"_rk_{c}") for c in on], *[F.col(c).alias(f"_r_{c}") for c in rules], F.lit(True).alias("_in_r"))
    same = [F.col(f"_lk_{c}").eqNullSafe(F.col(f"_rk_{c}")) for c in on]
    j = a.join(b, same, "full")
    only_left, only_right = F.col("_in_r").isNull(), F.col("_in_l").isNull()
    unequal = [F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in rules]
    return j.select(*[F.when(only_right, F.col(f"_rk_{c}")).otherwise(F.col(f"_lk_{c}")).alias(c) for c in on],
                    F.when(only_left, names[0]).when(only_right, names[1]).otherwise("both").alias(side),
                    *[rule(F.col(f"_l_{c}"), F.col(f"_r_{c}")).alias(c) for c, rule in rules.items() if rule],
                    F.when(~(only_left | only_right), F.array_compact(F.array(*unequal))).alias(differing))
