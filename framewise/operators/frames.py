"""Whole-table operators: column choice by type, row-wise reductions, type narrowing and alignment.

Each one is a single projection, one aggregate, or a join against a table that is small by
construction (one row of statistics, a key list); none needs rows in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FAMILIES = {
    "number": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType),
    "string": (T.StringType,),
    "bool": (T.BooleanType,),
    "datetime": (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def columns_of_type(df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> list[str]:
    """Names of columns whose type is in an included family and in no excluded one.

    Families: number, integer, float, string, bool, datetime. With no ``include`` every
    column is a candidate.
    """
    def member(dtype, fams):
        return any(isinstance(dtype, _FAMILIES[f]) for f in fams)
    return [f.name for f in df.schema.fields
            if (not include or member(f.dataType, include)) and not member(f.dataType, exclude)]


def columns_matching(df: DataFrame, like: str | None = None, regex: str | None = None) -> list[str]:
    """Names containing ``like`` and/or matching ``regex`` (searched anywhere in the name)."""
    return [c for c in df.columns if (like is None or like in c) and (regex is None or re.search(regex, c))]


def reduce_row(columns: Sequence[str], how: str, skipna: bool = True) -> Column:
    """One statistic across the given columns of each row.

    ``how`` is sum, mean, min, max, count, any or all. Missing cells are skipped: the sum
    of none is 0, the mean, min and max of none are null; with ``skipna=False`` any
    missing cell makes the result null.
    """
    vals = F.array(*[F.col(c).cast("double") if how not in ("any", "all") else F.col(c).cast("boolean")
                     for c in columns])
    present = F.filter(vals, lambda v: v.isNotNull())
    n = F.size(present)
    if how == "count":
        return n.cast("long")
    if how in ("any", "all"):
        acc = F.aggregate(present, F.lit(how == "all"), lambda a, v: (a & v) if how == "all" else (a | v))
        return acc
    if how == "sum":
        out = F.aggregate(present, F.lit(0.0), lambda a, v: a + v)
    elif how == "mean":
        out = F.when(n > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v) / n)
    elif how == "min":
        out = F.array_min(present)
    elif how == "max":
        out = F.array_max(present)
    else:
        raise ValueError(f"unknown row statistic: {how}")
    if not skipna:
        out = F.when(n == F.lit(len(columns)), out)
    return out


def drop_sparse_columns(df: DataFrame, how: str = "any", thresh: int | None = None) -> DataFrame:
    """Drop columns with any (or only) missing values, or fewer than ``thresh`` present ones.

    One aggregate counts present values per column; the choice of columns is then a
    projection.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)]).first()
    rows = counts["_rows"]
    keep = []
    for i, c in enumerate(df.columns):
        n = counts[f"_n{i}"]
        if thresh is not None:
            ok = n >= thresh
        elif how == "any":
            ok = n == rows
        else:
            ok = n > 0
        if ok:
            keep.append(c)
    return df.select(*[F.col(f"`{c}`") for c in keep])


_INT_TYPES = [("tinyint", -(2 ** 7), 2 ** 7 - 1), ("smallint", -(2 ** 15), 2 ** 15 - 1),
              ("int", -(2 ** 31), 2 ** 31 - 1), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def narrowest_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """The tightest type each column's values fit, from one aggregate over the table.

    A column whose present values all read as whole numbers gets the smallest integer type
    that holds its range; one whose values all read as numbers gets double; others keep
    their type. Text that fails to parse keeps the column as it is.
    """
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        num = x.try_cast("double")
        aggs += [F.count(x).alias(f"_p{i}"), F.count(num).alias(f"_n{i}"),
                 F.sum(F.when(num.isNotNull() & (num != F.floor(num)), 1).otherwise(0)).alias(f"_f{i}"),
                 F.min(num).alias(f"_lo{i}"), F.max(num).alias(f"_hi{i}")]
    r = df.agg(*aggs).first()
    types = dict(df.dtypes)
    out = {}
    for i, c in enumerate(cols):
        present, numeric = r[f"_p{i}"], r[f"_n{i}"]
        if present == 0 or numeric < present or types[c] in ("boolean", "date", "timestamp", "timestamp_ntz"):
            out[c] = types[c]
        elif r[f"_f{i}"] == 0:
            lo, hi = r[f"_lo{i}"], r[f"_hi{i}"]
            out[c] = next((t for t, a, b in _INT_TYPES if a <= lo and hi <= b), "double")
        else:
            out[c] = "double"
    return out


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast each column to :func:`narrowest_types`; values that fit keep their value."""
    chosen = narrowest_types(df, columns)
    return df.select(*[(F.col(f"`{c}`").try_cast(chosen[c]) if c in chosen else F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def wide_to_long(df: DataFrame, stubnames: Sequence[str], i: Sequence[str], j: str, sep: str = "_",
                 suffix: str = "\\d+") -> DataFrame:
    """Unpivot several column families together: ``{stub}{sep}{suffix}`` columns become rows.

    Each suffix found in the column names gives one output row per input row, holding the
    suffix in ``j`` and one column per stub (null where a family lacks that suffix). The
    rows come from one generator over an array of structs, in the same stage as the scan.
    """
    pats = {s: re.compile(re.escape(s) + re.escape(sep) + f"({suffix})$") for s in stubnames}
    suffixes: list[str] = []
    for c in df.columns:
        for s, p in pats.items():
            m = p.match(c)
            if m and m.group(1) not in suffixes:
                suffixes.append(m.group(1))
    if not suffixes:
        raise ValueError("no column matches the stub names")
    present = set(df.columns)
    numeric = all(re.fullmatch("-?\\d+", x) for x in suffixes)
    structs = []
    for x in suffixes:
        fields = [(F.lit(int(x)) if numeric else F.lit(x)).alias(j)]
        for s in stubnames:
            name = f"{s}{sep}{x}"
            fields.append((F.col(f"`{name}`") if name in present else F.lit(None)).alias(s))
        structs.append(F.struct(*fields))
    return df.select(*i, F.inline(F.array(*structs)))


def stack_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], var: str = "variable",
                  value: str = "value", dropna: bool = True) -> DataFrame:
    """Move columns into (``var``, ``value``) rows; missing values are dropped unless told not to."""
    long = df.unpivot(list(ids), list(columns), var, value)
    return long.where(F.col(value).isNotNull()) if dropna else long


def reindex(df: DataFrame, targets: DataFrame, on: Sequence[str], fill: dict | None = None) -> DataFrame:
    """Conform ``df`` to the keys in ``targets``: absent keys become rows of nulls (or ``fill``).

    Keys of ``df`` missing from ``targets`` are dropped; a key repeated in ``df`` repeats.
    """
    out = targets.select(*on).join(df, list(on), "left")
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def concat_side_by_side(tables: dict[str, DataFrame], on: Sequence[str], how: str = "full") -> DataFrame:
    """Put tables next to each other on their keys; value columns are prefixed with the table's name."""
    out = None
    for name, t in tables.items():
        renamed = t.select(*on, *[F.col(c).alias(f"{name}_{c}") for c in t.columns if c not in on])
        out = renamed if out is None else out.join(renamed, list(on), how)
    return out


def broadcast_apply(df: DataFrame, vector: DataFrame, columns: Sequence[str], op: Callable[[Column, Column], Column],
                    suffix: str = "") -> DataFrame:
    """Apply ``op(cell, vector[column])`` down each column, with ``vector`` a one-row table.

    The vector is broadcast after a size check and cross-joined; every row then gets the
    same per-column operand, as when a row of statistics is subtracted from a table.
    """
    v = vector.select(*[F.col(c).alias(f"_vec_{c}") for c in columns])
    if v.count() != 1:
        raise ValueError("the vector must be a table of exactly one row")
    joined = df.crossJoin(F.broadcast(v))
    return joined.select(*[c for c in df.columns if c not in columns or suffix],
                         *[op(F.col(c), F.col(f"_vec_{c}")).alias(f"{c}{suffix}") for c in columns])


def combine_with(left: DataFrame, right: DataFrame, on: Sequence[str], columns: Sequence[str],
                 func: Callable[[Column, Column], Column], fill_value=None) -> DataFrame:
    """Merge aligned values through ``func(left, right)`` over the union of keys.

    A cell present on one side only is paired with ``fill_value`` (when given) before
    ``func`` is applied; without it the result for that cell is whatever ``func`` gives a null.
    """
    a = left.select(*on, *[F.col(c).alias(f"_l_{c}") for c in columns])
    b = right.select(*on, *[F.col(c).alias(f"_r_{c}") for c in columns])
    j = a.join(b, list(on), "full")
    out = []
    for c in columns:
        lv, rv = F.col(f"_l_{c}"), F.col(f"_r_{c}")
        if fill_value is not None:
            lv, rv = F.coalesce(lv, F.lit(fill_value)), F.coalesce(rv, F.lit(fill_value))
        out.append(func(lv, rv).alias(c))
    return j.select(*on, *out)


def group_members(df: DataFrame, by: Sequence[str], key: str, long: bool = False) -> DataFrame:
    """Row keys of each group: a sorted list per group, or (``long=True``) one row per key.

    The list form gathers a whole group into one row and suits groups of bounded size; the
    long form keeps one row per key with its group's size, taken from a map-side combined
    count joined back, so a hot group never lands in one task.
    """
    if long:
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("group_size"))
        return df.select(*by, key).join(sizes, list(by))
    return df.groupBy(*by).agg(F.sort_array(F.collect_list(key)).alias("members"))


def map_values(column: Column, mapping: Mapping[object, object]) -> Column:
    """The value that ``mapping`` gives for each value of a column; null for a value it lacks and for null."""
    pairs = [F.lit(x) for pair in mapping.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), column) if pairs else F.lit(None)


def replace_values(column: Column, values: Mapping[object, object] | None = None, patterns: Mapping[str, str] | None = None) -> Column:
    """A column with whole values replaced by ``values``, then parts of its text by ``patterns`` (regular expressions) in order."""
    if values:
        column = F.coalesce(map_values(column, values), column)
    for pattern, text in (patterns or {}).items():
        column = F.regexp_replace(column, pattern, text)
    return column


def row_lookup(choice: Column, columns: Sequence[str]) -> Column:
    """The row's own value in the one of ``columns`` that ``choice`` names; null for any other name."""
    return F.coalesce(*[F.when(choice == c, F.col(f"`{c}`")) for c in columns])
