"""Filtering and deriving columns from expression text with named parameters.

Expression text is Spark SQL. ``@name`` marks a parameter; values bind as SQL literals
through Spark's parameter markers, never by pasting text. A list parameter after ``in``
expands to one marker per value. Derived columns use non-failing arithmetic, so a division
by zero gives null rather than stopping the job.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`"
_PARAM = re.compile(_QUOTED + r"|(?P<within>\bin\s+)?@(?P<name>[A-Za-z_][A-Za-z0-9_]*)", re.IGNORECASE)
_TOKEN = re.compile(_QUOTED + r"|\w+|\s+|.", re.DOTALL)


def bind_text(text: str, params: Mapping[str, object]) -> tuple[str, dict]:
    """Turn @name markers into Spark's :name markers; expand list parameters used with ``in``."""
    args: dict = {}

    def bound(m: re.Match) -> str:
        name = m["name"]
        if name is None:  # quoted text
            return m[0]
        if m["within"] is None:
            args[name] = params[name]
            return f":{name}"
        values = params[name]
        if not isinstance(values, Sequence) or isinstance(values, str):
            values = [values]
        args.update({f"{name}_{i}": v for i, v in enumerate(values)})
        return "IN (" + ", ".join(f":{name}_{i}" for i in range(len(values))) + ")"

    return _PARAM.sub(bound, text), args


def plain_negations(text: str) -> str:
    """Let ``not`` turn a comparison with null, which counts as false, into true.

    What a ``not`` negates reaches to the next ``and`` or ``or`` outside brackets, or to the bracket that closes around it; quoted
    text is left alone, and so are ``not in``, ``not like``, ``not between`` and ``is not``.
    """
    tokens = _TOKEN.findall(text)
    out, at, before = [], 0, ""
    while at < len(tokens):
        token = tokens[at]
        at += 1
        if token.lower() == "not" and before in ("", "(", "and", "or", ",", "when", "then", "else"):
            end = _operand_end(tokens, at)
            out.append(f"NOT COALESCE(({plain_negations(''.join(tokens[at:end]))}), FALSE) ")
            at, before = end, ")"
        else:
            out.append(token)
            before = before if token.isspace() else token.lower()
    return "".join(out)


def _operand_end(tokens: list[str], at: int) -> int:
    depth, between = 0, 0
    while at < len(tokens):
        token = tokens[at].lower()
        if depth == 0 and (token in (")", ",", "or", "then", "when", "else", "end") or (token == "and" and not between)):
            return at
        depth += {"(": 1, ")": -1}.get(token, 0)
        if depth == 0:
            between += {"between": 1, "and": -1}.get(token, 0)
        at += 1
    return at


def filter_text(spark: SparkSession, df: DataFrame, condition: str, params: Mapping[str, object]) -> DataFrame:
    """Rows for which the condition is true; a comparison with null counts as false."""
    text, args = bind_text(condition, params)
    return spark.sql(f"SELECT * FROM {{df}} WHERE COALESCE(({plain_negations(text)}), FALSE)", args=args, df=df)


def derive_columns(spark: SparkSession, df: DataFrame, assignments: Sequence[str],
                   params: Mapping[str, object] | None = None) -> DataFrame:
    """Add columns from 'name = expression' texts, evaluated with non-failing arithmetic."""
    out = df
    for assignment in assignments:
        name, expr = (s.strip() for s in assignment.split("=", 1))
        text, args = bind_text(expr, params or {})
        out = _derive_one(spark, out, name, text, args)
    return out


def _derive_one(spark: SparkSession, df: DataFrame, name: str, text: str, args: dict) -> DataFrame:
    previous = spark.conf.get("spark.sql.ansi.enabled")
    # Arithmetic in derived columns follows the data-frame convention (x / 0 is null), so
    # the expression is parsed and analysed with ANSI errors off, then the setting returns.
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = ", ".join(f"`{c}`" for c in df.columns if c != name)
        res = spark.sql(f"SELECT {other}, ({text}) AS `{name}` FROM {{df}}", args=args, df=df)
        _ = res.schema  # analysed now, while the setting applies
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    return res
