"""Numeric column functions with floor semantics, IEEE division and null-keeping bounds.

Spark's ``%`` keeps the dividend's sign, ``div`` truncates toward zero, and ANSI mode raises
on division by zero. Table analytics usually want floor division, a remainder with the
divisor's sign, and x / 0 as an infinity (0 / 0 as NaN), so these are spelled out here as
native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(col)


def true_divide(a, b) -> Column:
    """a / b as doubles; a nonzero a over 0 is a signed infinity and 0 / 0 is NaN."""
    x, y = _c(a).cast("double"), _c(b).cast("double")
    inf = F.lit(float("inf"))
    return (F.when(y != 0, x / y)
             .when(x.isNull() | y.isNull(), F.lit(None).cast("double"))
             .when(x > 0, inf).when(x < 0, -inf).otherwise(F.lit(float("nan"))))


def _divmod_parts(a, b) -> tuple[Column, Column]:
    """Floor quotient and remainder as Python computes them for floats.

    The remainder starts from the exact ``fmod`` (Spark's ``%`` on doubles), moves to the
    divisor's sign, and the quotient is (a - remainder) / b rounded to the nearest integer,
    so that 1 // 0.1 is 9 and 1 % 0.1 is 0.09999999999999995, as in Python and NumPy.
    """
    x, y = _c(a).cast("double"), _c(b).cast("double")
    m0 = x % y
    fix = (m0 != 0) & ((y < 0) != (m0 < 0))
    mod = F.when(fix, m0 + y).otherwise(m0)
    div = F.when(fix, (x - m0) / y - 1).otherwise((x - m0) / y)
    fl = F.floor(div).cast("double")
    quot = F.when(div - fl > 0.5, fl + 1).otherwise(fl)
    return quot, mod


def floor_div(a, b) -> Column:
    """Floor of a / b as a double; a nonzero a over 0 is a signed infinity and 0 // 0 is NaN."""
    y = _c(b).cast("double")
    quot, _ = _divmod_parts(a, b)
    return F.when(y == 0, true_divide(a, b)).otherwise(quot)


def floor_mod(a, b) -> Column:
    """Remainder with the divisor's sign, a - b * floor(a / b); NaN when b is 0."""
    x, y = _c(a).cast("double"), _c(b).cast("double")
    _, mod = _divmod_parts(a, b)
    return F.when(y == 0, F.when(x.isNotNull(), F.lit(float("nan")))).otherwise(mod)


def clip(col, lower=None, upper=None) -> Column:
    """Bound values to [lower, upper] (constants or columns); nulls stay null and a null bound is no bound."""
    c = _c(col)
    out = c
    if lower is not None:
        lo = _c(lower)
        out = F.when(lo.isNotNull() & (out < lo), lo).otherwise(out)
    if upper is not None:
        hi = _c(upper)
        out = F.when(hi.isNotNull() & (out > hi), hi).otherwise(out)
    return F.when(c.isNotNull(), out)


def round_half_even(col, decimals: int = 0) -> Column:
    """Round to ``decimals`` places, ties to the even neighbour."""
    return F.bround(_c(col), decimals)
