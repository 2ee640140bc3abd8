"""String column functions with the semantics of Python's string methods, as Spark expressions.

Spark's built-ins differ in small ways: ``initcap`` capitalises only after spaces, ``trim``
removes only spaces, ``lpad`` truncates long values, and string positions start at 1. The
functions here close those gaps with native expressions (no Python UDF), so they stay in
whole-stage code generation. Every function returns null for a null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: Unicode white space and separators, and the
# ASCII file, group, record and unit separators.
WHITESPACE_CLASS = "[\\s\\p{Z}\\x1c-\\x1f\\x85]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _null_safe(c: Column, result: Column) -> Column:
    return F.when(c.isNotNull(), result)


def title(col) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case every other letter."""
    c = _c(col)
    chars = F.split(F.lower(c), "")
    # Each character beside the one before it (a space before the first).
    before = F.concat(F.array(F.lit(" ")), F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))))
    titled = F.zip_with(chars, before, lambda ch, prev: F.when(~prev.rlike("^\\p{L}$"), F.upper(ch)).otherwise(ch))
    return _null_safe(c, F.array_join(titled, ""))


def capitalize(col) -> Column:
    """First character upper case, the rest lower case."""
    c = _c(col)
    return _null_safe(c, F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30))))


def swapcase(col) -> Column:
    """Upper-case letters become lower case and the other way round."""
    c = _c(col)
    chars = F.split(c, "")
    swapped = F.transform(chars, lambda ch: F.when(ch.rlike("^\\p{Lu}$"), F.lower(ch))
                          .when(ch.rlike("^\\p{Ll}$"), F.upper(ch)).otherwise(ch))
    return _null_safe(c, F.array_join(swapped, ""))


def strip(col, chars: str | None = None, side: str = "both") -> Column:
    """Remove leading and/or trailing characters: white space by default, else any of ``chars``."""
    c = _c(col)
    if chars is None:
        cls = WHITESPACE_CLASS
    else:
        cls = "[" + "".join("\\" + ch if not ch.isalnum() else ch for ch in chars) + "]"
    pattern = {"both": f"^{cls}+|{cls}+$", "left": f"^{cls}+", "right": f"{cls}+$"}[side]
    return F.regexp_replace(c, pattern, "")


def find(col, sub: str) -> Column:
    """0-based position of the first ``sub``, or -1 when absent."""
    return F.locate(sub, _c(col)) - 1


def count_matches(col, pattern: str) -> Column:
    """Number of non-overlapping matches of a Java regular expression."""
    return F.regexp_count(_c(col), F.lit(pattern))


def extract_all(col, pattern: str, group: int = 0) -> Column:
    """Array of every match (or of one capture group) of ``pattern``, in order."""
    return F.regexp_extract_all(_c(col), F.lit(pattern), group)


def extract_first(col, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match, or null when nothing matches (``regexp_extract`` gives '')."""
    c = _c(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def delete_chars(col, chars: str) -> Column:
    """Remove every character listed in ``chars`` (a translation table mapping them to nothing)."""
    return F.translate(_c(col), chars, "")


_CLASSES = {
    "alpha": "^\\p{L}+$",
    "alnum": "^[\\p{L}\\p{N}]+$",
    "decimal": "^\\p{Nd}+$",
    "digit": "^\\p{Nd}+$",
    "numeric": "^\\p{N}+$",
    "space": f"^{WHITESPACE_CLASS}+$",
}


def is_class(col, kind: str) -> Column:
    """Character-class test of the whole, non-empty string.

    ``kind`` is one of alpha, alnum, decimal, digit, numeric, space, lower, upper or title,
    as Python's ``str.is*`` methods: lower and upper need at least one cased letter and no
    letter of the other case; title needs a cased letter and equals its own title case.
    """
    c = _c(col)
    if kind in _CLASSES:
        return c.rlike(_CLASSES[kind])
    if kind == "lower":
        return c.rlike("\\p{Ll}") & ~c.rlike("[\\p{Lu}\\p{Lt}]")
    if kind == "upper":
        return c.rlike("\\p{Lu}") & ~c.rlike("[\\p{Ll}\\p{Lt}]")
    if kind == "title":
        return c.rlike("[\\p{Lu}\\p{Ll}\\p{Lt}]") & (c == title(c))
    raise ValueError(f"unknown character class: {kind}")


def pad(col, width: int, side: str = "left", fillchar: str = " ") -> Column:
    """Pad to ``width`` characters on one side, leaving longer strings whole (``lpad`` would cut them)."""
    c = _c(col)
    padded = F.lpad(c, width, fillchar) if side == "left" else F.rpad(c, width, fillchar)
    return F.when(F.char_length(c) >= width, c).otherwise(padded)


def center(col, width: int, fillchar: str = " ") -> Column:
    """Centre in ``width`` characters; an odd margin puts the extra fill where Python's ``center`` does."""
    c = _c(col)
    margin = F.lit(width) - F.char_length(c)
    left = F.floor(margin / 2).cast("int") + (margin.bitwiseAND(F.lit(width)).bitwiseAND(F.lit(1)))
    right = margin - left
    body = F.concat(F.repeat(F.lit(fillchar), left), c, F.repeat(F.lit(fillchar), right))
    return F.when(margin <= 0, c).otherwise(body)


def zfill(col, width: int) -> Column:
    """Left-fill with zeros to ``width``, after a leading sign if there is one."""
    c = _c(col)
    signed = c.startswith("-") | c.startswith("+")
    with_sign = F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, 1 << 30), width - 1, "0"))
    return F.when(F.char_length(c) >= width, c).when(signed, with_sign).otherwise(F.lpad(c, width, "0"))


def element(col, i: int) -> Column:
    """Item ``i`` (0-based, negative from the end) of an array, or null when out of range."""
    return F.try_element_at(_c(col), F.lit(i + 1 if i >= 0 else i))


def char_at(col, i: int) -> Column:
    """Character ``i`` (0-based, negative from the end) of a string, or null when out of range."""
    c = _c(col)
    n = F.char_length(c)
    pos = F.lit(i) if i >= 0 else n + F.lit(i)
    return F.when((pos >= 0) & (pos < n), F.substring(c, pos + 1, F.lit(1)))
