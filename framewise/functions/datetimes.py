"""Column functions for zone-free timestamps: epoch arithmetic, fields, flooring, durations.

Calendar work stays on ``timestamp_ntz`` so that the session time zone never changes a
result: epoch literals are parsed from text, and epoch arithmetic is built from day
numbers and clock fields rather than through zoned timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

# English day and month names, Monday first and January first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(text: str) -> Column:
    """A zone-free timestamp literal parsed from text."""
    return F.lit(text).cast("timestamp_ntz")


def to_micros(col) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp (or date).

    Built from the day number and the clock fields, which never consult the session time
    zone, so spans across daylight-saving changes stay exact.
    """
    c = _c(col).cast("timestamp_ntz")
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    secs = F.date_part(F.lit("SECOND"), c)
    return (days * F.lit(US_PER_DAY) + F.hour(c).cast("long") * F.lit(US_PER_HOUR)
            + F.minute(c).cast("long") * F.lit(US_PER_MINUTE) + (secs * F.lit(US_PER_SECOND)).cast("long"))


def from_micros(us) -> Column:
    """Zone-free timestamp from microseconds since the epoch (built from calendar parts)."""
    u = _c(us).cast("long")
    days = F.floor(u / F.lit(US_PER_DAY)).cast("long")
    rest = u - days * F.lit(US_PER_DAY)
    d = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    secs = (F.pmod(rest, F.lit(US_PER_MINUTE)) / F.lit(float(US_PER_SECOND))).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.floor(rest / F.lit(US_PER_HOUR)).cast("int"),
                                F.floor(F.pmod(rest, F.lit(US_PER_HOUR)) / F.lit(US_PER_MINUTE)).cast("int"), secs)


def clock_micros(col) -> Column:
    """Microseconds since midnight of the row's own day."""
    return F.pmod(to_micros(col), F.lit(US_PER_DAY))


def floor_micros(col, step_us: int, origin_us: Column | int = 0) -> Column:
    """Floor a timestamp onto a grid of ``step_us`` starting at ``origin_us``."""
    us = to_micros(col)
    o = origin_us if isinstance(origin_us, Column) else F.lit(origin_us)
    return from_micros(o + F.floor((us - o) / F.lit(step_us)).cast("long") * F.lit(step_us))


def weekday0(col) -> Column:
    """Day of week with Monday 0 … Sunday 6."""
    return F.weekday(_c(col))


def day_name(col) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), weekday0(col) + 1)


def month_name(col) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(_c(col)))


def parse_clock(text: str) -> int:
    """'HH:MM[:SS]' to microseconds since midnight."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return ((h * 60 + m) * 60 + s) * US_PER_SECOND


def between_clock(col, start: str, end: str) -> Column:
    """Clock time within [start, end], wrapping past midnight when start is later than end."""
    t = clock_micros(col)
    a, b = parse_clock(start), parse_clock(end)
    if a <= b:
        return (t >= F.lit(a)) & (t <= F.lit(b))
    return (t >= F.lit(a)) | (t <= F.lit(b))


def iso_duration(us_col) -> Column:
    """ISO-8601 duration text such as P3DT4H5M6S from a non-negative microsecond count."""
    us = _c(us_col)
    days = F.floor(us / F.lit(US_PER_DAY)).cast("long")
    rest = us - days * F.lit(US_PER_DAY)
    h = F.floor(rest / F.lit(US_PER_HOUR)).cast("long")
    m = F.floor((rest % F.lit(US_PER_HOUR)) / F.lit(US_PER_MINUTE)).cast("long")
    s_us = rest % F.lit(US_PER_MINUTE)
    secs = F.when(s_us % F.lit(US_PER_SECOND) == 0, (s_us / F.lit(US_PER_SECOND)).cast("long").cast("string")) \
            .otherwise(F.format_string("%.6f", s_us / F.lit(float(US_PER_SECOND))))
    return F.concat(F.lit("P"), days.cast("string"), F.lit("DT"), h.cast("string"), F.lit("H"),
                    m.cast("string"), F.lit("M"), secs, F.lit("S"))


def snap_micros(col, step_us: int, how: str = "floor") -> Column:
    """Floor, ceil or round a timestamp to a multiple of ``step_us`` since the epoch; ties round to even."""
    us = to_micros(col)
    step = F.lit(step_us)
    lo = F.floor(us / step).cast("long") * step
    if how == "floor":
        return from_micros(lo)
    hi = F.when(lo == us, lo).otherwise(lo + step)
    if how == "ceil":
        return from_micros(hi)
    if how != "round":
        raise ValueError("how is floor, ceil or round")
    rest = us - lo
    even_lo = F.pmod(F.floor(us / step).cast("long"), F.lit(2)) == 0
    near = (F.when(rest * 2 < step, lo).when(rest * 2 > step, lo + step)
             .otherwise(F.when(even_lo, lo).otherwise(lo + step)))
    return from_micros(near)


def period_bounds(col, freq: str) -> tuple[Column, Column]:
    """Start and end (last microsecond) of the period holding each timestamp.

    ``freq`` is H (hour), D (day), W (week ending Sunday), M (month), Q (quarter) or A
    (year). The end is the next period's start less one microsecond.
    """
    c = _c(col).cast("timestamp_ntz")
    d = F.to_date(c)
    if freq == "H":
        start = F.date_trunc("hour", c)
        nxt = from_micros(to_micros(start) + F.lit(US_PER_HOUR))
    elif freq == "D":
        start = F.to_date(c).cast("timestamp_ntz")
        nxt = F.date_add(d, 1).cast("timestamp_ntz")
    elif freq == "W":
        monday = F.date_sub(d, weekday0(d))
        start = monday.cast("timestamp_ntz")
        nxt = F.date_add(monday, 7).cast("timestamp_ntz")
    elif freq in ("M", "Q", "A"):
        unit, months = {"M": ("month", 1), "Q": ("quarter", 3), "A": ("year", 12)}[freq]
        first = F.trunc(d, unit)
        start = first.cast("timestamp_ntz")
        nxt = F.add_months(first, months).cast("timestamp_ntz")
    else:
        raise ValueError(f"unsupported period frequency: {freq}")
    return start, from_micros(to_micros(nxt) - F.lit(1))


def parse_timestamp(col, formats: list[str]) -> Column:
    """Zone-free timestamp from text, trying each Spark datetime pattern in turn; null if none fits.

    The text is read as a UTC instant and turned into microseconds, so the session time
    zone cannot move a wall time that falls in one of its daylight-saving gaps.
    """
    c = _c(col)
    tries = [F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z")) for fmt in formats]
    return from_micros(F.unix_micros(F.coalesce(*tries)))


#: Notations of a time in text: what it looks like, and its Spark datetime pattern; None stands for seconds since 1970-01-01.
TIME_NOTATIONS = {
    "iso": (r"\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}", "y-M-d H:m:s"),
    "day_first": (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "d/M/y H:m"),
    "month_name": (r"[A-Za-z]{3} \d{1,2}, \d{4} \d{1,2}:\d{2} ?[AaPp][Mm]", "MMM d, y h:m a"),
    "epoch": (r"-?\d+", None),
}


def parse_mixed_timestamp(col, notations: Sequence[str] = tuple(TIME_NOTATIONS)) -> tuple[Column, Column]:
    """(time, notation) of text in any of several notations; both are null if it is in none or names no real time.

    The form of each row's text decides its notation, so only one parser runs per row.
    """
    c = F.trim(_c(col))
    time = name = F.lit(None)
    for notation in reversed(notations):
        form, pattern = TIME_NOTATIONS[notation]
        text = F.regexp_replace(F.regexp_replace(c, r"(\d)T(\d)", "$1 $2"), r" ?([AaPp][Mm])$", " $1") if pattern else c
        value = parse_timestamp(text, [pattern]) if pattern else from_micros(c.try_cast("long") * F.lit(US_PER_SECOND))
        fits = c.rlike(f"^{form}$")
        time, name = F.when(fits, value).otherwise(time), F.when(fits, F.lit(notation)).otherwise(name)
    return time, F.when(time.isNotNull(), name)


def parse_signed_duration(col) -> Column:
    """Whole seconds from '67:15:45' (hours may pass 24) or '2 days 19 hours 15 minutes 45 seconds', each with an optional leading minus.

    Any of the four units may be left out, but not all; other text gives null.
    """
    c = F.trim(F.lower(_c(col)))
    clock = r"^-?(\d+):([0-5]\d):([0-5]\d)$"
    units = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}
    spelled = r"^-?(?=\d)" + r" ?".join(rf"(?:(\d+) {unit}s?)?" for unit in units) + "$"

    def total(pattern: str, scales) -> Column:
        parts = [F.coalesce(F.regexp_extract(c, pattern, i).try_cast("long"), F.lit(0)) * F.lit(scale) for i, scale in enumerate(scales, 1)]
        return sum(parts[1:], parts[0])

    size = F.when(c.rlike(clock), total(clock, (3600, 60, 1))).when(c.rlike(spelled), total(spelled, units.values()))
    return F.when(c.startswith("-"), -size).otherwise(size)


def timestamp_from_epoch(col, unit: str = "s") -> Column:
    """Zone-free timestamp from a number of s, ms or us since 1970-01-01."""
    scale = {"s": US_PER_SECOND, "ms": 1000, "us": 1}[unit]
    return from_micros(F.round(_c(col).cast("double") * F.lit(scale)).cast("long"))


_UNIT_US = {"d": US_PER_DAY, "day": US_PER_DAY, "days": US_PER_DAY,
            "h": US_PER_HOUR, "hour": US_PER_HOUR, "hours": US_PER_HOUR,
            "m": US_PER_MINUTE, "min": US_PER_MINUTE, "minute": US_PER_MINUTE, "minutes": US_PER_MINUTE,
            "s": US_PER_SECOND, "sec": US_PER_SECOND, "second": US_PER_SECOND, "seconds": US_PER_SECOND,
            "ms": 1000, "us": 1}


def parse_duration(col) -> Column:
    """Microseconds from duration text: '3 days 04:05:06.5', '04:05:06', '-1 days', '90min', '1.5h'.

    Returns null for text in neither form.
    """
    c = F.trim(F.lower(_c(col)))
    clock = "^(?:(-?[0-9]+) days?)?\\s*(?:([0-9]+):([0-9]{2}):([0-9]{2}(?:\\.[0-9]+)?))?$"
    day_part = F.coalesce(F.regexp_extract(c, clock, 1).try_cast("long"), F.lit(0))
    h = F.coalesce(F.regexp_extract(c, clock, 2).try_cast("long"), F.lit(0))
    m = F.coalesce(F.regexp_extract(c, clock, 3).try_cast("long"), F.lit(0))
    s = F.coalesce(F.regexp_extract(c, clock, 4).try_cast("decimal(18,6)"), F.lit(0))
    clock_us = (day_part * F.lit(US_PER_DAY) + h * F.lit(US_PER_HOUR) + m * F.lit(US_PER_MINUTE)
                + (s * F.lit(US_PER_SECOND)).cast("long"))
    unit_pat = "^(-?[0-9]+(?:\\.[0-9]+)?)\\s*(" + "|".join(sorted(_UNIT_US, key=len, reverse=True)) + ")$"
    amount = F.regexp_extract(c, unit_pat, 1).try_cast("decimal(24,6)")
    unit = F.regexp_extract(c, unit_pat, 2)
    per = F.create_map(*[x for k, v in _UNIT_US.items() for x in (F.lit(k), F.lit(v))])
    unit_us = F.round(amount * F.element_at(per, unit)).cast("long")
    return (F.when(c.rlike(clock) & (F.length(c) > 0), clock_us)
             .when(c.rlike(unit_pat), unit_us))


def convert_zone(col, from_tz, to_tz) -> Column:
    """Wall time in ``from_tz`` to the same instant's wall time in ``to_tz`` (names or columns)."""
    src = F.lit(from_tz) if isinstance(from_tz, str) else from_tz
    dst = F.lit(to_tz) if isinstance(to_tz, str) else to_tz
    return F.convert_timezone(src, dst, _c(col).cast("timestamp_ntz"))


def add_relative(col, years: int = 0, months: int = 0, days: int = 0, hours: int = 0, minutes: int = 0,
                 seconds: float = 0) -> Column:
    """Add calendar amounts (years and months clip to the month's last day) and then clock amounts."""
    c = _c(col).cast("timestamp_ntz")
    shifted_day = F.date_add(F.add_months(F.to_date(c), 12 * years + months), days)
    clock = clock_micros(c)
    delta = hours * US_PER_HOUR + minutes * US_PER_MINUTE + round(seconds * US_PER_SECOND)
    return from_micros(to_micros(shifted_day) + clock + F.lit(delta))
