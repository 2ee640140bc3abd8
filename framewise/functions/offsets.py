"""Calendar offsets as column expressions: business days and hours, anchored dates, fiscal years.

Every anchored frequency is described by two expressions: ``floor_index(d)``, the number of
the last anchor on or before a date, and ``anchor(k)``, the date of anchor number k. Shifts,
rolls and on-offset tests all follow from that pair, so they agree with each other by
construction. Everything is computed per row on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.functions.datetimes import US_PER_SECOND, from_micros, parse_clock, to_micros

MONDAY_EPOCH = "1970-01-05"  # a Monday
WEEKDAY_NUMBERS = {"MON": 0, "TUE": 1, "WED": 2, "THU": 3, "FRI": 4, "SAT": 5, "SUN": 6}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _days_from_monday(d: Column) -> Column:
    return F.datediff(d, F.lit(MONDAY_EPOCH).cast("date"))


def _fdiv(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def weekdays_before(d: Column) -> Column:
    """Number of weekdays (Mon-Fri) from the epoch Monday up to but excluding ``d``; weekend dates count as the next Monday."""
    days = _days_from_monday(d)
    return _fdiv(days, 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def weekday_date(k: Column) -> Column:
    """The k-th weekday after the epoch Monday (k = 0 is that Monday)."""
    return F.date_add(F.lit(MONDAY_EPOCH).cast("date"), (_fdiv(k, 5) * 7 + F.pmod(k, F.lit(5))).cast("int"))


def add_business_days(date_col, n: int) -> Column:
    """Add ``n`` weekdays. Weekend dates first roll back to Friday (n > 0) or on to Monday (n <= 0)."""
    d = _c(date_col)
    days = _days_from_monday(d)
    wd = F.pmod(days, F.lit(7))
    base = _fdiv(days, 7) * 5
    on_weekday = base + wd
    rolled = (base + 4) if n > 0 else (base + 5)
    k = F.when(wd < 5, on_weekday).otherwise(rolled)
    return weekday_date(k + F.lit(n))


def add_business_hours(ts_col, n_hours: float, start: str = "09:00", end: str = "17:00") -> Column:
    """Add working hours within [start, end) on weekdays.

    Timestamps map to cumulative working time (weekdays before the day × working day length,
    plus the clamped clock time on a weekday), so a time outside working hours counts from
    the next working start. The sum maps back; a result landing exactly on a day's end stays
    at that end rather than the next day's start.
    """
    if n_hours < 0:
        raise ValueError("negative working hours are not supported")
    s_us, e_us = parse_clock(start), parse_clock(end)
    length = e_us - s_us
    ts = _c(ts_col)
    day = F.to_date(ts)
    us = to_micros(ts)
    clock = us - to_micros(day)
    wd = F.pmod(_days_from_monday(day), F.lit(7))
    within = F.when(wd < 5, F.least(F.greatest(clock - F.lit(s_us), F.lit(0)), F.lit(length))).otherwise(F.lit(0))
    worked = weekdays_before(day) * F.lit(length) + within
    target = worked + F.lit(int(round(n_hours * 3600 * US_PER_SECOND)))
    k = _fdiv(target, length)
    r = target - k * F.lit(length)
    at_end = (r == 0) & F.lit(n_hours > 0)
    k2 = F.when(at_end, k - 1).otherwise(k)
    r2 = F.when(at_end, F.lit(length)).otherwise(r)
    out_day = weekday_date(k2)
    return from_micros(to_micros(out_day) + F.lit(s_us) + r2)


# ---------------------------------------------------------------- anchored frequencies

def _month_start(k: Column) -> Column:
    return F.make_date((_fdiv(k, 12)).cast("int"), (F.pmod(k, F.lit(12)) + 1).cast("int"), F.lit(1))


def _last_weekday(d: Column) -> Column:
    """The last weekday on or before ``d``."""
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)


def _first_weekday(d: Column) -> Column:
    """The first weekday on or after ``d``."""
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def _month_index(d: Column) -> Column:
    return F.year(d).cast("long") * 12 + F.month(d) - 1


def anchor_pair(freq: str):
    """(floor_index, anchor) functions for an anchored frequency name."""
    f = freq.upper()
    if f.startswith("W-"):
        wd = WEEKDAY_NUMBERS[f[2:]]
        origin = F.date_add(F.lit(MONDAY_EPOCH).cast("date"), wd)

        def floor_w(d):
            return _fdiv(F.datediff(d, origin), 7)

        def anchor_w(k):
            return F.date_add(origin, (k * 7).cast("int"))
        return floor_w, anchor_w
    if f == "MS":
        return _month_index, _month_start
    if f in ("M", "ME"):
        def anchor_m(k):
            return F.last_day(_month_start(k))
        return (lambda d: F.when(d == F.last_day(d), _month_index(d)).otherwise(_month_index(d) - 1)), anchor_m
    if f == "BMS":
        def anchor_bms(k):
            return _first_weekday(_month_start(k))
        return (lambda d: F.when(d >= anchor_bms(_month_index(d)), _month_index(d)).otherwise(_month_index(d) - 1)), anchor_bms
    if f in ("BM", "BME"):
        def anchor_bm(k):
            return _last_weekday(F.last_day(_month_start(k)))
        return (lambda d: F.when(d >= anchor_bm(_month_index(d)), _month_index(d)).otherwise(_month_index(d) - 1)), anchor_bm
    if f == "SMS":
        def anchor_sms(k):
            return F.date_add(_month_start(_fdiv(k, 2)), (F.pmod(k, F.lit(2)) * 14).cast("int"))
        return (lambda d: _month_index(d) * 2 + F.when(F.dayofmonth(d) >= 15, 1).otherwise(0)), anchor_sms
    if f in ("QS", "QS-JAN"):
        def anchor_qs(k):
            return _month_start(k * 3)
        return (lambda d: _fdiv(_month_index(d), 3)), anchor_qs
    if f in ("Q", "QE", "Q-DEC"):
        def anchor_q(k):
            return F.last_day(_month_start(k * 3 + 2))
        return (lambda d: F.when(d == anchor_q(_fdiv(_month_index(d), 3)), _fdiv(_month_index(d), 3))
                .otherwise(_fdiv(_month_index(d), 3) - 1)), anchor_q
    if f in ("BQ", "BQE", "BQ-DEC"):
        def anchor_bq(k):
            return _last_weekday(F.last_day(_month_start(k * 3 + 2)))
        return (lambda d: F.when(d >= anchor_bq(_fdiv(_month_index(d), 3)), _fdiv(_month_index(d), 3))
                .otherwise(_fdiv(_month_index(d), 3) - 1)), anchor_bq
    if f in ("AS", "YS", "AS-JAN", "YS-JAN"):
        def anchor_as(k):
            return F.make_date(k.cast("int"), F.lit(1), F.lit(1))
        return (lambda d: F.year(d).cast("long")), anchor_as
    if f in ("A", "Y", "YE", "A-DEC"):
        def anchor_a(k):
            return F.make_date(k.cast("int"), F.lit(12), F.lit(31))
        return (lambda d: F.when((F.month(d) == 12) & (F.dayofmonth(d) == 31), F.year(d).cast("long"))
                .otherwise(F.year(d).cast("long") - 1)), anchor_a
    if f in ("BA", "BY", "BYE", "BA-DEC"):
        def anchor_ba(k):
            return _last_weekday(F.make_date(k.cast("int"), F.lit(12), F.lit(31)))
        return (lambda d: F.when(d >= anchor_ba(F.year(d).cast("long")), F.year(d).cast("long"))
                .otherwise(F.year(d).cast("long") - 1)), anchor_ba
    raise ValueError(f"unknown anchored frequency {freq!r}")


def anchored_columns(date_col, freq: str, n: int = 1) -> dict[str, Column]:
    """Shift by ``n`` anchors, roll forward, roll back and test for an anchor.

    From a date on an anchor a shift moves n anchors; from an off-anchor date, reaching the
    first anchor in the direction of travel counts as one step. n = 0 rolls forward.
    """
    d = _c(date_col)
    floor_index, anchor = anchor_pair(freq)
    k = floor_index(d)
    on = anchor(k) == d
    fwd = F.when(on, d).otherwise(anchor(k + 1))
    if n > 0:
        shifted = anchor(k + n)
    elif n < 0:
        shifted = F.when(on, anchor(k + n)).otherwise(anchor(k + n + 1))
    else:
        shifted = fwd
    return {"shifted": shifted, "roll_forward": fwd, "roll_back": anchor(k), "on_offset": on}


# ---------------------------------------------------------------- 52/53-week fiscal years

def fiscal_year_end(year: Column, weekday: int, month: int, variation: str) -> Column:
    """The fiscal year end in calendar ``year``: the last, or the nearest, given weekday to the month's last day."""
    last = F.last_day(F.make_date(year.cast("int"), F.lit(month), F.lit(1)))
    back = F.pmod(F.weekday(last) - F.lit(weekday), F.lit(7))
    last_such = F.date_sub(last, back.cast("int"))
    if variation == "last":
        return last_such
    if variation == "nearest":
        return F.when(back <= 3, last_such).otherwise(F.date_add(last_such, 7))
    raise ValueError(f"unknown variation {variation!r}")


def fiscal_columns(date_col, weekday: int = 5, starting_month: int = 12, variation: str = "nearest",
                   qtr_with_extra_week: int = 4) -> dict[str, Column]:
    """Fiscal year (named by its end's calendar year), quarter, year end and weeks in the year."""
    d = _c(date_col)
    y = F.year(d)
    prev_end, this_end = (fiscal_year_end(y + o, weekday, starting_month, variation) for o in (-1, 0))
    fy = F.when(d <= prev_end, y - 1).when(d <= this_end, y).otherwise(y + 1)
    end = fiscal_year_end(fy, weekday, starting_month, variation)
    start_prev = fiscal_year_end(fy - 1, weekday, starting_month, variation)
    weeks = (F.datediff(end, start_prev) / 7).cast("int")
    week = _fdiv(F.datediff(d, start_prev) - 1, 7)
    bounds = []
    total = 0
    for q in range(1, 5):
        total += 13
        extra = F.when((weeks == 53) & F.lit(q >= qtr_with_extra_week), 1).otherwise(0)
        bounds.append(F.lit(total) + extra)
    quarter = (F.when(week < bounds[0], 1).when(week < bounds[1], 2).when(week < bounds[2], 3).otherwise(4))
    return {"fiscal_year": F.year(end).cast("int"), "fiscal_quarter": quarter.cast("int"), "year_end": end,
            "weeks_in_year": weeks}
