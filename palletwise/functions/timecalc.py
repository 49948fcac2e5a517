"""Time arithmetic on wall-clock (zone-less) timestamps and packed numeric dates.

All expressions are native Spark columns, so they stay inside whole-stage code generation and
give the same answer under any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from palletwise import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal; cast from text so no session zone is involved."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def interval_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both values are cut to the minute and subtracted, so 10:00:59 -> 10:01:00 is 1 and
    10:00:00 -> 10:00:59 is 0. Computed from calendar fields, hence independent of any time
    zone or daylight-saving change. NULL when either side is NULL; may be negative.
    """
    s, e = _c(start), _c(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * 1440 + (F.hour(e) - F.hour(s)).cast("long") * 60 + (F.minute(e) - F.minute(s)).cast("long")


def period_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next month."""
    first = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one wall-clock time to another, from calendar fields, so the session zone never matters."""
    a, b = _c(start), _c(end)
    second = lambda t: F.extract(F.lit("SECOND"), t).cast("double")
    return (F.datediff(b, a) * 86400 + (F.hour(b) - F.hour(a)) * 3600 + (F.minute(b) - F.minute(a)) * 60 + second(b) - second(a)).cast("double")


def in_period(ts: str | Column, year: int, month: int) -> Column:
    """``ts`` lies in the calendar month: a half-open range, so Parquet min/max pruning applies."""
    first, nxt = period_bounds(year, month)
    c = _c(ts)
    return (c >= ntz_literal(first)) & (c < ntz_literal(nxt))


def _packed6(packed: str | Column) -> Column:
    """A packed number as six digits, or NULL when it cannot be six digits."""
    p = _c(packed)
    return F.when((p >= 0) & (p <= 999999), F.lpad(p.cast("string"), 6, "0"))


def decode_packed_date(century: str | Column, packed: str | Column) -> Column:
    """Date from a century number and a packed ``YYMMDD`` integer; NULL when invalid.

    ``50102`` is read as ``050102``. The century must be 0-99.
    """
    cen = _c(century)
    digits = _packed6(packed)
    cen_txt = F.when((cen >= 0) & (cen <= 99), F.lpad(cen.cast("string"), 2, "0"))
    text = F.concat(cen_txt, digits.substr(1, 2), F.lit("-"), digits.substr(3, 2), F.lit("-"), digits.substr(5, 2))
    return text.try_cast("date")


def decode_packed_timestamp(packed_date: str | Column, packed_time: str | Column, century: int = 20) -> Column:
    """Wall-clock timestamp from a packed ``YYMMDD`` date (in the given century) and ``HHMMSS`` time.

    NULL when either part is NULL, the date is not a calendar date, or hour, minute or second is
    out of range (``240000`` and second 60 fail).
    """
    d = _packed6(packed_date)
    t = _c(packed_time)
    valid_time = (t >= 0) & (t <= 235959) & (t % 10000 < 6000) & (t % 100 < 60)
    clock = F.when(valid_time, F.lpad(t.cast("string"), 6, "0"))
    text = F.concat(
        F.lit(f"{century:02d}"), d.substr(1, 2), F.lit("-"), d.substr(3, 2), F.lit("-"), d.substr(5, 2),
        F.lit(" "), clock.substr(1, 2), F.lit(":"), clock.substr(3, 2), F.lit(":"), clock.substr(5, 2),
    )
    return text.try_cast("timestamp_ntz")


def convert_clock(ts: dt.datetime | str | Column, from_zone: str = config.SESSION_ZONE,
                  to_zone: str = config.STAMP_ZONE) -> Column:
    """Wall-clock time in ``from_zone`` shown as wall-clock time in ``to_zone``."""
    col = ntz_literal(ts) if isinstance(ts, dt.datetime) else _c(ts)
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), col)


def month_abbrev(d: str | Column) -> Column:
    """Three-letter English month name, e.g. ``Jan``."""
    return F.date_format(_c(d), "MMM")
