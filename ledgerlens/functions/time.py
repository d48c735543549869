"""Calendar arithmetic on zone-less timestamps.

Differences count *boundaries crossed*, not elapsed time: 23:59 -> 00:01 is
one hour and one day.  Boundary numbers are derived from the date and the
hour/minute fields, so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value) -> dt.datetime:
    """Parse a cut or clock given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A timestamp_ntz literal."""
    return F.lit(as_datetime(value)).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(c) -> Column:
    """Days since 1970-01-01 of the calendar date of ``c``."""
    return F.unix_date(F.to_date(_col(c))).cast("long")


def hour_number(c) -> Column:
    c = _col(c)
    return day_number(c) * 24 + F.hour(c)


def minute_number(c) -> Column:
    c = _col(c)
    return hour_number(c) * 60 + F.minute(c)


def days_between(start, end) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end``."""
    return day_number(end) - day_number(start)


def hours_between(start, end) -> Column:
    return hour_number(end) - hour_number(start)


def minutes_between(start, end) -> Column:
    return minute_number(end) - minute_number(start)


def years_between(start, end) -> Column:
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def weekday_name(c) -> Column:
    """Full English weekday name, independent of locale settings."""
    names = F.array(*[F.lit(n) for n in (
        "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.element_at(names, F.dayofweek(_col(c))))


def age_window(ts: str, cut, lo: int, hi: int, inclusive_cut: bool = True) -> Column:
    """Rows whose calendar age (days from date(ts) to date(cut)) is in lo..hi.

    Emitted as a plain timestamp range so Parquet predicate pushdown applies.
    With ``inclusive_cut`` the row must also satisfy ts <= cut.
    """
    cut = as_datetime(cut)
    day0 = dt.datetime(cut.year, cut.month, cut.day)
    lower = day0 - dt.timedelta(days=hi)
    upper = day0 - dt.timedelta(days=lo) + dt.timedelta(days=1)
    cond = (F.col(ts) >= ts_lit(lower)) & (F.col(ts) < ts_lit(upper))
    if inclusive_cut:
        cond = cond & (F.col(ts) <= ts_lit(cut))
    return cond


def days_after_window(ts: str, anchor, lo: int, hi: int) -> Column:
    """Rows whose calendar date is lo..hi days after the date of a literal anchor."""
    anchor = as_datetime(anchor)
    day0 = dt.datetime(anchor.year, anchor.month, anchor.day)
    lower = day0 + dt.timedelta(days=lo)
    upper = day0 + dt.timedelta(days=hi + 1)
    return (F.col(ts) >= ts_lit(lower)) & (F.col(ts) < ts_lit(upper))


def up_to(ts: str, cut) -> Column:
    return F.col(ts) <= ts_lit(cut)
