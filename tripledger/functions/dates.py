"""Date and time expressions and the report range rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.schemas import DEFAULT_AS_OF, DEFAULT_NOW, DEFAULT_RANGE_DAYS

DateLike = dt.date | str | None
TimestampLike = dt.datetime | str | None


def as_date(value: DateLike, default: dt.date | None = None) -> dt.date | None:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: TimestampLike, default: dt.datetime | None = None) -> dt.datetime | None:
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def resolve_as_of(as_of: DateLike) -> dt.date:
    return as_date(as_of, DEFAULT_AS_OF)


def resolve_now(now: TimestampLike) -> dt.datetime:
    return as_timestamp(now, DEFAULT_NOW)


def resolve_range(start: DateLike, end: DateLike, as_of: DateLike) -> tuple[dt.date, dt.date]:
    """Inclusive report bounds: default as_of - 30 days .. as_of; reversed bounds are swapped."""
    day = resolve_as_of(as_of)
    lo = as_date(start, day - dt.timedelta(days=DEFAULT_RANGE_DAYS))
    hi = as_date(end, day)
    if lo > hi:
        lo, hi = hi, lo
    return lo, hi


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp_ntz literal built from text, so no time zone takes part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    """First day of the value's calendar month; a cheap date to group by before formatting."""
    return F.trunc(c, "month")


def month_text(c: Column) -> Column:
    """The calendar month as yyyy-MM."""
    return F.date_format(c, "yyyy-MM")


def month_label(c: Column) -> Column:
    """English short month and year, e.g. 'Nov 2025'."""
    return F.date_format(c, "MMM yyyy")


def long_date(c: Column) -> Column:
    """'November 6, 2025'."""
    return F.date_format(c, "MMMM d, yyyy")


def short_date(c: Column) -> Column:
    """'Nov 6, 2025'."""
    return F.date_format(c, "MMM d, yyyy")


def feed_time(c: Column) -> Column:
    """'Mar 5, 09:07', the activity feed's time label. Built from the stored wall-clock fields
    of a timestamp without time zone, so the session time zone cannot shift it."""
    hour = F.lpad(F.hour(c).cast("string"), 2, "0")
    minute = F.lpad(F.minute(c).cast("string"), 2, "0")
    return F.concat(F.date_format(F.to_date(c), "MMM d"), F.lit(", "), hour, F.lit(":"), minute)


# A real calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: Column) -> Column:
    """The text as a date when it is a real yyyy-MM-dd date, NULL otherwise."""
    return F.when(F.coalesce(c.rlike(ISO_DATE), F.lit(False)), F.try_to_date(c, "yyyy-MM-dd"))
