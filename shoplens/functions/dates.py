"""Clock-free date helpers: every job takes its clock as a parameter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Normalise a run time given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: str | dt.datetime | dt.date) -> dt.date:
    """Normalise a run date given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def whole_seconds(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A run time cut to whole seconds, as window bounds are."""
    return as_timestamp(value).replace(microsecond=0)


def lit_ts(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, parsed from text so no time zone applies."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def lit_date(value: str | dt.datetime | dt.date) -> Column:
    """A ``DATE`` literal."""
    return F.lit(as_date(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a date by calendar months, clamping to the end of the month."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


LOOKBACK_MODES = ("months", "months_ts", "days")


def lookback_filter(date_col: Column, as_of, mode: str = "months", months: int = 3,
                    days: int = 90) -> Column:
    """Keep rows at or after a cutoff derived from ``as_of``, with no upper bound.

    ``months``: date(as_of) minus calendar months, clamped to month end.
    ``months_ts``: the date at midnight compared with the timestamp as_of minus
    months, which drops the boundary day unless as_of is midnight.
    ``days``: date(as_of) minus a number of days.
    The cutoff is a literal, so the predicate reaches the parquet scan.
    """
    ts = as_timestamp(as_of)
    if mode == "months":
        return date_col >= F.lit(add_months(ts.date(), -months))
    if mode == "days":
        return date_col >= F.lit(ts.date() - dt.timedelta(days=days))
    if mode == "months_ts":
        shifted = add_months(ts.date(), -months)
        # A date at midnight is >= (shifted, time of as_of) exactly when it is on
        # or after the first whole day not before that instant.
        first_day = shifted if ts.time() == dt.time(0) else shifted + dt.timedelta(days=1)
        return date_col >= F.lit(first_day)
    raise ValueError(f"mode must be one of {LOOKBACK_MODES}")


def minute_index(ts_col: Column) -> Column:
    """Whole minutes since the epoch of a ``TIMESTAMP_NTZ`` (its minute, truncated).

    Built from the date and the clock fields, so it does not depend on the
    session time zone.
    """
    return (F.unix_date(F.to_date(ts_col)).cast("long") * F.lit(1440)
            + F.hour(ts_col) * F.lit(60) + F.minute(ts_col))
