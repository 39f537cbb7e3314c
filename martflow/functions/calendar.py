"""UTC calendar fields of timestamps.

Timestamps are instants.  These expressions derive the UTC date, hour and
month from epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    seconds = _epoch_seconds(ts)
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) in UTC."""
    return (F.pmod(_epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour containing ``ts`` starts."""
    seconds = _epoch_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def month_start(date: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(date, "month")


def iso_day_of_week(date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.pmod(F.dayofweek(date) + 5, F.lit(7)) + 1).cast("int")


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal from an ISO string or a date."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
