"""Date and time expressions. All times are timezone-naive wall-clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def days_in_month(date: ColumnOrName) -> Column:
    return F.dayofmonth(F.last_day(date))


def day_span(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1


def seconds_of_day(time: ColumnOrName) -> Column:
    """Parse a strict HH:mm:ss string to seconds since midnight, or null if it is invalid."""
    time = as_column(time)
    hours, minutes, seconds = (
        time.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(time.rlike(TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp or a date (taken as midnight), returning a `timestamp_ntz`."""
    return as_column(timestamp).cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def weekday_name(date: ColumnOrName) -> Column:
    return F.date_format(date, "EEEE")


def quarter_label(date: ColumnOrName) -> Column:
    """Format a date as its calendar quarter, e.g. '2020-Q3'."""
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def quarter_number(date: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(date) * 4 + F.quarter(date)


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
