"""Date parsing, truncation and bucketing. All functions are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.text import as_column

# The two date formats of the exports: year-month-day and month/day/year, with optional zero padding.
_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MONTH_FIRST_PATTERN = r"\d\d?/\d\d?/(?!0000)\d{4}"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_iso_date(text: Column | str) -> Column:
    """Parse a year-month-day date, returning null unless the entire string is a valid date.

    The format is checked first because a plain cast also accepts ``2025`` and ``2025-03-04 junk``.
    """
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_YEAR_FIRST_PATTERN}\z"), text.try_cast("date"))


def require_iso_date(text: Column | str) -> Column:
    """Like :func:`parse_iso_date`, but fail the query on an invalid non-null value."""
    text = as_column(text)
    error_message = F.concat(F.lit("Not a year-month-day date: "), text)
    return F.coalesce(
        parse_iso_date(text), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def normalize_date(text: Column | str) -> Column:
    """Parse a month/day/year or year-month-day date, returning null unless the entire string is a valid date."""
    text = as_column(text)
    # Moving the year to the front and casting is twice as fast as a regex replacement.
    year = F.substring_index(text, "/", -1)
    month_and_day = F.substring_index(text, "/", 2)
    reordered = F.concat_ws("-", year, F.replace(month_and_day, F.lit("/"), F.lit("-")))
    year_first = F.when(text.contains("/"), reordered).otherwise(text)
    return F.when(
        text.rlike(rf"\A(?:{_YEAR_FIRST_PATTERN}|{_MONTH_FIRST_PATTERN})\z"),
        year_first.try_cast("date"),
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def day_band(
    days: Column | str, labels_by_limit: Mapping[int, str], beyond: str, missing: str
) -> Column:
    """Bucket a day count using the inclusive upper limits in ``labels_by_limit`` and return its label."""
    days = as_column(days)
    label = F.when(days.isNull(), missing)
    for limit in sorted(labels_by_limit):
        label = label.when(days <= limit, labels_by_limit[limit])
    return label.otherwise(beyond)
