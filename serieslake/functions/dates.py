"""Calendar arithmetic using integer month and day counts."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DATE = date(9999, 12, 31)

_WEEKDAYS_PER_WEEK = 5


def month_no(date_col: Column | str) -> Column:
    """Return a date's month index, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def date_to_month_no(value: date) -> int:
    """Return the ``month_no`` of a Python date."""
    return value.year * 12 + value.month - 1


def month_start(month_index: Column | str = "month_no") -> Column:
    """Return the first day of the month with the given ``month_no``."""
    epoch = date(1970, 1, 1)
    month_index = F.col(month_index) if isinstance(month_index, str) else month_index
    return F.add_months(date_literal(epoch), month_index - date_to_month_no(epoch))


def is_weekday(date_col: Column | str) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return F.weekday(date_col) < _WEEKDAYS_PER_WEEK


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""

    def weekdays_since_monday(date_col: Column) -> Column:
        return F.least(F.weekday(date_col), F.lit(_WEEKDAYS_PER_WEEK))

    weeks = F.floor((F.datediff(end_date, start_date) + F.weekday(start_date)) / 7)
    return (
        _WEEKDAYS_PER_WEEK * weeks
        + weekdays_since_monday(end_date)
        - weekdays_since_monday(start_date)
    )


def date_literal(value: date) -> Column:
    """Create a date literal without any time zone conversion between Python and the JVM."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def is_within(moment: str, since: datetime, until: datetime) -> Column:
    """Check whether a ``timestamp_ntz`` column is in the half-open interval ``[since, until)``."""
    return (F.col(moment) >= timestamp_ntz_literal(since)) & (
        F.col(moment) < timestamp_ntz_literal(until)
    )


def minute_no(moment: Column | str) -> Column:
    """Return the sequential minute index of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MINUTE", timestamp_ntz_literal(date.min), moment)


def end_date_or_max(end_date: Column | str) -> Column:
    """Return the end date, or ``MAX_DATE`` if it is null (open-ended)."""
    return F.coalesce(end_date, date_literal(MAX_DATE))
