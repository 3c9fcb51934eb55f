"""Parse source date and number strings into typed values.

Malformed input returns null regardless of the session's ANSI and parser settings. Each cast is
guarded by a regex because Spark's casts also accept padded dates, hexadecimal floats and the like.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_FORMAT = "dd/MM/yyyy"

_DAY_FIRST_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SHORT_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}|\d\d)\z"
_TIME_SUFFIX_PATTERN = r" \d\d:\d\d\z"

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[dDfF]?+"
_NON_FINITE_PATTERN = r"(?i:[+-]?inf(?:inity)?|nan)"
_NUMBER_PATTERN = rf"^\s*+(?:{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN})\s*+\z"
_COMMA_DECIMAL_PATTERN = r"^[+-]?(?:\d++|\d{1,3}(?:\.\d{3})++),\d++\z"


def parse_date(text: Column) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date. Return null for other formats and invalid dates."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for invalid input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(day: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``, matching the source."""
    return F.date_format(day.cast("timestamp_ntz"), DAY_FIRST_FORMAT)


def is_integer(text: Column) -> Column:
    """Check whether a string contains only digits with an optional leading sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether a string is a dot-decimal number, NaN or infinity, ignoring padding."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, including NaN and infinities. Return null for invalid input."""
    return F.when(is_number(text), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, returning null for null input.

    A single comparison covers both cases because Spark orders NaN above infinity.
    """
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def parse_date_leniently(text: Column) -> Column:
    """Parse ISO and day-first dates, allowing padding and a trailing time.

    Day-first dates may be abbreviated. Two-digit years are interpreted as 20xx.
    """
    trimmed = F.regexp_replace(F.trim(text), _TIME_SUFFIX_PATTERN, "")
    day, month, year = (
        F.regexp_extract(trimmed, _SHORT_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    reordered = F.concat_ws("-", F.lpad(year, 4, "20"), month, day)
    short_date = F.when(trimmed.rlike(_SHORT_DATE_PATTERN), reordered.try_cast("date"))
    return F.coalesce(short_date, parse_iso_date(trimmed))


def parse_number_leniently(text: Column) -> Column:
    """Parse a finite number that uses a decimal point or a decimal comma (``1.234,5``)."""
    trimmed = F.trim(text)
    comma_value = F.when(
        trimmed.rlike(_COMMA_DECIMAL_PATTERN),
        F.translate(trimmed, ",.", ".").try_cast("double"),
    )
    return finite_or_null(F.coalesce(parse_number(text), comma_value))
