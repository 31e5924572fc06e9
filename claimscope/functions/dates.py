"""Date and time helpers. All parsing and arithmetic use UTC, regardless of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_seconds,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from claimscope.functions.columns import ColumnOrName, as_column, null_if
from claimscope.functions.text import PADDING_PATTERN, extract_full_match

SECONDS_PER_DAY = 86_400

# Excel serial dates count days from 1899-12-30. These are 1970-01-01 and 9999-12-31.
UNIX_EPOCH_EXCEL_SERIAL = 25_569
MAX_EXCEL_SERIAL = 2_958_465

DAY_FIRST_PATTERN = r"(\d\d?)([-/])(\d\d?)\2(?!0000)(\d{4})( \d\d?:\d\d(?::\d\d)?)?"
YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"


def _as_utc(naive_timestamp: Column) -> Column:
    """Interpret a naive date or timestamp as UTC, with second precision; null if invalid."""
    since_epoch = naive_timestamp.try_cast("timestamp_ntz") - expr(
        "timestamp_ntz'1970-01-01'"
    )
    return timestamp_seconds(since_epoch.cast("bigint"))


def parse_day_first(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse 'd-M-yyyy' or 'd/M/yyyy' with an optional ' H:mm[:ss]'; null if invalid.

    `formats` lists fallback Spark datetime patterns, such as 'd.M.yyyy' or 'd-MMM-yy'.
    """
    # Validate and reorder the date in one regex pass. Non-matching text becomes "--".
    date_or_any_pattern = (
        rf"(?s)^(?:{PADDING_PATTERN}{DAY_FIRST_PATTERN}{PADDING_PATTERN}\z|.*)"
    )
    parsed = _as_utc(
        null_if(regexp_replace(text, date_or_any_pattern, "$4-$3-$1$5"), "--")
    )
    if not formats:
        return parsed
    utc_text = concat(trim(text), lit(" Z"))
    return coalesce(
        parsed, *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
    )


def from_excel_serial(serial: ColumnOrName) -> Column:
    """Parse an Excel serial date such as '45870.5', rounding half up to the nearest second."""
    days = extract_full_match(as_column(serial).cast("string"), r"\d++(?:\.\d++)?")
    days = days.try_cast("decimal(31,24)")
    seconds = (
        F.round(days * SECONDS_PER_DAY).cast("long")
        - UNIX_EPOCH_EXCEL_SERIAL * SECONDS_PER_DAY
    )
    return when(days <= MAX_EXCEL_SERIAL, timestamp_seconds(seconds))


def coerce_timestamp(value: ColumnOrName, sql_type: str = "string") -> Column:
    """Convert a `sql_type` column to a timestamp. Strings must be exactly 'yyyy-MM-dd[ HH:mm:ss]'."""
    value = as_column(value)
    if sql_type == "timestamp":
        return value
    return _as_utc(
        extract_full_match(value, YEAR_FIRST_PATTERN, padding="")
        if sql_type == "string"
        else value
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count whole 24-hour periods from `start` to `end`, so 23:00 to 01:00 the next day is 0."""
    return floor((unix_micros(end) - unix_micros(start)) / (SECONDS_PER_DAY * 1e6))
