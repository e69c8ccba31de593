"""Timezone-naive date and month expressions. No result depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    floor,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract,
    substring,
    timestamp_diff,
    to_json,
    trunc,
)

from profitloom.functions import ColumnOrName, as_column
from profitloom.functions.text import WHITESPACE_PATTERN, strip

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"


def extract_iso_date(text: ColumnOrName) -> Column:
    """Return the stripped text if it matches ``YYYY-MM-DD[ HH:MM:SS]``, else an empty string."""
    return regexp_extract(
        text,
        rf"\A{WHITESPACE_PATTERN}*+({_ISO_DATE_PATTERN}){WHITESPACE_PATTERN}*+\z",
        1,
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time; a plain cast would also accept ``2024-09``."""
    return extract_iso_date(text).try_cast("timestamp_ntz")


def try_parse_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, returning null if it doesn't match.

    Uses the JSON parser because ``try_to_timestamp`` applies the session time zone and
    ``to_timestamp_ntz`` fails on invalid input in ANSI mode.
    """
    json_array = to_json(array(strip(text)))
    return get(
        from_json(json_array, "array<timestamp_ntz>", {"timestampNTZFormat": pattern}),
        0,
    )


def start_of_day(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(moment: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(moment).cast("date")


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(day_of(moment), "week")


def month_prefix(text: ColumnOrName) -> Column:
    """Return the first seven characters, which are ``YYYY-MM`` for an ISO date string."""
    return substring(text, 1, 7)


def month_key(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return month_prefix(day_of(moment).cast("string"))


def is_calendar_month(key: ColumnOrName) -> Column:
    """Check whether a string is a valid ``YYYY-MM`` month."""
    return as_column(key).rlike(r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])\z")


def month_index(key: ColumnOrName) -> Column:
    """Convert a ``YYYY-MM`` key to an integer index in which consecutive months differ by one."""
    return (
        substring(key, 1, 4).try_cast("int") * 12
        + substring(key, 6, 2).try_cast("int")
        - 1
    )


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a `month_index` back to its ``YYYY-MM`` key."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between timestamps; ``datediff`` would count date boundaries."""
    return timestamp_diff("DAY", start, end)
