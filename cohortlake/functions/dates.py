"""Parsing of the mixed date formats in POS exports, and date arithmetic on timezone-naive timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    extract,
    find_in_set,
    instr,
    left,
    lit,
    lpad,
    substring,
    substring_index,
    trunc,
    upper,
    weekofyear,
    when,
)

from cohortlake.functions.text import trim_whitespace, extract_trimmed

# Placeholders that spreadsheet and dataframe tools write for missing values.
BLANK_VALUES = ("", "nan", "None")

# If more than this percentage of a date column's populated values fail to parse, its format has probably changed.
MAX_PARSE_FAILURE_PCT = 5

# Supported formats: 2025-03-09 14:05:59 and 9 Mar 2025 14:05 (time optional); spreadsheet serial dates 2 to 99998.
_ISO_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"
_NAMED_MONTH_PATTERN = r"\d\d? \w\w\w (?!0000)\d\d\d\d(?: \d\d:\d\d)?"
_SERIAL_PATTERN = r"(?!99999|0*[01]\b)\d{1,5}(?:\.0*)?"
_SERIAL_EPOCH = date(1899, 12, 30)
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def parse_time(cell: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null for blanks, invalid dates and unknown formats.

    A single regex matches the supported formats, which are then normalized to ISO strings and cast. A plain cast
    is too lenient (it accepts ``2025-07``), and pattern parsers throw on every mismatch and use the session time zone.
    """
    text = extract_trimmed(
        cell, f"({_NAMED_MONTH_PATTERN}|{_ISO_PATTERN}|{_SERIAL_PATTERN})"
    )
    space_pos = instr(text, " ")
    iso_text = (
        when((space_pos == 2) | (space_pos == 3), _named_month_to_iso(text, space_pos))
        .when(text.contains("-"), text)
        .when(text != "", _serial_to_iso(text))
    )
    return iso_text.try_cast("timestamp_ntz")


def _named_month_to_iso(text: Column, space_pos: Column) -> Column:
    """Convert a date like ``9 Mar 2025`` to an ISO string.

    ``space_pos`` is the position of the space after the day. An unknown month becomes 0, which the cast rejects.
    """
    month = find_in_set(upper(substring(text, space_pos + 1, 3)), lit(_MONTHS))
    year = substring(text, space_pos + 5, 4)
    day_and_space = left(text, space_pos)
    time = substring(text, space_pos + 10, 5)
    return concat(year, lit("-"), month, lit("-"), day_and_space, time)


def _serial_to_iso(text: Column) -> Column:
    return date_add(
        lit(_SERIAL_EPOCH.isoformat()), substring_index(text, ".", 1).try_cast("int")
    ).cast("string")


def detect_time_format(cell: Column, parsed: Column) -> Column:
    """Return the name of a raw value's timestamp format, given its ``parse_time`` result."""
    text = trim_whitespace(cell)
    precision = when(text.contains(":"), "time").otherwise("date")
    return (
        when(text.isin(*BLANK_VALUES), "blank")
        .when(parsed.isNull(), "unreadable")
        .when(text.contains("-"), concat(lit("iso_"), precision))
        .when(text.contains(" "), concat(lit("named_"), precision))
        .otherwise("serial")
    )


def is_populated(cell: Column) -> Column:
    """Check that the untrimmed value is not blank, so parsing it to null counts as a failure. Null for null input."""
    return ~cell.isin(*BLANK_VALUES)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of month; negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timezone-naive timestamps, truncating toward zero."""
    return extract(lit("DAY"), end - start)


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2026-01``."""
    return date_format(day, "yyyy-MM")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), day)


def week_label(day: Column | str) -> Column:
    """Format a date as an ISO week label, e.g. ``2026-W07``."""
    return concat(lpad(iso_year(day), 4, "0"), lit("-W"), lpad(weekofyear(day), 2, "0"))
