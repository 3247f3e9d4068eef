"""Cleaning functions for free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    upper,
    when,
)
from pyspark.sql.types import DataType

# Characters with the Unicode White_Space property, as a string and as a regex character class.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITE_SPACE_CODES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
SPACE = r"\p{IsWhite_Space}"


def trim_whitespace(col: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return btrim(col, lit(WHITE_SPACE))


def extract_trimmed(col: Column, pattern: str) -> Column:
    """Return the first capture group if the entire trimmed value matches ``pattern``, otherwise an empty string."""
    return regexp_extract(col, rf"\A{SPACE}*+{pattern}{SPACE}*+\z", 1)


def extract_and_cast(col: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast the result of ``extract_trimmed`` to ``data_type``, returning null on failure.

    Non-matching values are nulled before the cast, where each would incur the cost of an exception.
    """
    return empty_to_null(extract_trimmed(col, pattern)).try_cast(data_type)


def empty_to_null(col: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(col, lit(""))


def has_text(col: Column) -> Column:
    """Check that the untrimmed value is neither null nor empty."""
    return col.isNotNull() & (col != "")


def digits(col: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(col, "[^0-9]+", "")


def zero_pad(digits: Column, width: int) -> Column:
    """Left-pad with zeros to at least ``width``. Unlike ``lpad``, this never truncates. Empty input becomes null."""
    length = F.length(digits)
    return lpad(digits, when(length > 0, greatest(length, lit(width))), "0")


def name_key(name: Column) -> Column:
    """Normalize a name into a join key that ignores case, spaces and punctuation. Null becomes an empty string."""
    return coalesce(translate(trim_whitespace(upper(name)), " -.',", ""), lit(""))


def clean_name(name: Column) -> Column:
    """Trim a name, returning null if the result is empty."""
    return empty_to_null(trim_whitespace(name))


def clean_email(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return empty_to_null(lower(trim_whitespace(email)))


def clean_phone(phone: Column, placeholders: Sequence[str]) -> Column:
    """Trim a phone number, returning null if it is empty or a placeholder that staff enter to skip the field."""
    trimmed = trim_whitespace(phone)
    return when(~trimmed.isin("", *placeholders), trimmed)
