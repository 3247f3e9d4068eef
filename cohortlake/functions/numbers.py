"""Lenient numeric parsing, and safe division for zero or null denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, octet_length, try_divide, when

from cohortlake.functions.text import extract_and_cast

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"

_INTEGER_PART_PATTERN = "[+-]?[0-9]{1,9}"
_FRACTION_PATTERN = r"(?:\.[0-9]+)?"


def number(cell: Column, decimal_type: str) -> Column:
    """Parse a plain decimal number as ``decimal_type``, rounding half away from zero; anything else becomes null."""
    return extract_and_cast(
        cell, f"({_INTEGER_PART_PATTERN}{_FRACTION_PATTERN})", decimal_type
    )


def money(cell: Column) -> Column:
    """Parse an amount to two decimal places; unparseable values such as ``1,250.00`` and ``$40`` default to 0."""
    return coalesce(number(cell, MONEY), lit(0))


def whole_number(cell: Column) -> Column:
    """Parse a value as an integer, truncating toward zero; unparseable values default to 0."""
    text = cell.cast("string")
    # Fast path: flags and most counts are a single digit and can skip the regex.
    single_digit = when(
        (octet_length(text) == 1) & text.between("0", "9"), text.try_cast("int")
    )
    return coalesce(
        single_digit,
        extract_and_cast(cell, f"({_INTEGER_PART_PATTERN}){_FRACTION_PATTERN}", "int"),
        lit(0),
    )


def ratio(part: Column, whole: Column, otherwise: float | None = 0.0) -> Column:
    """Return ``part / whole`` as a double, or ``otherwise`` if ``whole`` is not positive."""
    return when(whole > 0, part.cast("double") / whole).otherwise(otherwise)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is not positive."""
    return ratio(part * 100, whole)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place, or null if ``whole`` is 0.

    Uses half-even rounding. Decimal division ensures that ties are detected exactly.
    """
    return bround(
        try_divide(part.cast(MONEY_SUM) * 100, whole.cast(MONEY_SUM)), 1
    ).cast("decimal(22,1)")
