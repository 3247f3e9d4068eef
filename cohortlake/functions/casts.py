"""Strict string casts applied during loading: values that are invalid for the column's type become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from cohortlake.functions.text import extract_and_cast

_DATE_PATTERN = "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
_BOOLEAN_PATTERN = "(?i:(1|0|true|false|t|f|yes|no|y|n))"
_UNBOUNDED_NUMBER_PATTERN = r"([+-]?[0-9]+(?:\.[0-9]+)?)"


def strict_cast(col: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values.

    Unlike Spark's built-in cast, this rejects ``2026-02`` as a date and rounds ``1.5`` when casting to an integer.
    """
    if isinstance(data_type, StringType):
        return col
    if isinstance(data_type, DateType):
        return extract_and_cast(col, _DATE_PATTERN, data_type)
    if isinstance(data_type, BooleanType):
        return extract_and_cast(col, _BOOLEAN_PATTERN, data_type)
    if isinstance(data_type, DecimalType):
        return extract_and_cast(col, _UNBOUNDED_NUMBER_PATTERN, data_type)
    if isinstance(data_type, IntegralType):
        return extract_and_cast(
            col, _UNBOUNDED_NUMBER_PATTERN, "decimal(19,0)"
        ).try_cast(data_type)
    raise TypeError(f"no strict reading of text as {data_type.simpleString()}")
