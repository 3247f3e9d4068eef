"""Standardization of stores, customer IDs and order IDs across the two POS systems."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    typeof,
    upper,
    when,
)

from cohortlake.functions.classify import first_match
from cohortlake.functions.text import digits, trim_whitespace, zero_pad
from cohortlake.rules import DEFAULT_RULES, SUBSCRIPTION, Rules

# A customer ID's prefix identifies the POS system that issued it.
CURRENT_PREFIX = "CC-"
LEGACY_PREFIX = "MW-"


def store_std(
    store_id: Column, store_name: Column | None = None, rules: Rules = DEFAULT_RULES
) -> Column:
    """Resolve the store from the POS ID digits in ``store_id``, then by keyword in ``store_name``; null if unmatched."""
    id_digits = digits(store_id)
    # Fast path: an exact match on a numeric POS ID skips digit extraction.
    numeric_id_stores = [
        store for store in rules.stores if re.fullmatch("[0-9]+", str(store.till_id))
    ]
    cases = [
        (store_id.cast("string") == str(store.till_id), store.name)
        for store in numeric_id_stores
    ]
    cases += [(id_digits == store.till_id, store.name) for store in rules.stores]
    if store_name is not None:
        upper_name = upper(store_name)
        cases += [
            (upper_name.contains(store.keyword.upper()), store.name)
            for store in rules.stores
        ]
    return first_match(cases)


def customer_id_std(
    customer_id: Column, prefix: Column | str = CURRENT_PREFIX
) -> Column:
    """Standardize a customer ID: ``42`` becomes ``CC-0042``. Prefixed IDs are kept; others without digits become null."""
    text, digits = _extract_text_and_digits(customer_id)
    has_prefix = text.startswith(CURRENT_PREFIX) | text.startswith(LEGACY_PREFIX)
    formatted_id = concat(when(~has_prefix, prefix), zero_pad(digits, 4))
    return coalesce(formatted_id, when(has_prefix, text))


def order_id_std(
    order_id: Column, store: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Standardize an order ID: ``99`` becomes ``H-00099``, and the legacy POS receipt ``R17`` becomes ``R-17``.

    The store prefix is needed because each store has its own sequence. IDs that already have a prefix are kept;
    others without digits become null.
    """
    text, digits = _extract_text_and_digits(order_id)
    has_prefix = reduce(
        or_,
        (text.startswith(config.order_prefix) for config in rules.stores),
        text.startswith("R"),
    )
    prefix = first_match(
        [(store == config.name, config.order_prefix) for config in rules.stores]
    )
    formatted_id = concat(when(~has_prefix, prefix), zero_pad(digits, 5))
    return coalesce(
        formatted_id, when(has_prefix, regexp_replace(text, r"\AR-?", "R-"))
    )


def _extract_text_and_digits(id_col: Column) -> tuple[Column, Column]:
    """Return an ID's trimmed text and its digits. Integer columns skip trimming and only need the sign removed."""
    text = id_col.cast("string")
    is_integer = typeof(id_col).isin("int", "bigint")
    unsigned = replace(text, lit("-"))
    return when(is_integer, text).otherwise(trim_whitespace(text)), when(
        is_integer, unsigned
    ).otherwise(digits(text))


def payment_id(transaction_type: Column, sequence_no: Column) -> Column:
    """Build the surrogate order ID for a subscription fee (``S-00123``) or an invoice payment (``I-00124``)."""
    prefix = when(transaction_type == SUBSCRIPTION, "S-").otherwise("I-")
    return concat(prefix, zero_pad(sequence_no.cast("string"), 5))
