"""Ordered keyword rules that map free text to categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, regexp_replace, upper, when

from cohortlake.functions.text import SPACE
from cohortlake.rules import (
    DEFAULT_RULES,
    INSIDE,
    INVOICE_PAYMENT,
    NO_ROUTE,
    OUTER,
    SUBSCRIPTION,
    KeywordRules,
    Rules,
)


def first_match(
    cases: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or ``default``."""
    case_expr = when(*cases[0])
    for condition, label in cases[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def categorize(text: Column, rules: KeywordRules) -> Column:
    """Return the label of the first keyword group found in lowercase ``text``, or the default if null or unmatched."""
    cases = [
        (reduce(or_, map(text.contains, keywords)), label)
        for label, keywords in rules.groups.items()
    ]
    return first_match(cases, rules.default)


def payment_type_std(method: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a free-text payment method to a standardized payment type."""
    return categorize(lower(method), rules.payment_types)


def item_category(
    item: Column, section: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Derive the garment category from the concatenated product name and price-list section."""
    return categorize(_concat_normalized(item, section), rules.item_categories)


def service_type(section: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a price-list section to its service type."""
    return categorize(_concat_normalized(section), rules.service_types)


def _concat_normalized(*cols: Column) -> Column:
    return regexp_replace(lower(concat_ws("", *cols)), rf"[{SPACE}\-&']+", "")


def route_category(route_no: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a delivery route as inside or outside the city; customers without a route get ``NO_ROUTE``."""
    return first_match(
        [(route_no > rules.last_inside_route, OUTER), (route_no >= 1, INSIDE)], NO_ROUTE
    )


def classify_invoice_type(reference_text: Column) -> Column:
    """Classify an invoice row as a subscription fee or an invoice payment."""
    return when(
        upper(reference_text).startswith("SUBSCRIPTION"), SUBSCRIPTION
    ).otherwise(INVOICE_PAYMENT)
