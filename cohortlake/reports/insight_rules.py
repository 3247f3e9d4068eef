"""Declarative definitions of the 28 insight rules: formulas, sentiment thresholds and message templates.

Rules reference metrics of the last closed period by name. Any measure can be used as a metric. Prefix it with
``prior_`` for the previous calendar period, or ``year_ago_`` for the same month a year earlier.
"""

from __future__ import annotations

from dataclasses import dataclass

from cohortlake.plans.calendar import MONTHLY, WEEKLY

REVENUE = "revenue"
CUSTOMERS = "customers"
OPERATIONS = "operations"
PAYMENTS = "payments"


@dataclass(frozen=True)
class Formula:
    """Operands of ``scale * (part / whole - base_part / base_whole)``, defined only for positive denominators.

    If ``whole`` is omitted, the denominator is 1. If the base operands are omitted, nothing is subtracted.
    ``needs`` names an additional metric that must be positive.
    """

    part: str
    whole: str | None = None
    base_part: str | None = None
    base_whole: str | None = None
    scale: int = 1
    needs: str | None = None


def percent_share(
    numerator: str, denominator: str, needs: str | None = None
) -> Formula:
    """Build a formula for ``numerator`` as a percentage of ``denominator``."""
    return Formula(numerator, denominator, scale=100, needs=needs)


def percent_change(metric: str, against: str | None = None) -> Formula:
    """Build a formula for the percent change in ``metric``, by default against the previous period."""
    baseline = against or f"prior_{metric}"
    return Formula(metric, baseline, baseline, baseline, scale=100)


def ratio_change(
    numerator: str, denominator: str, scale: int = 100, needs: str | None = None
) -> Formula:
    """Build a formula for the period-over-period difference in a ratio, by default in percentage points."""
    return Formula(
        numerator,
        denominator,
        f"prior_{numerator}",
        f"prior_{denominator}",
        scale,
        needs,
    )


@dataclass(frozen=True)
class Rule:
    """An insight rule with its formula, sentiment thresholds and message templates.

    ``positive`` and ``negative`` are ``(operator, threshold)`` pairs, checked in that order. The sentiment is neutral
    if neither matches.

    ``headline`` and ``detail`` may use ``{value}``, ``{signed}`` (the value with its sign), ``{level}`` (the scaled
    ratio before the baseline is subtracted), ``{part}``, ``{whole}``, ``{subject}``, ``{period}`` and ``{currency}``.
    """

    rule_id: str
    category: str
    formula: Formula
    headline: str
    detail: str
    positive: tuple[str, float] | None = None
    negative: tuple[str, float] | None = None
    decimals: int = 0
    grain: str = MONTHLY


RULES = (
    Rule(
        "REV_MOM",
        REVENUE,
        percent_change("revenue"),
        "Revenue moved {signed}% on last month",
        "{period} earned {currency} {part}, after {currency} {whole} the month before.",
        positive=(">", 0),
        negative=("<=", 0),
    ),
    Rule(
        "REV_YOY",
        REVENUE,
        percent_change("revenue", against="year_ago_revenue"),
        "Revenue moved {signed}% on a year ago",
        "{period} earned {currency} {part}; the same month last year earned {currency} {whole}.",
        positive=(">", 2),
        negative=("<", -2),
    ),
    Rule(
        "SUB_SHARE",
        REVENUE,
        ratio_change("rev_sub", "revenue"),
        "Subscriptions bring {level}% of revenue, {signed} points on last month",
        "Fees and covered orders made {currency} {part} of {currency} {whole} in {period}.",
        positive=(">", 0),
        negative=("<", -2),
    ),
    Rule(
        "CONCENTRATION",
        REVENUE,
        percent_share("top_fifth_revenue", "revenue"),
        "The top fifth of customers bring {value}% of revenue",
        "They spent {currency} {part} of the {currency} {whole} earned in {period}.",
        negative=(">", 85),
    ),
    Rule(
        "CUST_MOM",
        CUSTOMERS,
        percent_change("customers"),
        "Active customers moved {signed}% on last month",
        "{part} customers bought in {period}, after {whole} the month before.",
        positive=(">", 0),
        negative=("<=", 0),
    ),
    Rule(
        "NEW_CUST",
        CUSTOMERS,
        percent_share("first_month_payers", "customers", needs="first_month_payers"),
        "New customers make up {value}% of those active",
        "{part} customers signed up and had a sale in {period}; {whole} were active in all.",
        positive=(">=", 10),
    ),
    Rule(
        "M1_RETENTION",
        CUSTOMERS,
        percent_share("second_month_payers", "prior_first_month_payers"),
        "Second-month retention is {value}%",
        "{part} of last month's cohort had a sale in {period}, against {whole} in their first month.",
        positive=(">=", 50),
        negative=("<", 30),
    ),
    Rule(
        "REACTIVATIONS",
        CUSTOMERS,
        Formula("reactivated_customers", needs="reactivated_customers"),
        "{value} dormant customers came back",
        "{part} customers bought in {period} after three months or more away.",
        positive=(">", 0),
    ),
    Rule(
        "MULTI_SERVICE",
        CUSTOMERS,
        percent_share("multi_service_customers", "rated_customers"),
        "{value}% of customers use several services",
        "{part} of {whole} customers subscribed or used two services or more in {period}.",
        positive=(">=", 20),
    ),
    Rule(
        "TOP_CATEGORY",
        OPERATIONS,
        Formula("top_item_category"),
        "{subject} leads the categories with {value} items",
        "No garment category had more than its {part} items in {period}.",
    ),
    Rule(
        "TOP_SERVICE",
        OPERATIONS,
        Formula("top_service_type"),
        "{subject} leads the services with {value} items",
        "No service handled more than its {part} items in {period}.",
    ),
    Rule(
        "EXPRESS_SHARE",
        OPERATIONS,
        percent_share("express_items", "items_total"),
        "{value}% of items were express work",
        "{part} of the {whole} items in {period} were express.",
        positive=(">=", 20),
    ),
    Rule(
        "DELIVERY_RATE",
        OPERATIONS,
        percent_share("deliveries", "stops"),
        "Deliveries are {value}% of stops",
        "{part} of the {whole} stops in {period} were deliveries; the rest were pickups.",
    ),
    Rule(
        "REV_PER_DELIVERY",
        OPERATIONS,
        Formula("delivery_revenue", "deliveries"),
        "A delivery earns {currency} {value} on average",
        "{whole} deliveries carried orders worth {currency} {part} in {period}.",
        positive=(">=", 100),
    ),
    Rule(
        "GEO_SHIFT",
        OPERATIONS,
        ratio_change("inside_stops", "stops"),
        "{level}% of stops are inside the city, {signed} points on last month",
        "Inside routes made {part} of the {whole} stops in {period}.",
    ),
    Rule(
        "PROCESSING_TIME",
        OPERATIONS,
        Formula("processing_days", "processed_rows"),
        "Cleaning takes {value} days on average",
        "Measured on {whole} orders in {period}; the target is 3 days.",
        positive=("<=", 3),
        negative=(">", 3),
        decimals=1,
    ),
    Rule(
        "DIGITAL_PAYMENT",
        PAYMENTS,
        percent_share("digital", "collections"),
        "{value}% of collections are digital",
        "Card and online payments made {currency} {part} of {currency} {whole} in {period}.",
        positive=(">=", 70),
    ),
    Rule(
        "COLLECTION_RATE",
        PAYMENTS,
        percent_share("collections", "revenue"),
        "Collections reach {value}% of revenue",
        "{currency} {part} came in against {currency} {whole} earned in {period}.",
        positive=(">=", 90),
        negative=("<", 70),
    ),
    Rule(
        "AVG_DAYS_PAYMENT",
        PAYMENTS,
        ratio_change(
            "days_to_payment", "settled_rows", scale=1, needs="prior_days_to_payment"
        ),
        "Payment takes {level} days, {signed} on last month",
        "Measured on the {whole} sales of {period} that have a payment date.",
        positive=("<", 0),
        negative=(">", 1),
        decimals=1,
    ),
    Rule(
        "OUTSTANDING_PCT",
        PAYMENTS,
        percent_share("unpaid", "revenue"),
        "{value}% of revenue is still unpaid",
        "{currency} {part} of the {currency} {whole} earned in {period} is owed.",
        positive=("<=", 5),
        negative=(">", 10),
    ),
    Rule(
        "WRev_WOW",
        REVENUE,
        percent_change("revenue"),
        "Revenue moved {signed}% on last week",
        "{period} earned {currency} {part}, after {currency} {whole} the week before.",
        positive=(">", 2),
        negative=("<", -2),
        grain=WEEKLY,
    ),
    Rule(
        "WRev_TREND",
        REVENUE,
        percent_change("revenue", against="recent_revenue"),
        "Revenue is {signed}% off its four-week average",
        "{period} earned {currency} {part}; the weeks before averaged {currency} {whole}.",
        positive=(">", 5),
        negative=("<", -5),
        grain=WEEKLY,
    ),
    Rule(
        "WCust_WOW",
        CUSTOMERS,
        percent_change("payers"),
        "Customers moved {signed}% on last week",
        "{part} customers had a sale in {period}, after {whole} the week before.",
        positive=(">", 0),
        negative=("<=", 0),
        grain=WEEKLY,
    ),
    Rule(
        "WStops_WOW",
        OPERATIONS,
        percent_change("stops"),
        "Stops moved {signed}% on last week",
        "The vans made {part} stops in {period}, after {whole} the week before.",
        positive=(">", 0),
        negative=("<=", 0),
        grain=WEEKLY,
    ),
    Rule(
        "WItems_WOW",
        OPERATIONS,
        percent_change("items_total"),
        "Items moved {signed}% on last week",
        "{part} items came in during {period}, after {whole} the week before.",
        positive=(">", 0),
        negative=("<=", 0),
        grain=WEEKLY,
    ),
    Rule(
        "WProcessing",
        OPERATIONS,
        Formula("processing_days", "processed_rows"),
        "Cleaning took {value} days on average",
        "Measured on {whole} orders in {period}; the target is 3 days.",
        positive=("<=", 3),
        negative=(">", 3),
        decimals=1,
        grain=WEEKLY,
    ),
    Rule(
        "WCollection_Rate",
        PAYMENTS,
        percent_share("collections", "revenue"),
        "Collections reached {value}% of revenue",
        "{currency} {part} came in against {currency} {whole} earned in {period}.",
        positive=(">=", 90),
        negative=("<", 70),
        grain=WEEKLY,
    ),
    Rule(
        "WDelivery_Rate",
        OPERATIONS,
        percent_share("deliveries", "stops"),
        "Deliveries were {value}% of stops",
        "{part} of the {whole} stops in {period} were deliveries; the rest were pickups.",
        grain=WEEKLY,
    ),
)


def get_rules(grain: str, category: str | None = None) -> list[Rule]:
    """Return the rules for ``grain``, optionally filtered by ``category``."""
    return [
        rule
        for rule in RULES
        if rule.grain == grain and category in (None, rule.category)
    ]
