"""Business rules and reference data: stores, keyword mappings and categorical values of the conformed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

# Source systems: the current and legacy point-of-sale (POS) systems.
CURRENT_SOURCE = "CC_2025"
LEGACY_SOURCE = "Legacy"

# Transaction types.
ORDER = "Order"
SUBSCRIPTION = "Subscription"
INVOICE_PAYMENT = "Invoice Payment"

# Route categories.
INSIDE = "Inside"
OUTER = "Outer"
NO_ROUTE = "Other"


@dataclass(frozen=True)
class Store:
    """A store, matched by its POS ID (``till_id``) or by a keyword in its POS name."""

    name: str
    till_id: str
    keyword: str
    order_prefix: str


@dataclass(frozen=True)
class KeywordRules:
    """Classification rules mapping labels to lowercase keywords. The first group with a substring match sets the label."""

    groups: Mapping[str, Sequence[str]]
    default: str
    display_order: Sequence[str] = ()

    @property
    def labels(self) -> list[str]:
        """All possible labels, in report display order."""
        return list(dict.fromkeys([*self.display_order, *self.groups, self.default]))


STORES = (
    Store("Maple Wharf", till_id="41207", keyword="MAPLE", order_prefix="M-"),
    Store("Harbor", till_id="52883", keyword="HARBOR", order_prefix="H-"),
)

# Keywords matched against the free-text POS payment method.
PAYMENT_TYPES = KeywordRules(
    groups={
        "Cash": ["cash"],
        "Terminal": ["card", "terminal"],
        "Stripe": ["bank", "stripe"],
        "Receivable": ["invoice"],
    },
    default="Other",
)

# Keywords matched against the product name or price-list section.
ITEM_CATEGORIES = KeywordRules(
    groups={
        "Traditional Wear": "kandura kandoora thobe abaya sheyla shayla hijab ghutra jalabeya".split(),
        "Home Linens": "duvet comforter sheet pillow towel curtain tablecloth".split(),
        "Professional Wear": "uniform suit blazer jacket shirt blouse top polo pant trouser".split(),
        "Extras": "shoe carpet tailor alteration".split(),
    },
    default="Others",
    display_order=["Professional Wear", "Traditional Wear", "Home Linens", "Extras"],
)

# Keywords matched against the price-list section.
SERVICE_TYPES = KeywordRules(
    groups={
        "Dry Cleaning": ["drycle"],
        "Wash & Press": ["wash", "laund"],
        "Press Only": ["press", "iron"],
    },
    default="Other Service",
    display_order=["Wash & Press", "Dry Cleaning", "Press Only"],
)


@dataclass(frozen=True)
class Rules:
    """Business-specific configuration for conforming source data."""

    stores: Sequence[Store] = STORES
    legacy_store: str = STORES[0].name
    payment_types: KeywordRules = field(default=PAYMENT_TYPES, repr=False)
    item_categories: KeywordRules = field(default=ITEM_CATEGORIES, repr=False)
    service_types: KeywordRules = field(default=SERVICE_TYPES, repr=False)
    last_inside_route: int = 3
    subscription_days: int = 30
    phone_placeholders: Sequence[str] = ("0", "00", "000000", "00000000")
    currency: str = "Dhs"
    # Disable if the CSV exports have no multiline fields, so that large files can be split across tasks.
    csv_line_breaks: bool = True

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from parsed JSON, using defaults for missing keys."""
        kwargs = dict(settings)
        if "stores" in kwargs:
            kwargs["stores"] = tuple(Store(**store) for store in kwargs["stores"])
            kwargs.setdefault("legacy_store", kwargs["stores"][0].name)
        for key in kwargs.keys() & {
            "payment_types",
            "item_categories",
            "service_types",
        }:
            kwargs[key] = KeywordRules(**kwargs[key])
        return cls(**kwargs)

    @property
    def domains(self) -> dict[str, list[str]]:
        """Allowed values for each categorical column, across all tables."""
        return {
            "source_system": [CURRENT_SOURCE, LEGACY_SOURCE],
            "transaction_type": [ORDER, SUBSCRIPTION, INVOICE_PAYMENT],
            "payment_type_std": self.payment_types.labels,
            "store_std": [store.name for store in self.stores],
            "route_category": [INSIDE, OUTER, NO_ROUTE],
            "item_category": self.item_categories.labels,
            "service_type": self.service_types.labels,
        }


DEFAULT_RULES = Rules()
