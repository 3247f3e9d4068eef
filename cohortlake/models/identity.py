"""Link legacy customers, duplicate accounts and household members so returning customers are not counted as new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, when

from cohortlake.functions.text import digits, name_key
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import lookup_join
from cohortlake.rules import LEGACY_SOURCE

# Shorter numbers are extensions or placeholders and cannot identify a customer.
MIN_PHONE_DIGITS = 7


def resolve_identities(customers: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return each customer with the minimum id, size and earliest cohort of their transitively linked group.

    Customers are linked by a shared email or phone number. Legacy customers are also linked by name to the matching
    account in ``name_lookup``.
    """
    roots = connected_components(
        _build_contact_links(customers).union(_build_name_links(customers, name_lookup))
    )
    members = customers.join(
        roots.withColumnRenamed("node", "customer_id_std"), "customer_id_std", "left"
    ).selectExpr(
        "customer_id_std", "coalesce(root, customer_id_std) as group_id", "cohort_month"
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.min("cohort_month").alias("group_cohort_month"),
    )
    return lookup_join(members.drop("cohort_month"), groups, "group_id")


def _build_contact_links(customers: DataFrame) -> DataFrame:
    """Link customers sharing a contact to the minimum id among them, giving one edge each instead of all pairs."""
    phone = digits(customers.phone)
    contacts = customers.withColumn(
        "phone", when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = contacts.unpivot(
        "customer_id_std", ["email", "phone"], "kind", "contact"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id_std").alias("first"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "customer_id_std", "first"
    )


def _build_name_links(customers: DataFrame, name_lookup: DataFrame) -> DataFrame:
    legacy_customers = customers.filter(customers.source_system == LEGACY_SOURCE)
    legacy_customers = legacy_customers.withColumn(
        "name_key", name_key(legacy_customers.customer_name)
    )
    accounts = name_lookup.selectExpr("name_key", "customer_id_std as account")
    return lookup_join(legacy_customers, accounts, "name_key", "inner").select(
        "customer_id_std", "account"
    )
