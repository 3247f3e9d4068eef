"""The customer master table and the customer lookups used by the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from cohortlake.functions.dates import is_populated, month_start, parse_time
from cohortlake.functions.identifiers import LEGACY_PREFIX, customer_id_std, store_std
from cohortlake.functions.numbers import whole_number
from cohortlake.functions.text import (
    clean_email,
    clean_name,
    clean_phone,
    has_text,
    name_key,
)
from cohortlake.operators.shaping import alias_columns, conform_to_schema, union_all
from cohortlake.plans.tables import CUSTOMERS
from cohortlake.rules import CURRENT_SOURCE, DEFAULT_RULES, LEGACY_SOURCE, Rules


def rank_customer_candidates(
    customer_export: DataFrame, legacy_archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union current and legacy POS customers and add ``place``, their rank per id with current records first."""
    all_customers = union_all(
        [
            parse_customers(customer_export, rules),
            _extract_legacy_customers(legacy_archive, rules),
        ]
    )
    window = Window.partitionBy("customer_id_std").orderBy(
        col("source_system") == LEGACY_SOURCE, "customer_id_raw"
    )
    # Counting ids rather than rows gives null ids rank 0, so deduplication also drops them.
    rank = count("customer_id_std").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return all_customers.withColumn("place", rank)


def customers(candidates: DataFrame) -> DataFrame:
    """Deduplicate the output of ``rank_customer_candidates``, keeping the top-ranked row per customer id."""
    deduplicated = candidates.filter("place = 1")
    return conform_to_schema(
        deduplicated.withColumn("cohort_month", month_start("signed_up_date")),
        CUSTOMERS.schema,
    )


def parse_customers(export: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse a raw customer export into typed columns, keeping every row."""
    columns = {
        "customer_id_std": customer_id_std(export.customer_id),
        "customer_id_raw": export.customer_id.try_cast("bigint"),
        "customer_name": clean_name(export.customer_name),
        "store_std": store_std(export.store_id, rules=rules),
        "signed_up_date": parse_time(export.signed_up_date).cast("date"),
        "signed_up_date_filled": is_populated(export.signed_up_date),
        "route_no": whole_number(export.route_no),
        "is_business": has_text(export.business_id),
        "source_system": lit(CURRENT_SOURCE),
        "phone": clean_phone(export.phone, rules.phone_placeholders),
        "email": clean_email(export.email),
    }
    return export.select(alias_columns(columns))


def _extract_legacy_customers(archive: DataFrame, rules: Rules) -> DataFrame:
    """Derive legacy customers from their first orders, since the legacy POS had no customer list."""
    numeric_id = when(
        archive.customer_id.rlike(r"\A[0-9]{1,18}\z"),
        archive.customer_id.try_cast("bigint"),
    )
    orders = archive.select(
        customer_id_std(archive.customer_id, LEGACY_PREFIX).alias("customer_id_std"),
        archive.line_no.try_cast("bigint").alias("line_no"),
        numeric_id.alias("plain_id"),
        "customer_name",
        parse_time(archive.placed).cast("date").alias("placed"),
    )
    first_seen = orders.groupBy("customer_id_std").agg(
        min_by("plain_id", "line_no").alias("customer_id_raw"),
        expr(
            "min_by(customer_name, line_no) filter (where customer_name is not null)"
        ).alias("customer_name"),
        F.min("placed").alias("signed_up_date"),
    )
    constants = {
        "store_std": rules.legacy_store,
        "route_no": 0,
        "is_business": False,
        "source_system": LEGACY_SOURCE,
    }
    return first_seen.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )


def get_business_accounts(customer_export: DataFrame) -> DataFrame:
    """Return the ``customer_id_std`` of every account with a business id."""
    businesses = customer_export.filter(has_text(col("business_id")))
    return businesses.select(
        customer_id_std(col("customer_id")).alias("customer_id_std")
    )


def build_name_lookup(customer_export: DataFrame) -> DataFrame:
    """Map each name key to its oldest account (lowest id) and the number of accounts that share the key."""
    accounts = customer_export.select(
        name_key(col("customer_name")).alias("name_key"),
        col("customer_id").try_cast("bigint").alias("account"),
    )
    oldest_accounts = accounts.groupBy("name_key").agg(
        F.min("account").alias("account"), count("*").alias("accounts")
    )
    standard_id = customer_id_std(col("account")).alias("customer_id_std")
    return oldest_accounts.filter("name_key != ''").select(
        "name_key", standard_id, "accounts"
    )
