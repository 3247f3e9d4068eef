"""Subscription fees and payments on account, which the till exports with the payer's name but no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from cohortlake.functions.classify import classify_invoice_type, payment_type_std
from cohortlake.functions.dates import is_populated, parse_time
from cohortlake.functions.identifiers import payment_id, store_std
from cohortlake.functions.numbers import money
from cohortlake.functions.text import name_key
from cohortlake.operators.intervals import merge_intervals, aggregate_slot_intervals
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.near_match import find_one_edit_matches
from cohortlake.operators.ranking import with_running_totals
from cohortlake.operators.shaping import alias_columns, conform_to_schema
from cohortlake.rules import DEFAULT_RULES, SUBSCRIPTION, Rules

CONFORMED_INVOICES_SCHEMA = """line_no bigint, transaction_type string, store_std string, customer_id_std string,
    order_id_std string, payment_date timestamp_ntz, payment_type_std string, total_num decimal(12,2),
    collections decimal(12,2)"""

_IS_FEE = f"transaction_type = '{SUBSCRIPTION}'"
_IS_TRANSACTION = f"store_std is not null and ({_IS_FEE} or payment_date is not null)"


def parse_invoices(invoices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse raw invoices into typed columns, keeping every row. Supports streaming.

    Subscription fees count as revenue. Payments on account have a total of 0, as their orders carry the revenue.
    """
    columns = {
        "line_no": invoices.line_no.try_cast("bigint"),
        "transaction_type": classify_invoice_type(invoices.reference_text),
        "store_std": store_std(invoices.store_id, invoices.store_name, rules),
        "name_key": name_key(invoices.customer_name),
        "payment_date": parse_time(invoices.payment_date),
        "payment_date_filled": is_populated(invoices.payment_date),
        "payment_type_std": payment_type_std(invoices.payment_method, rules),
        "collections": money(invoices.amount),
    }
    return invoices.select(alias_columns(columns)).withColumn(
        "total_num", expr(f"if({_IS_FEE}, collections, 0)")
    )


def with_payers(invoices: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Replace ``name_key`` with ``customer_id_std`` from the name lookup, or null if there is no match."""
    return lookup_join(
        invoices, name_lookup.select("name_key", "customer_id_std"), "name_key"
    ).drop("name_key")


def number_payments(
    invoices: DataFrame, name_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse raw invoices, resolve their payers and assign a gapless ``transaction_no`` in file order.

    Rows with an unknown store and unpaid invoices are not transactions, so their number is null.
    """
    attributed = with_payers(parse_invoices(invoices, rules), name_lookup)
    is_transaction = expr(_IS_TRANSACTION)
    numbered = with_running_totals(
        attributed, ["line_no"], {"so_far": is_transaction.cast("int")}
    )
    return numbered.select(
        *attributed.columns,
        when(is_transaction, numbered.so_far).alias("transaction_no"),
    )


def with_payment_ids(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Convert ``transaction_no`` to a surrogate ``order_id_std``, offset by the count of orders from known stores."""
    order_count = orders.select(count("store_std")).scalar()
    surrogate_key = payment_id(payments.transaction_type, col("transaction_no"))
    renumbered = payments.withColumn(
        "transaction_no", payments.transaction_no + order_count
    )
    return renumbered.withColumn("order_id_std", surrogate_key).drop("transaction_no")


def conform_invoices(
    invoices: DataFrame,
    name_lookup: DataFrame,
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the invoice rows that are transactions, with the payer's customer id and a surrogate order id."""
    transactions = number_payments(invoices, name_lookup, rules).filter(
        "transaction_no is not null"
    )
    return conform_to_schema(
        with_payment_ids(transactions, orders), CONFORMED_INVOICES_SCHEMA
    )


def build_subscription_coverage(
    invoices: DataFrame, payer_column: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build coverage intervals per payer from parsed invoices, merged within calendar slots. Supports streaming."""
    return aggregate_slot_intervals(
        invoices.filter(_IS_FEE), payer_column, "payment_date", rules.subscription_days
    )


def merge_subscription_periods(coverage: DataFrame) -> DataFrame:
    """Merge each customer's coverage intervals into continuous periods. Early renewals add no extra days."""
    attributed = coverage.filter("customer_id_std is not null")
    return merge_intervals(attributed, "customer_id_std").withColumnRenamed(
        "events", "payments"
    )


def find_unmatched_payers(invoices: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return payer names that match no account, with their total amount and suggested matches at edit distance 1."""
    unmatched_payers = (
        parse_invoices(invoices)
        .groupBy("name_key")
        .agg(count("*").alias("invoice_rows"), F.sum("collections").alias("amount"))
        .filter("name_key != ''")
        .join(name_lookup, "name_key", "left_anti")
    )
    fuzzy_matches = find_one_edit_matches(
        unmatched_payers, name_lookup, "name_key", "customer_id_std"
    )
    suggestions = fuzzy_matches.withColumnsRenamed(
        {"matches": "candidates", "customer_id_std": "suggested_id"}
    )
    return unmatched_payers.join(suggestions, "name_key", "left").fillna(
        {"candidates": 0}
    )
