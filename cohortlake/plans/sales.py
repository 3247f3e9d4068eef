"""The sales fact table: orders from both POS systems, subscription fees and payments on account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    when,
)

from cohortlake.functions.classify import first_match, route_category
from cohortlake.functions.dates import month_start, months_between, whole_days
from cohortlake.operators.intervals import filter_within_intervals
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.tables import SALES, Table
from cohortlake.rules import (
    CURRENT_SOURCE,
    DEFAULT_RULES,
    INVOICE_PAYMENT,
    LEGACY_SOURCE,
    ORDER,
    Rules,
)
from cohortlake.sources.exports import ORDER_TIMESTAMP_COLUMNS

KEPT = "kept"

# Reasons to exclude a transaction from sales. The first match becomes its outcome.
DROP_REASONS = {
    "no_payment_date": f"transaction_type = '{INVOICE_PAYMENT}' and payment_date is null",
    "unknown_store": "store_std is null",
    "null_id": f"customer_id_std is null or (transaction_type = '{ORDER}' and order_id_std is null)",
    "business": "is_business",
}

_CYCLE_ENDPOINTS = {
    "processing_days": ("placed", "cleaned"),
    "time_in_store_days": ("cleaned", "collected"),
    "days_to_payment": ("placed", "payment_date"),
}
CUSTOMER_ATTRIBUTES = ("customer_id_std", "cohort_month", "route_no", "is_business")
_CUSTOMER_COLUMNS = (*CUSTOMER_ATTRIBUTES, "cover")

# Columns that determine whether and when an order is a sale, followed by the inputs of derived sales columns.
_REQUIRED_COLUMNS = (
    "source_system",
    "store_std",
    "customer_id_std",
    "order_id_std",
    "placed",
    "cleaned",
    "earned",
)
_COLUMN_DEPENDENCIES = _CYCLE_ENDPOINTS | {
    "delivery_date": ("has_delivery", "collected"),
    "has_pickup": ("pickup_date",),
    "months_since_cohort": ("cohort_month",),
    "route_category": ("route_no",),
    "is_subscription_service": ("cover",),
}


def resolve_required_columns(columns: Sequence[str]) -> set[str]:
    """Return the given sales columns plus the order and customer columns they depend on."""
    return {
        *_REQUIRED_COLUMNS,
        *columns,
        *(source for name in columns for source in _COLUMN_DEPENDENCIES.get(name, ())),
    }


def with_cycle_days(orders: DataFrame) -> DataFrame:
    """Add cycle times to parsed orders and cast timestamps to dates, except ``earned``, which still needs its time."""
    cycles = {
        name: _cycle_days(orders[start], orders[end])
        for name, (start, end) in _CYCLE_ENDPOINTS.items()
    }
    dates = {name: orders[name].cast("date") for name in ORDER_TIMESTAMP_COLUMNS}
    return orders.withColumns(cycles | dates).drop(
        *(f"{name}_filled" for name in ORDER_TIMESTAMP_COLUMNS)
    )


def with_subscription_periods(customers: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``cover``, an array of subscription periods. They never overlap, so the date range bounds the array size."""
    coverage = collect_list(struct("valid_from", "valid_until")).alias("cover")
    return customers.join(
        periods.groupBy("customer_id_std").agg(coverage), "customer_id_std", "full"
    )


def build_ledger(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Union orders from ``with_cycle_days`` with attributed invoices, adding customer attributes and an ``outcome``.

    No rows are dropped, so the sales fact and the audit of excluded rows share the same input. A payment has a
    single timestamp, which is also used for ``placed``, ``cleaned``, ``collected`` and ``earned``.
    """
    paid_at = payments.payment_date
    dates = dict.fromkeys(
        ("placed", "cleaned", "collected", "payment_date"), paid_at.cast("date")
    )
    dated_payments = payments.withColumns(
        {**dates, "earned": paid_at, "days_to_payment": _cycle_days(paid_at, paid_at)}
    )
    constants = (
        f"'{CURRENT_SOURCE}' as source_system",
        "true as paid",
        "0 as pieces",
        "false as has_delivery",
    )
    transactions = union_all(
        [
            orders.withColumn("transaction_type", lit(ORDER)),
            dated_payments.selectExpr("*", *constants),
        ]
    )
    attributes = customers.select(
        [name for name in _CUSTOMER_COLUMNS if name in customers.columns]
    )
    *row_checks, customer_check = [
        (expr(condition), reason) for reason, condition in DROP_REASONS.items()
    ]
    # Evaluate row-level checks before the join so their input columns need not be shuffled.
    validated = transactions.withColumn("outcome", first_match(row_checks))
    outcome = coalesce("outcome", first_match([customer_check], KEPT))
    return lookup_join(
        _order_columns_for_compression(validated), attributes, "customer_id_std"
    ).withColumn("outcome", outcome)


def _order_columns_for_compression(df: DataFrame) -> DataFrame:
    """Put low-cardinality columns first and ids last, so rows share byte runs and compress well in a shuffle."""
    dtypes = dict(df.dtypes)
    type_order = {"string": 0, "boolean": 1, "smallint": 2, "int": 3, "date": 5}
    return df.select(
        sorted(
            dtypes,
            key=lambda name: (
                name.endswith("_id_std"),
                type_order.get(dtypes[name], 4),
            ),
        )
    )


def find_duplicate_order_ids(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order ids used by more than one transaction."""
    ids = union_all(df.select("order_id_std") for df in (orders, payments))
    return ids.groupBy("order_id_std").count().filter("count > 1").drop("count")


def find_subscription_orders(
    orders: DataFrame,
    periods: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ids of consumer orders earned while the customer had an active subscription."""
    consumer_periods = periods.join(
        customers.filter("is_business"), "customer_id_std", "left_anti"
    )
    valid_orders = orders.filter("store_std is not null").select(
        "customer_id_std", "order_id_std", "earned"
    )
    subscription_orders = filter_within_intervals(
        valid_orders,
        "earned",
        consumer_periods,
        "customer_id_std",
        rules.subscription_days,
    )
    return subscription_orders.select("order_id_std")


def with_subscription_flag(
    ledger: DataFrame, subscription_orders: DataFrame
) -> DataFrame:
    """Add ``is_subscription_service`` to the ledger and cast ``earned`` to a date.

    The ledger must be built with customers from ``with_subscription_periods``, so each order can be checked against
    the periods in its own row. Coverage applies per order id, so rows that share an id must share the flag:
    ``subscription_orders`` must hold the distinct ids returned by both ``find_subscription_orders`` and
    ``find_duplicate_order_ids``.
    """
    in_period = f"transaction_type = '{ORDER}' and exists(cover, it -> earned >= it.valid_from and earned <= it.valid_until)"
    flagged = lookup_join(
        ledger, subscription_orders.withColumn("by_id", lit(True)), "order_id_std"
    ).withColumns(
        {
            "is_subscription_service": expr(f"(by_id or ({in_period})) is true"),
            "earned": col("earned").cast("date"),
        }
    )
    return _order_columns_for_compression(flagged.drop("by_id", "cover"))


def sales(
    ledger: DataFrame, rules: Rules = DEFAULT_RULES, table: Table = SALES
) -> DataFrame:
    """Build the sales fact from the ledger's ``KEPT`` rows, adding cohort age, pickup, delivery and route columns.

    Apply ``with_subscription_flag`` first if ``table`` includes ``is_subscription_service``.
    """
    valid_df = ledger.filter(col("outcome") == KEPT)
    earned_date = valid_df.earned.cast("date")
    route_no = coalesce(valid_df.route_no, lit(0))
    derived = {
        "is_earned": valid_df.earned.isNotNull(),
        "placed_date": valid_df.placed,
        "earned_date": earned_date,
        "order_cohort_month": month_start(earned_date),
        "months_since_cohort": months_between(valid_df.cohort_month, earned_date),
        "delivery_date": when(valid_df.has_delivery, valid_df.collected),
        "has_pickup": valid_df.pickup_date.isNotNull(),
        "route_no": route_no,
        "route_category": route_category(route_no, rules),
    }
    return conform_to_schema(valid_df.withColumns(derived), table.schema)


def _cycle_days(start: Column, end: Column) -> Column:
    return whole_days(start, end).try_cast("smallint")


def order_lookup(sales_rows: DataFrame) -> DataFrame:
    """Return one row per order id, flagging whether it was served under a subscription."""
    flag = bool_or(expr("is_subscription_service is true")).alias(
        "is_subscription_service"
    )
    return (
        sales_rows.filter("order_id_std is not null").groupBy("order_id_std").agg(flag)
    )


def mark_legacy_paid(sales_rows: DataFrame) -> DataFrame:
    """Mark legacy orders as paid: all were settled, but the POS rarely recorded it. Collections are unchanged."""
    return sales_rows.withColumn(
        "paid", expr(f"source_system <=> '{LEGACY_SOURCE}' or paid")
    )
