"""FIFO allocation of payments on account to orders billed on account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortlake.operators.joins import lookup_join
from cohortlake.operators.ranking import with_running_totals
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.rules import CURRENT_SOURCE, INVOICE_PAYMENT
from cohortlake.session import materialize

_CUSTOMER_KEY = "customer_id_std"


def settle_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each customer's payments to charges, labelling each amount ``settled``, ``uncovered`` or ``credit``.

    ``orders`` contains conformed orders and ``payments`` contains typed invoice rows with the payer's customer ID.
    Charges and payments are accumulated separately per customer. Their cumulative amounts together define intervals,
    each of which maps to at most one charge and one payment, so the output has no more rows than there are account
    entries. This takes two running totals and two joins on sequence number, and never requires all of a customer's
    rows in a single task.
    """
    sequenced_entries = with_running_totals(
        materialize(_build_account_entries(orders, payments), "account-entries"),
        ["at", "order_id_std", "line_no"],
        {"number": lit(1), "reach": col("worth")},
        by=[_CUSTOMER_KEY, "is_charge"],
    )
    sequenced_entries = materialize(sequenced_entries, "account-queues")
    boundaries = sequenced_entries.groupBy(_CUSTOMER_KEY, "reach").agg(
        F.expr("sum(if(is_charge, worth, 0)) as charge"),
        F.expr("sum(if(is_charge, 0, worth)) as payment"),
    )
    running_total_exprs = {
        "charged": "charge",
        "paid": "payment",
        "charges": "int(charge > 0)",
        "payments": "int(payment > 0)",
    }
    boundary_totals = with_running_totals(
        boundaries,
        ["reach"],
        {name: F.expr(expr) for name, expr in running_total_exprs.items()},
        by=[_CUSTOMER_KEY],
    )
    intervals = boundary_totals.selectExpr(
        _CUSTOMER_KEY,
        "charges + int(charge = 0) as charge_no",
        "payments + int(payment = 0) as payment_no",
        "reach - greatest(charged - charge, paid - payment) as amount",
    )
    charge_lookup = sequenced_entries.filter("is_charge").selectExpr(
        _CUSTOMER_KEY, "number as charge_no", "order_id_std"
    )
    payment_lookup = sequenced_entries.filter("not is_charge").selectExpr(
        _CUSTOMER_KEY, "number as payment_no", "line_no"
    )
    allocations = lookup_join(
        lookup_join(intervals, charge_lookup, [_CUSTOMER_KEY, "charge_no"]),
        payment_lookup,
        [_CUSTOMER_KEY, "payment_no"],
    )
    outcome_expr = "case when line_no is null then 'uncovered' when order_id_std is null then 'credit' else 'settled' end"
    return conform_to_schema(
        allocations.withColumn("outcome", F.expr(outcome_expr)),
        "customer_id_std string, order_id_std string, line_no bigint, outcome string, amount decimal(22,2)",
    )


def _build_account_entries(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union charges (one per order billed on account) with payments on account, keeping only positive amounts."""
    billed_orders = orders.filter(
        f"source_system = '{CURRENT_SOURCE}' and payment_type_std = 'Receivable'"
    )
    charges = (
        billed_orders.dropna(subset=[_CUSTOMER_KEY, "order_id_std", "earned"])
        .groupBy(_CUSTOMER_KEY, "order_id_std")
        .agg(
            lit(True).alias("is_charge"),
            F.min("earned").alias("at"),
            F.sum("total_num").alias("worth"),
        )
    )
    invoice_payments = (
        payments.filter(f"transaction_type = '{INVOICE_PAYMENT}'")
        .dropna(subset=[_CUSTOMER_KEY, "store_std", "payment_date"])
        .selectExpr(
            _CUSTOMER_KEY,
            "line_no",
            "false as is_charge",
            "payment_date as at",
            "collections as worth",
        )
    )
    return union_all([charges, invoice_payments]).filter("worth > 0")
