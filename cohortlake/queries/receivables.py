"""Entry points for accounts receivable: outstanding balances, aging and payment settlement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs.reporting import export_outstanding
from cohortlake.plans.customers import build_name_lookup
from cohortlake.plans.invoices import parse_invoices, with_payers
from cohortlake.plans.orders import conform_orders
from cohortlake.queries.inputs import (
    AS_OF,
    load_exports,
    resolve_output_path,
    load_star,
)
from cohortlake.reports import receivables
from cohortlake.reports.settlement import settle_payments


def outstanding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding balance on finished orders, with order and debtor counts."""
    return receivables.outstanding_summary(load_star(spark, data_dir))


def outstanding_orders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Export every finished but unpaid order as CSV, oldest first, and return the exported rows."""
    return export_outstanding(
        load_star(spark, data_dir), as_of, resolve_output_path(spark, output)
    )


def outstanding_oldest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 20 oldest unpaid orders."""
    return receivables.outstanding_oldest(load_star(spark, data_dir), as_of)


def outstanding_by_customer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 20 customers by outstanding balance, with their oldest unpaid order."""
    return receivables.outstanding_by_customer(load_star(spark, data_dir), as_of)


def aging_buckets(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Group receivables into aging buckets: up to 30, 31-60, 61-90 and over 90 days."""
    return receivables.aging_buckets(load_star(spark, data_dir), as_of)


def settle_account_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate account payments to orders billed on account (FIFO), with remaining payment and order balances."""
    exports = load_exports(spark, data_dir)
    payments_df = with_payers(
        parse_invoices(exports.invoices, exports.rules),
        build_name_lookup(exports.customers),
    )
    return settle_payments(
        conform_orders(exports.orders, rules=exports.rules), payments_df
    )
