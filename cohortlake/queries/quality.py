"""Entry points for the data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.jobs.conform import Conformer
from cohortlake.quality import baselines, conformed, raw
from cohortlake.queries.inputs import load_exports, load_star
from cohortlake.session import scratch_path, run_concurrently
from cohortlake.sources.exports import (
    CUSTOMERS,
    PRIOR_CUSTOMERS,
    read_table,
    normalize_column_names,
)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the exports with its detected format and parsed timestamp."""
    return raw.profile_date_strings(load_exports(spark, data_dir))


def date_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse failure rate per date column, to detect format changes in the source."""
    return raw.date_parse_loss(load_exports(spark, data_dir))


def cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order values that strict casts would silently turn into null."""
    return raw.cast_loss(load_exports(spark, data_dir))


def row_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw order, invoice and item rows and sum their amounts by outcome: ``kept`` or the drop reason."""
    return raw.row_drop_audit(load_exports(spark, data_dir), load_star(spark, data_dir))


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and shares for categorical columns, flagging values outside the allowed set."""
    return conformed.domain_check(
        load_star(spark, data_dir), load_exports(spark, data_dir).orders
    )


def output_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each conformed table is non-empty and has no null ids, and reconcile revenue across tables."""
    return conformed.output_validation(load_star(spark, data_dir))


def cross_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from items to sales and from sales to customers."""
    return conformed.cross_table_integrity(load_star(spark, data_dir))


def null_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose earned sales have no sign-up cohort and are therefore excluded from cohort reports."""
    return conformed.null_cohort_report(load_star(spark, data_dir))


def quality_fallback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, how often the customer quality table falls back to sales without line items."""
    return conformed.quality_fallback_counts(load_star(spark, data_dir))


def order_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that are duplicated or span months, causing reports to double-count revenue or items."""
    return conformed.order_key_conflicts(load_star(spark, data_dir))


def customer_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two downloads of the customer list for column, row and value changes."""
    download_dfs = (
        normalize_column_names(read_table(spark, data_dir, name))
        for name in (PRIOR_CUSTOMERS, CUSTOMERS.name)
    )
    return baselines.compare_downloads(CUSTOMERS.name, *download_dfs, "customer_id")


def sales_baseline_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a sales baseline from the prior customer export, and return the orders that differ from it."""
    prior_exports = load_exports(spark, data_dir, customer_export=PRIOR_CUSTOMERS)
    baseline = Conformer(prior_exports, scratch_path(spark, "baseline")).star
    current = load_star(spark, data_dir)
    sales_dfs = run_concurrently(spark, lambda: baseline.sales, lambda: current.sales)
    return baselines.verify("sales", *sales_dfs).surplus_by("order_id_std")
