"""Single-table and cross-table data quality checks for the conformed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
)
from pyspark.sql.types import StructType

from cohortlake.functions.numbers import percent
from cohortlake.operators.joins import flag_members, hint_hash_join, lookup_join
from cohortlake.operators.shaping import aggregate_rows, conform_to_schema, union_all
from cohortlake.plans.customer_quality import filter_consumer_lines
from cohortlake.plans.tables import (
    CONFORMED,
    CUSTOMER_QUALITY,
    ITEMS,
    SALES,
    Star,
    Table,
)
from cohortlake.session import materialize
from cohortlake.sources.exports import ORDERS

# Maximum absolute revenue difference allowed when reconciling two tables.
REVENUE_TOLERANCE = 1

# Replaces a null cohort age or month so that it counts as a distinct value.
_UNKNOWN_SENTINEL = 2**31 - 1


def table_totals(
    read_table: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return control totals for reconciling each table: row count, date range and total amount."""
    return union_all(
        read_table(table).selectExpr(
            f"'{table.name}' as table_name",
            "count(*) as row_count",
            f"min({table.day or 'date(null)'}) as first_date",
            f"max({table.day or 'date(null)'}) as last_date",
            f"cast({f'coalesce(sum({table.amount}), 0)' if table.amount else 'null'} as decimal(22,2)) as amount",
        )
        for table in tables
    )


def find_type_mismatches(df: DataFrame, table: Table) -> dict[str, str | None]:
    """Map each declared column with a type mismatch to its actual type in ``df``, or ``None`` if it is missing."""
    actual_types = dict(df.dtypes)
    expected_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(table.schema)
    }
    return {
        name: actual_types.get(name)
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }


def sales_reconciliation(sales: DataFrame) -> DataFrame:
    """Summarize rows, payments and earned revenue by source and transaction type, to reconcile with POS reports."""
    totals = sales.groupBy("source_system", "transaction_type").agg(
        count("*").alias("row_count"),
        count_if("paid").alias("paid_rows"),
        F.sum("collections").alias("collections"),
        count_if("is_earned").alias("earned_rows"),
        F.expr("sum(if(is_earned, total_num, 0))").alias("earned_revenue"),
        F.min("earned_date").alias("first_earned"),
        F.max("earned_date").alias("last_earned"),
    )
    total_revenue = F.sum("earned_revenue").over(Window.partitionBy())
    return conform_to_schema(
        totals.withColumn("revenue_pct", percent(totals.earned_revenue, total_revenue)),
        """source_system string, transaction_type string, row_count bigint, paid_rows bigint, collections decimal(22,2),
        earned_rows bigint, earned_revenue decimal(22,2), revenue_pct double, first_earned date, last_earned date""",
    )


def domain_check(star: Star, raw_orders: DataFrame) -> DataFrame:
    """Report the count and percentage of each categorical value, and whether it is in the allowed domain.

    Raw payment types are also checked against the standardized values, to show the spellings the rules must handle.
    """
    domains = star.rules.domains
    domains["payment_type"] = domains["payment_type_std"]

    def count_values(table_name: str, df: DataFrame) -> DataFrame:
        categorical_columns = [column for column in df.columns if column in domains]
        combinations = df.groupBy(
            lit(table_name).alias("table_name"), *categorical_columns
        ).count()
        with_total = combinations.withColumn(
            "table_rows", df.select(count("*")).scalar()
        )
        return with_total.unpivot(
            ["table_name", "table_rows", "count"],
            categorical_columns,
            "column_name",
            "cell_value",
        )

    counts = (
        union_all(
            [
                count_values(SALES.name, star.sales),
                count_values(ITEMS.name, star.items),
                count_values(ORDERS.name, raw_orders),
            ]
        )
        .dropna(subset="cell_value")
        .groupBy("table_name", "column_name", "cell_value")
        .agg(
            F.sum("count").alias("row_count"),
            percent(F.sum("count"), F.max("table_rows")).alias("row_pct"),
        )
    )
    allowed_values = create_map(
        *(lit(part) for domain in domains.items() for part in domain)
    )[counts.column_name]
    return counts.withColumn(
        "in_domain", array_contains(allowed_values, counts.cell_value)
    )


def output_validation(star: Star) -> DataFrame:
    """Check for empty tables and null ids, and reconcile customer quality revenue with earned sales."""

    def compute_metrics(table: Table) -> DataFrame:
        df = star.read(table)
        checks = [
            (table, "not_empty", "count(*)"),
            (table, "null_customer_id", "count_if(customer_id_std is null)"),
        ]
        if "order_id_std" in df.columns:
            checks.append((table, "null_order_id", "count_if(order_id_std is null)"))
        if table is SALES:
            checks.append(
                (CUSTOMER_QUALITY, "revenue", "-sum(if(is_earned, total_num, 0))")
            )
        if table is CUSTOMER_QUALITY:
            checks.append((table, "revenue", "sum(monthly_revenue)"))
        metric_exprs = [
            {
                "table_name": f"'{target.name}'",
                "check_name": f"'{check_name}'",
                "part": f"cast({expr} as decimal(22,2))",
            }
            for target, check_name, expr in checks
        ]
        return aggregate_rows(df, metric_exprs)

    pass_condition = f"""case check_name when 'not_empty' then observed > 0
        when 'revenue' then abs(observed) <= {REVENUE_TOLERANCE} else observed = 0 end"""
    return (
        union_all(map(compute_metrics, CONFORMED))
        .groupBy("table_name", "check_name")
        .agg(F.expr("cast(coalesce(sum(part), 0) as decimal(22,2)) as observed"))
        .withColumn("passed", F.expr(pass_condition))
    )


def cross_table_integrity(star: Star) -> DataFrame:
    """Count orphan keys: orders with items but no sale (including business orders) and unknown customers in sales."""
    counts = _find_missing_keys(
        "orphan_orders", star.items, star.sales, "order_id_std"
    ).unionByName(
        _find_missing_keys(
            "unknown_customers", star.sales, star.customers, "customer_id_std"
        )
    )
    return conform_to_schema(
        counts.withColumn(
            "missing_pct", percent(counts.missing_keys, counts.key_count)
        ),
        "check_name string, key_count bigint, missing_keys bigint, missing_pct double, affected_rows bigint",
    )


def _find_missing_keys(
    check_name: str, df: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Count keys missing from ``reference_df``. Unlike a join, aggregating a union combines duplicates map-side."""
    tagged = (
        df.selectExpr(key, "false as is_known")
        .unionByName(reference_df.selectExpr(key, "true as is_known"))
        .dropna()
    )
    key_stats = tagged.groupBy(key).agg(
        F.expr("count_if(not is_known) as uses"),
        F.expr("not bool_or(is_known) as missing"),
    )
    return key_stats.filter("uses > 0").selectExpr(
        f"'{check_name}' as check_name",
        "count(*) as key_count",
        "count_if(missing) as missing_keys",
        "coalesce(sum(if(missing, uses, 0)), 0) as affected_rows",
    )


def null_cohort_report(star: Star) -> DataFrame:
    """List customers whose earned sales are excluded from cohort reports by a null cohort, along with the cause."""
    earned_sales = star.sales.filter("is_earned")
    affected_customers = (
        earned_sales.filter("cohort_month is null")
        .groupBy("customer_id_std")
        .agg(count("*").alias("earned_rows"), F.sum("total_num").alias("revenue"))
    )
    missing_signup = star.customers.filter("cohort_month is null").selectExpr(
        "customer_id_std", "'no_signup_date' as cause"
    )
    return (
        affected_customers.withColumn(
            "earned_pct",
            col("earned_rows") * 100 / earned_sales.select(count("*")).scalar(),
        )
        .join(missing_signup, "customer_id_std", "left")
        .fillna({"cause": "unknown_customer"})
    )


def quality_fallback_counts(star: Star) -> DataFrame:
    """Count customer quality fallbacks per month: sales with no lines and customer-months with revenue but no items."""
    sales = flag_members(
        star.sales.filter("is_earned"),
        filter_consumer_lines(star.items),
        "order_id_std",
        "has_lines",
    )
    sales_counts = sales.groupBy("order_cohort_month").agg(
        count("*").alias("earned_rows"),
        F.expr("count_if(not has_lines) as rows_without_lines"),
    )
    customer_counts = star.customer_quality.groupBy("order_cohort_month").agg(
        count("*").alias("customer_months"),
        F.expr(
            "count_if(monthly_revenue > 0 and monthly_items = 0) as revenue_without_items"
        ),
    )
    return sales_counts.join(customer_counts, "order_cohort_month", "full").fillna(0)


def order_key_conflicts(star: Star) -> DataFrame:
    """Find order ids that are duplicated in sales or whose lines span months; both cause double counting in reports.

    A cheap count/min/max aggregation finds these ids, so distinct counts run only on their rows. A hash semi-join
    selects those rows, so no task has to buffer and sort its partition of the facts.
    """
    age_expr = f"coalesce(months_since_cohort, {_UNKNOWN_SENTINEL}) as age"
    month_expr = f"coalesce(unix_date(item_cohort_month), {_UNKNOWN_SENTINEL}) as month"
    sales = star.sales.selectExpr(
        "order_id_std", "customer_id_std", "source_system", age_expr
    )
    facts = union_all([sales, star.items.selectExpr("order_id_std", month_expr)])
    flagged = facts.groupBy("order_id_std").agg(
        F.expr("count(age) > 1 or min(month) < max(month) as conflicts")
    )
    conflicts = materialize(flagged.filter("conflicts").drop("conflicts"), "conflicts")
    return (
        lookup_join(
            facts,
            hint_hash_join(conflicts, conflicts.count()),
            "order_id_std",
            "left_semi",
        )
        .groupBy("order_id_std")
        .agg(
            count("age").alias("sale_rows"),
            count_distinct("customer_id_std").alias("customers"),
            count_distinct("source_system").alias("sources"),
            count_distinct("age").alias("cohort_ages"),
            count_distinct("month").alias("item_months"),
        )
    )
