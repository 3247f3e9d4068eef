"""Write user-facing reports: the monthly business review and CSV downloads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import NumericType

from cohortlake.operators.ranking import sort_with_salting
from cohortlake.operators.shaping import union_all
from cohortlake.plans.calendar import (
    MONTHLY,
    WEEKLY,
    Periods,
    parse_label,
    period_start,
)
from cohortlake.plans.tables import Star
from cohortlake.reports import (
    cohorts,
    concentration,
    periodic,
    receivables,
    rfm,
    trends,
)
from cohortlake.reports.measures import get_display_periods
from cohortlake.session import materialize, map_concurrently
from cohortlake.sources.versions import VersionedFolder, replace_csv

REVIEW_OLDEST_LIMIT = 10

_SECTION_SCHEMA = "entry string, figure double"

Sections = dict[str, DataFrame]


def _build_acquisition_report(star: Star, periods: Periods) -> DataFrame:
    return cohorts.new_vs_existing(star, periods).join(
        cohorts.reactivations(star, periods), "period_label"
    )


# Maps each dashboard download to its report function and supported grains.
DOWNLOADS = {
    "acquisition": (_build_acquisition_report, {MONTHLY}),
    "cohort": (cohorts.cohort_age_measures, {MONTHLY}),
    "per_customer": (periodic.customer_measures, {MONTHLY, WEEKLY}),
    "logistics": (periodic.logistics_measures, {MONTHLY, WEEKLY}),
    "collections": (periodic.payment_measures, {MONTHLY, WEEKLY}),
    "concentration": (concentration.revenue_pareto, {MONTHLY}),
}


def export_window(
    star: Star,
    periods: Periods,
    period_label: str,
    folder: str,
    schema: str = periodic.CORE_TOTALS_SCHEMA,
) -> DataFrame:
    """Overwrite the CSV export of the display window ending at ``period_label`` and read it back."""
    df = trends.display_window(star, periods, period_label, schema)
    return replace_csv(
        df.repartition(1).sortWithinPartitions("window_position"),
        f"{folder}/measures_{period_label}",
    )


def export_download(
    star: Star, periods: Periods, download: str, period_label: str, folder: str
) -> DataFrame:
    """Overwrite the CSV export of a ``DOWNLOADS`` report for ``period_label`` and read its metrics back in long format.

    Downloads cover the display window, oldest period first; ``concentration`` covers one month's customers, by rank.
    """
    build_report, _ = DOWNLOADS[download]
    if download == "concentration":
        df = build_report(star, periods.just(period_label)).orderBy("revenue_rank")
    else:
        df = build_report(star, get_display_periods(star, periods, period_label))
        df = df.repartition(1).sortWithinPartitions(
            "period_label", *{"cohort_age"}.intersection(df.columns)
        )
    exported_df = replace_csv(df, f"{folder}/{download}_{period_label}")

    member_exprs = {"cohort": "'M' || cohort_age", "concentration": "customer_id_std"}
    name_expr = (
        "nullif(customer_name, '')"
        if "customer_name" in exported_df.columns
        else "string(null)"
    )
    id_exprs = [
        f"'{download}' as download",
        "period_label",
        f"{member_exprs.get(download, repr('all'))} as member",
    ]
    metrics = [
        c.name
        for c in exported_df.schema
        if isinstance(c.dataType, NumericType) and c.name != "cohort_age"
    ]
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    unpivot_expr = f"stack({len(metrics)}, {stack_args}) as (metric, metric_value)"
    return exported_df.selectExpr(
        *id_exprs, unpivot_expr, f"{name_expr} as customer_name"
    )


def export_outstanding(star: Star, as_of: date, folder: str) -> DataFrame:
    """Overwrite the CSV export of all unpaid orders, sorted oldest first across part files, and read it back."""
    unpaid_orders = receivables.outstanding_orders(star, as_of)
    return replace_csv(
        sort_with_salting(unpaid_orders, receivables.oldest_first()), folder
    )


def monthly_review(star: Star, periods: Periods, month: str, folder: str) -> DataFrame:
    """Overwrite a month's business review tables, one per section, and return the union of their entries.

    If the month is not closed or has no sales, write nothing and return an empty DataFrame.
    """
    spark = star.spark
    review_period = periods.just(month)
    if review_period.assign(star.sales, "earned_date").isEmpty():
        return spark.createDataFrame([], f"report_section string, {_SECTION_SCHEMA}")

    def executive_summary() -> Sections:
        metrics = "customers items_total revenue stops client_count subscribers rev_client rev_sub"
        return {
            "executive": _columns(periodic.core_measures(star, review_period), metrics)
        }

    def mom_change() -> Sections:
        return {
            "change": _rank_entries(
                trends.changes_for_period(
                    star, periods, month, trends.HEADLINE_MEASURES
                ),
                "metric",
                "change_pct",
            )
        }

    def prior_year() -> Sections:
        same_month_last_year = period_start(parse_label(month)[1], MONTHLY, -12)
        yoy_df = trends.year_over_year(
            star, periods.through(month).since(same_month_last_year)
        )
        month_df = yoy_df.filter(
            (yoy_df.period_label == month) & (yoy_df.metric != "stops")
        )
        return {"prior_year": _rank_entries(month_df, "metric", "prior_value")}

    def acquisition() -> Sections:
        metrics = "new_customers existing_customers new_revenue existing_revenue"
        return {
            "acquisition": _columns(
                cohorts.new_vs_existing(star, review_period), metrics
            )
        }

    def segments() -> Sections:
        segments_df = materialize(rfm.rfm_segments(star, month), "segments")
        return {
            f"rfm_{name}": _rank_entries(segments_df, "segment", name, by="customers")
            for name in ("customers", "revenue")
        }

    def logistics() -> Sections:
        metrics = "stops deliveries pickups items_delivered rev_per_delivery"
        return {
            "logistics": _columns(
                periodic.logistics_measures(star, review_period), metrics
            )
        }

    def geography() -> Sections:
        geo_df = periodic.geo_split(star, review_period)
        return {
            f"geo_{metric}": _rank_entries(geo_df, "route_category", metric)
            for metric in ("stops", "revenue")
        }

    def categories() -> Sections:
        return {
            "categories": _rank_entries(
                periodic.category_mix(star, review_period),
                "item_category",
                "items_total",
            )
        }

    def finance() -> Sections:
        metrics = "revenue collections collection_rate stripe terminal cash avg_days_to_payment"
        return {
            "collections": _columns(
                periodic.payment_measures(star, review_period), metrics
            ),
            "outstanding": _columns(
                receivables.outstanding_summary(star), "order_count amount"
            ),
            "oldest_unpaid": receivables.outstanding_oldest(
                star, periods.as_of, REVIEW_OLDEST_LIMIT
            ),
        }

    builders = (
        executive_summary,
        mom_change,
        prior_year,
        acquisition,
        segments,
        logistics,
        geography,
        categories,
        finance,
    )
    with VersionedFolder(spark, f"{folder}/review_{month}").replacing() as version_path:

        def write_sections(builder: Callable[[], Sections]) -> list[str]:
            sections = builder()
            for name, df in sections.items():
                df.write.parquet(f"{version_path}/{name}.parquet")
            return [name for name, df in sections.items() if "entry" in df.columns]

        section_names = [
            name
            for names in map_concurrently(spark, write_sections, builders).values()
            for name in names
        ]
    return union_all(
        spark.read.schema(_SECTION_SCHEMA)
        .parquet(f"{version_path}/{name}.parquet")
        .selectExpr(f"'{name}' as report_section", "*")
        for name in section_names
    )


def _columns(df: DataFrame, column_names: str) -> DataFrame:
    """Unpivot the space-separated ``column_names`` of a single-row report into one entry per column."""
    return df.unpivot(
        [],
        [df[name].cast("double").alias(name) for name in column_names.split()],
        "entry",
        "figure",
    )


def _rank_entries(
    df: DataFrame, label_column: str, value_column: str, by: str | None = None
) -> DataFrame:
    """Return one entry per row of a small report, sorted descending on ``by`` (default: ``value_column``)."""
    sorted_df = df.repartition(1).sortWithinPartitions(
        desc(by or value_column), label_column
    )
    return sorted_df.selectExpr(
        f"{label_column} as entry", f"double({value_column}) as figure"
    )
