"""The measures in long, labelled form, for charts and exports that pick metrics by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, expr, lit, when
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from cohortlake.functions.formatting import (
    COUNT,
    CURRENCY,
    PERCENTAGE,
    RATIO,
    format_days,
    format_metric,
    format_period,
    format_signed,
)
from cohortlake.operators.shaping import inline_records, alias_columns, union_all
from cohortlake.plans.calendar import MONTHLY, Periods
from cohortlake.plans.tables import Star
from cohortlake.reports import cohorts, concentration, periodic, trends
from cohortlake.reports.measures import get_latest_periods, compute_measures
from cohortlake.session import materialize, map_concurrently

Metric = dict[str, str]
Report = Callable[[Star, Periods], DataFrame]

METRIC_GROUPS = {
    "core_measures": periodic.CORE_SCHEMA,
    "customer_measures": periodic.CUSTOMER_MEASURES_SCHEMA,
    "logistics_measures": periodic.LOGISTICS_SCHEMA,
    "processing_efficiency": periodic.PROCESSING_SCHEMA,
    "payment_measures": periodic.PAYMENTS_SCHEMA,
}

# The columns of the two facts that those five read.
TIDY_COLUMNS = {
    "sales": (
        "transaction_type",
        "payment_type_std",
        "customer_id_std",
        "order_id_std",
        "total_num",
        "collections",
        "earned_date",
        "order_cohort_month",
        "months_since_cohort",
        "pieces",
        "has_delivery",
        "has_pickup",
        "is_subscription_service",
        "processing_days",
        "time_in_store_days",
        "days_to_payment",
    ),
    "items": ("order_id_std", "item_date", "item_cohort_month", "quantity"),
}

# The reports beyond those five, each with the column that splits its periods.
_BREAKDOWNS: dict[Report, str | None] = {
    periodic.category_mix: "item_category",
    periodic.service_mix: "service_type",
    periodic.geo_split: "route_category",
    cohorts.cohort_age_measures: "cohort_age",
    cohorts.cohort_retention: None,
    cohorts.new_vs_existing: None,
    cohorts.reactivations: None,
    concentration.top_customer_shares: None,
}
_WEEKLY_BREAKDOWNS = (periodic.category_mix, periodic.service_mix, periodic.geo_split)
_LABEL_COLUMNS = ("grain", "period_label", "prior_label")

# The kind of a metric that is a place in an order, and so adds up to nothing.
RANK = "rank"

# What readers see, where the metric's own name with spaces would not do.
_LABELS = {
    "customers": "Active customers",
    "client_count": "Pay-per-order clients",
    "items_total": "Items",
    "items_client": "Items of clients",
    "items_sub": "Items under subscription",
    "sub_items_share": "Share of items under subscription",
    "rev_client": "Revenue from clients",
    "rev_sub": "Revenue from subscriptions",
    "avg_order_value": "Revenue per item",
    "processed_rows": "Orders cleaned",
    "collected_rows": "Orders handed back",
    "avg_time_in_store_days": "Average days in store",
    "stripe": "Collected online",
    "terminal": "Collected by card",
    "cash": "Collected in cash",
    "period_express_share": "Express share of all items",
    "multi_service": "Multi-service customers",
}
_ABBREVIATIONS = {"rev": "revenue", "avg": "average"}

_REGISTRY_SCHEMA = (
    "metric_group string, metric string, metric_kind string, display_label string"
)
_LONG_FORM_SCHEMA = "metric_group string, metric string, metric_value double, metric_kind string, display_label string"


def describe_metric(group: str, column: StructField) -> Metric:
    """A report column's entry in the metric registry."""
    name = column.name
    if isinstance(column.dataType, DecimalType) or name.startswith(
        ("rev_per_", "avg_order_value", "spend_threshold")
    ):
        kind = CURRENCY
    elif name.endswith(("_share", "_rate", "_retention")):
        kind = PERCENTAGE
    elif name.endswith("_rank"):
        kind = RANK
    else:
        kind = RATIO if isinstance(column.dataType, DoubleType) else COUNT
    label = (
        _LABELS.get(name)
        or " ".join(
            _ABBREVIATIONS.get(word, word) for word in name.split("_")
        ).capitalize()
    )
    return {
        "metric_group": group,
        "metric": name,
        "metric_kind": kind,
        "display_label": label,
    }


def build_metric_registry() -> list[Metric]:
    """Group, name, kind and label of every metric of the five period reports."""
    return [
        describe_metric(group, column)
        for group, columns in METRIC_GROUPS.items()
        for column in StructType.fromDDL(columns)
    ]


def tidy_metrics(star: Star, periods: Periods) -> DataFrame:
    """One row per period and registered metric. The five reports share their aggregations."""
    metrics = build_metric_registry()
    return periodic.select_report_columns(
        _to_long_form(compute_measures(star, periods, _names(metrics)), metrics),
        _LONG_FORM_SCHEMA,
    )


def breakdown_metrics(star: Star, periods: Periods) -> DataFrame:
    """The same long form for the monthly customer reports and for the reports that split a period by ``member``.

    A member is a garment category, service type, route category or cohort age; it is ``All`` for a figure of the whole
    period. Every percentage is a fraction of 1, so a report's ``<name>_pct`` becomes ``<name>_share``.
    """

    def one(report: Report) -> DataFrame:
        member = _BREAKDOWNS[report]
        rows = report(star, periods)
        shares = {
            name: name.replace("_pct", "_share")
            for name in rows.columns
            if name.endswith("_pct")
        }
        rows = rows.withColumns(
            {name: rows[name] / 100 for name in shares}
        ).withColumnsRenamed(shares)
        columns = [
            column
            for column in rows.schema
            if column.name not in (*_LABEL_COLUMNS, member)
        ]
        long = _to_long_form(
            rows, [describe_metric(report.__name__, column) for column in columns]
        ).withColumns(
            {
                "grain": col("grain") if "grain" in rows.columns else lit(MONTHLY),
                "member": expr(
                    f"if(metric like 'period%', 'All', string({member}))"
                    if member
                    else "'All'"
                ),
            }
        )
        return materialize(
            periodic.select_report_columns(
                long, f"member string, {_LONG_FORM_SCHEMA}"
            ).distinct(),
            report.__name__,
        )

    of_these_grains = [
        report
        for report in _BREAKDOWNS
        if MONTHLY in periods.grains or report in _WEEKLY_BREAKDOWNS
    ]
    return union_all(map_concurrently(star.spark, one, of_these_grains).values())


def metric_cards(star: Star, periods: Periods, selected: str) -> DataFrame:
    """Every tidy and breakdown metric of the ``selected`` period as the text of a card: its value and its change."""
    # The change needs the period before, and that period's retention the one before it.
    recent = get_latest_periods(star, periods.through(selected), 3)
    metrics = (
        tidy_metrics(star, recent)
        .withColumn("member", lit("All"))
        .unionByName(breakdown_metrics(star, recent))
    )
    series = Window.partitionBy("metric_group", "metric", "member").orderBy(
        "period_label"
    )
    cards = trends.with_changes(metrics, series).filter(col("period_label") == selected)
    figure = format_metric(cards.metric_value, cards.metric_kind, star.rules.currency)
    texts = {
        "period_text": format_period(cards.period_label),
        "value_text": when(
            cards.metric.contains("days"), format_days(cards.metric_value)
        )
        .when(cards.metric_kind == RANK, expr("'#' || int(metric_value)"))
        .otherwise(figure),
        "change_text": concat(format_signed(cards.change_pct, 0), lit("%")),
    }
    return cards.select(
        "period_label",
        "metric_group",
        "metric",
        "member",
        "display_label",
        *alias_columns(texts),
        "direction",
    )


def _names(metrics: list[Metric]) -> list[str]:
    return list(dict.fromkeys(entry["metric"] for entry in metrics))


def _to_long_form(report: DataFrame, metrics: list[Metric]) -> DataFrame:
    cases = " ".join(f"when '{name}' then double({name})" for name in _names(metrics))
    described = report.select("*", inline_records(metrics, _REGISTRY_SCHEMA))
    return described.withColumn("metric_value", expr(f"case metric {cases} end"))
