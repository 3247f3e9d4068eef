"""Trend reports for headline measures: period over period, year over year, moving averages and display windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    count,
    expr,
    lag,
    lit,
    row_number,
    substring,
    when,
)

from cohortlake.plans.calendar import Periods
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import (
    PERIOD_KEYS,
    unpivot_measures,
    get_display_periods,
    period_window,
    with_period_label,
    get_latest_periods,
    aggregate_lines,
    compute_measures,
    aggregate_sales,
)
from cohortlake.reports.periodic import (
    CORE_SCHEMA,
    select_report_columns,
    measure_names,
)

HEADLINE_MEASURES = ("customers", "items_total", "revenue", "stops")

# Absolute percentage changes up to this threshold are classified as flat.
FLAT_THRESHOLD_PCT = 0.5


def period_over_period(
    star: Star, periods: Periods, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each measure's change and direction since the previous period with sales. Defaults to the core measures."""
    measures = measures or measure_names(CORE_SCHEMA)
    return select_report_columns(
        with_changes(
            unpivot_measures(compute_measures(star, periods, measures), measures),
            period_window("metric"),
        ),
        "metric string, metric_value double, prior_value double, change_pct double, direction string",
    )


def with_changes(metrics: DataFrame, series_window: WindowSpec) -> DataFrame:
    """Add ``prior_value``, ``change_pct`` and ``direction`` by lagging ``metric_value`` over ``series_window``."""
    changes = metrics.withColumn(
        "prior_value", lag("metric_value").over(series_window)
    ).withColumn(
        "change_pct",
        expr("try_divide(100 * (metric_value - prior_value), abs(prior_value))"),
    )
    # Round so that floating-point error cannot push a change of exactly 0.5% over the threshold.
    rounded_pct = F.round(changes.change_pct, 12)
    direction = (
        when(rounded_pct > FLAT_THRESHOLD_PCT, "up")
        .when(rounded_pct < -FLAT_THRESHOLD_PCT, "down")
        .when(rounded_pct.isNotNull(), "flat")
    )
    return changes.withColumn("direction", direction)


def changes_for_period(
    star: Star, periods: Periods, selected_period: str, measures: Sequence[str]
) -> DataFrame:
    """Return the ``period_over_period`` rows for ``selected_period`` only."""
    changes = period_over_period(
        star, get_latest_periods(star, periods.through(selected_period), 2), measures
    )
    return changes.filter(changes.period_label == selected_period)


def year_over_year(star: Star, periods: Periods) -> DataFrame:
    """Compare each headline measure with the same month or week number of the prior year, using 0 if it is missing.

    A prior-year period with line items but no sales still contributes its item count.
    """
    sales_totals = aggregate_sales(
        periods.assign(star.sales, "earned_date"),
        ["sale_rows", "customers", "revenue", "stops"],
    )
    totals = with_period_label(
        sales_totals.join(
            aggregate_lines(star, periods, ["items_total"]), PERIOD_KEYS, "full"
        ).fillna(0)
    )
    year = substring("period_label", 1, 4).cast("int")
    period_suffix = substring("period_label", 5, 4)
    prior_year_window = (
        Window.partitionBy("grain", "metric", period_suffix)
        .orderBy(year)
        .rangeBetween(-1, -1)
    )
    comparison = unpivot_measures(
        totals, HEADLINE_MEASURES, keep=["sale_rows"]
    ).withColumns(
        {
            "year_ago_label": concat(year - 1, period_suffix),
            "prior_value": coalesce(
                F.max("metric_value").over(prior_year_window), lit(0.0)
            ),
        }
    )
    return select_report_columns(
        comparison.filter("sale_rows > 0"),
        "metric string, metric_value double, year_ago_label string, prior_value double",
    )


def moving_average(star: Star, periods: Periods, window_size: int = 3) -> DataFrame:
    """Compute the moving average of each headline measure over the last ``window_size`` periods with sales."""
    trailing_window = period_window("metric").rowsBetween(
        1 - window_size, Window.currentRow
    )
    smoothed = unpivot_measures(
        compute_measures(star, periods, HEADLINE_MEASURES), HEADLINE_MEASURES
    ).withColumns(
        {
            "moving_avg": avg("metric_value").over(trailing_window),
            "periods_used": count("*").over(trailing_window),
        }
    )
    return select_report_columns(
        smoothed,
        "metric string, metric_value double, moving_avg double, periods_used int",
    )


def display_window(
    star: Star, periods: Periods, selected_period: str, schema: str = CORE_SCHEMA
) -> DataFrame:
    """Return report rows for the last 6 months or 13 weeks with sales through ``selected_period``."""
    totals = compute_measures(
        star, get_display_periods(star, periods, selected_period), measure_names(schema)
    )
    numbered = totals.withColumn("window_position", row_number().over(period_window()))
    return select_report_columns(numbered, f"window_position int, {schema}")
