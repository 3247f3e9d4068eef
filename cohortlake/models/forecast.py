"""One-week-ahead revenue forecast per delivery route, backtested against the moving average shown in charts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, trunc

from cohortlake.functions.dates import week_label
from cohortlake.operators.shaping import conform_to_schema
from cohortlake.plans.calendar import WEEKLY, DISPLAY_WINDOW_LENGTHS, period_start
from cohortlake.plans.tables import Star
from cohortlake.session import materialize

log = logging.getLogger(__name__)

BASELINE_WEEKS = 3
LEVEL_WEEKS = 10
TRAINING_WEEKS = 52

# Ridge penalty as a fraction of the predictors' sum of squares. It shrinks the forecast toward the baseline.
RIDGE_PENALTY = 0.15


def weekly_revenue_forecast(
    star: Star, as_of: date, weeks: int = DISPLAY_WINDOW_LENGTHS[WEEKLY]
) -> DataFrame:
    """Return actual revenue, the moving-average baseline and the forecast per route for the last closed ``weeks``.

    The forecast adjusts the baseline with a ridge regression on two predictors: the deviations of the previous week
    and of the longer-term average from the baseline. The model is refitted per route and week on the preceding year;
    with two predictors, this only takes a few window sums. Logs the mean absolute error of forecast and baseline.
    """
    lookback = weeks + TRAINING_WEEKS + LEVEL_WEEKS
    series = _build_weekly_series(
        star.sales,
        period_start(as_of, WEEKLY, -lookback),
        period_start(as_of, WEEKLY, -1),
    )
    revenue = series.actual.cast("double")
    baseline = avg(revenue).over(_trailing_weeks_window(BASELINE_WEEKS))
    regression_cols = {
        "baseline": baseline,
        "y": revenue - baseline,
        "u": avg(revenue).over(_trailing_weeks_window(1)) - baseline,
        "v": avg(revenue).over(_trailing_weeks_window(LEVEL_WEEKS)) - baseline,
    }
    moments = {
        pair: expr(f"sum({pair[0]} * {pair[1]})").over(
            _trailing_weeks_window(TRAINING_WEEKS)
        )
        for pair in ("uu", "uv", "vv", "uy", "vy")
    }
    penalized_moments = {
        name: expr(f"{name} + {RIDGE_PENALTY} * (uu + vv)") for name in ("uu", "vv")
    }
    correction = "try_divide(u * (uy * vv - vy * uv) + v * (vy * uu - uy * uv), uu * vv - uv * uv)"
    backtest = (
        series.withColumns(regression_cols)
        .withColumns(moments)
        .withColumns(penalized_moments)
        .filter(series.week >= lit(period_start(as_of, WEEKLY, -weeks)))
        .withColumns(
            {
                "forecast": expr(f"baseline + coalesce({correction}, 0)"),
                "period_label": week_label("week"),
            }
        )
    )
    schema = "route_no int, period_label string, actual decimal(22,2), baseline double, forecast double"
    backtest = materialize(conform_to_schema(backtest, schema), "forecast")
    errors = (
        backtest.selectExpr(
            "avg(abs(forecast - actual))", "avg(abs(baseline - actual))"
        )
        .fillna(0)
        .first()
    )
    log.info("weekly revenue: mean absolute error %.2f, of the baseline %.2f", *errors)
    return backtest


def _build_weekly_series(
    sales: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return zero-filled weekly revenue from ``first_week`` to ``last_week`` for every route with any earned sale."""
    return (
        sales.filter("is_earned")
        .groupBy("route_no", trunc("earned_date", "week").alias("week"))
        .agg(F.sum("total_num").alias("revenue"))
        .groupBy("route_no")
        .agg(expr("map_from_entries(collect_list(struct(week, revenue))) as revenues"))
        .selectExpr(
            "*",
            f"explode(sequence(date'{first_week}', date'{last_week}', interval 7 days)) as week",
        )
        .selectExpr(
            "route_no", "week", "coalesce(try_element_at(revenues, week), 0) as actual"
        )
    )


def _trailing_weeks_window(weeks: int) -> WindowSpec:
    return Window.partitionBy("route_no").orderBy("week").rowsBetween(-weeks, -1)
