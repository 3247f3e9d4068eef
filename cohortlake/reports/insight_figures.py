"""Input metrics for the insight rules, computed with a few aggregations over the relevant date ranges."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, concat, desc, expr, lit, when

from cohortlake.plans.calendar import Periods, day_range_predicate, period_start
from cohortlake.plans.tables import Star
from cohortlake.reports.cohorts import find_reactivations
from cohortlake.reports.concentration import top_quintile_revenue
from cohortlake.reports.measures import (
    CUSTOMER_COUNTS,
    LINE_SUMS,
    SALE_SUMS,
    aggregate_lines,
    aggregate_sales,
)

# ``recent_revenue`` is the mean over this many earlier periods with sales.
RECENT_PERIODS = 4

# Lag for each metric name prefix, in periods before the last closed period.
_LAGS = {"": 0, "prior_": 1, "year_ago_": 12}


class InsightMetrics:
    """Builds queries for the requested metrics of the last ``grain`` period that closed before ``as_of``."""

    def __init__(
        self, star: Star, as_of: date, grain: str, metric_names: Collection[str]
    ) -> None:
        self._star = star
        self._grain = grain
        self._wanted = set(metric_names)
        self._starts = {
            prefix: period_start(as_of, grain, -1 - lag)
            for prefix, lag in _LAGS.items()
        }
        self._periods = Periods(as_of).only(grain)
        self._closed = self._periods.since(self._starts[""])

    def plans(self) -> list[Callable[[], DataFrame]]:
        """Return query builders for the requested metrics. Each outputs ``grain, name, value, subject`` columns."""
        metrics_by_plan = {
            self._of_sales: {
                prefix + name
                for prefix in _LAGS
                for name in (*SALE_SUMS, *CUSTOMER_COUNTS)
            },
            self._of_lines: {prefix + name for prefix in _LAGS for name in LINE_SUMS},
            self._leaders: {"top_item_category", "top_service_type"},
            self._top_fifth: {"top_fifth_revenue"},
            self._reactivated: {"reactivated_customers"},
            self._multi_service: {"rated_customers", "multi_service_customers"},
            self._recent_revenue: {"recent_revenue"},
        }
        if unknown := self._wanted.difference(*metrics_by_plan.values()):
            raise ValueError(f"no such figures: {', '.join(sorted(unknown))}")
        return [plan for plan, names in metrics_by_plan.items() if names & self._wanted]

    def _of_sales(self) -> DataFrame:
        names, starts = self._wanted_of([*SALE_SUMS, *CUSTOMER_COUNTS])
        predicate = " or ".join(
            day_range_predicate("earned_date", day, period_start(day, self._grain, 1))
            for day in starts
        )
        sales = self._periods.assign(self._star.sales.filter(predicate), "earned_date")
        return self._with_prefixes(aggregate_sales(sales, names), names)

    def _of_lines(self) -> DataFrame:
        names, starts = self._wanted_of(list(LINE_SUMS))
        return self._with_prefixes(
            aggregate_lines(self._star, self._periods.since(min(starts)), names), names
        )

    def _leaders(self) -> DataFrame:
        """Return the top category and service type by item quantity, breaking ties alphabetically."""
        return (
            self._closed.assign(self._star.items, "item_date")
            .unpivot(
                ["grain", "quantity"],
                ["item_category", "service_type"],
                "kind",
                "subject",
            )
            .groupBy("grain", "kind", "subject")
            .agg(F.sum("quantity").cast("double").alias("items"))
            .groupBy("grain", concat(lit("top_"), "kind").alias("name"))
            .agg(
                expr("max(items) as value"),
                expr("min_by(subject, struct(-items, subject)) as subject"),
            )
        )

    def _top_fifth(self) -> DataFrame:
        return self._stacked(
            top_quintile_revenue(self._star, self._closed), ["top_fifth_revenue"]
        )

    def _reactivated(self) -> DataFrame:
        reactivations = self._closed.assign(
            find_reactivations(self._star.sales), "month"
        )
        return self._stacked(
            reactivations.selectExpr("count(*) as reactivated_customers")
        )

    def _multi_service(self) -> DataFrame:
        customers = self._closed.assign(
            self._star.customer_quality, "order_cohort_month"
        )
        count_exprs = (
            "count(*) as rated_customers",
            "count_if(is_multi_service) as multi_service_customers",
        )
        return self._stacked(customers.selectExpr(*count_exprs))

    def _recent_revenue(self) -> DataFrame:
        """Average revenue over the latest ``RECENT_PERIODS`` periods with sales before the last closed period.

        The value is null if the last closed period has no sales.
        """
        totals = aggregate_sales(
            self._periods.assign(self._star.sales, "earned_date"), ["revenue"]
        )
        latest = totals.orderBy(desc("first_day")).limit(RECENT_PERIODS + 1)
        is_last_closed = latest.first_day == lit(self._starts[""])
        avg_revenue = avg(when(~is_last_closed, latest.revenue.cast("double")))
        return self._stacked(
            latest.agg(
                when(bool_or(is_last_closed), avg_revenue).alias("recent_revenue")
            )
        )

    def _wanted_of(self, measures: Sequence[str]) -> tuple[list[str], list[date]]:
        """Return the requested subset of ``measures`` and the start dates of the periods to compute them for."""
        pairs = [
            (prefix, name)
            for prefix in _LAGS
            for name in measures
            if prefix + name in self._wanted
        ]
        return sorted({name for _, name in pairs}), sorted(
            {self._starts[prefix] for prefix, _ in pairs}
        )

    def _with_prefixes(self, totals: DataFrame, names: Sequence[str]) -> DataFrame:
        when_clauses = " ".join(
            f"when date'{day}' then '{prefix}'" for prefix, day in self._starts.items()
        )
        prefixed = totals.selectExpr(
            "*", f"case first_day {when_clauses} end as prefix"
        ).filter("prefix is not null")
        return self._stacked(prefixed, names, prefix="prefix")

    def _stacked(
        self, totals: DataFrame, names: Sequence[str] = (), prefix: str = "''"
    ) -> DataFrame:
        row_exprs = [
            f"concat({prefix}, '{name}'), double({name})"
            for name in names or totals.columns
        ]
        stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) as (name, value)"
        return totals.selectExpr(
            f"'{self._grain}' as grain", stack_expr, "string(null) as subject"
        )
