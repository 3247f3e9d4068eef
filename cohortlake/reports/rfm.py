"""Customer RFM (recency, frequency, monetary) metrics, quintile scores and segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from cohortlake.functions.classify import first_match
from cohortlake.operators.ranking import with_running_totals
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.calendar import (
    MONTHLY,
    day_range_predicate,
    parse_label,
    period_start,
)
from cohortlake.plans.tables import Star
from cohortlake.reports.measures import IS_PURCHASE
from cohortlake.session import materialize

LOOK_BACK_MONTHS = 6
QUINTILES = 5

# Conditions are evaluated in order; each customer is assigned the first matching segment.
SEGMENTS = {
    "Champions": "r_score >= 4 and f_score >= 4",
    "Loyal": "r_score >= 3 and f_score >= 3",
    "Recent": "r_score >= 4",
    "At Risk": "f_score >= 3",
    "Frequent": "r_score = 3",
    "Other": "true",
}
INACTIVE = "Inactive"


def get_look_back_purchases(sales: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return purchases earned in each ``month`` or the six months before it, with ``days_ago`` relative to month end."""

    def get_purchases_for_month(month: str) -> DataFrame:
        first_day = parse_label(month)[1]
        start, end = (
            period_start(first_day, MONTHLY, offset)
            for offset in (-LOOK_BACK_MONTHS, 1)
        )
        purchases = sales.filter(IS_PURCHASE).filter(
            day_range_predicate("earned_date", start, end)
        )
        return purchases.withColumns(
            {"month": lit(month), "days_ago": datediff(lit(end), "earned_date") - 1}
        )

    return union_all(map(get_purchases_for_month, dict.fromkeys(months)))


def build_rfm_snapshots(
    sales: DataFrame, months: Sequence[str], extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``monetary`` per ``month`` and customer with positive look-back spend.

    ``extra_aggs`` lists additional SQL aggregate expressions over the output of ``get_look_back_purchases``.
    """
    return (
        get_look_back_purchases(sales, months)
        .groupBy("month", "customer_id_std")
        .agg(
            F.min("days_ago").alias("recency"),
            count_distinct("order_id_std").alias("frequency"),
            F.sum("total_num").alias("monetary"),
            *map(expr, extra_aggs),
        )
        .filter("monetary > 0")
    )


def with_rfm_scores(snapshot: DataFrame) -> DataFrame:
    """Add RFM scores (1 to 5) and a ``segment``, computed per month. Months with fewer than five customers are dropped.

    Quintile boundaries are the customers at the 20th, 40th, 60th and 80th percentiles of each measure. These twelve
    boundaries per month are broadcast. Frequency and monetary ties are broken by customer ID, giving equal-sized
    quintiles. Recency has no tie-breaker, so equal values get the same score.
    """
    snapshot = materialize(snapshot, "rfm")
    boundaries = (
        _rank_measure_values(snapshot)
        .selectExpr("*", f"explode(sequence(1, {QUINTILES - 1})) as step")
        .filter(f"rank_total >= {QUINTILES}")
        .filter(
            f"step * (rank_total - 1) div {QUINTILES} between rank - tied and rank - 1"
        )
        .groupBy("month")
        .agg(collect_list(struct("measure", "value", "id")).alias("steps"))
    )

    def count_boundaries_exceeded(measure: str, break_ties: bool) -> str:
        exceeds_boundary = f"{measure} > step.value or ({break_ties} and {measure} = step.value and customer_id_std > step.id)"
        return f"size(filter(steps, step -> step.measure = '{measure}' and ({exceeds_boundary})))"

    scores = snapshot.join(broadcast(boundaries), "month").selectExpr(
        *snapshot.columns,
        f"{QUINTILES} - {count_boundaries_exceeded('recency', break_ties=False)} as r_score",
        f"1 + {count_boundaries_exceeded('frequency', break_ties=True)} as f_score",
        f"1 + {count_boundaries_exceeded('monetary', break_ties=True)} as m_score",
    )
    return scores.withColumn(
        "segment",
        first_match([(expr(condition), name) for name, condition in SEGMENTS.items()]),
    )


def _rank_measure_values(snapshot: DataFrame) -> DataFrame:
    """Rank each ``value`` per month and measure, with the count of ``tied`` customers and their maximum ``rank``.

    Recency has at most a few hundred distinct values, so a histogram is enough. Frequency and monetary use a
    distributed ranking.
    """
    customers = snapshot.withColumnRenamed("customer_id_std", "id")
    measure_values = customers.unpivot(
        ["month", "id"], ["frequency", "monetary"], "measure", "value"
    )
    ranked = with_running_totals(
        measure_values, ["value", "id"], {"rank": lit(1)}, by=["month", "measure"]
    )
    recency_histogram = snapshot.groupBy("month", col("recency").alias("value")).agg(
        count("*").alias("tied")
    )
    recency_histogram = recency_histogram.selectExpr(
        "*",
        "'recency' as measure",
        "sum(tied) over (partition by month order by value) as rank",
        "sum(tied) over (partition by month) as rank_total",
    )
    return ranked.withColumn("tied", lit(1)).unionByName(
        recency_histogram, allowMissingColumns=True
    )


def rfm_snapshot(star: Star, month: str) -> DataFrame:
    """Return RFM metrics for each customer active in the look-back window ending with ``month``."""
    return build_rfm_snapshots(star.sales, [month]).drop("month")


def rfm_scores(star: Star, month: str) -> DataFrame:
    """Return the RFM scores and segment of each customer in the snapshot for ``month``."""
    return with_rfm_scores(build_rfm_snapshots(star.sales, [month])).select(
        "customer_id_std", "r_score", "f_score", "m_score", "segment"
    )


def rfm_segments(star: Star, month: str) -> DataFrame:
    """Return the customer count and look-back revenue for each non-empty segment."""
    by_segment = with_rfm_scores(build_rfm_snapshots(star.sales, [month])).groupBy(
        "segment"
    )
    segment_totals = by_segment.agg(
        count("*").alias("customers"), F.sum("monetary").alias("revenue")
    )
    return conform_to_schema(
        segment_totals, "segment string, customers bigint, revenue decimal(22,2)"
    )


def segment_migration(star: Star, from_month: str, to_month: str) -> DataFrame:
    """Summarise segment transitions between two months. Customers with no score in a month count as inactive."""
    scores = with_rfm_scores(build_rfm_snapshots(star.sales, [from_month, to_month]))
    is_from_month = scores.month == from_month
    is_to_month = scores.month == to_month
    transitions = (
        scores.groupBy("customer_id_std")
        .agg(
            coalesce(F.max(when(is_from_month, scores.segment)), lit(INACTIVE)).alias(
                "from_segment"
            ),
            coalesce(F.max(when(is_to_month, scores.segment)), lit(INACTIVE)).alias(
                "to_segment"
            ),
            F.sum(
                scores.monetary
                * (is_to_month.cast("tinyint") - is_from_month.cast("tinyint"))
            ).alias("change"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), F.sum("change").alias("monetary_change"))
        .withColumn(
            "from_share",
            expr("customers / sum(customers) over (partition by from_segment)"),
        )
    )
    return conform_to_schema(
        transitions,
        "from_segment string, to_segment string, customers bigint, from_share double, monetary_change decimal(22,2)",
    )
