"""Build the JSON digest that the management portal displays after each refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, lit, sort_array, struct

from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.calendar import MONTHLY, WEEKLY, Periods, period_start
from cohortlake.plans.tables import Star
from cohortlake.reports.kpis import exec_snapshot_month, exec_snapshot_week
from cohortlake.reports.measures import compute_measures
from cohortlake.sources.versions import VersionedFolder


def write_digest(
    star: Star, insights: DataFrame, as_of: date, folder: str
) -> DataFrame:
    """Overwrite the digest in ``folder`` and read it back as a single row with one small array per section.

    ``insights`` is the stored insights table for the same as-of date.
    """
    sections = {
        "context": (_build_month_context(star, insights, as_of), "period_label"),
        "month": (exec_snapshot_month(star, as_of), "metric"),
        "week": (exec_snapshot_week(star, as_of), "metric"),
        "monthly_insights": (
            insights.filter(insights.grain == MONTHLY),
            "feed_position",
        ),
        "weekly_insights": (insights.filter(insights.grain == WEEKLY), "feed_position"),
    }
    entries = union_all(
        df.select(
            struct(
                sort_key, *(column for column in df.columns if column != sort_key)
            ).alias(name)
        )
        for name, (df, sort_key) in sections.items()
    )
    section_arrays = (sort_array(collect_list(name)).alias(name) for name in sections)
    digest_df = entries.agg(lit(as_of).alias("as_of"), *section_arrays)
    with VersionedFolder(star.spark, folder).replacing() as version_path:
        digest_df.write.json(version_path, ignoreNullFields=False)
    return star.spark.read.schema(digest_df.schema).json(version_path)


def _build_month_context(star: Star, insights: DataFrame, as_of: date) -> DataFrame:
    """Return metrics for the insights' month and the previous month, or no rows if there are no monthly insights."""
    monthly_insights = insights.filter(insights.grain == MONTHLY)
    rule_ids = sort_array(collect_list(struct("feed_position", "rule_id"))).rule_id
    signals = monthly_insights.groupBy("period_label").agg(
        array_join(rule_ids, ",").alias("signals")
    )
    last_two_months = (
        Periods(as_of).only(MONTHLY).since(period_start(as_of, MONTHLY, -2))
    )
    metrics_df = (
        compute_measures(
            star, last_two_months, ["payers", "sale_rows", "revenue", "stops"]
        )
        .withColumnRenamed("payers", "customers")
        .filter(monthly_insights.exists())
        .join(signals, "period_label", "left")
        .fillna({"signals": ""})
    )
    return conform_to_schema(
        metrics_df,
        "period_label string, customers bigint, sale_rows bigint, revenue decimal(22,2), stops bigint, signals string",
    )
