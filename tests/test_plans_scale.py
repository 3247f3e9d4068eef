"""Check physical plans for scalability: skew handling, partition and column pruning, and no cross joins."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand, spark_partition_id, xxhash64
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from cohortlake.functions.identifiers import customer_id_std, order_id_std
from cohortlake.operators.joins import flag_members, lookup_join, upsert_by_key
from cohortlake.plans.calendar import Periods
from cohortlake.plans.customer_quality import QUALITY_COLUMNS
from cohortlake.plans.tables import LINE_DAYS, SALES
from cohortlake.queries import (
    customers,
    models,
    periods,
    quality,
    receivables,
    signals,
    streams,
    tables,
)
from cohortlake.queries.inputs import AS_OF, load_star
from cohortlake.reports.metrics import tidy_metrics
from cohortlake.reports.periodic import payment_measures
from tests.odd_exports import generate_edge_case_exports
from tests.support import (
    assert_same_rows,
    customer,
    expected_rows,
    make_fee_row,
    collect_by_key,
    order,
    collect_rows,
    write_exports,
    write_rows,
)

ROW_COUNT = 96_000


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a tenth of the rest have a null key."""
    key_expr = "case when id % 3 = 0 then 0 when id % 10 != 0 then id end as k"
    return spark.range(0, ROW_COUNT, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def nothing_fits_a_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_partitions_count_as_large(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write and collect in a test, including scratch tables."""
    plans = []

    def capture_plans(cls, method, get_df):
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls,
            method,
            lambda self, *args: plans.append(get_executed_plan(get_df(self)))
            or original(self, *args),
        )

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(ClassicDataFrame, "collect", lambda df: df)
    return plans


@pytest.fixture
def whole_scan_details(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


def find_table_scans(table, *plans):
    return [
        scan
        for plan in plans
        for scan in re.findall("FileScan.*", plan)
        if f"/{table}" in scan
    ]


def test_lookups_are_lazy_and_distribute_hot_keys_unlike_plain_join(
    spark, skewed, nothing_fits_a_broadcast, small_partitions_count_as_large
):
    df = skewed.withColumn("payload", rand(0))
    lookup_df = skewed.groupBy("k").count()
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    joined_df = lookup_join(df, lookup_df, "k", "inner")
    flagged_df = flag_members(df, lookup_df, "k", "seen")
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )
    assert max_partition_fraction(df.join(lookup_df, "k")) > 1 / 3
    assert max_partition_fraction(joined_df) < 0.1
    assert max_partition_fraction(flagged_df) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, nothing_fits_a_broadcast, how):
    lookup_df = spark.range(0, 2000).selectExpr("nullif(id div 2, 7) as k", "id as v")
    assert_same_rows(
        collect_rows(lookup_join(skewed, lookup_df, "k", how)),
        collect_rows(skewed.join(lookup_df, "k", how)),
    )


def test_partitioning_is_deterministic_after_shuffle_loss(
    spark, skewed, nothing_fits_a_broadcast, many_partitions
):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), "k").withColumn(
        "partition", spark_partition_id()
    )
    rows_before = collect_rows(joined_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(collect_rows(joined_df), rows_before)


def test_upsert_of_aggregated_keys_uses_aqe_skew_join(
    spark, nothing_fits_a_broadcast, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id) as k", "xxhash64(id) as v"
    )
    upserted_df = upsert_by_key(
        df, df.where("k % 100 = 1").groupBy("k").agg(F.max("v").alias("v")), ["k"]
    )
    assert len(upserted_df.collect()) == ROW_COUNT
    assert "Join(skew=true)" in get_executed_plan(upserted_df)


def test_query_results_are_unchanged_without_broadcast_joins(
    spark, tmp_path, nothing_fits_a_broadcast, many_partitions
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    for query in (
        tables.build_customer_quality,
        periods.core_measures,
        customers.new_vs_existing,
        receivables.outstanding_oldest,
        models.customer_identity_groups,
        streams.stream_item_facts,
    ):
        assert_same_rows(
            collect_rows(query(spark, input_dir)),
            expected_rows(input_dir, query.__name__),
        )
    assert_same_rows(
        collect_rows(load_star(spark, input_dir).sales),
        expected_rows(input_dir, "build_sales"),
    )


@pytest.mark.parametrize(
    "query",
    [
        periods.core_measures,
        periods.breakdown_metrics,
        customers.rfm_scores,
        customers.revenue_pareto,
        signals.insight_headlines,
        quality.null_cohort_report,
        quality.row_drop_audit,
    ],
)
def test_reports_avoid_cross_joins_python_udfs_and_exact_percentile_aggregates(
    spark, medium_dir, written_plans, query
):
    for plan in (get_executed_plan(query(spark, medium_dir)), *written_plans):
        assert not re.search(
            r"CartesianProduct|NestedLoop|EvalPython|InPandas|\bpercentile\(", plan
        )


def test_top_n_limit_is_applied_before_shuffle(spark, medium_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(customers.top_revenue_customers(spark, medium_dir)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        receivables.outstanding_oldest(spark, medium_dir)
    )


def test_single_month_report_prunes_partitions_and_columns(
    spark, small_dir, whole_scan_details
):
    report_df = payment_measures(
        load_star(spark, small_dir), Periods(AS_OF).just("2025-06")
    )
    (scan,) = find_table_scans("sales", get_executed_plan(report_df))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2025-06-01[^\]]*< 2025-07-01", scan)
    assert "customer_id_std" not in scan and "order_id_std" not in scan


@pytest.mark.parametrize(
    "report",
    [periods.core_measures, customers.new_vs_existing, customers.cohort_age_measures],
)
def test_period_reports_scan_sales_once_and_skip_items(
    spark, small_dir, whole_scan_details, report
):
    plan = get_executed_plan(report(spark, small_dir))
    assert [
        len(find_table_scans(table, plan))
        for table in ("sales", "items", LINE_DAYS.name)
    ] == [1, 0, 1]


def _reads_totals(scan):
    return "-full-" in scan and "total_num" in scan


def test_micro_batch_scans_only_affected_week_partitions(
    spark, tmp_path, written_plans, whole_scan_details
):
    write_rows(tmp_path / "customer_export.parquet", "customer_export", [])
    for batch_id, days in enumerate(
        (["2025-01-07", "2025-02-04", "2025-03-04"], ["2025-02-05"])
    ):
        write_rows(
            tmp_path / f"order_export.parquet/{batch_id}.parquet",
            "order_export",
            [order(1, 1, day) for day in days],
        )
        written_plans.clear()
        streams.stream_weekly_measures(spark, str(tmp_path), tmp_path / "output")
    (scan,) = [
        scan
        for scan in find_table_scans("customer_weeks", *written_plans)
        if "-full-" in scan
    ]
    assert re.search(r"PartitionFilters: \[[^\]]*= 2025-W06", scan)


@pytest.fixture
def every_table_looks_large(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})


@pytest.mark.parametrize(
    "query",
    [
        customers.reactivations,
        customers.retention_heatmap,
        customers.approx_spend_thresholds,
        periods.tidy_metrics,
        models.dormancy_prediction,
    ],
)
def test_sales_build_avoids_full_order_id_shuffle_and_sort_merge_join(
    spark, tmp_path, every_table_looks_large, written_plans, query
):
    query(spark, write_exports(tmp_path, **generate_edge_case_exports(seed=5)))
    (sales_plan,) = [plan for plan in written_plans if "dropped for null_id" in plan]
    assert "hashpartitioning(struct(order_id_std" not in sales_plan
    assert "SortMergeJoin [struct(" not in sales_plan


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_subscription_coverage_uses_timestamps_and_propagates_by_order_id(
    spark, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    cases = [
        (1, 1, "2025-03-01 11:59:59", False),
        (2, 1, "2025-03-01 12:00:00", True),
        (3, 1, "2025-03-31 12:00:00", True),
        (4, 1, "2025-03-31 12:00:01", False),
        (5, 1, "2025-03-10", True),
        (5, 2, "2025-06-10", True),
        (5, 9, None, True),
        (6, 2, "2025-03-10", False),
    ]
    orders = [order(*case[:3], total=str(index)) for index, case in enumerate(cases)]
    input_dir = write_exports(
        tmp_path,
        customer_export=[
            customer(1, "Ann"),
            customer(2, "Bo"),
            customer(3, "Inn", business_id="7"),
        ],
        order_export=[*orders, order(6, 3, "2025-03-10", total="99")],
        invoice_export=[
            make_fee_row("Ann", "2025-03-01 12:00:00"),
            make_fee_row("Inn", "2025-03-01 12:00:00"),
        ],
    )
    expected = {index: case[3] for index, case in enumerate(cases)} | {100: False}
    assert (
        collect_by_key(
            load_star(spark, input_dir).sales, "total_num", "is_subscription_service"
        )
        == expected
    )


def test_items_are_shuffled_once_without_category_labels(
    spark, tmp_path, every_table_looks_large, written_plans
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    assert_same_rows(
        collect_rows(load_star(spark, input_dir).items),
        expected_rows(input_dir, "build_items"),
    )
    (items_plan,) = [plan for plan in written_plans if "business lines" in plan]
    assert "hashpartitioning(struct(customer_id_std" not in items_plan
    assert "item_category" not in items_plan[items_plan.index("REBALANCE") :]


def test_order_key_conflicts_avoids_sort(spark, odd_dir, nothing_fits_a_broadcast):
    conflicts_df = quality.order_key_conflicts(spark, odd_dir)
    assert_same_rows(
        collect_rows(conflicts_df), expected_rows(odd_dir, "order_key_conflicts")
    )
    assert "Sort" not in get_executed_plan(conflicts_df)


def test_input_partition_size_is_bounded_at_low_parallelism(spark, tmp_path, settings):
    settings({"spark.sql.files.minPartitionNum": "1"})
    path = str(tmp_path / "forty_megabytes")
    spark.range(0, 5_000_000, numPartitions=8).select(
        xxhash64("id").alias("noise")
    ).write.parquet(path)
    partition_counts_df = spark.read.parquet(path).groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_counts_df)) <= 2_000_000


def test_reactivations_prunes_amounts_and_builds_sales_without_full_shuffle(
    spark, tmp_path, every_table_looks_large, written_plans, whole_scan_details
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    assert_same_rows(
        collect_rows(customers.reactivations(spark, input_dir)),
        expected_rows(input_dir, "reactivations"),
    )
    (sales_plan,) = [plan for plan in written_plans if "dropped for null_id" in plan]
    assert (
        "REBALANCE" not in sales_plan and "hashpartitioning(struct(" not in sales_plan
    )
    (scan,) = find_table_scans("order_export", *written_plans)
    assert "total" not in scan and "ready_by" not in scan


@pytest.mark.parametrize("first", range(4))
def test_sales_projection_matches_full_table(spark, tmp_path, first):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    columns = SALES.columns[first::4]
    expected = [
        tuple(getattr(row, name) for name in columns)
        for row in expected_rows(input_dir, "build_sales")
    ]
    assert_same_rows(
        collect_rows(load_star(spark, input_dir, sales=columns).sales), expected
    )


def test_sales_projection_reuses_materialized_full_table(spark, odd_dir):
    full_sales_df = load_star(spark, odd_dir).sales
    assert load_star(spark, odd_dir, sales=["total_num"]).sales is full_sales_df


def test_retention_heatmap_shuffles_sales_once_without_order_ids(
    spark, tmp_path, every_table_looks_large, written_plans
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    assert_same_rows(
        collect_rows(customers.retention_heatmap(spark, input_dir)),
        expected_rows(input_dir, "retention_heatmap"),
    )
    (sales_plan,) = [plan for plan in written_plans if "dropped for null_id" in plan]
    post_shuffle_plan = sales_plan[
        : sales_plan.index("hashpartitioning(struct(customer_id_std")
    ]
    assert (
        "Exchange hashpartitioning" not in post_shuffle_plan
        and "order_id_std" not in post_shuffle_plan
    )


def test_spend_thresholds_does_not_rebalance_fact_tables(
    spark, tmp_path, written_plans
):
    customers.approx_spend_thresholds(
        spark, write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    )
    assert [
        "REBALANCE" in plan
        for plan in written_plans
        if "dropped for unknown_store" in plan
    ] == [False, False]


def test_customer_quality_is_unchanged_with_only_required_columns(spark, tmp_path):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    quality_df = load_star(spark, input_dir, **QUALITY_COLUMNS).customer_quality
    assert_same_rows(
        collect_rows(quality_df), expected_rows(input_dir, "build_customer_quality")
    )


def test_tidy_metrics_skips_item_classification_and_per_customer_sums(
    spark, tmp_path, written_plans, whole_scan_details
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    metric_rows = collect_rows(periods.tidy_metrics(spark, input_dir))
    (scan,) = find_table_scans("item_export", *written_plans)
    assert "item_name" not in scan
    customer_aggs = re.findall(
        r"keys=\[grain#\d+, first_day#\d+, customer_id_std.*", "\n".join(written_plans)
    )
    assert customer_aggs and not any("sum(" in agg for agg in customer_aggs)
    assert_same_rows(
        metric_rows,
        collect_rows(tidy_metrics(load_star(spark, input_dir), Periods(AS_OF))),
    )


def test_integer_ids_normalize_like_strings_without_digit_regex(spark):
    ids_df = spark.range(1).selectExpr(
        f"explode(array(null, 0, 7, -42, 1234567, {-(2**63)}L)) as id"
    )
    from_int_df, from_string_df = (
        ids_df.select(
            customer_id_std(id_col), order_id_std(id_col, lit("Harbor"))
        ).toDF("customer", "order")
        for id_col in (ids_df.id, ids_df.id.cast("string"))
    )
    assert collect_rows(from_int_df) == collect_rows(from_string_df)
    assert "[^0-9]" in get_executed_plan(
        from_string_df
    ) and "[^0-9]" not in get_executed_plan(from_int_df)


def test_dormancy_prunes_timestamps_not_needed_for_earned_date(
    spark, tmp_path, written_plans, whole_scan_details
):
    input_dir = write_exports(tmp_path, **generate_edge_case_exports(seed=5))
    predictions = collect_rows(models.dormancy_prediction(spark, input_dir))
    (scan,) = find_table_scans("order_export", *written_plans)
    assert not re.search("ready_by|collected|pickup_date|payment_date", scan)
    assert not load_star(spark, input_dir).sales.isEmpty()
    assert_same_rows(
        predictions, collect_rows(models.dormancy_prediction(spark, input_dir))
    )
