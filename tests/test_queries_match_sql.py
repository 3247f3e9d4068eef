"""Compare each entry point expressible in SQL with its reference query on generated, edge-case and empty exports."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlake.cli import get_entry_points
from cohortlake.queries import periods, quality, signals
from cohortlake.reports.metrics import METRIC_GROUPS
from tests.support import assert_same_rows, expected_rows, collect_rows


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since query planning dominates the runtime on data this small."""

    def run_query(name, input_dir):
        result_df = get_entry_points()[name](spark, input_dir)
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["exports"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["exports"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("exports", ["medium_dir", "odd_dir"])
def test_insights_table_matches_reference_feed(spark, request, exports):
    input_dir = request.getfixturevalue(exports)
    insights_df = signals.build_insights(spark, input_dir)
    assert_same_rows(
        collect_rows(insights_df.drop("headline", "detail")),
        expected_rows(input_dir, "insight_feed"),
    )
    for sentences in collect_rows(insights_df, "headline", "detail"):
        assert all(
            any(map(str.isdigit, sentence)) and "null" not in sentence
            for sentence in sentences
        )


def test_tidy_metrics_unpivots_all_metric_groups(spark, odd_dir):
    expected = [
        (row.grain, row.period_label, group, metric, float(getattr(row, metric)))
        for group in METRIC_GROUPS
        for row in expected_rows(odd_dir, group)
        for metric in row._fields[2:]
    ]
    metrics_df = periods.tidy_metrics(spark, odd_dir)
    assert_same_rows(
        collect_rows(metrics_df.drop("metric_kind", "display_label")), expected
    )
    kinds = dict(collect_rows(metrics_df, "metric", "metric_kind"))
    assert [kinds[name] for name in ("cash", "avg_order_value", "rev_per_client")] == [
        "currency"
    ] * 3
    assert [kinds[name] for name in ("delivery_rate", "sub_items_share")] == [
        "percentage"
    ] * 2
    assert (kinds["avg_days_to_payment"], kinds["stops"]) == ("ratio", "count")
    assert all(label for (label,) in collect_rows(metrics_df, "display_label"))


def test_breakdown_metrics_unpivots_source_reports(spark, odd_dir):
    dimension_cols = {
        "category_mix": "item_category",
        "service_mix": "service_type",
        "geo_split": "route_category",
    }
    dimension_cols |= {"cohort_age_measures": "cohort_age"}
    expected = set()
    for group in (
        *dimension_cols,
        "cohort_retention",
        "new_vs_existing",
        "reactivations",
        "top_customer_shares",
    ):
        for record in (row._asdict() for row in expected_rows(odd_dir, group)):
            key = (
                record.pop("grain", "monthly"),
                record.pop("period_label"),
                str(record.pop(dimension_cols.get(group), "All")),
            )
            record.pop("prior_label", None)
            for metric, value in record.items():
                member = "All" if metric == "period_express_share" else key[2]
                scaled_value = (
                    None
                    if value is None
                    else float(value) / (100 if metric.endswith("_pct") else 1)
                )
                expected.add(
                    (
                        *key[:2],
                        member,
                        group,
                        metric.replace("_pct", "_share"),
                        scaled_value,
                    )
                )
    assert_same_rows(
        collect_rows(
            periods.breakdown_metrics(spark, odd_dir).drop(
                "metric_kind", "display_label"
            )
        ),
        expected,
    )


def test_baseline_diff_counts_removed_and_added_rows_per_order(spark, odd_dir):
    current = Counter(expected_rows(odd_dir, "build_sales"))
    baseline = Counter(
        expected_rows(odd_dir, "build_sales", customer_export="customer_export_prior")
    )
    removed = Counter(sale.order_id_std for sale in (baseline - current).elements())
    added = Counter(sale.order_id_std for sale in (current - baseline).elements())
    assert removed and added
    expected = [
        (order_id, removed[order_id], added[order_id]) for order_id in removed | added
    ]
    assert_same_rows(
        collect_rows(quality.sales_baseline_diff(spark, odd_dir)), expected
    )
