"""Check reports against values calculated by hand from their definitions, including ties, zero divisors and week 53.

All customers, orders and values are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pytest

from cohortlake.queries import customers, periods, quality, receivables, signals
from tests.support import (
    assert_same_rows,
    customer,
    make_fee_row,
    collect_by_key,
    line,
    order,
    collect_rows,
    write_exports,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write exports for Ann (inside the city), Bob (outside), Cy (no sign-up date) and ID 9 (no customer record)."""
    return write_exports(
        tmp_path_factory.mktemp("shop"),
        customer_export=[
            customer(1, "Ann", signed_up_date="2025-01-02", route_no="3"),
            customer(2, "Bob", signed_up_date="2026-01-05", route_no="4"),
            customer(3, "Cy"),
        ],
        order_export=[
            order(1, 1, "2025-01-10", "80"),
            order(2, 1, "2025-03-10", "40"),
            order(3, 3, "2025-03-11", "-40"),
            order(4, 1, "2025-12-10", "400", ready_by="2025-12", paid="maybe"),
            order(
                5, 1, "2026-01-06", "100", delivery="1", pieces="3", payment_type="Cash"
            ),
            order(
                6,
                2,
                "2026-01-06",
                "100",
                delivery="1",
                pieces="1",
                pickup_date="2026-01-05",
            ),
            order(7, 9, "2026-01-20", "102.25"),
            order(7, 9, "2026-01-20", "102.25"),
            order(8, 1, "2026-12-30", "7", pieces="32767.5"),
        ],
        item_export=[
            line(99, 1, "2024-12-10", quantity="6"),
            line(
                5, 1, "2026-01-06", "30", item_name="Towel", quantity="2", express="1"
            ),
            line(6, 2, "2026-01-06", "20", item_name="Abaya", quantity="2"),
            line(6, 2, "2025-12-30", "5", quantity="1"),
            line(98, 1, "2026-01-07", "9", item_name="Hat", quantity="4"),
        ],
    )


@pytest.fixture(scope="module")
def regulars(tmp_path_factory):
    """Write exports with six RFM-eligible customers whose recency on 2026-01-31 is 0, 0, 10, 20, 30 and 40 days."""
    last_order_dates = {
        1: "2026-01-31",
        2: "2026-01-31",
        3: "2026-01-21",
        4: "2026-01-11",
        5: "2026-01-01",
        6: "2025-12-22",
    }
    order_counts = {1: 4, 2: 1, 3: 2, 4: 1, 5: 3, 6: 2}
    orders = [
        order(10 * customer_id + n, customer_id, day)
        for customer_id, day in last_order_dates.items()
        for n in range(order_counts[customer_id])
    ]
    outside_lookback = [order(100, 7, "2025-06-30"), order(101, 7, "2026-02-01")]
    refunded = [order(102, 8, "2026-01-05"), order(103, 8, "2026-01-06", "-10")]
    return write_exports(
        tmp_path_factory.mktemp("regulars"),
        order_export=orders + outside_lookback + refunded,
    )


def filter_by_period(report_df, label):
    return report_df.filter(report_df.period_label == label).drop(
        "grain", "period_label"
    )


def test_geo_split_computes_period_shares_and_handles_zero_totals(spark, shop):
    geo_split_df = periods.geo_split(spark, shop)
    assert_same_rows(
        collect_rows(filter_by_period(geo_split_df, "2026-01")),
        [
            ("Inside", 1, 3, 1, 100, 50.0, 75.0, 100 / 3, 50.0),
            ("Outer", 1, 1, 2, 100, 50.0, 25.0, 200 / 3, 50.0),
        ],
    )
    assert_same_rows(
        collect_rows(filter_by_period(geo_split_df, "2025-12")),
        [
            ("Inside", 1, 0, 0, 400, 100.0, 0.0, 0.0, 100.0),
            ("Outer", 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_category_mix_breaks_ties_by_display_order(spark, shop):
    assert_same_rows(
        collect_rows(filter_by_period(periods.category_mix(spark, shop), "2026-01")),
        [
            ("Others", 4, 9, 0, 1, 0.25),
            ("Traditional Wear", 2, 20, 0, 2, 0.25),
            ("Home Linens", 2, 30, 2, 3, 0.25),
            ("Professional Wear", 0, 0, 0, 4, 0.25),
            ("Extras", 0, 0, 0, 5, 0.25),
        ],
    )


def test_year_over_year_handles_item_only_periods_and_missing_week_53(spark, shop):
    comparisons = {
        row[1:3]: row[3:]
        for row in collect_rows(periods.year_over_year(spark, shop, date(2027, 1, 4)))
    }
    assert comparisons["2026-01", "revenue"] == (404.5, "2025-01", 80.0)
    assert comparisons["2025-12", "items_total"] == (1.0, "2024-12", 6.0)
    assert comparisons["2026-W53", "revenue"] == (7.0, "2025-W53", 0.0)
    assert ("2024-12", "items_total") not in comparisons


def test_moving_average_skips_months_without_sales(spark, shop):
    revenue_df = periods.moving_average(spark, shop).filter(
        "grain = 'monthly' and metric = 'revenue'"
    )
    assert_same_rows(
        collect_rows(revenue_df, "period_label", "moving_avg", "periods_used"),
        [
            ("2025-01", 80.0, 1),
            ("2025-03", 40.0, 2),
            ("2025-12", 160.0, 3),
            ("2026-01", 804.5 / 3, 3),
        ],
    )


def test_items_inherit_order_cohort_age_and_unknown_ages_count_as_existing(spark, shop):
    metrics_by_month = {
        row[0]: row[1:] for row in collect_rows(customers.new_vs_existing(spark, shop))
    }
    assert metrics_by_month["2026-01"] == (1, 2, 100, 100, 2, 6)
    assert metrics_by_month["2025-12"] == (0, 1, 0, 400, 1, 0)


def test_period_filter_returns_matching_window_of_full_report(spark, shop):
    for report, period, labels in (
        (periods.core_measures, "2025-11", {"2025-01", "2025-03"}),
        (periods.payment_measures, "2025-W11", {"2025-W02", "2025-W11"}),
        (customers.reactivations, "2025-12", {"2025-01", "2025-03", "2025-12"}),
        (customers.revenue_pareto, "2026-01", {"2026-01"}),
    ):
        full_df = report(spark, shop)
        assert_same_rows(
            collect_rows(report(spark, shop, period=period)),
            collect_rows(full_df[full_df.period_label.isin(labels)]),
        )
    with pytest.raises(ValueError, match="this report is monthly"):
        customers.new_vs_existing(spark, shop, period="2026-W02")


def test_retention_heatmap_has_seven_ages_per_cohort(spark, shop):
    heatmap_rows = sorted(collect_rows(customers.retention_heatmap(spark, shop)))
    assert [retention for *_, retention in heatmap_rows] == [1, 0, 1, 0, 0, 0, 0] + [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [row[:2] for row in heatmap_rows[::7]] == [
        (date(2025, 1, 1), 0),
        (date(2026, 1, 1), 0),
    ]


def test_clv_is_mean_monthly_revenue_times_mean_lifespan(spark, shop):
    avg_monthly_revenue = (627 / 24 + 100 / 1) / 2
    assert_same_rows(
        collect_rows(customers.clv_estimate(spark, shop)),
        [(2, avg_monthly_revenue, 12.5, avg_monthly_revenue * 12.5)],
    )


def test_pareto_breaks_ties_by_id_and_returns_null_share_for_zero_total(spark, shop):
    ranked_df = customers.revenue_pareto(spark, shop).drop("customer_id_std")
    assert_same_rows(
        collect_rows(filter_by_period(ranked_df, "2026-01")),
        [("Ann", 100, 1, 50.0), ("Bob", 100, 2, 100.0)],
    )
    assert_same_rows(
        collect_rows(filter_by_period(ranked_df, "2025-03")),
        [("Ann", 40, 1, None), ("Cy", -40, 2, None)],
    )


def test_kpis_compare_with_prior_period_only_when_its_value_is_positive(spark, shop):
    metric_cols = (
        "revenue",
        "customers",
        "revenue_vs_prior",
        "customers_vs_prior",
        "collection_rate",
    )
    assert collect_by_key(
        signals.kpi_monthly(spark, shop), "period_label", "new_customers", *metric_cols
    ) == {
        "Jan 2025": (1, 80, 1, None, None, 100),
        "Mar 2025": (0, 0, 2, -100, 100, None),
        "Dec 2025": (0, 400, 1, None, -50, 0),
        "Jan 2026": (1, Decimal("404.5"), 3, Decimal("1.1"), 200, 100),
    }
    weekly_kpis = collect_by_key(
        signals.kpi_weekly(spark, shop),
        "period_label",
        "revenue_vs_prior",
        "revenue_trend",
    )
    # 200 to 204.50 is a 2.25% increase, which rounds half-even to 2.2.
    assert weekly_kpis["2026-W04"] == (Decimal("2.2"), "positive")
    assert (weekly_kpis["2026-W02"], weekly_kpis["2025-W50"]) == (
        (-50, "negative"),
        (None, None),
    )


def test_snapshots_round_revenue_half_up_and_changes_half_even(spark, shop):
    assert_same_rows(
        collect_rows(
            filter_by_period(signals.exec_snapshot_month(spark, shop), "2026-01")
        ),
        [
            ("customers", 3, 1, 1, 200, 200),
            ("items_total", 8, 1, 0, 700, None),
            ("revenue", 405, 400, 80, Decimal("1.2"), Decimal("406.2")),
            ("stops", 3, 0, 0, None, None),
        ],
    )
    assert_same_rows(
        collect_rows(
            filter_by_period(signals.exec_snapshot_week(spark, shop), "2026-W04")
        ),
        [("new_customers", 1, 1, 0), ("items_total", 0, 8, -100), ("stops", 0, 3, -100)]
        + [("revenue", 205, 200, Decimal("2.5"))],
    )


def test_metric_cards_format_breakdown_metrics_by_unit(spark, shop):
    cards = {
        row[1:4]: row[6:] for row in collect_rows(periods.metric_cards(spark, shop))
    }
    assert cards["geo_split", "revenue_share", "Inside"] == ("50.0%", "-50%", "down")
    assert cards["category_mix", "category_rank", "Others"][0] == "#1"
    assert cards["category_mix", "period_express_share", "All"] == ("25.0%", None, None)
    assert cards["cohort_age_measures", "revenue", "0"][0] == "Dhs 100"
    assert ("cohort_retention", "item_retention", "All") in cards


def test_rfm_quintile_scores_and_segments(spark, regulars):
    snapshot = collect_by_key(
        customers.rfm_snapshot(spark, regulars),
        "customer_id_std",
        "recency",
        "frequency",
        "monetary",
    )
    assert len(snapshot) == 6 and snapshot["CC-0005"] == (30, 3, 30)
    # Recency quintile boundaries are 0, 10, 20 and 30. Customer IDs by ascending frequency: 2, 4, 3, 6, 5, 1.
    assert sorted(collect_rows(customers.rfm_scores(spark, regulars))) == [
        ("CC-0001", 5, 5, 5, "Champions"),
        ("CC-0002", 5, 1, 1, "Recent"),
        ("CC-0003", 4, 2, 2, "Recent"),
        ("CC-0004", 3, 1, 1, "Frequent"),
        ("CC-0005", 2, 4, 4, "At Risk"),
        ("CC-0006", 1, 3, 3, "At Risk"),
    ]
    expected_segments = {
        "Champions": (1, 40),
        "Recent": (2, 30),
        "Frequent": (1, 10),
        "At Risk": (2, 50),
    }
    assert (
        collect_by_key(
            customers.rfm_segments(spark, regulars), "segment", "customers", "revenue"
        )
        == expected_segments
    )
    # Only one customer was active up to October, which is too few to score.
    expected_migrations = [
        ("Inactive", segment, count, count / 6, revenue)
        for segment, (count, revenue) in expected_segments.items()
    ]
    assert_same_rows(
        collect_rows(customers.segment_migration(spark, regulars)), expected_migrations
    )


def test_quality_reports_identify_data_inconsistencies(spark, shop):
    expected = {
        quality.cross_table_integrity: [
            ("orphan_orders", 4, 2, 50.0, 2),
            ("unknown_customers", 4, 1, 25.0, 2),
        ],
        quality.null_cohort_report: [
            ("CC-0003", 1, -40, 100 / 9, "no_signup_date"),
            ("CC-0009", 2, Decimal("204.5"), 200 / 9, "unknown_customer"),
        ],
        quality.order_key_conflicts: [
            ("M-00006", 1, 1, 1, 1, 2),
            ("M-00007", 2, 1, 1, 1, 0),
        ],
    }
    for report, rows in expected.items():
        assert_same_rows(collect_rows(report(spark, shop)), rows)
    # Order 6 has line items in two months, so it is double-counted in customer_quality.
    failed_checks_df = quality.output_validation(spark, shop).filter("not passed")
    assert collect_rows(failed_checks_df) == [
        ("customer_quality", "revenue", 100, False)
    ]
    assert (date(2026, 1, 1), 4, 2, 3, 1) in collect_rows(
        quality.quality_fallback_counts(spark, shop)
    )
    cast_losses = collect_by_key(
        quality.cast_loss(spark, shop).filter("lost > 0"),
        "column_name",
        "meaningful",
        "lost",
    )
    assert cast_losses == {"ready_by": (1, 1), "paid": (9, 1), "pieces": (3, 1)}


def test_payments_settle_oldest_charges_first(spark, tmp_path, many_partitions):
    def make_charge(order_id, customer_id, day, total):
        return order(
            order_id, customer_id, f"2025-05-{day:02d}", total, payment_type="Invoice"
        )

    def make_payment(name, day, amount):
        return make_fee_row(
            name, f"2025-05-{day:02d}", amount, reference_text="On account"
        )

    input_dir = write_exports(
        tmp_path,
        customer_export=[customer(1, "Ann"), customer(2, "Bob", business_id="B")],
        order_export=[
            make_charge(3, 1, 1, "30"),
            make_charge(1, 1, 2, "10"),
            make_charge(1, 1, 9, "10"),
            make_charge(2, 1, 2, "50"),
        ]
        + [make_charge(4, 1, 3, "-5"), make_charge(5, 2, 20, "10")],
        invoice_export=[
            make_payment("Ann", 6, "25"),
            make_payment("Ann", 5, "40"),
            make_payment("Ann", 5, "10"),
            make_payment("Bob", 1, "12"),
        ],
    )
    assert_same_rows(
        collect_rows(
            receivables.settle_account_payments(spark, input_dir).drop(
                "customer_id_std"
            )
        ),
        [
            ("M-00003", 2, "settled", 30),
            ("M-00001", 2, "settled", 10),
            ("M-00001", 3, "settled", 10),
            ("M-00002", 1, "settled", 25),
            ("M-00002", None, "uncovered", 25),
            ("M-00005", 4, "settled", 10),
            (None, 4, "credit", 2),
        ],
    )
