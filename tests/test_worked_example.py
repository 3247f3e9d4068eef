"""End-to-end tests from raw exports to reports, using a synthetic laundry dataset small enough to verify by hand."""

import json
from datetime import date
from decimal import Decimal

import pytest

from cohortlake.queries import customers, periods, quality, receivables, signals, tables
from cohortlake.queries.inputs import AS_OF, load_star
from cohortlake.reports import insights
from cohortlake.reports.insight_rules import PAYMENTS, Rule, percent_share
from tests.support import (
    HARBOR,
    customer,
    make_fee_row,
    collect_by_key,
    line,
    order,
    collect_rows,
    write_exports,
    write_rows,
)

EXPORTS = {
    "customer_export": [
        customer(1, "Ann Lee", signed_up_date="2025-09-05", route_no="1"),
        customer(2, "Bo Ray", signed_up_date="10 Dec 2025", route_no="5"),
        customer(3, "Hotel Sol", business_id="700"),
        customer(4, "ann-lee", signed_up_date="2026-01-02"),
    ],
    "order_export": [
        order(1, 1, "2025-09-05", "40"),
        order(2, 2, "2025-12-10", "200", payment_type="Card"),
        order(3, 1, "2026-01-31 10:00:00", "30", delivery="1", pieces="3"),
        order(
            4,
            1,
            "2026-01-31 10:00:01",
            "20",
            placed="2026-01-27 10:00:02",
            payment_type="Cash",
        ),
        order(
            4,
            2,
            "2026-01-19",
            "20.40",
            store_id=HARBOR,
            paid="0",
            pickup_date="2026-01-19",
        ),
        order(5, 4, "2026-01-20", "33.60", payment_type="Invoice"),
        order(6, 3, "2026-01-20", "999"),
        order(7, 2, "2026-01-20", "5", cleaned=""),
        order(8, 2, "2026-02-17", "7"),
        order(9, 2, "2026-01-20", "9", store_id="1"),
    ],
    "legacy_archive": [
        order(
            "R1",
            "17",
            "2025-01-10",
            "200",
            cleaned=None,
            store_id=None,
            paid="0",
            customer_name="Cy",
        ),
    ],
    "invoice_export": [
        make_fee_row("ANN LEE", "2026-01-01 10:00:00"),
        make_fee_row("Bo Ray", "", "1", reference_text="Invoice"),
        make_fee_row(
            "Bo Ray",
            "2026-01-25",
            "33.60",
            reference_text="Invoice",
            payment_method="Bank",
        ),
        make_fee_row("Bo Roy", "2026-01-25", "50"),
    ],
    "item_export": [
        line(2, 2, "2025-12-10", "180", quantity="4"),
        line(2, 2, "2025-12-10", "20", section_name="Ironing"),
        line(3, 1, "2026-01-31", "30", quantity="3", express="1"),
        line(6, 3, "2026-01-20", "999", item_name="Towel", quantity="12"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("example"), **EXPORTS)


def test_sales_number_payments_after_orders_and_expire_subscriptions_at_exact_second(
    spark, folder
):
    sales_df = load_star(spark, folder).sales
    sales = collect_by_key(
        sales_df,
        "order_id_std",
        "customer_id_std",
        "is_subscription_service",
        "collections",
    )
    assert sales == {
        "R-1": ("MW-0017", False, 0),
        "M-00001": ("CC-0001", False, 40),
        "M-00002": ("CC-0002", False, 200),
        "M-00003": ("CC-0001", True, 30),
        "M-00004": ("CC-0001", False, 20),
        "H-00004": ("CC-0002", False, 0),
        "M-00005": ("CC-0004", False, 0),
        "M-00007": ("CC-0002", False, 5),
        "M-00008": ("CC-0002", False, 7),
        "S-00011": ("CC-0001", False, 100),
        "I-00012": ("CC-0002", False, Decimal("33.60")),
    }


def test_build_sales_logs_dropped_row_counts(spark, folder, caplog):
    with caplog.at_level("INFO", "cohortlake"):
        tables.build_sales(spark, folder)
    for reason in ("no_payment_date", "unknown_store", "null_id", "business"):
        assert f"dropped for {reason}: 1;" in caplog.text
    assert "Subscription revenue: 100.00" in caplog.text


def test_ten_percent_revenue_share_counts_as_second_service(spark, folder):
    december_df = load_star(spark, folder).customer_quality.filter(
        "order_cohort_month = '2025-12-01'"
    )
    assert collect_rows(
        december_df, "monthly_items", "services_used", "is_multi_service"
    ) == [(5, 2, True)]


def test_core_measures_cover_closed_periods_with_sales(spark, folder):
    monthly_df = periods.core_measures(spark, folder).filter("grain = 'monthly'")
    measures = (
        "customers",
        "subscribers",
        "items_total",
        "items_sub",
        "revenue",
        "rev_sub",
        "stops",
    )
    assert collect_by_key(monthly_df, "period_label", *measures) == {
        "2025-01": (1, 0, 0, 0, 200, 0, 0),
        "2025-09": (1, 0, 0, 0, 40, 0, 0),
        "2025-12": (1, 0, 5, 0, 200, 0, 0),
        "2026-01": (3, 1, 15, 3, 204, 130, 2),
    }


def test_period_closes_day_after_end_date(spark, folder):
    def get_period_labels(as_of):
        return set(
            collect_by_key(
                periods.available_periods(spark, folder, as_of),
                "period_label",
                "sale_rows",
            )
        )

    assert get_period_labels(date(2026, 2, 1)) - get_period_labels(
        date(2026, 1, 31)
    ) == {"2026-01"}
    assert get_period_labels(date(2026, 2, 2)) - get_period_labels(
        date(2026, 2, 1)
    ) == {"2026-W05"}


def test_cohorts_and_reactivation(spark, folder):
    assert (
        collect_by_key(
            customers.reactivations(spark, folder),
            "period_label",
            "reactivated_customers",
        )["2026-01"]
        == 1
    )
    retention_df = customers.cohort_retention(spark, folder)
    retention = collect_by_key(
        retention_df, "period_label", "customer_retention", "revenue_retention"
    )
    assert retention["2026-01"] == pytest.approx((1, 20.40 / 200))
    assert retention["2025-01"] == (None, None)
    assert customers.rfm_scores(spark, folder).isEmpty()


def test_insight_sentiment_at_exact_thresholds(spark, folder):
    results = collect_by_key(
        signals.build_insights(spark, folder),
        "rule_id",
        "rule_value",
        "sentiment",
        "headline",
    )
    assert results["REV_MOM"] == (
        pytest.approx(2),
        "positive",
        "Revenue moved +2% on last month",
    )
    assert results["REV_YOY"][:2] == (pytest.approx(2), "neutral")
    assert results["COLLECTION_RATE"][:2] == (pytest.approx(90), "positive")
    assert results["OUTSTANDING_PCT"][:2] == (pytest.approx(10), "neutral")
    assert results["EXPRESS_SHARE"][:2] == (pytest.approx(20), "positive")
    assert results["TOP_CATEGORY"] == (
        12,
        "neutral",
        "Home Linens leads the categories with 12 items",
    )
    assert not [
        rule_id
        for rule_id in results
        if rule_id.startswith("W") or rule_id in ("GEO_SHIFT", "AVG_DAYS_PAYMENT")
    ]


def test_evaluates_custom_rule_and_rejects_unknown_measures(spark, folder):
    def evaluate(formula):
        rule = Rule(
            "CASH",
            PAYMENTS,
            formula,
            "{value}% in cash",
            "{currency} {part}",
            negative=(">", 10),
            decimals=1,
        )
        return collect_rows(
            insights.evaluate_rules(load_star(spark, folder), AS_OF, [rule]),
            "sentiment",
            "headline",
            "detail",
        )

    assert evaluate(percent_share("cash", "collections")) == [
        ("negative", "10.9% in cash", "Dhs 20")
    ]
    with pytest.raises(ValueError, match="no such figures: coins"):
        evaluate(percent_share("coins", "collections"))


def test_headlines_and_metric_cards_are_formatted_for_display(spark, folder):
    details = collect_by_key(
        signals.insight_headlines(spark, folder), "rule_id", "detail"
    )
    assert (
        details["REV_MOM"] == "2026-01 earned Dhs 204, after Dhs 200 the month before."
    )
    display_cols = ("period_text", "value_text", "change_text", "direction")
    cards = collect_by_key(
        periods.metric_cards(spark, folder).filter("member = 'All'"),
        "metric",
        *display_cols,
    )
    assert cards["revenue"] == ("Jan 2026", "Dhs 204", "+2%", "up")
    assert cards["collection_rate"] == ("Jan 2026", "90.0%", "-10%", "down")
    assert cards["avg_processing_days"] == ("Jan 2026", "0.8 days", None, None)


def test_thirty_day_old_order_is_in_first_aging_bucket(spark, folder):
    assert collect_rows(receivables.aging_buckets(spark, folder)) == [
        ("0-30 days", 1, Decimal("20.40"))
    ]
    assert collect_rows(
        receivables.aging_buckets(spark, folder, date(2026, 2, 19)), "age_bucket"
    ) == [("31-60 days",)]


def test_misspelled_payer_is_audited_and_has_match_candidate(spark, folder):
    invoice_audit_df = quality.row_drop_audit(spark, folder).filter(
        "table_name = 'invoice_export'"
    )
    assert collect_by_key(invoice_audit_df, "outcome", "amount") == {
        "kept": Decimal("133.60"),
        "no_payment_date": 1,
        "null_id": 50,
    }
    assert collect_rows(tables.unmatched_payer_candidates(spark, folder)) == [
        ("BOROY", 1, 50, 1, "CC-0002")
    ]


def test_conformed_tables_refresh_when_exports_or_rules_change(spark, tmp_path):
    export_dir = write_exports(tmp_path, customer_export=[customer(1)])
    assert collect_rows(load_star(spark, export_dir).customers, "store_std") == [
        ("Maple Wharf",)
    ]
    write_rows(
        tmp_path / "customer_export.parquet",
        "customer_export",
        [customer(1, store_id="77")],
    )
    assert collect_rows(load_star(spark, export_dir).customers, "store_std") == [
        (None,)
    ]
    store = {
        "name": "St John's",
        "till_id": "77",
        "keyword": "john",
        "order_prefix": "J-",
    }
    (tmp_path / "rules.json").write_text(json.dumps({"stores": [store]}))
    assert collect_rows(load_star(spark, export_dir).customers, "store_std") == [
        ("St John's",)
    ]
