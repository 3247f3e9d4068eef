"""Tests for the persisted output and rerun behavior of the smaller jobs."""

import csv
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from cohortlake.jobs.calendar import refresh_calendar, get_stale_reason
from cohortlake.jobs.customer_history import CustomerHistory
from cohortlake.jobs.order_table import MonthlyMetrics, OrderTable
from cohortlake.plans.customers import get_business_accounts
from cohortlake.queries import receivables
from cohortlake.queries.inputs import AS_OF, load_exports
from cohortlake.sources.versions import VersionedFolder, read_current_version
from tests.support import (
    assert_same_rows,
    customer,
    collect_by_key,
    order,
    collect_rows,
    write_exports,
)


def test_calendar_is_refreshed_only_when_stale(spark, tmp_path):
    assert get_stale_reason(spark, tmp_path, AS_OF) == "it is missing"
    refresh_calendar(spark, tmp_path, AS_OF)
    refresh_calendar(spark, tmp_path, date(2026, 2, 22))
    assert len(VersionedFolder(spark, tmp_path).committed()) == 1
    assert "the wrong week" in get_stale_reason(spark, tmp_path, date(2026, 2, 23))
    assert (
        get_stale_reason(spark, tmp_path, date(2026, 3, 1))
        == "it ends on 2026-05-31, before 2026-06-30"
    )
    next(tmp_path.glob("*/*.parquet")).write_text("deliberately corrupted for the test")
    assert get_stale_reason(spark, tmp_path, AS_OF) == "it is unreadable"
    assert (
        refresh_calendar(spark, tmp_path, AS_OF).count()
        == (date(2026, 5, 31) - date(2022, 12, 31)).days
    )


def read_csv_rows(version_dir):
    rows = []
    for path in sorted(version_dir.glob("*.csv")):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_unpaid_orders_are_exported_oldest_first_across_files(
    spark, medium_dir, tmp_path, many_partitions
):
    receivables.outstanding_orders(spark, medium_dir, output=tmp_path)
    exported_rows = read_csv_rows(tmp_path / VersionedFolder(spark, tmp_path).current())
    days_outstanding = [
        float(row["days_outstanding"] or "-inf") for row in exported_rows
    ]
    assert len(list(tmp_path.glob("*/*.csv"))) > 1
    assert days_outstanding == sorted(days_outstanding, reverse=True)


def test_restate_rewrites_only_old_and_new_months_of_updated_order(spark, tmp_path):
    updated_order = order(
        1, 1, "2025-03-05", file_name="CC-Orders.csv", file_modified=0
    )
    initial_orders = [order(1, 1, "2025-01-05"), order(2, 1, "2025-02-05")]
    folder = write_exports(
        tmp_path, order_export=initial_orders, order_downloads=[updated_order]
    )
    exports = load_exports(spark, folder)
    order_table = OrderTable(spark, tmp_path / "orders")
    metrics = MonthlyMetrics(
        spark, tmp_path / "figures", get_business_accounts(exports.customers)
    )
    order_table.start_from(exports.orders)
    metrics.rebuild(order_table.read())
    merge_result = order_table.merge(exports.downloads)
    restatement_df = metrics.restate(order_table.read(), merge_result)
    revenue_by_month = collect_by_key(
        restatement_df, "period_label", "revenue_before", "revenue_after", "restated"
    )
    assert revenue_by_month == {
        "2025-01": (10, 0, True),
        "2025-02": (10, 10, False),
        "2025-03": (0, 10, True),
    }
    rewritten_months = collect_rows(
        read_current_version(spark, tmp_path / "figures"), "month"
    )
    assert sorted(rewritten_months) == [(date(2025, 1, 1),), (date(2025, 3, 1),)]


def test_history_tracks_updated_deleted_and_reinserted_customers(spark, tmp_path):
    history = CustomerHistory(spark, tmp_path / "history")

    def apply_snapshot(day, routes_by_customer):
        snapshot_rows = [
            customer(customer_id, route_no=route)
            for customer_id, route in routes_by_customer.items()
        ]
        folder = write_exports(
            tmp_path / f"{day}-{len(list(tmp_path.iterdir()))}",
            customer_export=snapshot_rows,
        )
        history.apply(load_exports(spark, folder).customers, date(2026, 1, day))

    apply_snapshot(1, {1: "3", 2: "1", 3: "1"})
    apply_snapshot(2, {1: "3.0", 2: "9"})
    apply_snapshot(2, {1: "3.0", 2: "2"})
    for _ in range(2):
        apply_snapshot(3, {1: "3", 2: "2", 3: "1"})
    versions_df = history.read().selectExpr(
        "customer_id", "day(valid_from)", "day(valid_to)", "end_reason", "route_no"
    )
    expected = [
        (1, 1, None, None, 3),
        (2, 1, 2, "changed", 1),
        (2, 2, None, None, 2),
        (3, 1, 2, "removed", 1),
    ]
    assert_same_rows(collect_rows(versions_df), [*expected, (3, 3, None, None, 1)])
    with pytest.raises(ValueError, match="comes too late"):
        apply_snapshot(2, {})
