"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from datetime import datetime

import pytest

from cohortlake.queries import streams
from cohortlake.sources.exports import DOWNLOADS
from cohortlake.sources.versions import KeyedTable
from cohortlake.streaming.downloads import FormatAlerts
from cohortlake.streaming.runtime import read_parquet_stream
from tests.odd_exports import generate_edge_case_exports
from tests.support import (
    assert_same_rows,
    customer,
    expected_rows,
    make_fee_row,
    line,
    order,
    collect_rows,
    write_exports,
    write_rows,
)

SOURCES = {
    streams.stream_item_facts: ["item_export"],
    streams.stream_weekly_measures: ["order_export"],
    streams.stream_order_upsert: ["order_downloads"],
    streams.stream_subscription_periods: ["invoice_export"],
    streams.stream_order_line_match: ["order_export", "item_export"],
    streams.stream_format_alerts: ["order_downloads"],
}


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("stream", SOURCES, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_with_out_of_order_rows_backdated_files_and_replay(
    spark, tmp_path, stream
):
    tables = generate_edge_case_exports(seed=11, orders=200)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    expected = expected_rows(
        write_exports(tmp_path / "whole", **tables), stream.__name__
    )
    write_rows(
        input_dir / "customer_export.parquet",
        "customer_export",
        tables["customer_export"],
    )
    for table in SOURCES[stream]:
        random.Random(0).shuffle(tables[table])

    for batch_id in range(2):
        for table in SOURCES[stream]:
            path = input_dir / f"{table}.parquet/{batch_id}.parquet"
            mtime = time.time() - batch_id * 30 * 86_400
            write_rows(path, table, tables[table][batch_id::2])
            os.utime(path, (mtime, mtime))
        stream(spark, str(input_dir), output=output_dir)
    # Delete the last micro-batch's commit log entry to simulate a crash between the write and the commit.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "progress/commits" / commit_file).unlink()
    assert_same_rows(
        collect_rows(stream(spark, str(input_dir), output=output_dir)), expected
    )


def test_running_stream_alerts_in_micro_batch_where_file_exceeds_threshold(
    spark, tmp_path, caplog
):
    def process_batch(name, *placed_values):
        rows = [
            {"file_name": "CC-Orders.csv", "file_modified": 0, "placed": value}
            for value in placed_values
        ]
        write_rows(tmp_path / f"{name}.parquet", DOWNLOADS.name, rows)
        (tmp_path / f"{name}.parquet").rename(tmp_path / f"inbox/{name}.parquet")
        query.processAllAvailable()
        return collect_rows(
            alerts.read().filter("column_name = 'placed'"), "filled", "lost", "alert"
        )

    (tmp_path / "inbox").mkdir()
    alerts = FormatAlerts(spark, str(tmp_path / "output"))
    query = alerts.start(
        read_parquet_stream(
            spark, tmp_path / "inbox", DOWNLOADS.schema, files_per_batch=1
        ),
        every="1 second",
    )
    try:
        assert process_batch("first", "14/03/2025", *["2025-03-14"] * 19) == [
            (20, 1, False)
        ]
        assert "unreadable" not in caplog.text
        assert process_batch("second", "15/03/2025", "nan") == [(21, 2, True)]
        assert "most recently in CC-Orders.csv" in caplog.text
    finally:
        query.stop()


def test_late_arriving_fee_merges_subscription_periods_after_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    def write_fees(name, *payment_dates):
        fees = [make_fee_row("Ann", payment_date) for payment_date in payment_dates]
        write_rows(
            tmp_path / f"invoice_export.parquet/{name}.parquet", "invoice_export", fees
        )

    def run_stream():
        periods_df = streams.stream_subscription_periods(
            spark, str(tmp_path), output=tmp_path / "output"
        )
        return collect_rows(periods_df, "valid_from", "payments", "is_running")

    write_rows(
        tmp_path / "customer_export.parquet", "customer_export", [customer(1, "Ann")]
    )
    write_fees("first", "2025-12-01", "2026-01-19")
    assert sorted(run_stream()) == [
        (datetime(2025, 12, 1), 1, False),
        (datetime(2026, 1, 19), 1, True),
    ]

    write_fees("late", "2025-12-31")
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, df: (
                original_upsert(table, df) if "slot" in table.keys else 1 / 0
            ),
        )
        run_stream()
    assert run_stream() == [(datetime(2025, 12, 1), 3, True)]


def test_reconciled_order_is_removed_from_mismatches(spark, tmp_path):
    def process_batch(table, name, rows):
        write_rows(tmp_path / f"{table}.parquet/{name}.parquet", table, rows)
        return collect_rows(
            streams.stream_order_line_match(spark, str(tmp_path), tmp_path / "output"),
            "problem",
        )

    (tmp_path / "order_export.parquet").mkdir()
    assert process_batch("item_export", "a", [line(1, 1, "2025-01-01", "5")]) == [
        ("no_order",)
    ]
    assert process_batch("order_export", "a", [order(1, 1, "2025-01-01", "10")]) == [
        ("amount",)
    ]
    assert process_batch("item_export", "b", [line(1, 1, "2026-01-01", "4")]) == []
