"""Tests for reading exports and atomically replacing outputs. All test data is synthetic."""

import csv
import json
import os
import random
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cohortlake import session
from cohortlake.errors import MissingInput, TableReloadError
from cohortlake.plans.orders import get_latest_order_versions
from cohortlake.quality.raw import profile_columns
from cohortlake.queries.quality import customer_export_diff
from cohortlake.queries.tables import latest_export_scan
from cohortlake.sources.csv_files import write_csv
from cohortlake.sources.database import embedded_database
from cohortlake.sources.exports import ALL_EXPORTS, Exports
from cohortlake.sources.versions import (
    KeyedTable,
    VersionedFolder,
    read_current_version,
    replace_csv,
    replace_table,
)
from tests.support import (
    SCHEMAS,
    assert_same_rows,
    create_df,
    collect_by_key,
    collect_rows,
)


def test_csv_round_trip_preserves_export_values(spark, odd_dir, tmp_path):
    source_exports = Exports(spark, odd_dir)
    csv_exports = Exports(spark, tmp_path)
    for export in ALL_EXPORTS:
        write_csv(source_exports.read(export), f"{tmp_path}/{export.name}.csv")
        expected = [
            tuple(None if value is None else str(value) for value in row)
            for row in collect_rows(source_exports.read(export))
        ]
        assert_same_rows(collect_rows(csv_exports.read(export)), expected)
    assert_same_rows(
        collect_rows(profile_columns(csv_exports)),
        collect_rows(profile_columns(source_exports)),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_read_preserves_line_breaks_and_control_characters(
    spark, tmp_path, line_end
):
    rng = random.Random(1)
    names = ["a\r\nb", "a\rb", "a\nb", 'nul\0"quote', "\r\n", "ends\r"]
    names += [
        "".join(rng.choices('\r\n",\\\0 a', k=rng.randint(1, 8))) for _ in range(500)
    ]
    with (tmp_path / "customer_export.csv").open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows(
            [
                ("Name", "Store ID", "Customer ID"),
                *((name, name, n) for n, name in enumerate(names)),
            ]
        )
    actual = collect_by_key(
        Exports(spark, tmp_path).customers, "customer_id", "customer_name", "store_id"
    )
    assert actual == {str(n): (name, name) for n, name in enumerate(names)}


def test_malformed_records_are_counted_and_retained(spark, tmp_path, caplog):
    (tmp_path / "customer_export.csv").write_text(
        "Customer ID,Name,Store ID\n1,Bo,41207\n2,Lee, Ann,41207\n3\n"
    )
    assert Exports(spark, tmp_path).customers.count() == 3
    assert "customer_export: 2 records have more or fewer cells" in caplog.text
    malformed_df = spark.read.parquet(caplog.records[-1].args[-1]).filter(
        "customer_id = '2'"
    )
    assert "2,Lee, Ann,41207" in malformed_df.first()["_malformed"]


def test_line_numbers_follow_file_name_and_position_across_input_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "rules.json").write_text(json.dumps({"csv_line_breaks": False}))
    (tmp_path / "invoice_export.csv").mkdir()
    for name, amounts in (("part-0", range(1, 4)), ("part-1", range(4, 3000))):
        records = "".join(f"Ann,,{amount},\n" for amount in amounts)
        (tmp_path / f"invoice_export.csv/{name}.csv").write_text(
            f"Customer,Reference,Amount,Payment Date\n{records}"
        )
    invoices_df = Exports(spark, tmp_path).invoices
    assert (
        len(invoices_df.inputFiles()) > 5
    ), "each task that parses a split leaves a file"
    assert collect_by_key(invoices_df, "line_no", "amount") == {
        line_no: str(line_no) for line_no in range(1, 3000)
    }


@pytest.mark.parametrize("query", [latest_export_scan])
def test_csv_and_parquet_downloads_return_same_rows(spark, odd_dir, tmp_path, query):
    for table in SCHEMAS.keys() & {"order_export", "order_downloads"}:
        write_csv(
            spark.read.parquet(f"{odd_dir}/{table}.parquet"), f"{tmp_path}/{table}.csv"
        )
    csv_df = query(spark, str(tmp_path))
    parquet_df = query(spark, odd_dir)
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(collect_rows(csv_df), collect_rows(parquet_df))


def test_headers_are_resolved_per_file_and_scan_reads_only_latest_download(
    spark, tmp_path
):
    def write_download(mtime_offset, content):
        (tmp_path / f"CC-Orders-{mtime_offset}.csv").write_text(content)
        os.utime(
            tmp_path / f"CC-Orders-{mtime_offset}.csv",
            (1e9 + mtime_offset, 1e9 + mtime_offset),
        )

    write_download(
        1,
        "Order ID,Total,Customer ID,Placed,Store ID\n"
        + "".join(f"1,{n},1,,41207\n" for n in range(1, 11)),
    )
    write_download(
        2, "Store ID,Placed,Customer ID,Total,Order ID,Notes\n41207,,1,20,2,x\n"
    )
    versions = collect_by_key(
        get_latest_order_versions(Exports(spark, tmp_path).downloads),
        "order_id_std",
        "total_num",
        "line_no",
    )
    assert versions == {"M-00001": (10, 10), "M-00002": (20, 11)}
    write_download(0, "Something,Else\n1,2\n")
    assert collect_rows(
        latest_export_scan(spark, str(tmp_path)), "order_id", "total"
    ) == [(2, "20")]


def test_customer_export_diff_normalizes_pos_headers(spark, tmp_path):
    diffs = []
    for header in ("customer_id,customer_name", "Customer ID,Name"):
        (tmp_path / header).mkdir()
        (tmp_path / header / "customer_export_prior.csv").write_text(
            f"{header}\n1,Ann\n2,Bo\n"
        )
        (tmp_path / header / "customer_export.csv").write_text(f"{header}\n1,Anne\n")
        diffs.append(collect_rows(customer_export_diff(spark, str(tmp_path / header))))
    assert_same_rows(*diffs)
    assert any("customer_name" in row for row in diffs[0])


def test_csv_write_formats_dates_booleans_and_nulls(spark, tmp_path):
    rows = [(date(2025, 3, 9), True, Decimal("1.50"), None), (None, False, None, "")]
    result_df = replace_csv(
        create_df(spark, "d date, f boolean, m decimal(12,2), t string", rows).coalesce(
            1
        ),
        tmp_path,
    )
    assert collect_rows(result_df) == rows
    assert (
        next(tmp_path.glob("*/*.csv")).read_text()
        == 'd,f,m,t\n2025-03-09,1,1.50,\n,0,,""\n'
    )


def test_reads_latest_pos_download_and_maps_columns_by_header(spark, tmp_path):
    ignored_files = ["Excel_CC-Customers.csv", "CC-Customers.csv.tmp", "customers.csv"]
    file_names = ["CC-Customers-old.csv", "CC-CUSTOMERS [2].csv", *ignored_files]
    for i, name in enumerate(file_names):
        (tmp_path / name).write_text(
            f"Route #,Name,Notes,Store ID,Customer ID\r\n2,Ann,x,41207,{i}\r\n",
            "utf-8-sig",
        )
        os.utime(tmp_path / name, (1e9 + i, 1e9 + i))
    assert collect_rows(Exports(spark, tmp_path).customers) == [
        ("1", "Ann", "41207", None, "2", None, None, None)
    ]


def test_reads_order_download_directory_as_single_table(spark, tmp_path):
    lines_by_file = {
        "CC-Orders-b.csv": ["1,10", "2,20"],
        "CC-Orders a+ (1).csv": ["1,11", "1,12"],
        "orders.csv": ["1,99"],
    }
    for i, (name, lines) in enumerate(lines_by_file.items()):
        rows = "".join(f"{line},1,,41207\n" for line in lines)
        (tmp_path / name).write_text(
            f"Order ID,Total,Customer ID,Placed,Store ID\n{rows}"
        )
        os.utime(tmp_path / name, (1e9 + i, 1e9 + i))
    latest_files = set(
        collect_rows(
            latest_export_scan(spark, str(tmp_path)), "file_name", "file_modified"
        )
    )
    assert latest_files == {("CC-Orders a+ (1).csv", datetime(2001, 9, 9, 1, 46, 41))}
    versions = collect_by_key(
        get_latest_order_versions(Exports(spark, tmp_path).downloads),
        "order_id_std",
        "total_num",
        "versions",
    )
    assert versions == {"M-00001": (12, 3), "M-00002": (20, 1)}


def test_invoices_without_line_numbers_preserve_file_order(spark, tmp_path):
    (tmp_path / "invoice_export.csv").write_text(
        "Customer,Reference,Amount,Payment Date\nZed,,1,\nAnn,,2,\n"
    )
    assert collect_rows(
        Exports(spark, tmp_path).invoices.orderBy("line_no"), "customer_name"
    ) == [("Zed",), ("Ann",)]


def test_missing_inputs_raise_but_legacy_archive_is_optional(spark, tmp_path, caplog):
    (tmp_path / "order_export.csv").write_text("Order ID,Placed\n1,2025-01-01\n")
    exports = Exports(spark, tmp_path)
    with pytest.raises(
        MissingInput, match="customer_export, invoice_export, item_export"
    ):
        exports.require_all()
    with pytest.raises(
        MissingInput, match="order_export lacks the columns customer_id, total"
    ):
        exports.orders.count()
    assert exports.legacy.isEmpty()
    assert "no legacy_archive" in caplog.text


def test_scan_raises_when_required_download_is_missing(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="no download of orders"):
        latest_export_scan(spark, empty_dir, required=True)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    replace_table(spark.range(2), tmp_path)
    with pytest.raises(ZeroDivisionError), VersionedFolder(
        spark, tmp_path
    ).replacing() as version_path:
        spark.range(5).write.parquet(version_path)
        raise ZeroDivisionError
    assert read_current_version(spark, tmp_path).count() == 2
    replace_table(spark.range(3), tmp_path)
    assert read_current_version(spark, tmp_path).count() == 3
    superseded = VersionedFolder(spark, tmp_path).superseded()
    assert len(superseded) == 2 and all(Path(path).exists() for path in superseded)


@pytest.mark.parametrize(
    ("untouched_keys", "is_rewritten"), [(0, True), (20_000, False)]
)
def test_upsert_replaces_rows_by_key_and_rewrites_base_only_for_relatively_large_changes(
    spark, tmp_path, untouched_keys, is_rewritten
):
    table, expected = KeyedTable(spark, tmp_path, ["k"], max_change_sets=3), {}
    initial_load = {1: [1, 1], 2: [2]} | {-key: [key] for key in range(untouched_keys)}
    for changes in (
        initial_load,
        {2: [3, 4]},
        {2: [None], 3: [5]},
        {},
        {1: [6]},
        {1: [6], 3: [7]},
    ):
        table.upsert(
            create_df(
                spark,
                "k int, v int",
                [(key, value) for key in changes for value in changes[key]],
            )
        )
        expected |= changes
        assert_same_rows(
            collect_rows(table.read()),
            [(key, value) for key in expected for value in expected[key]],
        )
        assert len(table.versions.live()) <= 3
    assert (
        table.versions.committed()[0] in table.versions.superseded()
    ) == is_rewritten


def test_database_reload_preserves_table_schema_and_long_strings(spark):
    database = embedded_database(spark)
    database.reload(
        "notes",
        create_df(spark, "k string, t string, x double", [("old", "", 1.0)]),
        key=["k"],
    )
    df = create_df(
        spark,
        "k string, t string, x double",
        [("a", "é" * 70_000, float("nan")), ("b", "", 2.0)],
    )
    assert database.reload("notes", df) == 2
    assert_same_rows(
        collect_rows(database.query("select * from notes")),
        [("a", "é" * 70_000, None), ("b", None, 2.0)],
    )


def test_failed_reload_keeps_existing_rows_and_leaves_no_staging_tables(spark):
    database = embedded_database(spark, writers=2)
    database.reload("notes", create_df(spark, "k string", [("old",)]), key=["k"])
    duplicate_key_df = create_df(spark, "k string", [("a",), ("a",)])
    failing_task_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('lost'), string(id)) as k"
    )
    for df, cause in ((duplicate_key_df, "duplicate key"), (failing_task_df, "lost")):
        with pytest.raises(
            TableReloadError, match=f"(?s)notes was not reloaded.*{cause}"
        ):
            database.reload("notes", df)
        assert collect_rows(database.query("select * from notes")) == [("old",)]
    assert collect_rows(
        database.query("select tablename from sys.systables where tabletype = 'T'")
    ) == [("NOTES",)]


def test_failed_step_cancels_concurrent_jobs(spark):
    def run_long_job():
        return (
            spark.range(0, 10**15, numPartitions=1)
            .selectExpr("bit_xor(xxhash64(id))")
            .collect()
        )

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark,
            run_long_job,
            lambda: time.sleep(1) or session.run_concurrently(spark, run_long_job),
            lambda: 1 / 0,
        )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert session.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_path(spark, "x")
