"""Test staging, loading and publishing, using the CLI for steps that have a command."""

import json
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from cohortlake.cli import main
from cohortlake.errors import HeldBack, MissingInput
from cohortlake.jobs import contacts, refresh, staging, warehouse
from cohortlake.jobs.audit import read_audits
from cohortlake.jobs.conform import Conformer
from cohortlake.jobs.database_sync import sync
from cohortlake.jobs.refresh import RefreshJob
from cohortlake.jobs.warehouse import Release, StagedTables, load
from cohortlake.plans.tables import (
    CALENDAR,
    CUSTOMERS,
    ITEMS,
    ORDER_LOOKUP,
    PUBLISHED,
    SALES,
    STAGED,
)
from cohortlake.queries import periods
from cohortlake.queries.inputs import AS_OF, load_exports
from cohortlake.session import map_concurrently
from cohortlake.sources.database import embedded_database
from cohortlake.sources.exports import ALL_EXPORTS
from tests.support import (
    assert_same_rows,
    customer,
    expected_rows,
    make_fee_row,
    line,
    order,
    collect_rows,
    write_exports,
)

# Dummy value used only in tests.
TEST_PASSPHRASE = "not a real passphrase"


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    assert (
        main(
            [
                "refresh",
                "--input",
                odd_dir,
                "--output",
                output_dir,
                "--as-of",
                str(AS_OF),
                "--digest",
            ]
        )
        == 0
    )
    return RefreshJob(spark, output_dir, AS_OF)


def copy_staged_tables(job, target_dir, *exclude_patterns):
    shutil.copytree(
        job.staged().path, target_dir, ignore=shutil.ignore_patterns(*exclude_patterns)
    )
    return StagedTables(job.spark, str(target_dir), AS_OF)


def test_published_sales_match_built_sales_with_legacy_marked_paid(refreshed, odd_dir):
    built_sales = expected_rows(odd_dir, "build_sales")
    expected = [
        sale._replace(paid=sale.paid or sale.source_system == "Legacy")
        for sale in built_sales
    ]
    assert_same_rows(collect_rows(refreshed.published().star.sales), expected)


def test_reports_and_sql_read_published_tables(spark, refreshed, odd_dir):
    assert_same_rows(
        collect_rows(periods.core_measures(spark, refreshed.output)),
        expected_rows(odd_dir, "core_measures"),
    )
    refreshed.published().star.register_views(PUBLISHED)
    assert_same_rows(
        collect_rows(spark.sql("select * from order_lookup")),
        expected_rows(odd_dir, "order_lookup"),
    )


def test_reports_fall_back_to_staged_csv_before_first_publish(
    spark, refreshed, odd_dir, tmp_path
):
    shutil.copytree(
        f"{refreshed.output}/staging",
        tmp_path / "staging",
        ignore=shutil.ignore_patterns("*.parquet"),
    )
    assert_same_rows(
        collect_rows(periods.core_measures(spark, str(tmp_path))),
        expected_rows(odd_dir, "core_measures"),
    )


def test_status_reports_publish_time_and_tables(refreshed, capsys):
    assert main(["status", "--output", refreshed.output]) == 0
    status = json.loads(capsys.readouterr().out)
    assert status["as_of"] == str(AS_OF) and datetime.fromisoformat(
        status["published_at"]
    ) < datetime.now(UTC)
    load_profile = status["profile"]
    assert {phase["phase"] for phase in load_profile["phases"] if phase["rows"]} == {
        table.name for table in PUBLISHED
    }
    staging_profile = json.loads(
        Path(refreshed.staged().path, "profile.json").read_text()
    )
    assert {
        phase["phase"] for phase in staging_profile["phases"] if phase.get("rows")
    } == {table.name for table in STAGED}


def test_digest_is_single_json_document_in_feed_order(refreshed):
    (digest_path,) = Path(refreshed.output).glob("digest/*/*.json")
    digest = json.loads(digest_path.read_text())
    assert len(digest["month"]) == len(digest["week"]) == 4
    for feed in (digest["monthly_insights"], digest["weekly_insights"]):
        assert feed and [signal["feed_position"] for signal in feed] == list(
            range(1, len(feed) + 1)
        )


def test_csv_loads_same_rows_as_parquet(refreshed, tmp_path):
    staged_csv = copy_staged_tables(refreshed, tmp_path / "staged", "*.parquet")
    for table in STAGED:
        assert (
            staged_csv.table(table).dtypes
            == refreshed.published().star.read(table).dtypes
        )
        assert_same_rows(
            collect_rows(staged_csv.table(table)),
            collect_rows(refreshed.published().star.read(table)),
        )


def test_type_and_domain_violations_are_nulled_and_logged(
    spark, refreshed, tmp_path, caplog
):
    staged = copy_staged_tables(
        refreshed, tmp_path / "staged", "customers.*", "control.json"
    )
    header = ",".join(refreshed.published().star.customers.columns)
    # Synthetic row with deliberately invalid values.
    (tmp_path / "staged/customers.csv").write_text(
        f"{header}\nCC-0001,1,Ann,harbor,2026-02,,1.5,maybe,Legacy,,\n"
    )
    load(staged, tmp_path / "warehouse")
    loaded_rows = collect_rows(Release(spark, tmp_path / "warehouse").star.customers)
    assert loaded_rows == [
        ("CC-0001", 1, "Ann", None, None, None, 2, None, "Legacy", None, None)
    ]
    logged_columns = {
        record.message.split(":")[0]
        for record in caplog.records
        if "do not fit" in record.message
    }
    assert logged_columns == {
        "customers.store_std",
        "customers.signed_up_date",
        "customers.is_business",
    }


def test_load_requires_all_tables_but_sync_skips_missing_ones(
    spark, refreshed, tmp_path, caplog
):
    staged = copy_staged_tables(
        refreshed, tmp_path / "staged", "items.*", "customer_quality.*"
    )
    with pytest.raises(MissingInput, match="items, customer_quality"):
        load(staged, tmp_path / "warehouse")
    database = embedded_database(spark)
    assert set(sync(staged, database, TEST_PASSPHRASE)) == {
        CALENDAR,
        CUSTOMERS,
        SALES,
        ORDER_LOOKUP,
    }
    assert "items is not staged" in caplog.text
    stored_df = database.query("select * from customers")
    assert not {"phone", "email"} & set(stored_df.columns)
    columns = ("customer_id_std", "phone", "email")
    decrypted_df = contacts.decrypt_contacts(stored_df, TEST_PASSPHRASE)
    assert_same_rows(
        collect_rows(decrypted_df, *columns),
        collect_rows(staged.star.customers, *columns),
    )


def test_verify_passes_equal_tables_skips_missing_baselines_and_fails_on_differences(
    refreshed, tmp_path
):
    sales_only_dir = copy_staged_tables(
        refreshed, tmp_path / "baseline", "items.*", "customer*", "dim_period.*"
    ).path
    assert (
        main(
            [
                "verify",
                "--baseline",
                sales_only_dir,
                "--current",
                refreshed.staged().path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "verify",
                "--baseline",
                sales_only_dir,
                "--current",
                refreshed.published().path,
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "verify",
                "--baseline",
                refreshed.staged().path,
                "--current",
                sales_only_dir,
            ]
        )
        == 1
    )


def test_missing_export_is_logged_and_fails_without_retry(spark, tmp_path, caplog):
    assert (
        main(["refresh", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "order_export" in caplog.text and "once more" not in caplog.text
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("failures", "steps", "ends_in_error"),
    [
        ({"stage": 1, "load": 1}, "stage stage load load sync", False),
        ({"stage": 2}, "stage stage", True),
        ({"load": 2}, "stage load load", True),
        ({"sync": 2}, "stage load sync sync", False),
    ],
)
def test_steps_retry_once_and_optional_step_failures_are_nonfatal(
    refreshed, odd_dir, monkeypatch, failures, steps, ends_in_error
):
    calls = []

    def make_step_stub(name):
        def run(*_):
            calls.append(name)
            if calls.count(name) <= failures.get(name, 0):
                raise OSError(name)

        return run

    for name in ("stage", "load", "sync"):
        monkeypatch.setattr(refresh, name, make_step_stub(name))
    exit_code = main(
        [
            "refresh",
            "--input",
            odd_dir,
            "--output",
            refreshed.output,
            "--database-url",
            "jdbc:unused",
        ]
    )
    assert (calls, exit_code) == (steps.split(), int(ends_in_error))


def test_failed_transform_leaves_staged_tables_unchanged(
    spark, refreshed, odd_dir, tmp_path
):
    shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns("customer_export.*")
    )
    (tmp_path / "in/customer_export.csv").write_text("Name\nAnn\n")
    original_path = refreshed.staged().path
    with pytest.raises(MissingInput, match="lacks the columns"):
        RefreshJob(spark, refreshed.output, date(2026, 3, 1)).run(
            load_exports(spark, tmp_path / "in")
        )
    assert (refreshed.staged().path, refreshed.published().as_of) == (
        original_path,
        AS_OF,
    )


def test_cli_lists_and_runs_queries(refreshed, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "aging_buckets" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "aging_buckets",
                "--input",
                refreshed.output,
                "--csv",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        next(tmp_path.glob("out/*.csv"))
        .read_text()
        .startswith("age_bucket,order_count,amount\n")
    )
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "aging_buckets",
                "--input",
                refreshed.output,
                "--week",
                "2026-W01",
            ]
        )


def test_audit_records_date_parse_counts_and_reconciliation_checks(
    spark, refreshed, odd_dir
):
    audit_df = read_audits(spark, f"{refreshed.output}/warehouse")
    expected_date_checks = [
        (
            f"{row.table_name}.{row.column_name}",
            row.filled,
            row.filled - row.lost,
            not row.warn,
        )
        for row in expected_rows(odd_dir, "date_parse_loss")
    ]
    is_date_check = audit_df.check_name == "readable_dates"
    assert_same_rows(
        collect_rows(
            audit_df.filter(is_date_check), "subject", "expected", "observed", "passed"
        ),
        expected_date_checks,
    )
    assert (
        collect_rows(audit_df.filter(~is_date_check), "passed", "published")
        == [(True, True)] * 9
    )


@pytest.mark.parametrize("half", [0, 1])
def test_warns_only_for_unparseable_date_columns(spark, tmp_path, caplog, half):
    day = "2025-03-09"
    tables = {
        "customer_export": [customer(1, "Ann", signed_up_date=day)],
        "order_export": [
            order(order_id, 1, day, payment_date=day) for order_id in range(100)
        ],
        "invoice_export": [make_fee_row("Ann", day)],
        "item_export": [line(1, 1, day, store_id="0")],
        "legacy_archive": [order("1", "1", day)],
    }
    corrupted_columns = [
        (export.name, column) for export in ALL_EXPORTS for column in export.times
    ][half::2]
    for table, column in corrupted_columns:
        # Synthetic date in a deliberately unsupported format.
        tables[table] = [row | {column: "9/3/25"} for row in tables[table]]
    star = Conformer(
        load_exports(spark, write_exports(tmp_path / "in", **tables)), f"{tmp_path}/out"
    ).star
    map_concurrently(spark, star.read, [SALES, ITEMS])
    logged_columns = {
        record.message.split(":")[0]
        for record in caplog.records
        if "unreadable" in record.message
    }
    assert logged_columns == {
        f"{table}.{column}" for table, column in corrupted_columns
    }


def test_control_total_mismatch_blocks_publish(spark, refreshed, tmp_path):
    staged = copy_staged_tables(
        refreshed, tmp_path / "staged", "item_cohort_month=2025-*"
    )
    with pytest.raises(HeldBack, match="rows of items, pieces of items"):
        load(staged, f"{tmp_path}/warehouse", attempt="short")
    with pytest.raises(MissingInput):
        Release(spark, tmp_path / "warehouse")
    assert set(
        collect_rows(
            read_audits(spark, f"{tmp_path}/warehouse"), "attempt", "published"
        )
    ) == {("short", False)}


def test_failed_write_keeps_current_release_and_rerun_uses_staged_as_of_date(
    refreshed, tmp_path, monkeypatch
):
    shutil.copytree(refreshed.output, tmp_path / "out")
    later_job = RefreshJob(refreshed.spark, f"{tmp_path}/out", date(2026, 3, 2))
    original_path = later_job.published().path
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk gone"):
        failing_expr = expr(
            "if(year(earned_date) = 2026, raise_error('disk gone'), paid)"
        )
        patch.setattr(
            warehouse,
            "mark_legacy_paid",
            lambda sales_df: sales_df.withColumn("paid", failing_expr),
        )
        later_job.run(exports=None)
    assert later_job.published().path == original_path
    later_job.run(exports=None)
    assert (
        later_job.published().path != original_path
        and later_job.published().as_of == AS_OF
    )


def test_sync_without_passphrase_fails_before_database_access(refreshed):
    with pytest.raises(ValueError, match="no passphrase"):
        sync(refreshed.staged(), database=None, secret=None)


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    refreshed, settings, tmp_path
):
    def get_codecs(directory):
        footers = map(pq.read_metadata, Path(directory).rglob("part-*.parquet"))
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    assert (
        get_codecs(refreshed.staged().path)
        == get_codecs(refreshed.published().path)
        == {"ZSTD"}
    )
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    CUSTOMERS.write(refreshed.published().star.customers, str(tmp_path / "customers"))
    assert get_codecs(tmp_path) == {"SNAPPY"}
