"""Transform the raw exports into five staged tables, written as Parquet for loading and as CSV for end users."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cohortlake.jobs.audit import build_control_metrics, control_totals
from cohortlake.jobs.conform import Conformer
from cohortlake.jobs.profile import Profile, MetricsObserver
from cohortlake.operators.shaping import conform_to_schema, union_all
from cohortlake.plans.calendar import build_calendar_days
from cohortlake.plans.tables import CALENDAR, STAGED, Star, Table
from cohortlake.quality.conformed import cross_table_integrity, table_totals
from cohortlake.session import run_concurrently
from cohortlake.sources import files
from cohortlake.sources.csv_files import read_typed_csv, write_csv
from cohortlake.sources.exports import Exports, save_rules
from cohortlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Stored alongside the staged tables. Holds their as-of date and the control totals the load job reconciles against.
CONTROL_FILE = "control.json"

# Tables over the spreadsheet row limit are only read programmatically, so their CSV files are gzipped.
MAX_SPREADSHEET_ROWS = 2**20


def stage(exports: Exports, folder: str, as_of: date, with_csv: bool = True) -> str:
    """Replace the staged tables in ``folder`` and return the path of the new version.

    If any table fails, the job aborts and cancels the other writes, and the previous version remains current.
    """
    spark = exports.spark
    exports.require_all()
    with VersionedFolder(spark, folder).replacing() as version_path:
        conformer = Conformer(exports, version_path)
        star, profile = conformer.star, conformer.profile

        def write_table(table: Table) -> None:
            df = (
                _write_calendar(spark, version_path, as_of, profile)
                if table is CALENDAR
                else star.read(table)
            )
            if with_csv:
                with profile.phase(f"{table.name} as CSV"):
                    use_gzip = (
                        profile.figures()[f"rows: {table.name}"] > MAX_SPREADSHEET_ROWS
                    )
                    write_csv(
                        df.sortWithinPartitions(*table.sort),
                        f"{version_path}/{table.name}.csv",
                        use_gzip,
                    )

        run_concurrently(
            spark,
            *(partial(write_table, table) for table in STAGED),
            partial(_check_integrity, star, profile),
        )
        profile.write(spark, version_path)
        save_rules(spark, version_path, exports.rules)
        control_record = {"as_of": as_of, "totals": control_totals(profile.figures())}
        files.write_json(spark, f"{version_path}/{CONTROL_FILE}", control_record)
    return version_path


def _write_calendar(
    spark: SparkSession, version_path: str, as_of: date, profile: Profile
) -> DataFrame:
    with profile.phase(CALENDAR.name) as metrics:
        calendar_df = build_calendar_days(spark, as_of)
        observer = MetricsObserver()
        observed_df = observer.watch(
            calendar_df, {"rows": count("*"), **build_control_metrics(CALENDAR)}
        )
        CALENDAR.write(observed_df, f"{version_path}/{CALENDAR.name}.parquet")
        metrics.update(observer.figures())
    return calendar_df


def _check_integrity(star: Star, profile: Profile) -> None:
    checks = cross_table_integrity(star)
    with profile.phase("cross-table checks") as metrics:
        for check_name, num_keys, num_missing, _, num_rows in checks.collect():
            metrics[check_name] = num_missing
            if num_missing:
                log.warning(
                    "%s: %d of %d, in %d rows",
                    check_name,
                    num_missing,
                    num_keys,
                    num_rows,
                )


def compute_staged_totals(spark: SparkSession, staged_path: str) -> DataFrame:
    """Return each staged table's row count, date range and total amount per format. Parquet and CSV must match."""
    readers = {
        "parquet": lambda table: spark.read.schema(table.schema).parquet(
            f"{staged_path}/{table.name}.parquet"
        ),
        "csv": lambda table: read_typed_csv(
            spark, f"{staged_path}/{table.name}.csv", StructType.fromDDL(table.schema)
        ),
    }
    return conform_to_schema(
        union_all(
            table_totals(read, STAGED).withColumn("file_format", lit(name))
            for name, read in readers.items()
        ),
        """table_name string, file_format string, row_count bigint, first_date date, last_date date,
        amount decimal(22,2)""",
    )
