"""Load the staged files into seven typed warehouse tables and publish them atomically."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when
from pyspark.sql.types import StructType

from cohortlake.errors import HeldBack, MissingInput
from cohortlake.functions.casts import strict_cast
from cohortlake.jobs import audit
from cohortlake.jobs.profile import Profile, MetricsObserver
from cohortlake.jobs.staging import CONTROL_FILE
from cohortlake.plans.items import line_days
from cohortlake.plans.sales import mark_legacy_paid, order_lookup
from cohortlake.plans.tables import (
    INSIGHTS,
    LINE_DAYS,
    ORDER_LOOKUP,
    PUBLISHED,
    SALES,
    STAGED,
    Star,
    Table,
)
from cohortlake.quality.conformed import find_type_mismatches
from cohortlake.reports.insights import insight_feed
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.session import map_concurrently
from cohortlake.sources import files
from cohortlake.sources.exports import find_table_path, load_rules, save_rules
from cohortlake.sources.stored import read_stored_table
from cohortlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_LOSS_METRIC_PREFIX = "lost in "


class StagedTables:
    """Exposes one run's staged files as the seven warehouse tables built from them.

    The as-of date is read from the control file. ``as_of`` is only a fallback for files without a control record.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: date) -> None:
        self.spark = spark
        self.path = path
        control_path = f"{path}/{CONTROL_FILE}"
        control_record = (
            files.read_json(spark, control_path)
            if files.exists(spark, control_path)
            else {}
        )
        self.as_of = (
            date.fromisoformat(control_record["as_of"]) if control_record else as_of
        )
        self.control_totals = control_record.get("totals", {})
        self.star = Star(spark, cache(self.table), load_rules(spark, path))
        self.as_stored = cache(lambda table: read_stored_table(spark, path, table))

    def missing(self) -> list[Table]:
        """Return the tables that have neither Parquet nor CSV files staged."""
        return [
            table
            for table in STAGED
            if find_table_path(self.spark, self.path, table.name) is None
        ]

    def table(self, table: Table, observer: MetricsObserver | None = None) -> DataFrame:
        """Return the rows to load into ``table``. If given, ``observer`` counts the values nulled in each column."""
        if table is ORDER_LOOKUP:
            return order_lookup(self.star.sales)
        if table is INSIGHTS:
            return insight_feed(self.star, self.as_of)
        if table is LINE_DAYS:
            return line_days(self.star.items, self.star.sales)
        df = enforce_schema(self.as_stored(table), table, self.star.rules, observer)
        return mark_legacy_paid(df) if table is SALES else df


def enforce_schema(
    rows: DataFrame,
    table: Table,
    rules: Rules = DEFAULT_RULES,
    observer: MetricsObserver | None = None,
) -> DataFrame:
    """Select the table's declared columns, nulling values that fail the type cast or are not in the allowed set."""
    schema = StructType.fromDDL(table.schema)
    domains = rules.domains
    mismatches = find_type_mismatches(rows, table)
    if missing_columns := [
        name for name, actual_type in mismatches.items() if actual_type is None
    ]:
        raise MissingInput(
            f"staged {table.name} lacks the columns {', '.join(missing_columns)}"
        )
    validated = {
        name: strict_cast(rows[name].cast("string"), schema[name].dataType)
        for name in mismatches
    }
    validated |= {
        name: when(rows[name].isin(domains[name]), rows[name])
        for name in schema.names
        if name in domains
    }
    df = rows.withColumns({f"_{name}": expr for name, expr in validated.items()})
    if observer is not None and validated:
        nulled_counts = {
            _LOSS_METRIC_PREFIX
            + name: F.expr(f"count_if(string({name}) != '' and _{name} is null)")
            for name in validated
        }
        df = observer.watch(df, nulled_counts)
    return df.selectExpr(
        *(f"_{name} as {name}" if name in validated else name for name in schema.names)
    )


class Release:
    """Snapshot of the seven tables from one published run. It stays pinned to that run after newer ones publish."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        versions = VersionedFolder(spark, folder)
        self.spark = spark
        self.path = versions.current()
        commit_record = versions.record(self.path)
        self.published_at = datetime.fromisoformat(commit_record["committed_at"])
        self.as_of = date.fromisoformat(commit_record["as_of"])
        self.star = Star(spark, cache(self._read), load_rules(spark, self.path))

    def _read(self, table: Table) -> DataFrame:
        if table is LINE_DAYS:
            return line_days(self.star.items, self.star.sales)
        return table.read(self.spark, f"{self.path}/{table.name}.parquet")


def load(
    staged: StagedTables, folder: str, publish: bool = True, attempt: str | None = None
) -> str:
    """Write, audit and publish the seven tables as a new version of the warehouse ``folder``, and return its path.

    Readers see the previous version until the final commit. Nothing is committed if the load fails, ``publish`` is
    false, or the tables do not match the staging control totals, which raises ``HeldBack``. The audit is
    stored under the name ``attempt`` whether or not the version is published. Staging has already organized the fact
    tables by month, so they are not shuffled.
    """
    if missing := staged.missing():
        raise MissingInput(
            f"missing in {staged.path}: {', '.join(table.name for table in missing)}"
        )
    versions = VersionedFolder(staged.spark, folder)
    profile = Profile("loading")
    version_path = versions.begin()
    map_concurrently(
        staged.spark,
        lambda table: _write(staged, table, version_path, profile),
        PUBLISHED,
    )
    profile.write(staged.spark, version_path)
    save_rules(staged.spark, version_path, staged.star.rules)
    _audit_version(staged, version_path, profile.figures(), publish, attempt)
    if publish:
        versions.commit(version_path, as_of=staged.as_of, staged=staged.path)
    log.info(
        "%s %s", "published" if publish else "wrote but did not publish", version_path
    )
    return version_path


def _write(
    staged: StagedTables, table: Table, version_path: str, profile: Profile
) -> None:
    totals = {
        "rows": count("*"),
        **audit.build_control_metrics(table, staged.star.rules),
    }
    totals |= {"amount": F.sum(table.amount)} if table.amount else {}
    if table is SALES:
        totals |= {
            "first_earned": F.min(table.day).cast("string"),
            "last_earned": F.max(table.day).cast("string"),
        }
    with profile.phase(table.name) as metrics:
        observer = MetricsObserver()
        table.write(
            observer.watch(staged.table(table, observer), totals),
            f"{version_path}/{table.name}.parquet",
        )
        metrics.update(
            {
                name: value
                for name, value in observer.figures().items()
                if value or name in totals
            }
        )
    for name in metrics.keys() - totals.keys():
        log.warning(
            "%s.%s: %d cells do not fit and are now null",
            table.name,
            name.removeprefix(_LOSS_METRIC_PREFIX),
            metrics[name],
        )


def _audit_version(
    staged: StagedTables,
    version_path: str,
    load_metrics: audit.Metrics,
    publish: bool,
    attempt: str | None,
) -> None:
    if not staged.control_totals:
        log.warning("%s has no control totals, so nothing is reconciled", staged.path)
    checks = audit.reconcile(staged.control_totals, load_metrics)
    failures = [
        f"{check['check_name']} of {check['subject']}"
        for check in checks
        if not check["passed"]
    ]
    earned_range = {
        bound: load_metrics[bound] or None for bound in ("first_earned", "last_earned")
    }
    log.info("sales were earned from %s to %s", *earned_range.values())
    parquet_tables = [
        table
        for table in STAGED
        if find_table_path(staged.spark, staged.path, table.name).endswith(".parquet")
    ]
    type_mismatches = {
        f"{table.name}.{column}": actual_type
        for table in parquet_tables
        for column, actual_type in find_type_mismatches(
            staged.as_stored(table), table
        ).items()
    }
    if type_mismatches:
        log.warning("columns that were staged with the wrong type: %s", type_mismatches)
    audit.store_audit(
        staged.spark,
        version_path,
        attempt=attempt or version_path.rpartition("/")[2],
        published=publish and not failures,
        staged=staged.path,
        as_of=staged.as_of,
        **earned_range,
        wrong_types=type_mismatches,
        checks=[*audit.check_date_parsing(staged.control_totals), *checks],
    )
    if failures:
        raise HeldBack(
            f"{version_path} is not published; it differs from what was staged in: {', '.join(failures)}"
        )
