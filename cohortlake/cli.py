"""The command line: refresh the tables, run any entry point, inspect a warehouse, or verify it against a baseline."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.errors import HeldBack, MissingInput
from cohortlake.jobs.profile import PROFILE_FILE
from cohortlake.jobs.refresh import WAREHOUSE_FOLDER, RefreshJob
from cohortlake.jobs.reporting import DOWNLOADS
from cohortlake.jobs.warehouse import Release
from cohortlake.plans.calendar import MONTHLY, WEEKLY, last_closed_label
from cohortlake.plans.tables import STAGED
from cohortlake.quality.baselines import verify_stored
from cohortlake.queries import (
    customers,
    jobs,
    models,
    periods,
    quality,
    receivables,
    signals,
    streams,
    tables,
)
from cohortlake.queries.inputs import load_exports
from cohortlake.session import start_session
from cohortlake.sources import files
from cohortlake.sources.csv_files import write_csv
from cohortlake.sources.database import NUM_WRITERS, Database
from cohortlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_QUERY_OPTIONS = (
    "as_of",
    "month",
    "week",
    "period",
    "downloads",
    "backfill",
    "url",
    "writers",
    "output",
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``cohortlake.queries``, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            tables,
            periods,
            customers,
            receivables,
            signals,
            quality,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parse_args(argv)
    if options.command == "list":
        for name, function in get_entry_points().items():
            print(f"{name:<30}{' '.join(function.__doc__.split())}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlake").setLevel(logging.INFO)
    try:
        return options.run(start_session(), options)
    except (MissingInput, HeldBack) as exc:
        log.error("%s", exc)
    except Exception:
        log.exception("%s failed", options.command)
    return 1


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every entry point and what it returns")

    refresh = subparsers.add_parser(
        "refresh", help="turn the exports into the seven published tables"
    )
    refresh.add_argument(
        "--input", help="folder of raw exports; not needed with --load-only"
    )
    refresh.add_argument(
        "--output", required=True, help="folder for the staged and the published tables"
    )
    refresh.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--stage-only", action="store_true", help="stop after staging"
    )
    mode_group.add_argument(
        "--load-only",
        action="store_true",
        help="load the files staged last, as of their own date",
    )
    refresh.add_argument(
        "--no-publish",
        action="store_true",
        help="write the tables but keep showing the old ones",
    )
    refresh.add_argument("--no-csv", action="store_true", help="stage Parquet only")
    refresh.add_argument(
        "--database-url", help="also reload the SQL database at this JDBC address"
    )
    refresh.add_argument(
        "--database-writers",
        type=int,
        help=f"connections that fill each table; default: {NUM_WRITERS}",
    )
    refresh.add_argument(
        "--skip-insights",
        action="store_true",
        help="leave the database's insights table alone",
    )
    refresh.add_argument(
        "--digest", action="store_true", help="also write the portal's JSON digest"
    )
    refresh.set_defaults(run=_refresh)

    query = subparsers.add_parser("query", help="run one entry point")
    query.add_argument(
        "name",
        choices=get_entry_points(),
        metavar="name",
        help="one of those that `list` prints",
    )
    query.add_argument(
        "--input",
        required=True,
        help="folder of raw exports or, for reports, a refresh's output",
    )
    query.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    query.add_argument(
        "--month", help="selected month, like 2026-01; default: the last closed one"
    )
    query.add_argument(
        "--week", help="selected ISO week, like 2026-W07; default: the last closed one"
    )
    query.add_argument(
        "--period", help="report only on the display window up to this month or week"
    )
    query.add_argument(
        "--downloads",
        nargs="+",
        choices=DOWNLOADS,
        default=(),
        help="which to export; default: all",
    )
    query.add_argument(
        "--backfill",
        type=date.fromisoformat,
        nargs="+",
        default=(),
        help="earlier as-of dates",
    )
    query.add_argument("--url", help="JDBC address of the database to reload")
    query.add_argument(
        "--writers", type=int, help="connections that fill each of its tables"
    )
    query.add_argument("--output", help="where a job or stream keeps its tables")
    query.add_argument(
        "--csv",
        help="write the whole result to this new folder instead of printing its first rows",
    )
    query.set_defaults(run=_query)

    status = subparsers.add_parser(
        "status", help="say what is published, since when, and what may be expired"
    )
    status.add_argument(
        "--output", required=True, help="the output folder of a refresh"
    )
    status.set_defaults(run=_status)

    verify = subparsers.add_parser(
        "verify", help="compare one run's five tables with another's, in any row order"
    )
    verify.add_argument(
        "--baseline",
        required=True,
        help="a staged or published version to compare with",
    )
    verify.add_argument("--current", required=True, help="the version to check")
    verify.set_defaults(run=_verify)

    options = parser.parse_args(argv)
    if options.command == "refresh" and not (options.input or options.load_only):
        refresh.error("--input is required unless --load-only is given")
    if options.command == "query":
        accepted_params = inspect.signature(get_entry_points()[options.name]).parameters
        for name in _QUERY_OPTIONS:
            if getattr(options, name) and name not in (*accepted_params, "as_of"):
                query.error(f"{options.name} takes no --{name}")
    return options


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    url = options.database_url
    job = RefreshJob(
        spark,
        options.output,
        options.as_of,
        with_csv=not options.no_csv,
        with_digest=options.digest,
        database=(
            Database(spark, url, writers=options.database_writers) if url else None
        ),
        sync_insights=not options.skip_insights,
    )
    exports = None if options.load_only else load_exports(spark, options.input)
    job.run(
        exports, with_loading=not options.stage_only, publish=not options.no_publish
    )
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = get_entry_points()[options.name]
    options.as_of = options.as_of or date.today()
    options.month = options.month or last_closed_label(options.as_of, MONTHLY)
    options.week = options.week or last_closed_label(options.as_of, WEEKLY)
    accepted_params = inspect.signature(query).parameters.keys() & _QUERY_OPTIONS
    result_df = query(
        spark,
        options.input,
        **{name: getattr(options, name) for name in accepted_params},
    )
    if options.csv:
        write_csv(result_df, options.csv)
    else:
        result_df.show(50, truncate=False)
    return 0


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse_path = f"{options.output}/{WAREHOUSE_FOLDER}"
    release = Release(spark, warehouse_path)
    status = {
        "path": release.path,
        "as_of": release.as_of,
        "published_at": release.published_at,
        "profile": files.read_json(spark, f"{release.path}/{PROFILE_FILE}"),
        "superseded": VersionedFolder(spark, warehouse_path).superseded(),
    }
    print(json.dumps(status, indent=2, default=str))
    return 0


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    results = [
        verify_stored(spark, table, options.baseline, options.current)
        for table in STAGED
    ]
    return 0 if all(result.passed for result in results if result is not None) else 1
