"""Full refresh: stage the exports, load and publish the tables, then sync the database and write the portal digest."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from cohortlake.errors import HeldBack, MissingInput
from cohortlake.jobs.contacts import get_configured_secret
from cohortlake.jobs.database_sync import sync
from cohortlake.jobs.digest import write_digest
from cohortlake.jobs.profile import Profile
from cohortlake.jobs.staging import stage
from cohortlake.jobs.warehouse import Release, StagedTables, load
from cohortlake.plans.tables import INSIGHTS, Star
from cohortlake.sources.database import Database
from cohortlake.sources.exports import Exports
from cohortlake.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

STAGING_FOLDER = "staging"
WAREHOUSE_FOLDER = "warehouse"
DIGEST_FOLDER = "digest"


@dataclass(frozen=True)
class RefreshJob:
    """Refreshes the tables under ``output``. Each run is a full overwrite, so reruns are idempotent."""

    spark: SparkSession
    output: str
    as_of: date
    with_csv: bool = True
    with_digest: bool = False
    database: Database | None = None
    sync_insights: bool = True

    def run(
        self, exports: Exports | None, with_loading: bool = True, publish: bool = True
    ) -> Profile:
        """Run the refresh steps and return their timings.

        Without ``exports``, the run resumes from the latest staged files, using their original as-of date. Staging
        and loading are each retried once; a second failure, missing input or a reconciliation error aborts the run.
        The database sync and the digest run after publishing, so their failures are only logged as warnings.
        """
        profile = Profile("refresh")
        if exports is not None:
            with profile.phase("staging"):
                _run_with_retry(
                    lambda: stage(
                        exports, self._folder(STAGING_FOLDER), self.as_of, self.with_csv
                    )
                )
        if not with_loading:
            return profile
        staged = self.staged()
        with profile.phase("loading"):
            _run_with_retry(
                lambda: load(staged, self._folder(WAREHOUSE_FOLDER), publish)
            )
        if publish and self.database is not None:
            secret = get_configured_secret(self.spark)
            _run_optional_step(
                profile,
                "database sync",
                lambda: sync(staged, self.database, secret, self.sync_insights),
            )
        if publish and self.with_digest:
            _run_optional_step(profile, "digest", self._write_digest)
        return profile

    def staged(self) -> StagedTables:
        """Return the most recently staged tables."""
        return StagedTables(
            self.spark,
            VersionedFolder(self.spark, self._folder(STAGING_FOLDER)).current(),
            self.as_of,
        )

    def published(self) -> Release:
        """Return the currently published release."""
        return Release(self.spark, self._folder(WAREHOUSE_FOLDER))

    def newest_star(self) -> Star:
        """Return the published star schema, falling back to the staged files if nothing has been published yet."""
        try:
            return self.published().star
        except MissingInput:
            return self.staged().star

    def _write_digest(self) -> None:
        release = self.published()
        write_digest(
            release.star,
            release.star.read(INSIGHTS),
            release.as_of,
            self._folder(DIGEST_FOLDER),
        )

    def _folder(self, name: str) -> str:
        return f"{self.output}/{name}"


def _run_with_retry(step: Callable[[], object]) -> None:
    try:
        step()
    except (MissingInput, HeldBack):
        raise
    except Exception:
        log.warning("the step failed; trying once more", exc_info=True)
        step()


def _run_optional_step(profile: Profile, name: str, step: Callable[[], object]) -> None:
    try:
        with profile.phase(name):
            _run_with_retry(step)
    except Exception:
        log.warning(
            "%s failed; the published tables are not affected", name, exc_info=True
        )
