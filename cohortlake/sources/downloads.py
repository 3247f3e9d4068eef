"""Identify till downloads in a download folder, ignoring unrelated files."""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from cohortlake.errors import MissingInput
from cohortlake.sources import files

log = logging.getLogger(__name__)


def _download_name_pattern(subject: str) -> str:
    """Build a regex for ``.csv`` names containing ``CC-`` and ``subject``, excluding partial files and Excel copies."""
    return rf"(?s)\A(?!Excel_)(?=.*CC-)(?=.*(?i:{re.escape(subject)})).*\.csv(?!.)"


def is_till_download(file_name: Column, subject: str = "orders") -> Column:
    """Return whether ``file_name`` matches the till download pattern for ``subject``."""
    return file_name.rlike(_download_name_pattern(subject))


def list_till_downloads(spark: SparkSession, folder: str, subject: str) -> list[str]:
    """List the paths of a folder's till downloads for ``subject``, sorted by modification time, oldest first."""
    matches = [
        entry
        for entry in files.list_folder(spark, folder)
        if re.match(_download_name_pattern(subject), entry.name)
    ]
    return [
        f"{folder}/{entry.name}"
        for entry in sorted(matches, key=lambda entry: (entry.modified_ms, entry.name))
    ]


def select_latest_download(
    downloads_df: DataFrame, subject: str = "orders", required: bool = False
) -> DataFrame:
    """Return the rows of the latest till download for ``subject``, based on ``file_name`` and ``file_modified``.

    If no file matches, return an empty DataFrame, or raise ``MissingInput`` if ``required`` is set.
    """
    matching_df = downloads_df.filter(
        is_till_download(col("file_name"), subject)
    ).select("file_modified", "file_name")
    latest = matching_df.orderBy(desc("file_modified"), desc("file_name")).first()
    if latest is None:
        if required:
            raise MissingInput(f"no download of {subject}")
        log.warning("no download of %s", subject)
        return downloads_df.limit(0)
    log.info(
        "newest download of %s: %s, modified %s",
        subject,
        latest.file_name,
        latest.file_modified,
    )
    modified_at = lit(latest.file_modified.isoformat()).cast(
        downloads_df.schema["file_modified"].dataType
    )
    return downloads_df.filter(
        (col("file_name") == latest.file_name) & (col("file_modified") == modified_at)
    )
