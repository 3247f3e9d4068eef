"""Streaming jobs for the daily order downloads: latest order versions and date parse failure alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by
from pyspark.sql.streaming import StreamingQuery

from cohortlake.functions.dates import MAX_PARSE_FAILURE_PCT
from cohortlake.plans.orders import get_latest_order_versions
from cohortlake.quality.raw import count_unparseable_dates, unpivot_date_columns
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.sources.exports import ORDER_TIMESTAMP_COLUMNS
from cohortlake.sources.versions import KeyedTable
from cohortlake.streaming.runtime import start_update_stream

log = logging.getLogger(__name__)

_FILE_COLUMNS = ["file_name", "file_modified"]


class LatestOrders:
    """Maintain the latest version of each order by file modification time, even if files arrive out of order."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._folder = base_dir
        self._rules = rules
        self._orders = KeyedTable(spark, f"{base_dir}/orders", ["order_id_std"])

    def start(self, downloads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start upserting the latest order versions from a stream of download rows."""
        return start_update_stream(
            get_latest_order_versions(downloads, self._rules),
            self._folder,
            self._orders.upsert,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current orders table."""
        return self._orders.read()


class FormatAlerts:
    """Count parse failures per file and date column, and alert when the failure rate suggests a format change."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._alerts = KeyedTable(
            spark, f"{base_dir}/alerts", [*_FILE_COLUMNS, "column_name"]
        )

    def start(self, downloads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start monitoring a stream of download rows, including rows from unexpected files."""
        counts = count_unparseable_dates(
            unpivot_date_columns(
                downloads, ORDER_TIMESTAMP_COLUMNS, keep=_FILE_COLUMNS
            ),
            _FILE_COLUMNS,
        )
        flagged = counts.withColumn(
            "alert", counts.lost * 100 > counts.filled * MAX_PARSE_FAILURE_PCT
        )
        return start_update_stream(flagged, self._folder, self._raise_alerts, every)

    def _raise_alerts(self, batch_df: DataFrame) -> None:
        alerts = self._alerts.upsert(batch_df).filter("alert")
        alert_count, latest_file = alerts.agg(
            count("*"), max_by("file_name", "file_modified")
        ).first()
        if alert_count:
            log.warning(
                "%d date columns of this batch's files are unreadable, most recently in %s",
                alert_count,
                latest_file,
            )

    def read(self) -> DataFrame:
        """Return the current alerts table."""
        return self._alerts.read()
