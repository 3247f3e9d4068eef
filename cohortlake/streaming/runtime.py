"""Shared streaming helpers for reading incoming files and upserting the updated rows of an aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema.

    A backlog is split into micro-batches so that a failure does not reprocess all of it. Files are read regardless of
    age: by default Spark skips files over a week older than the newest one, which would drop a backlog moved in later.
    """
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source treats a plain path as a directory; a glob pattern matches either a file or a directory.
    parent, _, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def build_checkpointed_writer(
    df: DataFrame, base_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from its checkpoint under ``base_dir``.

    It runs a micro-batch every ``trigger_interval``, such as ``"5 minutes"``. Without an interval, it processes the
    available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return df.writeStream.option("checkpointLocation", f"{base_dir}/progress").trigger(
        **trigger
    )


def start_update_stream(
    aggregated_df: DataFrame,
    base_dir: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, passing each micro-batch's updated rows to ``process_batch``.

    Each row holds the full aggregate for its key rather than a delta, so upserts are idempotent: replaying a
    micro-batch after a restart neither loses nor double-counts data.
    """
    writer = build_checkpointed_writer(
        aggregated_df, base_dir, trigger_interval
    ).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    ).start()
