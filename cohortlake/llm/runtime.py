"""Utilities for running NumPy and Arrow code in Spark tasks and collecting small models to the driver."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cohortlake.operators.ranking import top_n_per_group
from cohortlake.session import apply_defaults, scratch_path
from cohortlake.sources import files

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20

# Minimum size counted per row, which also bounds the number of rows in a slice.
_MIN_ROW_BYTES = 256

_MAX_LABELS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@functools.cache
def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration and ship the package to the executors, once per session."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(3 * SLICE_BYTES))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("cohortlake"), "cohortlake"
        ):
            archive.writestr(name, source)
    path = f"{scratch_path(spark, 'code')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    return spark


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes, with nulls as empty strings. A text is never split."""
    texts = texts.fill_null("").cast(pa.string())
    end_offsets = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    )
    if not len(end_offsets):
        return
    num_slices = max(1, round(end_offsets[-1] / size))
    boundaries = np.unique(
        [
            0,
            *np.searchsorted(
                end_offsets, np.arange(1, num_slices) * end_offsets[-1] / num_slices
            ),
            len(end_offsets),
        ]
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start)


def make_text_udf(
    spark: SparkSession, slice_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``slice_fn`` to bounded slices of a text column, treating nulls as empty."""
    prepare(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [slice_fn(text_slice) for text_slice in iter_text_slices(texts)]
        )

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and evaluate it twice per row.
    return arrow_udf(apply, return_type).asNondeterministic()


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, overwriting any column with the same name."""
    temp_col = get_unused_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_texts(df: DataFrame, label_col: str, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` distinct non-empty texts per non-null label, independently of partitioning.

    Rows are filtered by a hash of all their columns first, so the data shuffled is roughly the size of the sample.
    """
    labelled = df.filter(col(label_col).isNotNull())
    normalized_hash = pmod(xxhash64(struct("*")), lit(1 << 40)) / (1 << 40)
    label_counts = labelled.groupBy(label_col).count().take(_MAX_LABELS + 1)
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(
            f"{label_col} has over {_MAX_LABELS} values, too many for a class label"
        )
    fraction = lit(0.0)
    if label_counts:
        fractions = create_map(
            *(
                lit(item)
                for label, count in label_counts
                for item in (label, 1.25 * max_per_label / count)
            )
        )
        fraction = fractions[col(label_col)]
    sampled = (
        labelled.filter((normalized_hash < fraction) & (col("text") != ""))
        .select(label_col, "text")
        .distinct()
    )
    return top_n_per_group(
        sampled, [xxhash64("text"), "text"], max_per_label, "place", by=[label_col]
    ).drop("place")


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting arrays of the given ``shape``.

    Per-task partial sums are combined in a shuffle, so only one array is collected to the driver.
    """
    prepare(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {
                "cell": nonzero_indices.astype(np.int32),
                "value": partial_sum[nonzero_indices],
            }
        )

    sums = (
        df.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
