"""CSV I/O that preserves commas, quotes, backslashes, LF and CRLF line breaks, and leading or trailing whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from cohortlake.sources import files

# Corrupt record column: the raw text of a record whose field count differs from the header's, otherwise null.
MALFORMED_COLUMN = "_malformed"

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both quoted and unquoted empty fields as null unless a different null marker is set.
_NULL_MARKER = "\0null\0"


def write_csv(df: DataFrame, path: str, gzipped: bool = False) -> None:
    """Write CSV files with a header to a new folder, with dates as yyyy-MM-dd, booleans as 1 or 0 and nulls empty."""
    boolean_casts = {
        name: col(name).cast("int") for name, dtype in df.dtypes if dtype == "boolean"
    }
    df.withColumns(boolean_casts).write.options(**_DIALECT).csv(
        path, compression="gzip" if gzipped else None
    )


def read_csv(
    spark: SparkSession, path: str | list[str], line_breaks: bool = True
) -> DataFrame:
    """Read CSV files or folders as string columns named from the header, plus ``MALFORMED_COLUMN``.

    With ``line_breaks``, fields may span lines and each file is read by one task; otherwise large files are split
    across tasks. A header mismatch between files fails the read instead of misaligning columns.
    """
    single_line_df = spark.read.options(**_DIALECT).csv(path)
    return _read_as_strings(
        spark,
        path,
        [*single_line_df.columns, MALFORMED_COLUMN],
        len(single_line_df.inputFiles()) > 1,
        line_breaks,
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` and cast it back to its original ``schema``."""
    casts = (
        f"cast({field.name} as {field.dataType.simpleString()}) as {field.name}"
        for field in schema
    )
    return _read_as_strings(
        spark, path, schema.names, check_headers=True, line_breaks=True
    ).selectExpr(*casts)


def _read_as_strings(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    check_headers: bool,
    line_breaks: bool,
) -> DataFrame:
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in columns])
    ).options(
        **_DIALECT,
        nullValue=_NULL_MARKER,
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
        enforceSchema=not check_headers,
    )
    single_line_df = reader.csv(path)
    if not line_breaks:
        return single_line_df
    # Spark normalizes line breaks inside quoted fields unless lineSep is set explicitly.
    headers = (
        files.read_first_line(spark, unquote(file))
        for file in single_line_df.inputFiles()
    )
    line_endings = (header[len(header.rstrip("\r\n")) :] for header in headers)
    return reader.csv(
        path, multiLine=True, lineSep=next(filter(None, line_endings), "\n")
    )
