"""Schemas of the raw exports, and helpers to locate and read them in an input folder."""

from __future__ import annotations

import logging
import re
import threading
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cohortlake.errors import MissingInput
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.shaping import union_all
from cohortlake.rules import DEFAULT_RULES, Rules
from cohortlake.session import materialize
from cohortlake.sources import files
from cohortlake.sources.csv_files import MALFORMED_COLUMN, read_csv
from cohortlake.sources.downloads import list_till_downloads

log = logging.getLogger(__name__)

RULES_FILE = "rules.json"


@dataclass(frozen=True)
class Export:
    """Definition of an export. Columns are strings, except that Parquet files may store ``integers`` natively."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    integers: tuple[str, ...]
    times: tuple[str, ...]
    download_subject: str | None = None

    @property
    def schema(self) -> str:
        """The export's Parquet schema as a DDL string."""
        types = dict.fromkeys(self.integers, "bigint") | {
            "file_modified": "timestamp_ntz"
        }
        return ", ".join(f"{name} {types.get(name, 'string')}" for name in self.columns)


ORDER_TIMESTAMP_COLUMNS = (
    "placed",
    "ready_by",
    "cleaned",
    "collected",
    "pickup_date",
    "payment_date",
)
_STORE_COLUMNS = ("store_id", "store_name")
_ORDER_COLUMNS = (
    *_STORE_COLUMNS,
    *ORDER_TIMESTAMP_COLUMNS,
    "payment_type",
    "paid",
    "total",
    "pieces",
    "delivery",
)
_LINE_ITEM_COLUMNS = (
    "item_name",
    "section_name",
    "quantity",
    "price_per_item",
    "total",
    "express",
    "item_notes",
)

CUSTOMERS = Export(
    "customer_export",
    columns=(
        "customer_id",
        "customer_name",
        "store_id",
        "signed_up_date",
        "route_no",
        "business_id",
        "phone",
        "email",
    ),
    required=("customer_id", "customer_name", "store_id"),
    integers=("customer_id",),
    times=("signed_up_date",),
    download_subject="customer",
)
ORDERS = Export(
    "order_export",
    columns=("order_id", "customer_id", *_ORDER_COLUMNS),
    required=("order_id", "customer_id", "placed", "total"),
    integers=("order_id", "customer_id"),
    times=ORDER_TIMESTAMP_COLUMNS,
    download_subject="orders",
)
INVOICES = Export(
    "invoice_export",
    columns=(
        "line_no",
        "customer_name",
        "reference_text",
        "amount",
        "payment_date",
        "payment_method",
        *_STORE_COLUMNS,
    ),
    required=("customer_name", "reference_text", "amount", "payment_date"),
    integers=("line_no",),
    times=("payment_date",),
    download_subject="invoice",
)
ITEMS = Export(
    "item_export",
    columns=(
        "order_id",
        "customer_id",
        "customer_name",
        "store_id",
        "placed",
        *_LINE_ITEM_COLUMNS,
    ),
    required=(
        "order_id",
        "customer_id",
        "store_id",
        "placed",
        "item_name",
        "section_name",
    ),
    integers=("order_id", "customer_id"),
    times=("placed",),
    download_subject="item",
)
LEGACY_ORDERS = Export(
    "legacy_archive",
    columns=("line_no", "order_id", "customer_id", "customer_name", *_ORDER_COLUMNS),
    required=("order_id", "customer_id", "placed", "total"),
    integers=("line_no",),
    times=ORDER_TIMESTAMP_COLUMNS,
)
TILL_EXPORTS = (CUSTOMERS, ORDERS, INVOICES, ITEMS)
ALL_EXPORTS = (*TILL_EXPORTS, LEGACY_ORDERS)

# The daily order downloads, combined into one table.
DOWNLOADS = replace(
    ORDERS,
    name="order_downloads",
    columns=("line_no", "file_name", "file_modified", *ORDERS.columns),
    integers=("line_no", *ORDERS.integers),
)

# An earlier snapshot of the customer export.
PRIOR_CUSTOMERS = "customer_export_prior"

# Maps snake-cased till headers to the declared column names, where they differ.
_TILL_HEADER_ALIASES = {
    "name": "customer_name",
    "customer": "customer_name",
    "route": "route_no",
    "reference": "reference_text",
    "item": "item_name",
    "section": "section_name",
}

# A row's source position: its file, its input split, and an index that is consecutive within that split.
_SPLIT_COLUMNS = ("_file", "_split")
_POSITION_COLUMNS = (*_SPLIT_COLUMNS, "_row")

_BYTES_PER_PARTITION = 400_000
_MIN_PARQUET_SPLIT_BYTES = 4 << 20


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.parquet`` or ``.csv`` file or folder without enforcing a schema."""
    if path.endswith(".parquet"):
        return spark.read.parquet(_escape_glob(path))
    return read_csv(spark, _escape_glob(path)).drop(MALFORMED_COLUMN)


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats a name like ``CC-Orders [2].csv`` literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def find_table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table in a folder, preferring Parquet over CSV, or None if neither exists."""
    candidates = (f"{folder}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in candidates if files.exists(spark, path)), None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a folder without enforcing a schema."""
    path = find_table_path(spark, folder, name)
    if path is None:
        raise MissingInput(f"missing in {folder}: {name}")
    return read_file(spark, path)


def load_rules(spark: SparkSession, folder: str) -> Rules:
    """Load the rules from the folder's ``rules.json``, falling back to the defaults if it is missing."""
    path = f"{folder}/{RULES_FILE}"
    return (
        Rules.from_dict(files.read_json(spark, path))
        if files.exists(spark, path)
        else DEFAULT_RULES
    )


def save_rules(spark: SparkSession, folder: str, rules: Rules) -> None:
    """Save the rules alongside the tables built with them, so that downstream steps use the same rules."""
    files.write_json(spark, f"{folder}/{RULES_FILE}", asdict(rules))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename raw till headers, such as ``Route #``, to the declared column names."""
    headers = [
        (
            header
            if header in (MALFORMED_COLUMN, *_POSITION_COLUMNS)
            else re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
        )
        for header in df.columns
    ]
    aliases = {
        header: name
        for header, name in _TILL_HEADER_ALIASES.items()
        if name not in headers
    }
    return df.toDF(*(aliases.get(header, header) for header in headers))


def _read_export(
    spark: SparkSession, paths: list[str], export: Export, rules: Rules
) -> DataFrame:
    """Read files that share a header, filling missing optional columns with null and dropping undeclared ones.

    If ``line_no`` is declared but missing, ``_POSITION_COLUMNS`` replace it. CSV is parsed once into a scratch table
    that can be read in parallel; malformed records are counted there, and their raw text is retained in that table.
    """
    escaped_paths = list(map(_escape_glob, paths))
    is_csv = not paths[0].endswith(".parquet")
    df = (
        read_csv(spark, escaped_paths, rules.csv_line_breaks)
        if is_csv
        else spark.read.parquet(*escaped_paths)
    )
    normalized_names = normalize_column_names(df).columns
    if missing := [name for name in export.required if name not in normalized_names]:
        raise MissingInput(f"{export.name} lacks the columns {', '.join(missing)}")
    metadata_exprs = {
        "file_name": "url_decode(replace(_metadata.file_name, '+', '%2B'))",
        "file_modified": "convert_timezone('UTC', _metadata.file_modification_time)",
        "_file": "_metadata.file_path",
        "_split": "_metadata.file_block_start" if is_csv else "0",
        "_row": "monotonically_increasing_id()" if is_csv else "_metadata.row_index",
    }
    column_exprs = metadata_exprs | {
        name: f"`{header.replace('`', '``')}`"
        for header, name in zip(df.columns, normalized_names)
    }
    output_columns = [*export.columns, *[MALFORMED_COLUMN] * is_csv]
    if "line_no" in output_columns and "line_no" not in normalized_names:
        output_columns = [
            *_POSITION_COLUMNS,
            *(name for name in output_columns if name != "line_no"),
        ]
    df = df.selectExpr(
        *(
            f"{column_exprs.get(name, 'string(null)')} as {name}"
            for name in output_columns
        )
    )
    if is_csv:
        df = materialize(df, export.name)
        if malformed_count := df.filter(f"{MALFORMED_COLUMN} is not null").count():
            scratch_folder = df.inputFiles()[0].rpartition("/")[0]
            message = "%s: %d records have more or fewer cells than the header; their text is under %s in %s"
            log.warning(
                message, export.name, malformed_count, MALFORMED_COLUMN, scratch_folder
            )
    return df.drop(MALFORMED_COLUMN)


def _with_line_numbers(df: DataFrame, export: Export) -> DataFrame:
    """Assign ``line_no`` by file and position to rows from ``_read_export`` whose source has no line numbers."""
    if "_row" not in df.columns:
        return df
    split_keys = [*(["file_modified"] if export is DOWNLOADS else []), *_SPLIT_COLUMNS]
    split_stats_df = df.groupBy(split_keys).agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy(split_keys)) - col("size") - col("first") + 1
    )
    existing_line_no = "line_no" if "line_no" in df.columns else "null"
    joined_df = lookup_join(
        df, split_stats_df.select(*split_keys, offset.alias("_shift")), split_keys
    )
    return joined_df.withColumn(
        "line_no", expr(f"coalesce({existing_line_no}, _row + _shift)")
    ).select(*export.columns)


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across cores if its source files at ``path`` are too few and too small to split.

    Parsing fields costs far more than shuffling them. Inputs that already have enough splits are returned unchanged.
    """
    size, file_count, _ = files.get_path_stats(df.sparkSession, path)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _BYTES_PER_PARTITION
    )
    num_splits = max(
        file_count, size // _MIN_PARQUET_SPLIT_BYTES if path.endswith(".parquet") else 1
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df


class Exports:
    """Lazy reader for the exports in an input folder.

    Each export resolves to ``<name>.parquet``, then ``<name>.csv``, then the latest till download for its subject.
    ``table_overrides`` maps an export's name to the name of a table to read instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._stand_ins = table_overrides or {}
        self._locks = {export: threading.Lock() for export in ALL_EXPORTS}
        self._opened: dict[Export, DataFrame] = {}

    @cached_property
    def rules(self) -> Rules:
        return load_rules(self.spark, self.folder)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def invoices(self) -> DataFrame:
        return self.read(INVOICES)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @property
    def legacy(self) -> DataFrame:
        return self.read(LEGACY_ORDERS)

    @cached_property
    def downloads(self) -> DataFrame:
        return self.read_downloads()

    def read_downloads(self, newest_only: bool = False) -> DataFrame:
        """Read the order downloads with file metadata and line numbers, preferring the combined table to raw files.

        Columns are resolved from each file's own header. With ``newest_only``, only the latest raw file is opened.
        """
        combined_path = find_table_path(self.spark, self.folder, DOWNLOADS.name)
        paths = (
            [combined_path]
            if combined_path
            else list_till_downloads(self.spark, self.folder, ORDERS.download_subject)
        )
        if not paths:
            raise MissingInput(f"missing in {self.folder}: {DOWNLOADS.name}")
        paths_by_header = defaultdict(list)
        for path in paths[-1:] if newest_only else paths:
            paths_by_header[
                combined_path or files.read_first_line(self.spark, path)
            ].append(path)
        # These columns determine version order, so cast them: as strings, line 9 would sort after line 10.
        types = {"line_no": "bigint", "file_modified": "timestamp_ntz"}
        group_dfs = (
            _read_export(self.spark, group_paths, DOWNLOADS, self.rules)
            for group_paths in paths_by_header.values()
        )
        df = union_all(
            group_df.withColumns(
                {
                    name: group_df[name].try_cast(dtype)
                    for name, dtype in types.items()
                    if name in group_df.columns
                }
            )
            for group_df in group_dfs
        )
        df = _with_line_numbers(df, DOWNLOADS)
        return repartition_small_input(df, combined_path) if combined_path else df

    def path(self, export: Export) -> str | None:
        """Return the export's path, or None if it is missing."""
        if export.name in self._stand_ins:
            return find_table_path(
                self.spark, self.folder, self._stand_ins[export.name]
            )
        path = find_table_path(self.spark, self.folder, export.name)
        if path is None and export.download_subject:
            return next(
                reversed(
                    list_till_downloads(
                        self.spark, self.folder, export.download_subject
                    )
                ),
                None,
            )
        return path

    def require_all(self) -> None:
        """Check that all four till exports exist, raising ``MissingInput`` with the names of any that do not."""
        if missing := [
            export.name for export in TILL_EXPORTS if self.path(export) is None
        ]:
            raise MissingInput(f"missing in {self.folder}: {', '.join(missing)}")

    def footprints(self) -> tuple[tuple[str, files.PathStats], ...]:
        """Return each export's path and stats, as a fingerprint that changes whenever an export is rewritten."""
        paths = filter(None, map(self.path, ALL_EXPORTS))
        return tuple((path, files.get_path_stats(self.spark, path)) for path in paths)

    def read(self, export: Export) -> DataFrame:
        """Read an export with its declared columns. Only the legacy archive is optional; it is empty if missing."""
        with self._locks[export]:
            if export not in self._opened:
                self._opened[export] = self._open(export)
            return self._opened[export]

    def _open(self, export: Export) -> DataFrame:
        path = self.path(export)
        if path is not None:
            return repartition_small_input(
                _with_line_numbers(
                    _read_export(self.spark, [path], export, self.rules), export
                ),
                path,
            )
        if export is not LEGACY_ORDERS:
            raise MissingInput(f"missing in {self.folder}: {export.name}")
        log.warning(
            "no %s in %s; going on without legacy orders", export.name, self.folder
        )
        return self.spark.createDataFrame([], export.schema).limit(0)
