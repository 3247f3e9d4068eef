"""Test helpers for building small exports and DataFrames and for comparing results."""

import math
from collections import defaultdict, namedtuple
from itertools import chain
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlake.queries.sql import build_statement
from cohortlake.sources.exports import (
    ALL_EXPORTS,
    CUSTOMERS,
    DOWNLOADS,
    PRIOR_CUSTOMERS,
)

MAPLE, HARBOR = "41207", "52883"

SCHEMAS = {export.name: export.schema for export in (*ALL_EXPORTS, DOWNLOADS)}
SCHEMAS[PRIOR_CUSTOMERS] = CUSTOMERS.schema.removesuffix(", email string")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def customer(customer_id, name=None, **overrides):
    return {
        "customer_id": customer_id,
        "customer_name": name,
        "store_id": MAPLE,
        **overrides,
    }


def order(order_id, customer_id, day, total="10", **overrides):
    """Build a paid order row placed and cleaned on ``day``. ``overrides`` take precedence over these defaults."""
    defaults = {"store_id": MAPLE, "placed": day, "cleaned": day, "paid": "1"}
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "total": total,
        **defaults,
        **overrides,
    }


def line(order_id, customer_id, day, total="10", **overrides):
    defaults = {
        "store_id": MAPLE,
        "placed": day,
        "item_name": "Shirt",
        "section_name": "Laundry",
        "quantity": "1",
    }
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "total": total,
        **defaults,
        **overrides,
    }


def make_fee_row(name, paid_at, amount="100", **overrides):
    defaults = {"reference_text": "Subscription", "store_id": MAPLE}
    return {
        "customer_name": name,
        "payment_date": paid_at,
        "amount": amount,
        **defaults,
        **overrides,
    }


def write_rows(path, table, rows):
    """Write dict rows to one Parquet file with the raw table's schema. ``line_no`` defaults to the row's position."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    numbered_rows = [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_exports(folder, **tables):
    """Write all seven raw tables; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df, key, *columns):
    """Collect ``columns`` into a dict keyed by ``key``. Values are scalars for one column and tuples otherwise."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in collect_rows(df, key, *columns)
    }


def run_sql(folder, sql, **table_overrides):
    """Run a DuckDB query against the raw tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(folder) / f"{table_overrides.get(table, table)}.parquet"
            missing_column_sql = (
                ", null::varchar as email"
                if table_overrides.get(table) == PRIOR_CUSTOMERS
                else ""
            )
            conn.execute(
                f"create view {table} as select *{missing_column_sql} from '{path}{'/*.parquet' * path.is_dir()}'"
            )
        result = conn.sql(sql)
        return result.columns, list(
            map(namedtuple("Row", result.columns)._make, result.fetchall())
        )


def expected_rows(folder, query_name, **table_overrides):
    return run_sql(folder, build_statement(query_name), **table_overrides)[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""

    def group_floats_by_exact_values(rows):
        grouped = defaultdict(list)
        for row in rows:
            exact_values = tuple(
                "double" if isinstance(value, float) else value for value in row
            )
            grouped[exact_values].append(
                [value for value in row if isinstance(value, float)]
            )
        return grouped

    actual_groups = group_floats_by_exact_values(actual)
    expected_groups = group_floats_by_exact_values(expected)
    assert {key: len(rows) for key, rows in actual_groups.items()} == {
        key: len(rows) for key, rows in expected_groups.items()
    }
    for key in actual_groups:
        pairs = zip(
            chain(*sorted(actual_groups[key])), chain(*sorted(expected_groups[key]))
        )
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in pairs), (
            key,
            actual_groups[key],
            expected_groups[key],
        )
