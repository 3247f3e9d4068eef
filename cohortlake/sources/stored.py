"""Read a staged or published table with its stored schema, for validation against its definition or a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlake.plans.tables import Table
from cohortlake.sources import files
from cohortlake.sources.exports import read_table


def read_stored_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a folder using the schema of its files, preferring Parquet over CSV.

    The partition column is not stored in the data files, so it takes its declared type and position. An empty
    partitioned table has no data files and is read with its declared schema.
    """
    path = f"{folder}/{table.name}.parquet"
    entries = [
        name for name in files.names(spark, path) if not name.startswith(("_", "."))
    ]
    if not entries and files.exists(spark, path):
        return table.read(spark, path)
    df = read_table(spark, folder, table.name)
    if not any(name.startswith(f"{table.month}=") for name in entries):
        return df
    columns = [f"`{name}`" for name in df.columns if name != table.month]
    columns.insert(
        StructType.fromDDL(table.schema).names.index(table.month),
        f"date({table.month}) as {table.month}",
    )
    return df.selectExpr(*columns)
