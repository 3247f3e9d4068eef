"""JDBC database access, with atomic reloads of typed tables using parallel batch inserts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from cohortlake.errors import TableReloadError
from cohortlake.session import is_local, scratch_path

BATCH_SIZE = 2000
NUM_WRITERS = 8

# Derby and PostgreSQL types whose names differ from Spark's. Only Derby limits the length of key columns.
_DERBY_TYPES = {
    "string": "clob",
    "key": "varchar(32672)",
    "binary": "blob",
    "double": "double precision",
}
_POSTGRES_TYPES = _DERBY_TYPES | {"string": "text", "key": "text", "binary": "bytea"}


class Database:
    """Client for the database at a JDBC ``url``. The driver JAR must be on the classpath.

    ``properties`` may contain credentials. Tables are loaded by ``writers`` tasks, each with its own connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        writers: int | None = None,
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._writers = writers or NUM_WRITERS
        self._defining = threading.Lock()
        self._types = (
            _POSTGRES_TYPES if url.startswith("jdbc:postgresql:") else _DERBY_TYPES
        )

    def reload(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> int:
        """Atomically replace a table's rows, creating the table if missing and otherwise keeping its definition.

        Spark tasks load a staging table, then a single transaction replaces the target's rows with the staged ones.
        A task lost just after committing is retried and inserts duplicates, so the row count is validated first.
        Empty strings and NaN are stored as null. Returns the row count, or raises ``TableReloadError``.
        """
        column_defs = [self._column(column, column.name in key) for column in df.schema]
        primary_key = [f"primary key ({', '.join(map(quoted, key))})"] if key else []
        try:
            with self._defining, self._connection() as connection:
                if not self._has_table(connection, name):
                    connection.createStatement().execute(
                        f"create table {name} ({', '.join(column_defs + primary_key)})"
                    )
            with self._incoming_table(name, column_defs) as staging_table:
                row_count = self._fill(staging_table, df)
                self._swap_in(name, staging_table, df.columns)
        except Exception as exc:
            raise TableReloadError(
                f"{name} was not reloaded and keeps its earlier rows: {exc}"
            ) from exc
        return row_count

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._properties, url=self._url, query=sql)
            .load()
        )

    @contextmanager
    def _incoming_table(self, name: str, column_defs: Sequence[str]) -> Iterator[str]:
        staging_table = f"{name}_incoming_{uuid.uuid4().hex[:8]}"
        with self._defining, self._connection() as connection:
            connection.createStatement().execute(
                f"create table {staging_table} ({', '.join(column_defs)})"
            )
        try:
            yield staging_table
        finally:
            with self._defining, self._connection() as connection:
                connection.createStatement().execute(f"drop table {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> int:
        nullify_templates = {
            "string": "nullif({0}, '') as {0}",
            "double": "nanvl({0}, null) as {0}",
        }
        cleaned_df = df.selectExpr(
            *(
                nullify_templates.get(dtype, "{0}").format(column)
                for column, dtype in df.dtypes
            )
        )
        # Repartition rather than coalesce, so the writer count limits only the inserts and not upstream parallelism.
        writer = cleaned_df.repartition(self._writers).write.options(
            batchsize=BATCH_SIZE
        )
        writer.jdbc(self._url, staging_table, "append", self._properties)
        staged_count = self.query(
            f"select count(*) as stored from {staging_table}"
        ).first()[0]
        source_count = df.count()
        if staged_count != source_count:
            raise RuntimeError(
                f"{staged_count} rows arrived of the {source_count} that were sent"
            )
        return staged_count

    def _swap_in(self, name: str, staging_table: str, columns: Sequence[str]) -> None:
        column_list = ", ".join(map(quoted, columns))
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                connection.createStatement().execute(f"delete from {name}")
                connection.createStatement().execute(
                    f"insert into {name} ({column_list}) select {column_list} from {staging_table}"
                )
                connection.commit()
            finally:
                connection.rollback()

    def _column(self, column: StructField, is_key: bool) -> str:
        dtype = column.dataType.simpleString()
        sql_type = self._types.get(
            "key" if is_key and dtype == "string" else dtype, dtype
        )
        return f"{quoted(column.name)} {sql_type}{' not null' if is_key else ''}"

    @staticmethod
    def _has_table(connection: Any, name: str) -> bool:
        metadata = connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        return metadata.getTables(
            None, connection.getSchema(), stored_name, None
        ).next()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a raw JDBC connection. DDL needs one because Spark's JDBC writer cannot declare primary keys."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


def embedded_database(spark: SparkSession, writers: int | None = None) -> Database:
    """Create a temporary Derby database in the scratch folder. It opens no port and is private to this process."""
    location = urlparse(scratch_path(spark, "database"))
    if not is_local(spark) or location.scheme not in ("", "file"):
        raise RuntimeError(
            "an embedded database needs a local session; pass the JDBC address of a shared one"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    system.setProperty("derby.system.durability", "test")
    # Derby appends to a table's last page, so more writers only add contention.
    return Database(
        spark, f"jdbc:derby:{location.path};create=true", writers=writers or 3
    )


def quoted(column: str) -> str:
    """Quote a column name so that the database preserves its case."""
    return f'"{column}"'
