"""Database adapter that uses Spark's JDBC connector."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.ddl import external_name, build_table_ddl
from starmart.sources.key_ranges import build_range_predicates
from starmart.tables import Table

# Unlike Spark's built-in random functions, this produces different values when a task is retried.
_COPY_NO_EXPR = "xxhash64(reflect('java.util.UUID', 'randomUUID')) AS copy_no"
# Many databases cannot index unbounded text. No cast is applied, so longer values are rejected.
_UNIQUE_TEXT_TYPE = "VARCHAR(750)"


@dataclass
class JdbcDatabase:
    """A database accessed through JDBC.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties, such as user and password.
        connections: Maximum number of tasks that read or write a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, table: Table) -> DataFrame | None:
        """Read the table in parallel, partitioned into balanced ranges of its first key column."""
        with self._connect(spark) as connection:
            db_columns = _resolve_column_names(connection, table)
            if db_columns is None or None in db_columns.values():
                return None
            key = _quote_identifier(connection, db_columns[table.key[0]])
            fetch_one = partial(_numbers, connection)
            predicates = build_range_predicates(
                fetch_one, table.name, key, self.connections // 2
            )
        properties = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=properties
        )
        return df.selectExpr(
            *(
                f"try_cast(`{db_columns[c]}` AS {dtype}) AS {c}"
                for c, dtype in table.types.items()
            )
        )

    def upsert(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(batches, keep_others=True)

    def replace(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(batches, keep_others=False)

    def _write(self, batches: Mapping[Table, DataFrame], keep_others: bool) -> None:
        """Stage each batch in a work table, then load all targets in one database transaction."""
        spark = next(iter(batches.values())).sparkSession
        work_tables = {table: f"load_{uuid.uuid4().hex[:16]}" for table in batches}
        properties = {"numPartitions": str(self.connections), **self.properties}
        with self._connect(spark) as connection:
            try:
                for table, df in batches.items():
                    cast_exprs = (
                        f"{c}::{dtype} AS {c}" for c, dtype in table.types.items()
                    )
                    writer = df.selectExpr(*cast_exprs, _COPY_NO_EXPR).write
                    writer.jdbc(self.url, work_tables[table], properties=properties)
                    if not _table_exists(connection, table.name):
                        _execute(connection, self._create_statement(spark, table))
                with _transaction(connection):
                    for table in () if keep_others else reversed(work_tables):
                        _execute(connection, f"DELETE FROM {table.name}")
                    for table, work_table in work_tables.items():
                        _upsert_from_work_table(connection, work_table, table)
            finally:
                for work_table in work_tables.values():
                    if _table_exists(connection, work_table):
                        _execute(connection, f"DROP TABLE {work_table}")

    def _create_statement(self, spark: SparkSession, table: Table) -> str:
        """Build CREATE TABLE with types from Spark's JDBC dialect, whose text type is unbounded."""
        sql = spark.sparkContext._jvm.org.apache.spark.sql
        dialect = sql.jdbc.JdbcDialects.get(self.url)

        def to_sql_type(dtype: str) -> str:
            get_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType
            return get_type(
                sql.types.DataType.fromDDL(dtype), dialect
            ).databaseTypeDefinition()

        types = {column: to_sql_type(dtype) for column, dtype in table.types.items()}
        types |= {
            name: _UNIQUE_TEXT_TYPE
            for name in table.unique
            if table.types[name] == "string"
        }
        return f"CREATE TABLE {build_table_ddl(table, types)}"

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[Any]:
        """Open a `java.sql.Connection` for statements that Spark has no API for."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


@contextmanager
def _transaction(connection: Any) -> Iterator[None]:
    connection.setAutoCommit(False)
    try:
        yield
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _execute(connection: Any, statement: str) -> None:
    connection.createStatement().executeUpdate(statement)


def _numbers(connection: Any, query: str) -> list[int]:
    """Run a query and return its first row as a list of integers."""
    with closing(connection.createStatement().executeQuery(query)) as result:
        result.next()
        return [
            result.getLong(i + 1) for i in range(result.getMetaData().getColumnCount())
        ]


def _quote_identifier(connection: Any, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return f"{quote}{name}{quote}"


def _table_exists(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    tables = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    )
    with closing(tables):
        return tables.next()


def _resolve_column_names(
    connection: Any, table: Table
) -> dict[str, str | None] | None:
    """Map each declared column to its name in the database, ignoring case.

    Missing columns map to None. Return None if the table does not exist.
    """
    if not _table_exists(connection, table.name):
        return None
    result = connection.createStatement().executeQuery(
        f"SELECT * FROM {table.name} WHERE 1 = 0"
    )
    metadata = result.getMetaData()
    db_columns = [
        metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
    ]
    result.close()
    by_lower_name = {column.lower(): column for column in db_columns}
    return {
        name: by_lower_name.get(external_name(name).lower()) for name in table.columns
    }


def _upsert_from_work_table(connection: Any, work_table: str, table: Table) -> None:
    """Upsert the work table into the target by key, deduplicating rows from retried tasks."""
    target = {
        c: _quote_identifier(connection, name)
        for c, name in _resolve_column_names(connection, table).items()
    }
    source = {
        column: f"w.{_quote_identifier(connection, column)}" for column in table.columns
    }
    key_match = " AND ".join(
        f"{source[c]} = {table.name}.{target[c]}" for c in table.key
    )
    copy_no = _quote_identifier(connection, "copy_no")
    key_columns = [_quote_identifier(connection, c) for c in table.key]
    dedup_query = f"SELECT {', '.join(key_columns)}, MIN({copy_no}) AS {copy_no} FROM {work_table}"
    join_condition = " AND ".join(
        f"w.{column} = f.{column}" for column in (*key_columns, copy_no)
    )
    _execute(
        connection,
        f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {work_table} w WHERE {key_match})",
    )
    _execute(
        connection,
        f"INSERT INTO {table.name} ({', '.join(target.values())}) "
        f"SELECT {', '.join(source.values())} FROM {work_table} w "
        f"JOIN ({dedup_query} GROUP BY {', '.join(key_columns)}) f ON {join_condition}",
    )
