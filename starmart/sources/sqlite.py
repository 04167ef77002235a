"""Database adapter for a SQLite file on storage mounted by every executor.

Spark has no SQLite connector, so tasks open the file directly. The task functions are nested
and use only the standard library and Arrow, so executors do not need this package installed.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starmart.operators.merge import union_all
from starmart.sources.ddl import external_name, build_table_ddl
from starmart.sources.key_ranges import build_range_predicates
from starmart.tables import Table

_ROWS_PER_BATCH = 20_000
_LOCK_TIMEOUT_SECONDS = 600
_SQL_TYPES = {"string": "TEXT", "timestamp_ntz": "TIMESTAMP"}


@dataclass
class SqliteDatabase:
    """A SQLite database file. It supports concurrent readers but only one writer at a time.

    SQLite stores 15 significant digits of a decimal, so writing a more precise value fails.

    Attributes:
        location: Path to the database file.
        bytes_per_task: Files larger than this are read by multiple tasks, split by rowid range.
    """

    location: str
    bytes_per_task: int = 64 * 1024 * 1024

    def read(self, spark: SparkSession, table: Table) -> DataFrame | None:
        if not self._path.exists() or not self._has_columns(table):
            return None
        # SQLite columns are dynamically typed, so read values as text and cast them in Spark.
        names, uri = table.columns, self._read_only
        projection = ", ".join(f"CAST({external_name(name)} AS TEXT)" for name in names)
        n_tasks = self._path.stat().st_size // self.bytes_per_task + 1
        predicates = build_range_predicates(
            lambda query: self._ask(query)[0], table.name, "rowid", n_tasks
        )
        queries = [
            f"SELECT {projection} FROM {table.name} WHERE {pred}" for pred in predicates
        ]

        def fetch_batches(query: str) -> Iterator[pa.RecordBatch]:
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                cursor = connection.execute(query)
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    columns = [pa.array(values, pa.string()) for values in zip(*rows)]
                    yield pa.record_batch(columns, names=names)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    yield from fetch_batches(queries[index])

        return (
            spark.range(len(queries), numPartitions=len(queries))
            .mapInArrow(read_partition, ", ".join(f"{name} string" for name in names))
            .selectExpr(
                *(
                    f"try_cast({c} AS {dtype}) AS {c}"
                    for c, dtype in table.types.items()
                )
            )
        )

    def upsert(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(batches, "REPLACE", [])

    def replace(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(
            batches,
            "INSERT",
            [f"DELETE FROM {t.name}" for t in reversed(list(batches))],
        )

    def _write(
        self, batches: Mapping[Table, DataFrame], command: str, pre_sql: list[str]
    ) -> None:
        """Stream all tables through a single task in one transaction, which is safe to retry."""
        db_path = self._path
        setup_sql = [*map(_create_statement, batches), *pre_sql]
        inserts = [
            (_build_write_statement(command, table), table.columns) for table in batches
        ]

        def write_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            db_path.parent.mkdir(parents=True, exist_ok=True)
            with closing(
                sqlite3.connect(db_path, timeout=_LOCK_TIMEOUT_SECONDS)
            ) as connection:
                for statement in (
                    "PRAGMA foreign_keys = ON",
                    "BEGIN IMMEDIATE",
                    *setup_sql,
                ):
                    connection.execute(statement)
                for batch in record_batches:
                    for table_no, (insert, columns) in enumerate(inserts):
                        rows = batch.filter(pc.equal(batch["table_no"], table_no))
                        connection.executemany(
                            insert, zip(*(rows[c].to_pylist() for c in columns))
                        )
                connection.commit()
            return iter(())

        combined_df = union_all(
            df.selectExpr(
                f"{table_no} AS table_no",
                *(_to_text_sql(*c) for c in table.types.items()),
            )
            for table_no, (table, df) in enumerate(batches.items())
        )
        sorted_df = combined_df.repartition(1).sortWithinPartitions("table_no")
        sorted_df.mapInArrow(write_partition, "table_no int").write.format("noop").mode(
            "append"
        ).save()

    @property
    def _path(self) -> Path:
        if re.match(r"(?!file:)[a-z][a-z0-9+.-]+:", self.location):
            raise ValueError(f"SQLite needs a mounted path, not {self.location}")
        return Path(re.sub(r"^file:(//)?", "", self.location)).absolute()

    @property
    def _read_only(self) -> str:
        return f"{self._path.as_uri()}?mode=ro"

    def _ask(self, query: str) -> list[tuple]:
        with closing(sqlite3.connect(self._read_only, uri=True)) as connection:
            return connection.execute(query).fetchall()

    def _has_columns(self, table: Table) -> bool:
        db_columns = self._ask(
            f"SELECT lower(name) FROM pragma_table_info('{table.name}')"
        )
        return all(
            (external_name(name).lower(),) in db_columns for name in table.columns
        )


def _to_text_sql(column: str, dtype: str) -> str:
    """Build SQL that casts a column to text, which SQLite converts to the declared column type."""
    expr = f"string({column})"
    if dtype.startswith("decimal"):
        n_digits = f"length(trim(BOTH '0' FROM translate({expr}, '-.', '')))"
        expr = (
            f"if({n_digits} > 15, raise_error('SQLite would round ' || {expr}), {expr})"
        )
    return f"{expr} AS {column}"


def _create_statement(table: Table) -> str:
    types = {
        column: _SQL_TYPES.get(dtype, dtype.upper())
        for column, dtype in table.types.items()
    }
    return f"CREATE TABLE IF NOT EXISTS {build_table_ddl(table, types)}"


def _build_write_statement(command: str, table: Table) -> str:
    names = list(map(external_name, table.columns))
    return f"{command} INTO {table.name} ({', '.join(names)}) VALUES ({', '.join('?' * len(names))})"
