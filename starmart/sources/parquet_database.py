"""Database adapter that uses Spark to store tables as Parquet on any Hadoop file system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.merge import upsert
from starmart.session import run_concurrently
from starmart.sources.base import MissingFieldError
from starmart.storage.folder import has_table, table_path
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import Table


@dataclass
class ParquetDatabase:
    """Parquet tables under `location`. All tables in a write are committed atomically.

    Reads fall back to `<name>.parquet` in the same folder if a table has no committed version.
    """

    location: str

    def read(self, spark: SparkSession, table: Table) -> DataFrame | None:
        try:
            return self._current(Warehouse(spark, self.location).snapshot(), table)
        except MissingFieldError:
            return None

    def upsert(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(batches, keep_others=True)

    def replace(self, batches: Mapping[Table, DataFrame]) -> None:
        self._write(batches, keep_others=False)

    def _write(self, batches: Mapping[Table, DataFrame], keep_others: bool) -> None:
        def write_table(transaction: Transaction, table: Table) -> None:
            batch_df = batches[table].selectExpr(
                *(_not_null_check_sql(table, c) for c in table.columns)
            )
            current_df = self._current(transaction, table) if keep_others else None
            output_df = (
                batch_df
                if current_df is None
                else upsert(current_df, batch_df, table.key)
            )
            transaction.replace(table, output_df)

        spark = next(iter(batches.values())).sparkSession
        with Warehouse(spark, self.location).transaction() as transaction:
            run_concurrently(
                spark, [partial(write_table, transaction, table) for table in batches]
            )

    def _current(self, snapshot: Snapshot, table: Table) -> DataFrame | None:
        """Read a table, or return None if it is absent. Raise if a column or file is missing."""
        if snapshot.has(table):
            paths = snapshot.paths(table)
        elif has_table(snapshot.spark, self.location, table):
            paths = [table_path(self.location, table)]
        else:
            return None
        if not paths:
            return snapshot.read(table)
        df = snapshot.spark.read.parquet(*paths)
        if missing_columns := set(table.columns) - set(map(str.lower, df.columns)):
            raise MissingFieldError(
                f"{table.name} lacks {', '.join(sorted(missing_columns))}"
            )
        if snapshot.has(table) and df.count() != snapshot.count(table):
            raise OSError(f"{table.name} no longer has the rows that were published")
        return snapshot.spark.read.schema(table.ddl).parquet(*paths)


def _not_null_check_sql(table: Table, column: str) -> str:
    if column not in (*table.key, *table.required):
        return column
    return f"coalesce({column}, raise_error('{table.name}.{column} must not be null')) AS {column}"
