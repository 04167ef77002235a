"""Read a data directory with one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import FileSystem
from starmart.storage.manifest import Manifest, TableEntry
from starmart.storage.scratch import new_scratch_path
from starmart.storage.warehouse import Snapshot, Warehouse
from starmart.tables import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    path = table_path(data_dir, table)
    return FileSystem(spark, path).exists(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def folder_snapshot(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    """Expose the given tables in `data_dir` as a warehouse snapshot."""
    entries = {
        t.name: TableEntry(t, {table_path(data_dir, t): None}, n_rows=None)
        for t in tables
    }
    return Snapshot(spark, Manifest(tables=entries))


def create_sandbox(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Create a scratch warehouse initialized with the given tables from `data_dir`.

    No data is copied, and jobs run on the sandbox cannot modify the source directory.
    """
    return shallow_clone(folder_snapshot(spark, data_dir, *tables))


def shallow_clone(snapshot: Snapshot) -> Warehouse:
    """Create a scratch warehouse that references the snapshot's files without copying them."""
    warehouse = Warehouse(snapshot.spark, new_scratch_path(snapshot.spark, "warehouse"))
    if snapshot.tables:
        with warehouse.transaction() as transaction:
            for table in snapshot.tables:
                transaction.attach(table, *snapshot.paths(table))
    return warehouse
