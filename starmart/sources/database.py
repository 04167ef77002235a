"""Read orders and order lines from the shop's relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.base import LINES, ORDERS, Entity, Source, to_entity_records
from starmart.sources.jdbc import JdbcDatabase
from starmart.sources.parquet_database import ParquetDatabase
from starmart.sources.sqlite import SqliteDatabase
from starmart.tables import DB_LINES, DB_ORDERS, Table

DATABASE_TABLES = {ORDERS: DB_ORDERS, LINES: DB_LINES}


class Database(Protocol):
    """A relational database. Writes are atomic across tables and create any missing tables."""

    def read(self, spark: SparkSession, table: Table) -> DataFrame | None:
        """Read the table's declared columns. Return None if the table or a column is missing."""

    def upsert(self, batches: Mapping[Table, DataFrame]) -> None:
        """Insert the rows, replacing existing rows with the same key."""

    def replace(self, batches: Mapping[Table, DataFrame]) -> None:
        """Overwrite each table with its batch. Referenced tables must come first."""


def open_database(location: str) -> Database:
    """Return the database for a JDBC URL, a SQLite file, or a folder of Parquet tables."""
    if location.startswith("jdbc:"):
        return JdbcDatabase(location)
    is_sqlite = location.endswith((".db", ".sqlite", ".sqlite3"))
    return SqliteDatabase(location) if is_sqlite else ParquetDatabase(location)


@dataclass
class DatabaseSource(Source):
    """Source backed by the live database. It does not provide products or customers."""

    database: Database
    tag: str = "db"

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        if entity not in DATABASE_TABLES:
            return None
        df = self.database.read(spark, DATABASE_TABLES[entity])
        return (
            None
            if df is None
            else to_entity_records(entity, to_staging_columns(entity, df))
        )


def to_staging_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Rename database columns to the entity's staging column names."""
    name_pairs = zip(DATABASE_TABLES[entity].columns, entity.fields)
    return df.selectExpr(*(f"{column} AS {name}" for column, name in name_pairs))


def to_database_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Rename the entity's staging columns to their database column names."""
    name_pairs = zip(entity.fields, DATABASE_TABLES[entity].columns)
    return df.selectExpr(*(f"{name} AS {column}" for name, column in name_pairs))
