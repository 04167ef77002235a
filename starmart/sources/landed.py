"""CSV, database and REST sources that read raw data landed as Parquet in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.base import Entity, Source, to_entity_records
from starmart.sources.csv_files import RAW_CSV_TABLES, parse_cells
from starmart.sources.database import DATABASE_TABLES, to_staging_columns
from starmart.sources.rest import ENDPOINTS, parse_responses
from starmart.storage.folder import has_table, read_table
from starmart.tables import API_RESPONSES


@dataclass
class LandedCsvSource(Source):
    """Source backed by the raw cells of the CSV exports, one row per record."""

    data_dir: str
    tag: str = "csv"
    rereadable = True

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        table = RAW_CSV_TABLES[entity]
        if not has_table(spark, self.data_dir, table):
            return None
        return parse_cells(entity, read_table(spark, self.data_dir, table))


@dataclass
class LandedDatabaseSource(Source):
    """Source backed by a copy of the database's order and order line tables."""

    data_dir: str
    tag: str = "db"
    rereadable = True

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        table = DATABASE_TABLES.get(entity)
        if table is None or not has_table(spark, self.data_dir, table):
            return None
        return to_entity_records(
            entity, to_staging_columns(entity, read_table(spark, self.data_dir, table))
        )


@dataclass
class LandedRestSource(Source):
    """Source backed by previously fetched API responses."""

    data_dir: str
    tag: str = "api"
    tolerates_bad_records = True

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame | None:
        if entity.name not in ENDPOINTS or not has_table(
            spark, self.data_dir, API_RESPONSES
        ):
            return None
        return parse_responses(entity, read_landed_responses(spark, self.data_dir))


def get_landed_sources(data_dir: str) -> list[Source]:
    """Return the three sources in load order. The database and API take precedence over CSV."""
    return [
        LandedCsvSource(data_dir),
        LandedDatabaseSource(data_dir),
        LandedRestSource(data_dir),
    ]


def read_landed_orders_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the landed order and order line tables with staging column names."""
    tables = DATABASE_TABLES.items()
    return [
        to_staging_columns(entity, read_table(spark, data_dir, table))
        for entity, table in tables
    ]


def read_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed API responses.

    JSON parsing is slow, so repartition when there are fewer input files than cores.
    """
    responses_df = read_table(spark, data_dir, API_RESPONSES)
    if len(responses_df.inputFiles()) < spark.sparkContext.defaultParallelism:
        return responses_df.repartition("response_id")
    return responses_df
