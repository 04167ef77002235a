"""Extraction queries. Each takes a Spark session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.extraction import extract, read_tagged_records
from starmart.plans.options import LoadOptions
from starmart.sources.base import ARRIVAL_COLUMN, CUSTOMERS, PRODUCTS, Entity
from starmart.sources.database import DatabaseSource
from starmart.sources.landed import LandedRestSource
from starmart.sources.parquet_database import ParquetDatabase
from starmart.storage.folder import create_sandbox


def extract_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all database orders and order lines, unvalidated, with staging column names."""
    records_df = read_tagged_records(spark, DatabaseSource(ParquetDatabase(data_dir)))
    columns = "entidad id_pedido id_producto id_cliente fecha estado cantidad monto_total fuente"
    return records_df.selectExpr(*columns.split())


def extract_rest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid product records from the API responses and quarantine invalid ones."""
    return _read_api_records(spark, data_dir, PRODUCTS)


def extract_rest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid customer records from the API responses and quarantine invalid ones."""
    return _read_api_records(spark, data_dir, CUSTOMERS)


def _read_api_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    source = LandedRestSource(data_dir)
    result = extract(create_sandbox(spark, data_dir), source, LoadOptions(), [entity])
    return result.records[entity].selectExpr(f"{ARRIVAL_COLUMN}.*", *entity.fields)
