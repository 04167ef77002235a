"""Hash-bucketed Parquet folders that can be joined on the bucket column without a shuffle.

Spark only supports bucketing through its catalog, so a folder is registered as a randomly named
external table while it is written or its scan is planned. Dropping the table deletes no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `column` into `count` buckets."""

    column: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so that each bucket is written as one file."""
        return df.repartition(self.count, self.column)

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        with _temp_table_name(spark) as name:
            writer.bucketBy(self.count, self.column).saveAsTable(
                name, "parquet", path=path
            )

    def read(self, spark: SparkSession, ddl: str, path: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({ddl}) USING parquet
                    CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.starmart_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
