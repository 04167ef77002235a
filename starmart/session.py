"""SparkSession setup and helper functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.tables import parse_column_types

T = TypeVar("T")

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE to split partitions skewed by a hot product, customer or order key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs many short queries, so per-query planning and codegen overhead matters.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults; `settings` extend or override them."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(thread_name_prefix="starmart") as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the task count for `n_rows`, clamped between 1 and the shuffle partition count."""
    return max(
        1,
        min(
            n_rows // rows_per_task, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    null_exprs = ", ".join(
        f"NULL::{dtype} AS {name}" for name, dtype in parse_column_types(ddl).items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a JVM-backed DataFrame from a small number of Python rows, such as run metrics."""
    if not rows:
        return create_empty_df(spark, ddl)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=list(parse_column_types(ddl))), ddl
    ).coalesce(1)
