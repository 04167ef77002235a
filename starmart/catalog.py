"""Registry of built-in queries and streams, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.streaming import sales, summaries, upserts
from starmart.tables import (
    API_RESPONSES,
    DB_LINES,
    DB_ORDERS,
    RAW_CSV_LINES,
    OPINION_FEED,
    SALES_FACT,
    Table,
)

Query = Callable[[SparkSession, str], DataFrame]

# Maps each stream name to its job and the source tables it reads as file streams.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], list[Table]]] = {
    "lines": (upserts.stage_lines_as_they_arrive, [RAW_CSV_LINES]),
    "customers": (upserts.refresh_customers, [API_RESPONSES]),
    "opinions": (upserts.ingest_opinions, [OPINION_FEED]),
    "sales": (sales.match_sales, [DB_ORDERS, DB_LINES]),
    "daily-kpis": (summaries.track_daily_kpis, [SALES_FACT]),
    "sentiment": (summaries.track_sentiment, [OPINION_FEED]),
}


def discover_queries() -> dict[str, Query]:
    """Return the public (spark, data_dir) functions in each package's `queries` module, by name."""
    queries = {}
    for package in ("sources", "plans", "quality", "reports", "analytics", "models"):
        module = import_module(f"starmart.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries
