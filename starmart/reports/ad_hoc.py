"""Ad hoc SQL queries over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.plans.dimensions import build_calendar
from starmart.storage.warehouse import Snapshot
from starmart.tables import DIM_DATE


def run_sql(snapshot: Snapshot, query: str, limit: int | None = 14) -> DataFrame:
    """Query the warehouse tables and return the first `limit` rows, or all rows if it is None.

    The date dimension is available even if it has not been loaded yet; stale summary tables are
    excluded. Tables are bound as CTEs scoped to this query, and DDL or DML statements fail to
    parse, so neither the session nor the warehouse can be modified.
    """
    tables = {DIM_DATE.name: build_calendar(snapshot.spark)}
    tables.update(
        {t.name: snapshot.read(t) for t in snapshot.tables if not snapshot.is_stale(t)}
    )
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    result_df = snapshot.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
    return result_df if limit is None else result_df.limit(limit)
