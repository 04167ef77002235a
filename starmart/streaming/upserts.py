"""Streaming upserts that keep the latest version of each key.

Every stored row has a version and the highest one is kept, so a late-arriving record never
overwrites a newer one. Upserts are copy-on-write: a batch rewrites only the partitions containing
its keys, and readers do a plain scan. Changing a stream's `layout` rewrites its table once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_now
from starmart.operators.constraints import filter_valid
from starmart.operators.joins import splittable_join
from starmart.operators.merge import anti_join, get_latest_per_key, union_all
from starmart.plans.dimensions import with_audit_times
from starmart.plans.opinion_fact import validate_opinions
from starmart.plans.quarantine import add_to_quarantine, verdicts
from starmart.plans.unique_keys import keeping_keys_unique, require_unique_keys
from starmart.session import run_concurrently
from starmart.sources.base import ARRIVAL_COLUMN, CUSTOMERS, LINES
from starmart.sources.csv_files import parse_cells
from starmart.sources.rest import parse_responses
from starmart.storage.layout import ID_LAYOUT, ORDER_ID_LAYOUT, Layout
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.streaming.sink import AVAILABLE_NOW, Trigger, cached, write_to_warehouse
from starmart.tables import DIM_CUSTOMER, DIMENSIONS, STAGED_LINES, Table

# The base tables, extended with a version column that streaming writes populate.
VERSIONED_LINES = STAGED_LINES.with_columns("line_no bigint")
VERSIONED_CUSTOMERS = DIM_CUSTOMER.with_columns("response_id bigint")

# `own_no` is set to `opinion_no` when there is no external id, so those opinions get distinct keys.
CURRENT_OPINIONS = Table(
    "opiniones_vigentes",
    "opinion_no bigint, id_externo string, producto_id bigint, cliente_id bigint, fecha_id int, "
    "fuente_id bigint, calificacion int, sentimiento string, comentario string, own_no bigint",
    ("fuente_id", "id_externo", "own_no"),
)
# Append-only index of every version that was ever current. Locates an updated opinion's partition.
OPINION_VERSIONS = Table(
    "opiniones_versiones",
    "fuente_id bigint, id_externo string, own_no bigint, opinion_no bigint",
)

ARRIVAL_LAYOUT = Layout("opinion_no", width=1 << 16)


def stage_lines_as_they_arrive(
    warehouse: Warehouse,
    cells: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    layout: Layout = ORDER_ID_LAYOUT,
) -> StreamingQuery:
    """Upsert a stream of raw CSV records into the staged order lines."""

    def merge(transaction: Transaction, lines: DataFrame) -> None:
        updates = lines.selectExpr(
            "*", "'csv' AS fuente", f"{ARRIVAL_COLUMN} AS line_no"
        )
        _upsert_latest(transaction, VERSIONED_LINES, updates, "line_no", layout)

    def validate(_: Transaction, batch: DataFrame) -> DataFrame:
        return parse_cells(LINES, batch)

    return _validate_and_merge(
        warehouse, cells, VERSIONED_LINES, validate, merge, trigger
    )


def refresh_customers(
    warehouse: Warehouse,
    responses: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    layout: Layout = ID_LAYOUT,
) -> StreamingQuery:
    """Upsert a stream of REST responses into the customer dimension.

    Fails if the dimension has duplicate ids, which is checked at startup and on every batch.
    """

    def merge(transaction: Transaction, records: DataFrame) -> None:
        latest = get_latest_per_key(records, CUSTOMERS.key, [ARRIVAL_COLUMN])
        updates = with_audit_times(
            latest.selectExpr("*", f"{ARRIVAL_COLUMN}.response_id"), utc_now()
        )
        with keeping_keys_unique(transaction, DIM_CUSTOMER):
            _upsert_latest(
                transaction, VERSIONED_CUSTOMERS, updates, "response_id", layout
            )

    def validate(_: Transaction, batch: DataFrame) -> DataFrame:
        return parse_responses(CUSTOMERS, batch)

    require_unique_keys(warehouse, [DIM_CUSTOMER])
    return _validate_and_merge(
        warehouse, responses, VERSIONED_CUSTOMERS, validate, merge, trigger
    )


def ingest_opinions(
    warehouse: Warehouse,
    feed: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    layout: Layout = ARRIVAL_LAYOUT,
    allow_repeated_channels: bool = False,
) -> StreamingQuery:
    """Upsert each opinion's latest valid version, validated against the dimensions at batch time.

    New opinions are appended. Only partitions that contain an updated opinion are rewritten.
    """

    def validate(transaction: Transaction, batch: DataFrame) -> DataFrame:
        require_unique_keys(transaction, DIMENSIONS, allow_repeated_channels)
        return validate_opinions(batch, transaction)

    merge = partial(_add_versions, layout=layout)
    return _validate_and_merge(
        warehouse, feed, CURRENT_OPINIONS, validate, merge, trigger
    )


def _upsert_latest(
    transaction: Transaction,
    table: Table,
    updates: DataFrame,
    version_column: str,
    layout: Layout,
) -> None:
    partitions = layout.touched_by(updates)
    versions = union_all([transaction.read(table, partitions), updates])
    transaction.replace_partitions(
        table, partitions, get_latest_per_key(versions, table.key, [version_column])
    )


def _add_versions(
    transaction: Transaction, opinions: DataFrame, layout: Layout
) -> None:
    if transaction.paths(CURRENT_OPINIONS) and not transaction.has(OPINION_VERSIONS):
        transaction.append(OPINION_VERSIONS, transaction.read(CURRENT_OPINIONS))
    key = CURRENT_OPINIONS.key
    keyed = opinions.selectExpr(
        "*", "if(id_externo IS NULL, opinion_no, NULL) AS own_no"
    )
    history = splittable_join(
        transaction.read(OPINION_VERSIONS), keyed.select(*key), key, "semi"
    )
    current = history.groupBy(*key).agg(F.max("opinion_no").alias("current_no"))
    joined = splittable_join(
        get_latest_per_key(keyed, key, ["opinion_no"]), current, key, "left"
    )
    updates = materialize(
        joined.filter("current_no IS NULL OR opinion_no > current_no"), "opinions"
    )
    superseded = updates.selectExpr("current_no AS opinion_no").dropna()
    partitions = layout.touched_by(superseded)
    unchanged = anti_join(
        transaction.read(CURRENT_OPINIONS, partitions), superseded, ["opinion_no"]
    )
    merged = union_all([unchanged, updates])
    writes = [
        partial(transaction.replace_partitions, CURRENT_OPINIONS, partitions, merged),
        partial(transaction.append, OPINION_VERSIONS, updates),
    ]
    run_concurrently(transaction.spark, writes)


def _validate_and_merge(
    warehouse: Warehouse,
    stream: DataFrame,
    table: Table,
    validate: Callable[[Transaction, DataFrame], DataFrame],
    merge: Callable[[Transaction, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that merges valid rows into `table` and quarantines the rest.

    `validate` adds the `reason` column to each batch, and `merge` writes the valid rows.
    """

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(validate(transaction, batch)) as validated:
            rejected = verdicts(validated, table.name)
            run_concurrently(
                warehouse.spark,
                [
                    lambda: merge(transaction, filter_valid(validated)),
                    lambda: add_to_quarantine(
                        transaction, rejected, "stream", utc_now()
                    ),
                ],
            )

    return write_to_warehouse(stream, warehouse, table, apply_batch, trigger)
