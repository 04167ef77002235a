"""Build sales fact rows by joining separate streams of orders and order lines.

An order can arrive arbitrarily long after its lines. A stream-stream join would therefore keep
every line in state indefinitely, and send all lines of a large order to one task. Instead, only
unmatched lines are buffered, in a table, and each micro-batch runs a regular batch join against the
partitions that contain its order ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_now
from starmart.operators.constraints import filter_valid
from starmart.operators.merge import anti_join, union_all
from starmart.plans.dimensions import with_audit_times
from starmart.plans.quarantine import add_to_quarantine, verdicts
from starmart.plans.sales_fact import read_known_ids, match_lines
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import run_concurrently
from starmart.sources.base import LINES, ORDERS
from starmart.sources.database import to_staging_columns
from starmart.storage.layout import ORDER_ID_LAYOUT, Layout
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.streaming.sink import AVAILABLE_NOW, Trigger, cached, write_to_warehouse
from starmart.tables import SALES_DIMENSIONS, SALES_FACT, Table

# The sales fact without its surrogate key: rows are keyed by order and product.
LIVE_SALES = Table(
    "hechos_ventas_en_vivo",
    SALES_FACT.ddl.removeprefix("id bigint, "),
    ("id_pedido", "producto_id"),
)
RECEIVED_ORDERS = Table(
    "pedidos_recibidos", "id_pedido bigint, id_cliente bigint, fecha string"
)
PENDING_LINES = Table(
    "detalles_en_espera",
    "id_pedido bigint, id_producto bigint, cantidad bigint, monto_total decimal(18,4)",
)


def match_sales(
    warehouse: Warehouse,
    orders: DataFrame,
    lines: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    layout: Layout = ORDER_ID_LAYOUT,
) -> StreamingQuery:
    """Append each line to `LIVE_SALES`, or quarantine it, once both it and its order have arrived.

    The streams must use the order database schema and deliver each order and line exactly once.
    """

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        require_unique_keys(transaction, SALES_DIMENSIONS)
        new_orders = batch.filter("is_order").select(*RECEIVED_ORDERS.columns)
        new_lines = batch.filter("NOT is_order").select(*PENDING_LINES.columns)
        partitions = layout.touched_by(batch)
        all_orders = transaction.read(RECEIVED_ORDERS, partitions).unionByName(
            new_orders
        )
        pending_lines = transaction.read(PENDING_LINES, partitions).unionByName(
            new_lines
        )
        unmatched = anti_join(pending_lines, all_orders, ["id_pedido"])
        now = utc_now()
        with cached(
            match_lines(all_orders, pending_lines, read_known_ids(transaction))
        ) as matched:
            valid = with_audit_times(filter_valid(matched), now)
            rejected = verdicts(matched, LIVE_SALES.name)
            run_concurrently(
                warehouse.spark,
                [
                    lambda: transaction.append(LIVE_SALES, valid),
                    lambda: add_to_quarantine(transaction, rejected, "stream", now),
                    lambda: transaction.replace_partitions(
                        RECEIVED_ORDERS, partitions, all_orders
                    ),
                    lambda: transaction.replace_partitions(
                        PENDING_LINES, partitions, unmatched
                    ),
                ],
            )

    combined_stream = union_all(
        [
            to_staging_columns(ORDERS, orders).selectExpr("*", "true AS is_order"),
            to_staging_columns(LINES, lines).selectExpr("*", "false AS is_order"),
        ]
    )
    return write_to_warehouse(
        combined_stream, warehouse, LIVE_SALES, apply_batch, trigger
    )
