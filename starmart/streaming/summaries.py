"""Running aggregates that count each order or opinion once, even if it spans micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numbers import rounded_ratio
from starmart.operators.merge import union_all
from starmart.plans.dimensions import read_calendar
from starmart.reports.opinions import filter_rated_opinions
from starmart.reports.sales import line_aggregates, join_calendar
from starmart.storage.layout import Layout
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.streaming.sink import AVAILABLE_NOW, Trigger, cached, write_to_warehouse
from starmart.tables import Table

DAILY_KPIS = Table(
    "daily_kpis",
    "fecha_id int, n_lines bigint, n_orders bigint, units bigint, revenue decimal(28,4), "
    "ticket_promedio decimal(26,2)",
    ("fecha_id",),
)
# `orders` is a bitmap in which bit n represents order id 64 * block + n.
COUNTED_ORDERS = Table("daily_kpis_orders", "fecha_id int, block bigint, orders bigint")
MONTH_LAYOUT = Layout("fecha_id", width=100)
SENTIMENT_WINDOWS = Table(
    "sentiment_windows",
    "fuente_id bigint, window_start date, n_opinions bigint, n_negative bigint, n_late bigint, "
    "points bigint, mean_rating double",
    ("fuente_id", "window_start"),
)


def track_daily_kpis(
    warehouse: Warehouse, sales: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain line count, distinct orders, units, revenue and average order value per order date.

    There are too many orders to give each an entry in streaming state. A day's order ids are close
    together, so they are tracked as bitmaps in `COUNTED_ORDERS`, where a batch only touches the
    partitions for its months. Lines whose date is missing from the stored calendar are ignored.
    """
    block_key = ["fecha_id", "block"]
    sum_columns = ("n_lines", "n_orders", "units", "revenue")

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        partitions = MONTH_LAYOUT.touched_by(batch)
        stored_bitmaps = transaction.read(COUNTED_ORDERS, partitions)
        increments = (
            join_calendar(batch, read_calendar(transaction))
            .groupBy("fecha_id", F.expr("shiftright(id_pedido, 6) AS block"))
            .agg(
                F.expr("bit_or(shiftleft(1L, int(id_pedido & 63))) AS seen"),
                *line_aggregates(),
            )
            .join(
                stored_bitmaps.withColumnRenamed("orders", "counted"), block_key, "left"
            )
            .selectExpr("*", "seen & ~coalesce(counted, 0) AS orders")
            .selectExpr("*", "bit_count(orders) AS n_orders")
        )
        with cached(increments):
            kpis = _accumulate_totals(transaction, DAILY_KPIS, increments, sum_columns)
            avg_order_value = rounded_ratio("revenue", "n_orders", 2)
            transaction.replace(
                DAILY_KPIS, kpis.withColumn("ticket_promedio", avg_order_value)
            )
            grouped_bitmaps = union_all([stored_bitmaps, increments]).groupBy(
                *block_key
            )
            merged_bitmaps = grouped_bitmaps.agg(F.expr("bit_or(orders) AS orders"))
            transaction.replace_partitions(COUNTED_ORDERS, partitions, merged_bitmaps)

    return write_to_warehouse(sales, warehouse, DAILY_KPIS, apply_batch, trigger)


def track_sentiment(
    warehouse: Warehouse,
    feed: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    days: int = 7,
) -> StreamingQuery:
    """Maintain rating aggregates per channel over windows of `days` days that slide by one day.

    An opinion is late for a window if it was received after the window's last day. Opinions are
    deduplicated in streaming state. This uses an aggregation rather than `dropDuplicates`, because
    partial aggregation collapses a frequently redelivered opinion before the shuffle.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    flagged_opinions = (
        filter_rated_opinions(feed)
        .filter("fuente_id IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("opinion_no", "fuente_id", "fecha_id", "calificacion", "recibido_en")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    sum_columns = ("n_opinions", "n_negative", "n_late", "points")

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        increments = (
            join_calendar(batch.filter("is_new"), read_calendar(transaction))
            .selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_in")
            .selectExpr(
                "fuente_id",
                "date_sub(fecha, days_in) AS window_start",
                "1L AS n_opinions",
                "bigint(calificacion < 3) AS n_negative",
                f"bigint(datediff(date(recibido_en), window_start) >= {days}) AS n_late",
                "bigint(calificacion) AS points",
            )
        )
        windows = _accumulate_totals(
            transaction, SENTIMENT_WINDOWS, increments, sum_columns
        )
        mean_rating = F.expr("points / n_opinions")
        transaction.replace(
            SENTIMENT_WINDOWS, windows.withColumn("mean_rating", mean_rating)
        )

    return write_to_warehouse(
        flagged_opinions, warehouse, SENTIMENT_WINDOWS, apply_batch, trigger
    )


def _accumulate_totals(
    transaction: Transaction,
    summary: Table,
    increments: DataFrame,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Sum `sum_columns` per key across the stored summary and a batch's increments."""
    combined = union_all([transaction.read(summary), increments])
    return combined.groupBy(*summary.key).agg(
        *(F.expr(f"sum({c}) AS {c}") for c in sum_columns)
    )
