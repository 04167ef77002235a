"""Partitioning and clustering layouts that limit how much data an incremental update touches."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from starmart.functions.text import SENTIMENTS


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme that assigns key ranges round-robin to `count` partitions.

    `key` is an integer SQL expression, split into ranges of `width` values. Adjacent ids share a
    partition, and there are at most `count` partitions regardless of the id distribution.
    Within a partition, rows are clustered on the `clustered_by` columns, and each row group has
    Bloom filters on the `filtered_by` columns. All of these columns must be integers.
    """

    key: str
    width: int = 1
    count: int = 4096
    clustered_by: tuple[str, ...] = ()
    filtered_by: tuple[str, ...] = ()

    @property
    def sql(self) -> str:
        return f"pmod(coalesce(({self.key}) div {self.width}, 0), {self.count})"

    def touched_by(self, df: DataFrame) -> Partitions:
        partition_rows = df.selectExpr(self.sql).distinct().collect()
        return Partitions(self, frozenset(number for (number,) in partition_rows))


@dataclass(frozen=True)
class Partitions:
    """A subset of a layout's partitions."""

    layout: Layout
    numbers: frozenset[int]


# Order ids increase over time, so recent orders fall into one or two partitions.
ORDER_ID_LAYOUT = Layout("id_pedido", width=1 << 20)
ID_LAYOUT = Layout("id", width=1 << 18)

# An order's lines share a date and customer, so they are co-located without clustering on order id.
SALES_LAYOUT = replace(
    ORDER_ID_LAYOUT,
    clustered_by=("fecha_id", "producto_id", "cliente_id"),
    filtered_by=("id_pedido", "producto_id", "cliente_id"),
)

# Channel and sentiment have too few distinct values to cluster on, so partition by them instead.
# Ratings correlate with sentiment, so file statistics also allow data skipping by rating.
OPINION_LAYOUT = Layout(
    f"4 * pmod(fuente_id, 8) + coalesce(array_position(array{SENTIMENTS}, sentimiento), 0)",
    count=32,
    clustered_by=("fecha_id", "producto_id", "cliente_id"),
    filtered_by=("producto_id", "cliente_id"),
)
