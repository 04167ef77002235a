"""Sales and opinion lookups that avoid full table scans.

Fact tables are written with `SALES_LAYOUT` and `OPINION_LAYOUT`. Filters on orders, or on channels
and sentiments, prune partitions. Parquet statistics and Bloom filters then skip row groups and
pages within the remaining partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import SENTIMENTS
from starmart.operators.joins import KeySet
from starmart.session import create_small_df
from starmart.storage.layout import OPINION_LAYOUT, SALES_LAYOUT
from starmart.storage.warehouse import Snapshot
from starmart.tables import OPINION_FACT, SALES_FACT


def find_sales(
    snapshot: Snapshot,
    days: tuple[int, int] | None = None,
    products: Iterable[int] | None = None,
    customers: Iterable[int] | None = None,
    orders: Iterable[int] | None = None,
) -> DataFrame:
    """Return the sales fact rows that match all given filters, without reading any dimension.

    `days` is an inclusive range of date keys. Duplicate ids in a filter do not duplicate rows, and
    an empty list matches nothing.
    """
    id_filters = _normalize_id_filters(
        producto_id=products, cliente_id=customers, id_pedido=orders
    )
    partitions = None
    if "id_pedido" in id_filters:
        order_ids = create_small_df(
            snapshot.spark, list(zip(id_filters["id_pedido"])), "id_pedido bigint"
        )
        partitions = SALES_LAYOUT.touched_by(order_ids)
    return _apply_filters(snapshot.read(SALES_FACT, partitions), id_filters, days)


def find_opinions(
    snapshot: Snapshot,
    days: tuple[int, int] | None = None,
    products: Iterable[int] | None = None,
    customers: Iterable[int] | None = None,
    channels: Iterable[int] | None = None,
    ratings: Iterable[int] | None = None,
    sentiments: Iterable[str] | None = None,
) -> DataFrame:
    """Return the opinions that match all given filters, which work as in `find_sales`.

    A `customers` filter excludes anonymous opinions, and a `ratings` filter excludes unrated ones.
    An unknown sentiment raises `ValueError`.
    """
    id_filters = _normalize_id_filters(
        producto_id=products,
        cliente_id=customers,
        fuente_id=channels,
        calificacion=ratings,
    )
    sentiment_values = (
        [*SENTIMENTS, None] if sentiments is None else sorted(set(sentiments))
    )
    if unknown := set(sentiment_values) - {*SENTIMENTS, None}:
        raise ValueError(
            f"Not one of {', '.join(SENTIMENTS)}: {', '.join(sorted(unknown))}"
        )
    partitions = None
    if channels is not None or sentiments is not None:
        key_pairs = list(
            product(
                id_filters.get("fuente_id", range(OPINION_LAYOUT.count)),
                sentiment_values,
            )
        )
        partition_keys = create_small_df(
            snapshot.spark, key_pairs, "fuente_id bigint, sentimiento string"
        )
        partitions = OPINION_LAYOUT.touched_by(partition_keys)
    opinions = _apply_filters(snapshot.read(OPINION_FACT, partitions), id_filters, days)
    return (
        opinions
        if sentiments is None
        else opinions.filter(F.col("sentimiento").isin(sentiment_values))
    )


def _normalize_id_filters(**filters: Iterable[int] | None) -> dict[str, list[int]]:
    return {
        column: sorted(set(map(int, ids)))
        for column, ids in filters.items()
        if ids is not None
    }


def _apply_filters(
    fact: DataFrame, id_filters: Mapping[str, list[int]], days: tuple[int, int] | None
) -> DataFrame:
    for column, ids in id_filters.items():
        fact = KeySet(tuple(map(str, ids))).select_from(fact, column)
    return fact if days is None else fact.filter(F.col("fecha_id").between(*days))
