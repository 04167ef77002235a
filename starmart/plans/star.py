"""Load the sales star schema: calendar, products, customers and a fully refreshed fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmart.operators.merge import get_latest_per_key
from starmart.plans.dimensions import (
    fill_calendar,
    find_missing_days,
    upsert_customers,
    upsert_products,
)
from starmart.plans.extraction import extract
from starmart.plans.options import LoadAborted, LoadOptions, abort_if_strict
from starmart.plans.sales_fact import KnownIds, refresh_sales
from starmart.plans.staging import read_staged
from starmart.plans.summary import star_change
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import run_concurrently
from starmart.sources.base import (
    ARRIVAL_COLUMN,
    CUSTOMERS,
    ENTITIES,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
    MissingFieldError,
    Source,
)
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    SALES_DIMENSIONS,
    SALES_STAR,
    STAGING,
)


@temporary_copies()
def load_star(
    transaction: Transaction,
    batch: Mapping[Entity, DataFrame],
    options: LoadOptions,
    store_orders: bool = False,
    n_rows: Mapping[Entity, int] | None = None,
) -> int:
    """Upsert dimensions and replace the fact table concurrently; return the quarantined row count.

    Dimensions missing from the batch are left unchanged, as is the fact table unless the batch has
    both orders and lines. These are read more than once, so set `store_orders` to materialize
    orders that are expensive to compute, and pass both row counts in `n_rows` if known. Raises
    `LoadAborted` in strict mode if any row violates a constraint.
    """
    transaction.create(*SALES_STAR)
    require_unique_keys(transaction, SALES_DIMENSIONS)
    get_known_ids = partial(_ids_after_loading, transaction.snapshot(), batch, options)

    def prepare_orders() -> DataFrame:
        return (
            materialize(batch[ORDERS], ORDERS.name) if store_orders else batch[ORDERS]
        )

    def load_sales() -> int:
        if ORDERS not in batch or LINES not in batch:
            return 0
        orders, known_ids = run_concurrently(
            transaction.spark, [prepare_orders, get_known_ids]
        )
        return refresh_sales(
            transaction, orders, batch[LINES], known_ids, options, n_rows
        )

    def load_products() -> int:
        return (
            upsert_products(transaction, batch[PRODUCTS], options)
            if PRODUCTS in batch
            else 0
        )

    steps = [
        load_sales,
        load_products,
        partial(fill_calendar, transaction, options.years),
    ]
    if CUSTOMERS in batch:
        steps.append(partial(upsert_customers, transaction, batch[CUSTOMERS], options))
    n_quarantined = sum(run_concurrently(transaction.spark, steps)[:2])
    abort_if_strict(n_quarantined, options)
    return n_quarantined


def load_staged(transaction: Transaction, options: LoadOptions) -> int:
    """Run `load_star` from staging. The fact table is replaced even if the new one is empty."""
    transaction.create(*STAGING)
    batch = {
        entity: read_staged(transaction, entity)
        for entity in ENTITIES
        if entity in (ORDERS, LINES) or not transaction.is_empty(entity.staging)
    }
    n_rows = {entity: transaction.count(entity.staging) for entity in (ORDERS, LINES)}
    return load_star(transaction, batch, options, n_rows=n_rows)


@temporary_copies()
def load_direct(warehouse: Warehouse, source: Source, options: LoadOptions) -> int:
    """Run `load_star` directly from one source, usually the CSV exports, bypassing staging.

    Unlike staging, this does not deduplicate lines by order and product. A file that exists but
    is missing a column aborts the load in any mode, before any data is scanned.
    """
    try:
        source.require_columns(warehouse.spark)
        require_unique_keys(warehouse, SALES_DIMENSIONS)
        source_batch = extract(warehouse, source, replace(options, strict=False))
    except MissingFieldError as error:
        raise LoadAborted(str(error)) from error
    n_rejected = sum(source_batch.n_rejected.values())
    abort_if_strict(n_rejected, options)
    batch = {
        entity: (
            df
            if entity is LINES
            else get_latest_per_key(df, entity.key, [ARRIVAL_COLUMN]).drop(
                ARRIVAL_COLUMN
            )
        )
        for entity, df in source_batch.records.items()
    }
    with star_change(warehouse) as transaction:
        return n_rejected + load_star(transaction, batch, options, store_orders=True)


def _ids_after_loading(
    star: Snapshot, batch: Mapping[Entity, DataFrame], options: LoadOptions
) -> KnownIds:
    """Compute the post-load dimension ids, so the fact load need not wait for the dimensions."""
    known_ids = {
        "producto_id": star.read(DIM_PRODUCT).select("id"),
        "cliente_id": star.read(DIM_CUSTOMER).select("id"),
        "fecha_id": star.read(DIM_DATE)
        .union(find_missing_days(star, options.years))
        .select("id"),
    }
    if PRODUCTS in batch:
        valid_products = batch[PRODUCTS].dropna(subset=DIM_PRODUCT.required)
        known_ids["producto_id"] = known_ids["producto_id"].union(
            valid_products.select("id")
        )
    if CUSTOMERS in batch:
        known_ids["cliente_id"] = known_ids["cliente_id"].union(
            batch[CUSTOMERS].select("id")
        )
    return known_ids
