"""An incrementally maintained summary table of sales by month, category and country.

The summary records which star schema files it was built from. Files are immutable, so those added
or removed since then capture every change, whichever job made it. Their rows are applied as deltas,
and only the monthly partitions whose totals change are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import KeySet, look_up
from starmart.operators.merge import union_all
from starmart.plans.dimensions import read_calendar
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import run_concurrently
from starmart.storage.files import FileSystem
from starmart.storage.layout import Layout
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    SALES_FACT,
    SALES_STAR,
    Table,
)

SALES_SUMMARY = Table(
    "resumen_ventas",
    "periodo string, categoria string, pais string, n_lines bigint, units bigint, "
    "revenue decimal(38,4)",
    ("periodo", "categoria", "pais"),
)
PERIOD_LAYOUT = Layout("int(replace(periodo, '-', ''))")

_MEASURES = ("n_lines", "units", "revenue")


@contextmanager
def star_change(warehouse: Warehouse) -> Iterator[Transaction]:
    """Open a transaction that also updates the summary, if there is one, before committing."""
    with warehouse.transaction() as transaction:
        yield transaction
        if transaction.is_stale(SALES_SUMMARY):
            _update_summary(transaction)


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return the summary table, first building it if missing or updating it if stale.

    From then on every load, merge, replay, repair and stream keeps it current. After a change
    made in a plain transaction, reading the summary fails until this runs again.
    """
    star = warehouse.snapshot()
    if star.basis(SALES_SUMMARY) is None or star.is_stale(SALES_SUMMARY):
        with warehouse.transaction() as star:
            _update_summary(star)
    return star.read(SALES_SUMMARY)


def summarize_sales(sales: DataFrame, star: Snapshot) -> DataFrame:
    """Aggregate lines with a matching date, product and customer. Null labels form a group too."""
    for column, labels in _read_dimension_labels(star).items():
        sales = look_up(sales, column, labels, labels.columns[1])
    return sales.groupBy(*SALES_SUMMARY.key).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(cantidad) AS units"),
        F.expr("sum(monto_total) AS revenue"),
    )


@temporary_copies()
def _update_summary(transaction: Transaction) -> None:
    require_unique_keys(transaction, (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE))
    previous = transaction.basis(SALES_SUMMARY)
    transaction.record_basis(SALES_SUMMARY, SALES_STAR)
    if previous is not None and _can_update_incrementally(previous, transaction):
        new_totals, old_totals = _summarize_changed_lines(previous, transaction)
    else:
        new_totals = summarize_sales(transaction.read(SALES_FACT), transaction)
        old_totals = transaction.read(SALES_SUMMARY)
    retractions = old_totals.withColumns({name: -F.col(name) for name in _MEASURES})
    has_changed = " OR ".join(f"{name} != 0" for name in _MEASURES)
    deltas = materialize(
        _merge_summaries(new_totals, retractions).filter(has_changed), "summary"
    )
    months = PERIOD_LAYOUT.touched_by(deltas)
    updated_df = _merge_summaries(transaction.read(SALES_SUMMARY, months), deltas)
    transaction.replace_partitions(
        SALES_SUMMARY, months, updated_df.filter("n_lines > 0")
    )


def _can_update_incrementally(previous: Snapshot, current: Snapshot) -> bool:
    """Return whether at least one fact file is unchanged and all replaced files still exist."""
    removed = previous.without(current)
    return len(removed.paths(SALES_FACT)) < len(previous.paths(SALES_FACT)) and all(
        FileSystem(current.spark, path).exists(path)
        for t in SALES_STAR
        for path in removed.paths(t)
    )


def _summarize_changed_lines(
    previous: Snapshot, current: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Return the new and old totals of the lines whose contribution may have changed."""
    removed = previous.without(current)
    added = current.without(previous)
    old = _read_dimension_labels(removed)
    new = _read_dimension_labels(added)
    if previous.paths(DIM_DATE) == current.paths(DIM_DATE):
        del old["fecha_id"]
    else:
        old["fecha_id"], new["fecha_id"] = _read_periods(previous), _read_periods(
            current
        )
    diff_tasks = [
        partial(_find_relabelled_ids, old[column], new[column]) for column in old
    ]
    relabelled_ids = dict(zip(old, run_concurrently(current.spark, diff_tasks)))
    retained_sales = current.without(added).read(SALES_FACT)
    for column, keys in relabelled_ids.items():
        retained_sales = keys.attach(retained_sales, column)
    is_relabelled = " OR ".join(
        keys.contains(column) for column, keys in relabelled_ids.items()
    )
    relabelled_sales = retained_sales.filter(is_relabelled).select(*SALES_FACT.columns)
    return (
        summarize_sales(added.read(SALES_FACT).union(relabelled_sales), current),
        summarize_sales(removed.read(SALES_FACT).union(relabelled_sales), previous),
    )


def _find_relabelled_ids(old: DataFrame, new: DataFrame) -> KeySet:
    """Return the ids that were added, removed or relabelled between `old` and `new`."""
    signed_df = old.withColumn("side", F.lit(-1)).union(
        new.withColumn("side", F.lit(1))
    )
    unmatched_df = (
        signed_df.groupBy(*old.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    return KeySet.of(unmatched_df.select("id"))


def _read_dimension_labels(star: Snapshot) -> dict[str, DataFrame]:
    """Map each foreign key of the fact table to its dimension's ids and grouping column."""
    return {
        "fecha_id": _read_periods(star),
        "producto_id": star.read(DIM_PRODUCT).select("id", "categoria"),
        "cliente_id": star.read(DIM_CUSTOMER).select("id", "pais"),
    }


def _read_periods(star: Snapshot) -> DataFrame:
    return read_calendar(star).selectExpr(
        "id", "date_format(fecha, 'yyyy-MM') AS periodo"
    )


def _merge_summaries(*summaries: DataFrame) -> DataFrame:
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _MEASURES)
    return union_all(summaries).groupBy(*SALES_SUMMARY.key).agg(*sums)
