"""Deduplicate dimension keys so that loads pass their uniqueness checks again."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import KeySet, look_up, splittable_join
from starmart.operators.merge import anti_join, get_latest_per_key
from starmart.plans.quarantine import add_to_quarantine, verdicts
from starmart.plans.summary import star_change
from starmart.session import run_concurrently
from starmart.storage.layout import Partitions
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACTS,
    Table,
)

log = logging.getLogger(__name__)

# Among rows with the same key, keep the one that ranks highest by these expressions.
_TIE_BREAK_COLUMNS = {
    DIM_PRODUCT: ("actualizado_en", "creado_en"),
    DIM_CUSTOMER: ("actualizado_en", "creado_en"),
    DIM_DATE: ("id = int(date_format(fecha, 'yyyyMMdd'))", "~id"),
    DIM_CHANNEL: ("~id",),
}


class _RepairResult(NamedTuple):
    """A dimension's quarantined row count, and the mapping from removed `id` to `kept_id`."""

    n_set_aside: int
    merged_ids: DataFrame | None


@temporary_copies()
def repair_unique_keys(warehouse: Warehouse, run_at: datetime) -> dict[str, int]:
    """Deduplicate by id, channel name and date; return the quarantined row count per dimension.

    Keeps the most recently updated product or customer, the lowest id per channel name, and the
    YYYYMMDD id per date, falling back to the lowest. The other rows are quarantined in full. Fact
    rows that reference a removed channel or date are remapped to the surviving id. All changes
    commit atomically, only affected partitions are rewritten, and the repair is idempotent.
    """
    with star_change(warehouse) as transaction:
        jobs = [
            partial(_repair_dimension, transaction, table, run_at)
            for table in DIMENSIONS
        ]
        repairs = dict(
            zip((t.name for t in DIMENSIONS), run_concurrently(warehouse.spark, jobs))
        )
        run_concurrently(
            warehouse.spark,
            [partial(_remap_foreign_keys, transaction, t, repairs) for t in FACTS],
        )
    n_quarantined = {name: repair.n_set_aside for name, repair in repairs.items()}
    log.info("Set aside %s", n_quarantined)
    return n_quarantined


def _repair_dimension(
    transaction: Transaction, dimension: Table, run_at: datetime
) -> _RepairResult:
    """Deduplicate a dimension, by id first so that each remapped id has only one name or date."""
    table = transaction.as_stored(dimension)
    n_quarantined = 0
    id_mapping_df = None
    order_by = [*_TIE_BREAK_COLUMNS[dimension], *table.columns]
    for key in (*dimension.key, *dimension.unique):
        if transaction.is_unique(table, key):
            continue
        df = transaction.read(table)
        duplicate_keys = KeySet.of(
            df.groupBy(key).count().filter("count > 1").select(key)
        )
        if duplicate_keys:
            duplicates_df = materialize(duplicate_keys.select_from(df, key), "rivals")
            deduped_df = get_latest_per_key(duplicates_df, [key], order_by)
            rejected_df = duplicates_df.exceptAll(deduped_df).withColumn(
                "reason", F.lit(f"{key}: unique")
            )
            quarantine_df = verdicts(rejected_df, table.name)
            n_quarantined += add_to_quarantine(
                transaction, quarantine_df, "key repair", run_at
            )
            affected_partitions = _get_affected_partitions(
                transaction, table, duplicates_df
            )
            unchanged_df = anti_join(
                transaction.read(table, affected_partitions), deduped_df, [key]
            )
            _rewrite(
                transaction,
                table,
                affected_partitions,
                unchanged_df.unionByName(deduped_df),
            )
            if key in dimension.unique:
                id_pairs_df = splittable_join(
                    duplicates_df, deduped_df.selectExpr(key, "id AS kept_id"), [key]
                )
                id_mapping_df = id_pairs_df.filter("id != kept_id").select(
                    "id", "kept_id"
                )
        transaction.certify_unique(table, [*dimension.key, key])
    return _RepairResult(n_quarantined, id_mapping_df)


def _remap_foreign_keys(
    transaction: Transaction, fact: Table, repairs: Mapping[str, _RepairResult]
) -> None:
    for column, dimension in fact.references.items():
        id_mapping_df = repairs[dimension].merged_ids
        if id_mapping_df is None or not transaction.paths(fact):
            continue
        referencing_df = KeySet.of(id_mapping_df.select("id")).select_from(
            transaction.read(fact), column
        )
        if referencing_df.isEmpty():
            continue
        affected_partitions = _get_affected_partitions(
            transaction, fact, referencing_df
        )
        df = look_up(
            transaction.read(fact, affected_partitions),
            column,
            id_mapping_df,
            "kept_id",
            how="left",
        )
        _rewrite(
            transaction,
            fact,
            affected_partitions,
            df.withColumn(column, F.coalesce("kept_id", column)),
        )


def _get_affected_partitions(
    transaction: Transaction, table: Table, df: DataFrame
) -> Partitions | None:
    layout = transaction.layout(table)
    return layout and layout.touched_by(df)


def _rewrite(
    transaction: Transaction, table: Table, partitions: Partitions | None, df: DataFrame
) -> None:
    if partitions is None:
        transaction.replace(table, df)
    else:
        transaction.replace_partitions(table, partitions, df)
