"""Staging: deduplicate by natural key, keeping the entire last-written record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import utc_literal
from starmart.operators.merge import priority_union, union_all
from starmart.plans.extraction import SourceBatch, extract_all
from starmart.plans.options import LoadOptions
from starmart.session import run_concurrently, create_small_df, estimate_task_count
from starmart.sources.base import (
    ARRIVAL_COLUMN,
    ENTITIES,
    LINES,
    ORDERS,
    Entity,
    Source,
)
from starmart.storage.buckets import BucketSpec
from starmart.storage.scratch import get_checkpoint_dir
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import EXTRACTION_AUDIT

_COUNTS_SCHEMA = (
    "fuente string, entidad string, n_extracted bigint, n_rejected bigint, n_staged bigint, "
    "problem string"
)
_SAMPLES_PER_BUCKET = 200


def stage_sources(
    warehouse: Warehouse,
    sources: Sequence[Source],
    options: LoadOptions,
    entities: Sequence[Entity] = ENTITIES,
) -> list[SourceBatch]:
    """Truncate and reload the staging tables, with later sources overriding earlier ones.

    Row counts per source and entity are appended to the extraction audit. The merge shuffle also
    buckets orders and lines identically, so the load can join them without another shuffle.
    """
    # A shared checkpoint directory is required, so check for it before truncating anything.
    get_checkpoint_dir(warehouse.spark)
    reset_staging(warehouse, entities)
    batches = extract_all(warehouse, sources, options, entities)
    buckets = dict.fromkeys((ORDERS, LINES), _plan_order_buckets(batches, options))
    with warehouse.transaction() as transaction:
        writes = [
            partial(_stage_entity, transaction, e, batches, buckets.get(e))
            for e in entities
        ]
        n_staged = dict(zip(entities, run_concurrently(warehouse.spark, writes)))
        counts = [
            (
                batch.tag,
                entity.name,
                batch.n_extracted.get(entity, 0),
                batch.n_rejected.get(entity, 0),
                n_staged[entity].get(batch.tag, 0),
                batch.problem,
            )
            for batch in batches
            for entity in entities
        ]
        counts_df = create_small_df(warehouse.spark, counts, _COUNTS_SCHEMA)
        audit_df = counts_df.withColumn("run_at", utc_literal(options.run_at))
        transaction.append(EXTRACTION_AUDIT, audit_df)
    return batches


def reset_staging(warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES) -> None:
    """Create the staging tables, or truncate them if they exist."""
    with warehouse.transaction() as transaction:
        transaction.truncate(*(entity.staging for entity in entities))


def upsert_source_batch(
    warehouse: Warehouse, batch: SourceBatch, replace_source: bool = False
) -> None:
    """Upsert a batch into the staging tables, overwriting matching keys from any source.

    With `replace_source`, the source's earlier rows are deleted in the same step. Entities with
    no records in the batch are left unchanged.
    """

    def upsert_entity(transaction: Transaction, entity: Entity) -> None:
        table = transaction.as_stored(entity.staging)
        current_df = transaction.read(table)
        if replace_source:
            current_df = current_df.filter(~F.col("fuente").eqNullSafe(batch.tag))
        versions = [
            current_df.selectExpr("*", f"0 AS {ARRIVAL_COLUMN}"),
            _with_source_tag(batch, entity),
        ]
        transaction.replace(table, priority_union(versions, entity.key, ARRIVAL_COLUMN))

    with warehouse.transaction() as transaction:
        transaction.create(*(entity.staging for entity in ENTITIES))
        entities = filter(batch.has_records, ENTITIES)
        run_concurrently(
            warehouse.spark,
            [partial(upsert_entity, transaction, entity) for entity in entities],
        )


def merge_by_source_priority(
    entity: Entity, deliveries: Sequence[SourceBatch], buckets: BucketSpec | None = None
) -> DataFrame:
    """Return the highest-priority record for each key, tagged with its source."""
    tagged_dfs = [_with_source_tag(batch, entity) for batch in deliveries]
    return priority_union(
        tagged_dfs, entity.key, ARRIVAL_COLUMN, buckets and buckets.deal
    )


def read_staged(snapshot: Snapshot, entity: Entity) -> DataFrame:
    """Read an entity's staged rows without their source tag."""
    return snapshot.read(entity.staging).drop("fuente")


def _with_source_tag(batch: SourceBatch, entity: Entity) -> DataFrame:
    return batch.records[entity].withColumn("fuente", F.lit(batch.tag))


def _plan_order_buckets(
    deliveries: Sequence[SourceBatch], options: LoadOptions
) -> BucketSpec | None:
    """Return a bucket spec, or None if there are few lines or a single order would fill a bucket.

    Spark can split a hot key in a shuffle but not in a bucket, so skewed data is left unbucketed.
    """
    non_empty = [
        (b, e) for b in deliveries for e in (ORDERS, LINES) if b.has_records(e)
    ]
    n_lines = sum(batch.n_extracted.get(LINES, 0) for batch in deliveries)
    if not n_lines:
        return None
    order_ids = union_all(
        batch.records[entity].select("id_pedido") for batch, entity in non_empty
    )
    n_buckets = estimate_task_count(
        order_ids.sparkSession, n_lines, options.rows_per_task
    )
    if n_buckets == 1:
        return None
    fraction = min(1.0, _SAMPLES_PER_BUCKET * n_buckets / n_lines)
    sample_counts = order_ids.sample(fraction, seed=0).groupBy("id_pedido").count()
    is_balanced = sample_counts.filter(
        F.col("count") > fraction * n_lines / n_buckets
    ).isEmpty()
    return BucketSpec("id_pedido", n_buckets) if is_balanced else None


def _stage_entity(
    transaction: Transaction,
    entity: Entity,
    deliveries: Sequence[SourceBatch],
    buckets: BucketSpec | None,
) -> dict[str, int]:
    """Write one staging table and return its row counts per source."""
    deliveries = [batch for batch in deliveries if batch.has_records(entity)]
    if not deliveries:
        return {}
    observation = Observation()
    metrics = [F.count_if(F.col("fuente") == b.tag).alias(b.tag) for b in deliveries]
    merged_df = merge_by_source_priority(entity, deliveries, buckets).observe(
        observation, *metrics
    )
    if buckets:
        transaction.replace_in_buckets(entity.staging, merged_df, buckets)
    else:
        transaction.replace(entity.staging, merged_df)
    return dict(observation.get)
