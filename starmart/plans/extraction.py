"""Extract each source in full, so read failures and record counts are known before staging."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import filter_valid
from starmart.operators.merge import union_all
from starmart.plans.options import LoadOptions
from starmart.plans.quarantine import commit_to_quarantine, verdicts
from starmart.session import run_concurrently
from starmart.sources.base import ARRIVAL_COLUMN, ENTITIES, Entity, Source
from starmart.storage.scratch import materialize, release
from starmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceBatch:
    """The records and counts extracted from one source in a run.

    Attributes:
        tag: The source's tag.
        records: Valid records, including the `arrival` column, for each entity in the source.
        n_extracted: Number of valid records per entity, before deduplication by key.
        n_rejected: Number of invalid records quarantined per entity.
        problem: Why the batch is empty, if the source failed or was discarded.
    """

    tag: str
    records: Mapping[Entity, DataFrame] = field(default_factory=dict)
    n_extracted: Mapping[Entity, int] = field(default_factory=dict)
    n_rejected: Mapping[Entity, int] = field(default_factory=dict)
    problem: str | None = None

    @property
    def n_records(self) -> int:
        return sum(self.n_extracted.values())

    def has_records(self, entity: Entity) -> bool:
        return self.n_extracted.get(entity, 0) > 0


class _EntityExtract(NamedTuple):
    """The result of reading one entity from a source.

    Attributes:
        records: All of the entity's records.
        to_screen: The records to scan for invalid rows.
        tally: Observed counts of valid and invalid records.
    """

    records: DataFrame
    to_screen: DataFrame
    tally: Observation


def extract(
    warehouse: Warehouse,
    source: Source,
    options: LoadOptions,
    entities: Sequence[Entity] = ENTITIES,
) -> SourceBatch:
    """Read one source, quarantine its invalid records and count the valid ones."""
    spark = warehouse.spark
    results = run_concurrently(
        spark, [partial(_read_entity, spark, source, entity) for entity in entities]
    )
    extracts = {
        entity: result
        for entity, result in zip(entities, results)
        if result is not None
    }
    if not extracts:
        return SourceBatch(source.tag)
    n_extracted, n_rejected = _quarantine_invalid_records(
        warehouse, source.tag, extracts, options
    )
    total_rejected = sum(n_rejected.values())
    if total_rejected and options.strict and not source.tolerates_bad_records:
        return SourceBatch(
            source.tag,
            n_rejected=n_rejected,
            problem=f"{total_rejected} unreadable records",
        )
    valid_dfs = {
        entity: filter_valid(result.records).drop("record")
        for entity, result in extracts.items()
    }
    return SourceBatch(source.tag, valid_dfs, n_extracted, n_rejected)


def extract_all(
    warehouse: Warehouse,
    sources: Sequence[Source],
    options: LoadOptions,
    entities: Sequence[Entity] = ENTITIES,
) -> list[SourceBatch]:
    """Extract all sources concurrently, skipping any that cannot be read.

    Errors writing to the quarantine or scratch directory are not source failures and are re-raised.
    """
    tags = [source.tag for source in sources]
    if len(set(tags)) < len(tags):
        raise ValueError(f"Every source needs its own tag: {', '.join(tags)}")

    def try_extract(source: Source) -> SourceBatch:
        start_time = time.monotonic()
        try:
            batch = extract(warehouse, source, options, entities)
        except Exception as error:
            # One Spark job both reads and writes, so reread the source to tell which side failed.
            if _is_readable(warehouse.spark, source, entities):
                raise
            log.exception("Source %s failed", source.tag)
            summary = str(error).strip().partition("\n")[0]
            batch = SourceBatch(
                source.tag, problem=f"{type(error).__name__}: {summary}"
            )
        if batch.n_records:
            seconds = time.monotonic() - start_time
            log.info(
                "Source %s: %d records in %.1f s", source.tag, batch.n_records, seconds
            )
        else:
            log.warning(
                "Source %s has no records: %s", source.tag, batch.problem or "empty"
            )
        return batch

    return run_concurrently(
        warehouse.spark, [partial(try_extract, source) for source in sources]
    )


def inspect_records(
    warehouse: Warehouse, source: Source, entity: Entity, options: LoadOptions
) -> DataFrame:
    """Return all of an entity's records with a `readable` flag, and quarantine unreadable ones."""
    records_df = source.records(warehouse.spark, entity)
    commit_to_quarantine(
        warehouse,
        verdicts(records_df, entity.name),
        f"extract {source.tag}",
        options.run_at,
    )
    return records_df.selectExpr(
        ARRIVAL_COLUMN, *entity.fields, "reason IS NULL AS readable"
    )


def read_tagged_records(spark: SparkSession, source: Source) -> DataFrame:
    """Union all of a source's records into one DataFrame, tagged with `entidad` and `fuente`."""
    entity_dfs = (
        source.records(spark, entity).selectExpr(
            f"'{entity.name}' AS entidad", *entity.fields
        )
        for entity in ENTITIES
    )
    return union_all(entity_dfs).withColumn("fuente", F.lit(source.tag))


def profile_source(spark: SparkSession, source: Source) -> DataFrame:
    """Count each entity's records, readable records and distinct readable keys, as a dry run."""

    def profile_entity(entity: Entity) -> DataFrame:
        readable_key = ", ".join(
            f"if(reason IS NULL, {column}, NULL)" for column in entity.key
        )
        return source.records(spark, entity).selectExpr(
            f"'{entity.name}' AS entidad",
            "count(*) AS n_rows",
            "count_if(reason IS NULL) AS n_readable",
            f"count(DISTINCT {readable_key}) AS n_keys",
        )

    return union_all(
        run_concurrently(
            spark, [partial(profile_entity, entity) for entity in ENTITIES]
        )
    )


def _read_entity(
    spark: SparkSession, source: Source, entity: Entity
) -> _EntityExtract | None:
    """Read one entity and attach an observation that counts valid and invalid records.

    The first action collects the counts: the quarantine write if the source is rereadable,
    otherwise the materialization.
    """
    records_df = source.read(spark, entity)
    if records_df is None:
        return None
    observation = Observation()
    observed_df = records_df.observe(
        observation,
        F.expr("count_if(reason IS NULL) AS good"),
        F.expr("count(reason) AS bad"),
    )
    if source.rereadable:
        return _EntityExtract(records_df, observed_df, observation)
    materialized_df = materialize(observed_df, entity.name)
    return _EntityExtract(
        materialized_df,
        materialized_df if observation.get["bad"] else materialized_df.limit(0),
        observation,
    )


def _is_readable(
    spark: SparkSession, source: Source, entities: Sequence[Entity]
) -> bool:
    # Sources may use the scratch directory themselves, so verify that it works first.
    release(materialize(spark.range(1), "probe"))
    try:
        for entity in entities:
            source.records(spark, entity).write.format("noop").mode("append").save()
    except Exception:
        return False
    return True


def _quarantine_invalid_records(
    warehouse: Warehouse,
    tag: str,
    extracts: Mapping[Entity, _EntityExtract],
    options: LoadOptions,
) -> tuple[dict[Entity, int], dict[Entity, int]]:
    """Quarantine all invalid records in one pass; return valid and invalid counts per entity."""
    validated_df = union_all(
        verdicts(result.to_screen, entity.name) for entity, result in extracts.items()
    )
    commit_to_quarantine(warehouse, validated_df, f"extract {tag}", options.run_at)
    return (
        {entity: result.tally.get["good"] for entity, result in extracts.items()},
        {entity: result.tally.get["bad"] for entity, result in extracts.items()},
    )
