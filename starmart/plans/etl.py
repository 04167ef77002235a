"""End-to-end pipelines: the main ETL run and the full reload of both fact tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.extraction import SourceBatch
from starmart.plans.opinion_sample import OpinionSample, append_sample
from starmart.plans.options import LoadAborted, LoadOptions
from starmart.plans.staging import stage_sources
from starmart.plans.star import load_staged
from starmart.plans.summary import star_change
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import create_small_df
from starmart.sources.base import Source
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACTS,
    SALES_DIMENSIONS,
    SALES_FACT,
    STAGING,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a pipeline run.

    Attributes:
        deliveries: The batch extracted from each source; empty if extraction was skipped.
        offenders: Number of staged rows that violated a star schema constraint.
        row_counts: Rows per table, counted in the warehouse after the run.
        failure: Why the load was not committed, or None if the run succeeded.
        removed: For a reload, the row count of each fact table before truncation.
    """

    deliveries: Sequence[SourceBatch]
    offenders: int
    row_counts: Mapping[str, int]
    failure: str | None = None
    removed: Mapping[str, int] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per source, one for the load, and one per table."""
        load_status, table_status = (
            ("aborted", "unchanged") if self.failure else ("committed", "loaded")
        )
        source_counts = {batch.tag: batch.n_records for batch in self.deliveries}
        rows = [
            *(
                (tag, "merged" if n else "skipped", n)
                for tag, n in source_counts.items()
            ),
            ("load", load_status, self.offenders),
            *((name, table_status, n_rows) for name, n_rows in self.row_counts.items()),
        ]
        return create_small_df(
            spark, rows, "subject string, outcome string, n_rows bigint"
        )


class RunFailed(LoadAborted):
    """Raised when a run aborts before committing the star schema; `report` holds its progress."""

    def __init__(self, report: RunReport) -> None:
        super().__init__(report.failure, report.offenders)
        self.report = report


def run_etl(
    warehouse: Warehouse,
    sources: Sequence[Source],
    options: LoadOptions,
    skip_extract: bool = False,
) -> RunReport:
    """Stage the sources, then load the dimensions and the sales fact in one transaction.

    Staging is committed separately, so `skip_extract` can retry an interrupted or aborted load
    without rereading any source. Raises `RunFailed` if the load aborts.
    """
    require_unique_keys(warehouse, SALES_DIMENSIONS)
    batches = [] if skip_extract else stage_sources(warehouse, sources, options)
    tables = (DIM_PRODUCT, DIM_CUSTOMER, SALES_FACT)
    try:
        with star_change(warehouse) as transaction:
            n_rejected = _load(transaction, options)
    except LoadAborted as error:
        counts = warehouse.snapshot().row_counts(*tables)
        raise RunFailed(
            RunReport(batches, error.offenders, counts, str(error))
        ) from error
    report = RunReport(batches, n_rejected, warehouse.snapshot().row_counts(*tables))
    log.info("Loaded %s; %d rows quarantined", report.row_counts, n_rejected)
    return report


def reload_facts(
    warehouse: Warehouse,
    sources: Sequence[Source],
    options: LoadOptions,
    sample: OpinionSample = OpinionSample(),
    skip_extract: bool = False,
) -> RunReport:
    """Truncate and reload both fact tables: sales from the main load, opinions from sample data.

    The truncate and load commit atomically, so the old facts stay readable until the new ones
    are valid, and are left unchanged if this raises `LoadAborted`.
    """
    require_unique_keys(warehouse, DIMENSIONS, options.allow_repeated_channels)
    batches = [] if skip_extract else stage_sources(warehouse, sources, options)
    with star_change(warehouse) as transaction:
        removed_counts = clear_facts(transaction)
        n_rejected = _load(transaction, options)
        append_sample(transaction, sample, options)
    counts = warehouse.snapshot().row_counts(*FACTS, DIM_CHANNEL)
    log.info("Replaced %s by %s", removed_counts, counts)
    return RunReport(batches, n_rejected, counts, removed=removed_counts)


def clear_facts(transaction: Transaction) -> dict[str, int]:
    """Truncate both fact tables, resetting their ids. Return prior row counts, 0 if absent."""
    removed_counts = transaction.row_counts(*FACTS)
    transaction.truncate(*FACTS)
    return removed_counts


def _load(transaction: Transaction, options: LoadOptions) -> int:
    if not options.allow_empty and all(map(transaction.is_empty, STAGING)):
        raise LoadAborted(
            "No source delivered any record, so the old sales fact is kept"
        )
    return load_staged(transaction, options)
