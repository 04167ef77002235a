"""Load the opinion fact table: customer feedback by product, date and channel."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import SENTIMENTS, sentiment
from starmart.operators.constraints import (
    Rule,
    filter_valid,
    all_narrowed,
    domain,
    foreign_key,
    not_null,
    validate,
)
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import (
    fill_calendar,
    find_missing_days,
    read_calendar,
    with_audit_times,
)
from starmart.plans.options import LoadOptions, abort_if_strict
from starmart.plans.quarantine import commit_to_quarantine, verdicts
from starmart.plans.summary import star_change
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import run_concurrently
from starmart.storage.clustering import FEWEST_GROUP_ROWS
from starmart.storage.layout import OPINION_LAYOUT
from starmart.storage.scratch import temporary_copies
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    OPINION_FACT,
    OPINION_STAR,
)

log = logging.getLogger(__name__)


def opinion_rules(
    snapshot: Snapshot, calendar_df: DataFrame | None = None
) -> list[Rule]:
    """Return the validation rules for incoming opinions. Customer and rating are nullable.

    `calendar_df` overrides the stored date dimension.
    """
    return [
        not_null("producto_id"),
        not_null("fecha_id"),
        not_null("fuente_id"),
        foreign_key("fuente_id", snapshot.read(DIM_CHANNEL)),
        foreign_key("producto_id", snapshot.read(DIM_PRODUCT)),
        foreign_key("cliente_id", snapshot.read(DIM_CUSTOMER)),
        foreign_key(
            "fecha_id", read_calendar(snapshot) if calendar_df is None else calendar_df
        ),
        domain("calificacion", "BETWEEN 1 AND 5"),
    ]


def validate_opinions(
    feed: DataFrame,
    snapshot: Snapshot,
    calendar_df: DataFrame | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Validate the feed, adding `reason` and deriving `sentimiento` from the rating if absent.

    For a persisted feed, `in_place` eagerly checks its distinct keys against the dimensions, so
    the comment text is never shuffled, regardless of dimension size.
    """
    if "sentimiento" not in feed.columns:
        feed = feed.withColumn("sentimiento", sentiment("calificacion"))
    rules = [
        *opinion_rules(snapshot, calendar_df),
        domain("sentimiento", f"IN {SENTIMENTS}"),
    ]
    return validate(feed, all_narrowed(rules, feed) if in_place else rules)


def store_opinions(
    transaction: Transaction, opinions_df: DataFrame, max_rows: int
) -> int:
    """Append prepared fact rows, clustered for lookups, and return the number written.

    `max_rows` is an upper bound on the batch size. If it is less than one row group, clustering is
    skipped to avoid splitting the batch into even smaller files.
    """
    layout = OPINION_LAYOUT if max_rows >= FEWEST_GROUP_ROWS else None
    return transaction.append(OPINION_FACT, opinions_df, layout)


def cluster_opinions(warehouse: Warehouse) -> int:
    """Compact and cluster the whole fact table for lookups, and return its row count.

    Small and externally written parts are included.
    """
    with star_change(warehouse) as transaction:
        return transaction.compact(OPINION_FACT, OPINION_LAYOUT)


def open_opinion_star(transaction: Transaction, options: LoadOptions) -> None:
    """Create missing tables and calendar dates, and fail if a dimension has duplicate keys."""
    transaction.create(*OPINION_STAR)
    require_unique_keys(transaction, DIMENSIONS, options.allow_repeated_channels)
    fill_calendar(transaction, options.years)


@temporary_copies()
def append_opinions(warehouse: Warehouse, feed: DataFrame, options: LoadOptions) -> int:
    """Append a persisted feed's valid opinions, without deduplication, and return their count.

    Ids are assigned consecutively after the fact table's maximum id, ordered by `opinion_no`.
    """
    with star_change(warehouse) as transaction:
        calendar_df = transaction.read(DIM_DATE).union(
            find_missing_days(transaction, options.years)
        )
        # Redelivered rows are identical; break ties by scan position so they can span range partitions.
        indexed_df = feed.selectExpr("*", "monotonically_increasing_id() AS copy_no")
        snapshot = transaction.snapshot()

        def validate_and_assign_ids() -> DataFrame:
            validated_df = validate_opinions(
                indexed_df, snapshot, calendar_df, in_place=True
            )
            order_by = [F.expr("reason IS NOT NULL"), "opinion_no", "copy_no"]
            return number_rows(
                validated_df, order_by, "id", snapshot.highest_id(OPINION_FACT)
            )

        jobs = [
            partial(open_opinion_star, transaction, options),
            validate_and_assign_ids,
            feed.count,
        ]
        _, numbered_df, n_received = run_concurrently(warehouse.spark, jobs)
        valid_df = with_audit_times(filter_valid(numbered_df), options.run_at)
        validation_results_df = verdicts(
            numbered_df.drop("id", "copy_no"), OPINION_FACT.name
        )
        n_appended, n_rejected = run_concurrently(
            warehouse.spark,
            [
                lambda: store_opinions(transaction, valid_df, n_received),
                lambda: commit_to_quarantine(
                    warehouse, validation_results_df, "load", options.run_at
                ),
            ],
        )
        abort_if_strict(n_rejected, options)
    log.info("Appended %d opinions and quarantined %d", n_appended, n_rejected)
    return n_appended
