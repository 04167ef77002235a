"""Reprocess quarantined sales lines once their missing products, customers or dates are loaded."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import filter_valid, filter_rejected, validate
from starmart.operators.merge import anti_join
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import fill_calendar, with_audit_times
from starmart.plans.options import LoadOptions
from starmart.plans.quarantine import QUARANTINED_LINE_PARTITIONS, renew
from starmart.plans.sales_fact import (
    SUPERSEDED_ORDERS,
    read_quarantined_lines,
    read_known_ids,
    line_rules,
    order_rules,
)
from starmart.plans.summary import star_change
from starmart.plans.unique_keys import require_unique_keys
from starmart.storage.layout import SALES_LAYOUT
from starmart.storage.scratch import temporary_copies
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.tables import QUARANTINE, SALES_DIMENSIONS, SALES_FACT

log = logging.getLogger(__name__)


class ReplayReport(NamedTuple):
    released: int
    left: int


@temporary_copies()
def replay_quarantine(warehouse: Warehouse, options: LoadOptions) -> ReplayReport:
    """Revalidate quarantined lines, unmodified, against the stored dimensions and calendar.

    Valid lines are appended to the fact table and removed from quarantine in one transaction. The
    rest stay quarantined with an updated reason. The replay is idempotent and reads no sources.
    """
    require_unique_keys(warehouse, SALES_DIMENSIONS)
    with star_change(warehouse) as transaction:
        fill_calendar(transaction, options.years)
        known_ids = read_known_ids(transaction)
        rules = [*order_rules(known_ids), *line_rules(known_ids)]
        validated_df = validate(
            read_quarantined_lines(transaction).drop("reason"), rules
        )
        sort_keys = [F.expr("reason IS NOT NULL"), "id_pedido", "producto_id", "record"]
        numbered_df = number_rows(
            validated_df, sort_keys, "id", transaction.highest_id(SALES_FACT)
        )
        released_df = filter_valid(numbered_df)
        rejected_df = filter_rejected(numbered_df).select(*QUARANTINE.columns)
        _drop_restated_rows(transaction, released_df)
        sales = with_audit_times(released_df, options.run_at)
        report = ReplayReport(
            transaction.append(SALES_FACT, sales, SALES_LAYOUT), rejected_df.count()
        )
        renew(transaction, QUARANTINED_LINE_PARTITIONS, rejected_df)
    log.info("Released %d lines and left %d in the quarantine", *report)
    return report


def _drop_restated_rows(transaction: Transaction, released_df: DataFrame) -> None:
    """Delete released orders' stale rows, which a merge kept while all new lines were quarantined."""
    if transaction.is_empty(SUPERSEDED_ORDERS):
        return
    superseded_ids = transaction.read(SUPERSEDED_ORDERS)
    restated_ids = superseded_ids.join(released_df, "id_pedido", "left_semi")
    affected_partitions = SALES_LAYOUT.touched_by(restated_ids)
    if affected_partitions.numbers:
        unchanged_df = anti_join(
            transaction.read(SALES_FACT, affected_partitions),
            restated_ids,
            ["id_pedido"],
        )
        transaction.replace_partitions(SALES_FACT, affected_partitions, unchanged_df)
        transaction.replace(
            SUPERSEDED_ORDERS, anti_join(superseded_ids, released_df, ["id_pedido"])
        )
