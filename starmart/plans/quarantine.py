"""Store rejected rows in the quarantine table with their rejection reasons.

Most of the table is an append-only log. Two partitions are overwritten to reflect current state:
sales lines still excluded from the committed fact table, and rows rejected by the latest export.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_literal
from starmart.operators.constraints import REASON, filter_rejected
from starmart.sources.base import to_json_sql
from starmart.storage.layout import Layout, Partitions
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.tables import QUARANTINE, SALES_FACT

IS_QUARANTINED_LINE = f"step = 'load' AND entity = '{SALES_FACT.name}'"
_RETENTION_LAYOUT = Layout(
    f"CASE WHEN {IS_QUARANTINED_LINE} THEN 1 WHEN step = 'export' THEN 2 ELSE 0 END"
)
QUARANTINED_LINE_PARTITIONS = Partitions(_RETENTION_LAYOUT, frozenset([1]))
EXPORT_REJECT_PARTITIONS = Partitions(_RETENTION_LAYOUT, frozenset([2]))


def verdicts(df: DataFrame, entity: str, *extra_columns: str) -> DataFrame:
    """Project validated rows of any schema to (entity, reason, record) plus `extra_columns`."""
    columns = [column for column in df.columns if column != REASON]
    record_expr = (
        "record"
        if "record" in columns
        else to_json_sql(f"struct({', '.join(columns)})")
    )
    return df.selectExpr(
        f"'{entity}' AS entity", REASON, f"{record_expr} AS record", *extra_columns
    )


def build_quarantine_entries(
    validated_df: DataFrame, step: str, run_at: datetime
) -> DataFrame:
    """Filter the output of `verdicts` to rejected rows and add the `run_at` and `step` columns."""
    return filter_rejected(validated_df).withColumns(
        {"run_at": utc_literal(run_at), "step": F.lit(step)}
    )


def renew(transaction: Transaction, kind: Partitions, current: DataFrame) -> None:
    """Overwrite the quarantine entries in the `kind` partitions with `current`.

    `kind` is `QUARANTINED_LINE_PARTITIONS` or `EXPORT_REJECT_PARTITIONS`, and `current` holds rows
    from `build_quarantine_entries`.
    """
    unchanged_df = transaction.read(QUARANTINE, kind).filter(
        ~F.expr(kind.layout.sql).isin(*kind.numbers)
    )
    transaction.replace_partitions(QUARANTINE, kind, unchanged_df.unionByName(current))


def add_to_quarantine(
    transaction: Transaction, validated_df: DataFrame, step: str, run_at: datetime
) -> int:
    """Append the rejected rows from `verdicts` to the quarantine table and return their count."""
    return transaction.append(
        QUARANTINE,
        build_quarantine_entries(validated_df, step, run_at),
        _RETENTION_LAYOUT,
    )


def commit_to_quarantine(
    warehouse: Warehouse, validated_df: DataFrame, step: str, run_at: datetime
) -> int:
    """Run `add_to_quarantine` in its own transaction, so the rows persist if the load aborts."""
    with warehouse.transaction() as transaction:
        return add_to_quarantine(transaction, validated_df, step, run_at)
