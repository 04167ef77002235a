"""Load the sales fact table: one row per order line, with the order's customer and date."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import date_key_from_text
from starmart.operators.constraints import (
    Rule,
    filter_valid,
    all_narrowed,
    foreign_key,
    not_null,
    validate,
)
from starmart.operators.merge import anti_join, union_all
from starmart.operators.ordering import SAMPLES_PER_RANGE, KeyRanges
from starmart.operators.outline import TableProfile
from starmart.plans.dimensions import fill_calendar, read_calendar, with_audit_times
from starmart.plans.extraction import extract_all
from starmart.plans.options import LoadAborted, LoadOptions, abort_if_strict
from starmart.plans.quarantine import (
    QUARANTINED_LINE_PARTITIONS,
    IS_QUARANTINED_LINE,
    build_quarantine_entries,
    renew,
    commit_to_quarantine,
    verdicts,
)
from starmart.plans.staging import merge_by_source_priority
from starmart.plans.summary import star_change
from starmart.plans.unique_keys import require_unique_keys
from starmart.session import run_concurrently, estimate_task_count
from starmart.sources.base import ARRIVAL_COLUMN, LINES, ORDERS, Entity, Source
from starmart.storage.clustering import SAMPLE_ROWS, Clustering
from starmart.storage.layout import SALES_LAYOUT, Layout
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Snapshot, Transaction, Warehouse
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    QUARANTINE,
    SALES_DIMENSIONS,
    SALES_FACT,
    SALES_STAR,
    Table,
)

# Orders whose stale fact rows a merge retained only because all their new lines are quarantined.
SUPERSEDED_ORDERS = Table("pedidos_sustituidos", "id_pedido bigint", ("id_pedido",))

# Maps each foreign key of the fact table to a DataFrame of valid `id` values.
KnownIds = Mapping[str, DataFrame]


class _LineStats(NamedTuple):
    """Rejected lines and valid row counts per key range, collected in a single pass."""

    offenders: DataFrame
    n_offenders: int
    sizes: dict[int, int]


def read_known_ids(snapshot: Snapshot) -> KnownIds:
    return {
        "producto_id": snapshot.read(DIM_PRODUCT).select("id"),
        "cliente_id": snapshot.read(DIM_CUSTOMER).select("id"),
        "fecha_id": read_calendar(snapshot).select("id"),
    }


def order_rules(known: KnownIds) -> list[Rule]:
    """Return the validation rules for the fact table's order-level columns."""
    return [
        not_null("cliente_id"),
        foreign_key("cliente_id", known["cliente_id"]),
        not_null("fecha_id"),
        foreign_key("fecha_id", known["fecha_id"]),
    ]


def line_rules(known: KnownIds) -> list[Rule]:
    """Return the validation rules for the fact table's line-level columns."""
    return [
        not_null("producto_id"),
        foreign_key("producto_id", known["producto_id"]),
        not_null("cantidad"),
        not_null("monto_total"),
    ]


def match_lines(
    orders: DataFrame,
    lines: DataFrame,
    known: KnownIds,
    outlines: Sequence[TableProfile] | None = None,
) -> DataFrame:
    """Join lines to their orders and validate them against the dimension ids.

    The result has the fact columns and a `reason` for each invalid line. The inner join drops
    orphan lines and orders without lines. Order status is ignored, and amounts are copied, never
    recomputed. Only distinct keys are joined to the dimensions, so validation shuffles no lines.
    If given, `outlines` (the order and line profiles) supplies those keys.
    """
    fact_orders = _to_fact_order_columns(orders)
    fact_lines = _to_fact_line_columns(lines)
    order_keys, line_keys = (
        [profile.values for profile in outlines]
        if outlines
        else (fact_orders, fact_lines)
    )
    checks = [
        partial(all_narrowed, order_rules(known), order_keys),
        partial(all_narrowed, line_rules(known), line_keys),
    ]
    narrowed_order_rules, narrowed_line_rules = run_concurrently(
        lines.sparkSession, checks
    )
    return validate(
        fact_lines.join(validate(fact_orders, narrowed_order_rules), "id_pedido"),
        narrowed_line_rules,
    )


def refresh_sales(
    transaction: Transaction,
    orders: DataFrame,
    lines: DataFrame,
    known: KnownIds,
    options: LoadOptions,
    row_counts: Mapping[Entity, int] | None = None,
) -> int:
    """Overwrite the fact table and the quarantined lines, and return the rejected line count.

    Rows are loaded directly from the stored orders and lines in a single write. If a strict load
    has invalid lines, this only quarantines them and the caller must abort. The inputs are scanned
    for profiling, line statistics and the write, plus a count if `row_counts` is omitted.
    """
    order_profile, line_profile = _profile_inputs(orders, lines, options, row_counts)
    key_sample = union_all(
        [order_profile.sample, line_profile.sample.select("producto_id")]
    )
    steps = [
        partial(match_lines, orders, lines, known, (order_profile, line_profile)),
        partial(_compute_id_ranges, line_profile.sample, options, line_profile.n_rows),
        partial(
            Clustering.fit,
            SALES_LAYOUT,
            key_sample,
            order_profile.n_rows + line_profile.n_rows,
        ),
    ]
    validated_df, ranges, clustering = run_concurrently(transaction.spark, steps)
    get_stats = cache(partial(_collect_line_stats, validated_df, ranges))
    if options.strict and get_stats().n_offenders:
        return commit_to_quarantine(
            transaction.warehouse, get_stats().offenders, "aborted load", options.run_at
        )
    # A single range starts at id 1 regardless of size, so the write need not wait for the stats.
    sales = ranges.number(
        filter_valid(validated_df),
        get_stats().sizes if ranges.count > 1 else {},
        "id",
        0,
    )
    fact_df = with_audit_times(sales, options.run_at)

    def write_quarantine() -> None:
        renew(
            transaction,
            QUARANTINED_LINE_PARTITIONS,
            build_quarantine_entries(get_stats().offenders, "load", options.run_at),
        )

    write_fact = partial(
        transaction.replace, SALES_FACT, fact_df, SALES_LAYOUT, clustering
    )
    n_written, _ = run_concurrently(transaction.spark, [write_fact, write_quarantine])
    if (
        not sum(get_stats().sizes.values())
        == n_written
        == transaction.highest_id(SALES_FACT)
    ):
        raise LoadAborted(
            "The orders or lines changed between counting and numbering them"
        )
    if transaction.has(SUPERSEDED_ORDERS):
        transaction.truncate(SUPERSEDED_ORDERS)
    return get_stats().n_offenders


def cluster_sales(warehouse: Warehouse) -> int:
    """Rewrite an imported fact table in the standard layout for lookups; return its row count."""
    with star_change(warehouse) as transaction:
        return transaction.compact(SALES_FACT, SALES_LAYOUT)


@temporary_copies()
def merge_sources(
    warehouse: Warehouse, sources: Sequence[Source], options: LoadOptions
) -> None:
    """Extract from the sources and run `merge_orders`. Staging keeps the last full extraction."""
    require_unique_keys(warehouse, SALES_DIMENSIONS)
    batches = extract_all(warehouse, sources, options, [ORDERS, LINES])
    batches_by_entity = {
        e: [b for b in batches if b.has_records(e)] for e in (ORDERS, LINES)
    }
    if all(batches_by_entity.values()):
        merged_dfs = (
            merge_by_source_priority(e, entity_batches).drop("fuente")
            for e, entity_batches in batches_by_entity.items()
        )
        materialized_dfs = run_concurrently(
            warehouse.spark, [partial(materialize, df) for df in merged_dfs]
        )
        merge_orders(warehouse, *materialized_dfs, options)


@temporary_copies()
def merge_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    lines: DataFrame,
    options: LoadOptions,
    layout: Layout = SALES_LAYOUT,
) -> int:
    """Upsert each order that has a valid new line, replacing all of its fact rows.

    Other orders are unchanged, and only the affected partitions are read and written. Returns the
    maximum id before the merge; new rows are numbered after it.
    """
    require_unique_keys(warehouse, SALES_DIMENSIONS)
    with star_change(warehouse) as transaction:
        transaction.create(*SALES_STAR)
        fill_calendar(transaction, options.years)
        previous_max_id = transaction.highest_id(SALES_FACT)
        sales, quarantine_df = _validate_batch(
            transaction, orders, lines, options, previous_max_id
        )
        valid_order_ids = sales.select("id_pedido")
        quarantined_order_ids = with_line_values(quarantine_df).select("id_pedido")
        retained_quarantine_df = anti_join(
            read_quarantined_lines(transaction),
            valid_order_ids.union(quarantined_order_ids),
            ["id_pedido"],
        )
        quarantine_df = retained_quarantine_df.select(*QUARANTINE.columns).unionByName(
            quarantine_df
        )
        restated_ids = transaction.read(SUPERSEDED_ORDERS).union(quarantined_order_ids)
        superseded_ids = anti_join(
            restated_ids, valid_order_ids, ["id_pedido"]
        ).distinct()
        steps = [
            partial(_replace_orders, transaction, sales, layout),
            partial(renew, transaction, QUARANTINED_LINE_PARTITIONS, quarantine_df),
            partial(transaction.replace, SUPERSEDED_ORDERS, superseded_ids),
        ]
        run_concurrently(warehouse.spark, steps)
    return previous_max_id


def read_quarantined_lines(snapshot: Snapshot) -> DataFrame:
    """Return quarantine entries for lines not yet in the fact table, with their parsed values."""
    return with_line_values(
        snapshot.read(QUARANTINE, QUARANTINED_LINE_PARTITIONS).filter(
            IS_QUARANTINED_LINE
        )
    )


def with_line_values(quarantine_df: DataFrame) -> DataFrame:
    """Add the fact columns parsed from each JSON record; its date key may be far out of range."""
    types = {column: SALES_FACT.types[column] for column in SALES_FACT.required}
    ddl = ", ".join(
        f"{column} {dtype}"
        for column, dtype in (types | {"fecha_id": "bigint"}).items()
    )
    return quarantine_df.select("*", F.inline(F.array(F.from_json("record", ddl))))


def _to_fact_order_columns(orders: DataFrame) -> DataFrame:
    date_key = date_key_from_text("fecha").alias("fecha_id")
    return orders.select("id_pedido", F.expr("id_cliente AS cliente_id"), date_key)


def _to_fact_line_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("id_producto", "producto_id")


def _replace_orders(transaction: Transaction, sales: DataFrame, layout: Layout) -> None:
    affected_partitions = layout.touched_by(sales)
    existing_df = transaction.read(SALES_FACT, affected_partitions)
    clustering = (
        Clustering.fit(layout, existing_df.union(sales))
        if layout.clustered_by
        else None
    )
    merged_df = anti_join(existing_df, sales, ["id_pedido"]).unionByName(sales)
    transaction.replace_partitions(
        SALES_FACT, affected_partitions, merged_df, clustering
    )


def _validate_batch(
    transaction: Transaction,
    orders: DataFrame,
    lines: DataFrame,
    options: LoadOptions,
    id_offset: int,
) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as materialized fact rows and rejected lines as quarantine entries."""
    join_and_validate = partial(match_lines, orders, lines, read_known_ids(transaction))
    validated_df, ranges = run_concurrently(
        transaction.spark,
        [join_and_validate, partial(_compute_id_ranges, lines, options)],
    )
    stats = _collect_line_stats(validated_df, ranges)
    if options.strict and stats.n_offenders:
        commit_to_quarantine(
            transaction.warehouse, stats.offenders, "aborted load", options.run_at
        )
    abort_if_strict(stats.n_offenders, options)
    sales = ranges.number(filter_valid(validated_df), stats.sizes, "id", id_offset)
    fact_df = with_audit_times(sales, options.run_at).select(*SALES_FACT.columns)
    return materialize(fact_df, "sales"), build_quarantine_entries(
        stats.offenders, "load", options.run_at
    )


def _profile_inputs(
    orders: DataFrame,
    lines: DataFrame,
    options: LoadOptions,
    row_counts: Mapping[Entity, int] | None,
) -> list[TableProfile]:
    """Profile the orders and lines, with samples large enough for id ranges and clustering."""
    spark = lines.sparkSession
    if row_counts:
        n_orders = row_counts[ORDERS]
        n_lines = row_counts[LINES]
    else:
        n_orders, n_lines = run_concurrently(spark, [orders.count, lines.count])
    sample_size = max(
        SAMPLE_ROWS,
        SAMPLES_PER_RANGE * estimate_task_count(spark, n_lines, options.rows_per_task),
    )
    line_keys = _to_fact_line_columns(lines).select(_id_sort_key(lines))
    steps = [
        partial(
            TableProfile.of,
            _to_fact_order_columns(orders),
            ["cliente_id", "fecha_id"],
            n_orders,
            SAMPLE_ROWS,
        ),
        partial(TableProfile.of, line_keys, ["producto_id"], n_lines, sample_size),
    ]
    return run_concurrently(spark, steps)


def _id_sort_key(lines: DataFrame) -> list[str]:
    """Return the sort columns for assigning ids: order, product, then arrival as a tiebreaker."""
    return [
        "id_pedido",
        "producto_id",
        *[ARRIVAL_COLUMN] * (ARRIVAL_COLUMN in lines.columns),
    ]


def _compute_id_ranges(
    lines: DataFrame, options: LoadOptions, sample_of: int | None = None
) -> KeyRanges:
    return KeyRanges.cut(
        _to_fact_line_columns(lines),
        _id_sort_key(lines),
        options.rows_per_task,
        sample_of,
    )


def _collect_line_stats(checked: DataFrame, ranges: KeyRanges) -> _LineStats:
    observation = Observation()
    counts_df = (
        verdicts(checked, SALES_FACT.name, f"{ranges.sql} AS range_no")
        .groupBy(
            "range_no",
            "entity",
            "reason",
            F.expr("nvl2(reason, record, NULL) AS record"),
        )
        .count()
        .observe(
            observation,
            F.expr("coalesce(sum(nvl2(reason, count, 0)), 0) AS n_offenders"),
            F.expr(
                "to_json(collect_list(nvl2(reason, NULL, array(range_no, count)))) AS sizes"
            ),
        )
    )
    explode_expr = (
        "explode(array_repeat(record, int(nvl2(reason, count, 0)))) AS record"
    )
    rejected_df = materialize(counts_df, "census").selectExpr(
        "entity", "reason", explode_expr
    )
    return _LineStats(
        rejected_df,
        observation.get["n_offenders"],
        dict(json.loads(observation.get["sizes"])),
    )
