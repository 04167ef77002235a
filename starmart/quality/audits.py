"""Audits of silent load behavior: overwritten values, dropped lines and unvalidated amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import words
from starmart.operators.joins import splittable_join
from starmart.operators.merge import union_all
from starmart.sources.base import ARRIVAL_COLUMN


def find_overwritten_values(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the key, `columna`, `old_value` and `new_value` for each changed value.

    Compares the non-key columns of `new_df` and reports values as strings. Unmatched keys are ignored.
    """
    value_columns = [column for column in new_df.columns if column not in key]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*key, f"struct({', '.join(value_columns)}) AS {alias}")

    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in value_columns
    )
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), list(key))
        .filter("old != new")
        .selectExpr(
            *key,
            f"stack({len(value_columns)}, {stack_args}) AS (columna, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find labels that differ from a more common one only in case, accents, spacing or punctuation.

    Reports compare labels exactly, so each variant takes `n_rows` rows out of its `usual` group.
    """
    label_counts = (
        df.groupBy(F.expr(f"{column} AS label"))
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("words", words("label"))
        .filter("size(words) > 0")
    )
    canonical_labels = label_counts.groupBy("words").agg(
        F.expr("min(struct(-n_rows, label)).label AS usual")
    )
    variants = splittable_join(label_counts, canonical_labels, ["words"]).filter(
        "label != usual"
    )
    return variants.selectExpr(f"'{column}' AS columna", "label", "usual", "n_rows")


def find_unmatched_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find order ids present only in `orders` or only in `lines`, with their line totals.

    Both inputs go through a single aggregation, so `orders` may contain duplicate ids.
    """
    combined_df = union_all(
        [
            orders.selectExpr("id_pedido", "true AS is_order"),
            lines.selectExpr(
                "id_pedido", "false AS is_order", "cantidad", "monto_total"
            ),
        ]
    )
    return (
        combined_df.groupBy("id_pedido")
        .agg(
            F.expr("any(is_order) AS has_order"),
            F.expr("count_if(NOT is_order) AS n_lines"),
            F.expr("coalesce(sum(cantidad), 0) AS cantidad"),
            F.expr("coalesce(sum(monto_total), 0)::decimal(38,4) AS monto_total"),
        )
        .filter("NOT has_order OR n_lines = 0")
        .selectExpr(
            "id_pedido",
            "if(has_order, 'order_without_lines', 'lines_without_order') AS finding",
            "n_lines",
            "cantidad",
            "monto_total",
        )
    )


def summarize_duplicate_lines(lines: DataFrame) -> DataFrame:
    """For each product with duplicate lines, total all its lines and just the latest per order."""
    order_totals = lines.groupBy("id_producto", "id_pedido").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("sum(cantidad) AS units"),
        F.expr("sum(monto_total) AS revenue"),
        F.expr(f"max_by(cantidad, {ARRIVAL_COLUMN}) AS last_units"),
        F.expr(f"max_by(monto_total, {ARRIVAL_COLUMN}) AS last_revenue"),
    )
    return (
        order_totals.groupBy("id_producto")
        .agg(
            F.expr("sum(n_lines) AS lines_all"),
            F.expr("sum(units) AS units_all"),
            F.expr("double(sum(revenue)) AS revenue_all"),
            F.expr("count(*) AS lines_last"),
            F.expr("sum(last_units) AS units_last"),
            F.expr("double(sum(last_revenue)) AS revenue_last"),
        )
        .filter("lines_all > lines_last")
    )


def compare_amounts_to_list_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare loaded amounts with list price times quantity for each product that has a price."""
    prices = products.filter("precio IS NOT NULL").selectExpr(
        "id AS producto_id", "precio"
    )
    return (
        splittable_join(sales, prices, ["producto_id"])
        .selectExpr("producto_id", "monto_total", "precio * cantidad AS list_amount")
        .groupBy("producto_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(monto_total < list_amount) AS n_below"),
            F.expr("count_if(monto_total > list_amount) AS n_above"),
            F.expr("double(sum(monto_total)) AS revenue"),
            F.expr("double(sum(list_amount)) AS list_revenue"),
            F.expr("double(sum(monto_total) - sum(list_amount)) AS gap"),
        )
    )


def reconcile(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Return mismatches between the fact table and a source's lines, for orders present in both."""
    fact_df = sales.selectExpr("id_pedido", "producto_id", "cantidad", "monto_total")
    source_df = lines.selectExpr(
        "id_pedido",
        "id_producto AS producto_id",
        "cantidad AS quantity",
        "monto_total AS amount",
    )
    combined_df = union_all([fact_df, source_df])
    shared_orders = (
        combined_df.groupBy("id_pedido")
        .agg(F.expr("count(cantidad) > 0 AND count(quantity) > 0 AS is_shared"))
        .filter("is_shared")
    )
    return (
        splittable_join(combined_df, shared_orders, ["id_pedido"], "left_semi")
        .groupBy("id_pedido", "producto_id")
        .agg(
            F.expr("sum(cantidad) AS fact_cantidad"),
            F.expr("max(quantity) AS source_cantidad"),
            F.expr("sum(monto_total)::decimal(38,4) AS fact_monto"),
            F.expr("max(amount) AS source_monto"),
        )
        .filter(
            "NOT (fact_cantidad <=> source_cantidad AND fact_monto <=> source_monto)"
        )
        .selectExpr(
            "id_pedido",
            "producto_id",
            """CASE WHEN fact_cantidad IS NULL THEN 'missing_in_fact'
                    WHEN source_cantidad IS NULL THEN 'missing_in_source'
                    ELSE 'different' END AS finding""",
            "* EXCEPT (id_pedido, producto_id)",
        )
    )
