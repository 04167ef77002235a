"""Preview the impact of a full refresh on monthly revenue without publishing any changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import look_up
from starmart.plans.etl import run_etl
from starmart.plans.options import LoadOptions
from starmart.sources.base import Source
from starmart.storage.folder import shallow_clone
from starmart.storage.warehouse import Snapshot
from starmart.tables import DIM_DATE, SALES_FACT


def preview_refresh(
    snapshot: Snapshot, sources: Sequence[Source], options: LoadOptions
) -> DataFrame:
    """Run the main ETL on a shallow clone and compare its sales fact table with the snapshot's."""
    clone = shallow_clone(snapshot)
    run_etl(clone, sources, options)
    return build_revenue_bridge(
        snapshot.read(SALES_FACT), clone.read(SALES_FACT), clone.read(DIM_DATE)
    )


def build_revenue_bridge(
    before_df: DataFrame, after_df: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare monthly revenue, attributing the change to dropped, added and restated orders.

    Orders are classified across all months, so one that moves to another month is restated in both.
    Lines with no match in the date dimension are grouped under a null month. The window runs after
    aggregation, on one row per order and month.
    """
    lines = before_df.withColumn("is_new", F.lit(False)).union(
        after_df.withColumn("is_new", F.lit(True))
    )

    def build_sum_expr(amount_expr: str, alias: str) -> str:
        return f"coalesce(sum({amount_expr}), 0)::decimal(38,4) AS {alias}"

    agg_exprs = [
        build_sum_expr("old_revenue", "revenue_before"),
        build_sum_expr("new_revenue", "revenue_after"),
        "count_if(NOT stays) AS orders_dropped",
        build_sum_expr("if(stays, 0, old_revenue)", "revenue_dropped"),
        "count_if(NOT existed) AS orders_added",
        build_sum_expr("if(existed, 0, new_revenue)", "revenue_added"),
        build_sum_expr(
            "if(existed AND stays, new_revenue - old_revenue, 0)", "revenue_restated"
        ),
    ]
    return (
        look_up(
            lines,
            "fecha_id",
            dim_date,
            "date_format(fecha, 'yyyy-MM') AS periodo",
            how="left",
        )
        .groupBy("id_pedido", "periodo")
        .agg(
            F.expr("any(NOT is_new) AS has_old"),
            F.expr("any(is_new) AS has_new"),
            F.expr("sum(if(is_new, 0, monto_total)) AS old_revenue"),
            F.expr("sum(if(is_new, monto_total, 0)) AS new_revenue"),
        )
        .selectExpr(
            "*",
            "any(has_old) OVER (PARTITION BY id_pedido) AS existed",
            "any(has_new) OVER (PARTITION BY id_pedido) AS stays",
        )
        .groupBy("periodo")
        .agg(*map(F.expr, agg_exprs))
    )
