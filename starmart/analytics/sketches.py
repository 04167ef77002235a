"""Approximate aggregates from bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years, period_label
from starmart.operators.joins import look_up
from starmart.reports.sales import filter_calendar_days, aggregate_sales_by
from starmart.storage.warehouse import Warehouse
from starmart.tables import DIM_CUSTOMER, SALES_FACT, Table

BUYER_SKETCHES = Table(
    "buyer_sketches",
    "pais string, periodo string, n_lines bigint, orders binary, customers binary",
    ("pais", "periodo"),
)

# 2^14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 2_000
_MAX_TRACKED_PRODUCTS = 5_000
_MERGE_BUCKETS = 256


def store_buyer_sketches(warehouse: Warehouse, years: Years = CALENDAR_YEARS) -> None:
    """Store mergeable HyperLogLog sketches of orders and buyers per country and month."""
    snapshot = warehouse.snapshot()
    sales = filter_calendar_days(snapshot.read(SALES_FACT), years)
    sketches = (
        look_up(sales, "cliente_id", snapshot.read(DIM_CUSTOMER), "pais")
        .groupBy("month", "pais")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr(f"hll_sketch_agg(id_pedido, {_HLL_BITS}) AS orders"),
            F.expr(f"hll_sketch_agg(cliente_id, {_HLL_BITS}) AS customers"),
        )
        .withColumn("periodo", period_label("month"))
    )
    with warehouse.transaction() as transaction:
        transaction.replace(BUYER_SKETCHES, sketches)


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per country for each month, each year and 'all'."""
    rollup_periods = F.expr("explode(array(periodo, left(periodo, 4), 'all'))")
    return _merge_sketches(
        sketches.withColumn("periodo", rollup_periods), "pais", "periodo"
    )


def estimate_buyers_between(
    sketches: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Estimate distinct orders and buyers per country over an inclusive 'YYYY-MM' month range."""
    return _merge_sketches(
        sketches.filter(F.col("periodo").between(start_month, end_month)), "pais"
    )


def estimate_order_value_quantiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per country, with at most 0.05% rank error."""
    orders = aggregate_sales_by(
        look_up(sales, "cliente_id", customers, "pais"), "id_pedido", "pais"
    )
    quantiles = f"percentile_approx(double(revenue), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        orders.groupBy("pais")
        .agg(F.expr("count(*) AS n_orders"), F.expr(f"{quantiles} AS q"))
        .selectExpr("pais", "n_orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least `min_share` of all lines, in one scan that shuffles only sketches.

    Counts can be overestimated by up to 0.07% of all lines but are never underestimated, so there
    are no false negatives, and false positives occur only within that margin of the threshold.
    """
    # Merge in two stages so that no single task receives every partition's sketch.
    partial_sketches = (
        sales.selectExpr(
            "producto_id", f"spark_partition_id() % {_MERGE_BUCKETS} AS lane"
        )
        .groupBy("lane")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(producto_id, {_MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
            F.expr("count(*) AS n_lines"),
        )
    )
    # Group by a dummy key: Spark cannot combine zero sketches, and an empty fact table has none.
    merged = partial_sketches.groupBy(F.expr("n_lines > 0")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS}) AS sketch"),
        F.expr("sum(n_lines) AS total_lines"),
    )
    estimates = f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_PRODUCTS}))"
    products = merged.selectExpr(
        f"{estimates} AS (producto_id, approx_lines)", "total_lines"
    )
    return products.filter(f"approx_lines >= {min_share} * total_lines")


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )
