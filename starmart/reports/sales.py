"""Sales metrics and rankings.

Order lines are pre-aggregated by join key before joining a dimension, so best sellers and walk-in
customers do not cause join skew. Monetary amounts are summed as decimals, so results do not depend
on partitioning. Rankings break ties by label, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR_YEARS,
    Years,
    date_from_key,
    is_calendar_day,
    month_label,
    month_number,
    period_label,
)
from starmart.functions.numbers import rounded_ratio
from starmart.operators.joins import look_up
from starmart.operators.ordering import number_rows, top_k, top_k_per_group
from starmart.storage.scratch import materialize

TREND_YEARS = Years(2023, 2026)


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions for `n_lines`, `units` and decimal `revenue`."""
    return [
        F.expr("count(*) AS n_lines"),
        F.expr("sum(cantidad) AS units"),
        F.expr("sum(monto_total) AS revenue"),
    ]


def aggregate_sales_by(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(*line_aggregates())


def filter_calendar_days(facts: DataFrame, years: Years = CALENDAR_YEARS) -> DataFrame:
    """Filter fact rows to valid dates within `years` and add the `month` number."""
    valid_facts = facts.filter(is_calendar_day("fecha_id", years))
    return valid_facts.withColumn("month", month_number("fecha_id"))


def join_calendar(facts: DataFrame, days: DataFrame | Years) -> DataFrame:
    """Filter fact rows to the dates in a date dimension or year range and add `fecha`."""
    if isinstance(days, DataFrame):
        return look_up(facts, "fecha_id", days, "fecha")
    valid_facts = facts.filter(is_calendar_day("fecha_id", days))
    return valid_facts.withColumn("fecha", date_from_key("fecha_id", days))


def exact_kpis(sales: DataFrame) -> DataFrame:
    """Compute order count, units and decimal revenue (total, in millions and per order)."""
    totals = sales.agg(
        F.expr("count(DISTINCT id_pedido) AS total_pedidos"),
        F.expr("sum(cantidad) AS total_cantidad"),
        F.expr("sum(monto_total) AS total_monto"),
    )
    return with_kpi_ratios(totals)


def with_kpi_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "monto_millones": rounded_ratio("total_monto", "1000000", 2),
            "ticket_promedio": rounded_ratio("total_monto", "total_pedidos", 2),
        }
    )


def monthly_units(
    sales: DataFrame, years: Years = TREND_YEARS, months: int = 18
) -> DataFrame:
    """Return units sold per month for the first `months` months that have sales."""
    first_months = top_k(
        aggregate_sales_by(filter_calendar_days(sales, years), "month"),
        ["month"],
        months,
    )
    return first_months.select(
        "posicion",
        period_label("month").alias("periodo"),
        month_label("month").alias("etiqueta"),
        F.expr("units AS cant"),
    )


def top_countries(sales: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customer countries by units sold."""
    return rank_countries(aggregate_sales_by(sales, "cliente_id"), customers, k)


def rank_countries(
    per_customer: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Compute `top_countries` from `units` pre-aggregated by customer."""
    with_country = look_up(per_customer, "cliente_id", customers, "pais")
    units_by_country = with_country.groupBy("pais").agg(F.expr("sum(units) AS cant"))
    return top_k(units_by_country, [F.desc("cant"), "pais"], k)


def product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `line_aggregates` per product and add name and category, dropping unmatched rows."""
    return look_up(
        aggregate_sales_by(sales, "producto_id"),
        "producto_id",
        products,
        "nombre",
        "categoria",
    )


def category_revenue(per_product: DataFrame) -> DataFrame:
    """Rank categories by descending revenue, given the output of `product_totals`."""
    revenue_by_category = per_product.groupBy("categoria").agg(
        F.expr("sum(revenue) AS total")
    )
    ranked = number_rows(
        revenue_by_category, [F.desc("total"), "categoria"], "posicion"
    )
    return ranked.selectExpr("int(posicion) AS posicion", "categoria", "total")


def top_product_names(per_product: DataFrame, k: int = 15) -> DataFrame:
    """Group the output of `product_totals` by product name and return the top `k` by units."""
    units_by_name = per_product.groupBy("nombre").agg(F.expr("sum(units) AS cant"))
    return top_k(units_by_name, [F.desc("cant"), "nombre"], k)


def top_products(sales: DataFrame, products: DataFrame, k: int = 12) -> DataFrame:
    """Return the top `k` products by revenue rounded to cents, grouping by ID rather than name."""
    totals = product_totals(sales, products).selectExpr(
        "producto_id",
        "nombre AS producto",
        "n_lines AS total_lineas",
        "units AS unidades_vendidas",
        "round(revenue, 2) AS ingresos_totales",
    )
    return top_k(totals, [F.desc("ingresos_totales"), "producto_id"], k)


def top_products_in_each_country(
    sales: DataFrame, products: DataFrame, customers: DataFrame, k: int = 12
) -> DataFrame:
    """Return the top `k` products by revenue for each customer country."""
    totals = aggregate_sales_by(
        look_up(sales, "cliente_id", customers, "pais"), "pais", "producto_id"
    )
    with_product = look_up(totals, "producto_id", products, "nombre AS producto")
    ranked = top_k_per_group(
        with_product, ["pais"], [F.desc("revenue"), "producto_id"], k
    )
    return ranked.selectExpr(
        "pais", "posicion", "producto_id", "producto", "units", "revenue"
    )


def flat_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    days: DataFrame | Years = CALENDAR_YEARS,
) -> DataFrame:
    """Denormalize order lines with product name, customer name and date."""
    return join_sales_dimensions(sales, products, customers, days).selectExpr(
        "id", "id_pedido", "producto", "cliente", "fecha", "cantidad", "monto_total"
    )


def join_sales_dimensions(
    sales: DataFrame, products: DataFrame, customers: DataFrame, days: DataFrame | Years
) -> DataFrame:
    """Add `producto`, `cliente` and `fecha`, keeping only rows that match all three dimensions."""
    with_customer = look_up(
        join_calendar(sales, days),
        "cliente_id",
        customers,
        "nombre_completo AS cliente",
    )
    return look_up(with_customer, "producto_id", products, "nombre AS producto")


def revenue_by_status(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate orders, lines and revenue by order status, which the fact table does not store."""
    per_status = materialize(
        orders.join(aggregate_sales_by(lines, "id_pedido"), "id_pedido", "left")
        .groupBy("estado")
        .agg(
            F.expr("count(*) AS n_orders"),
            *(
                F.expr(f"coalesce(sum({c}), 0) AS {c}")
                for c in ("n_lines", "units", "revenue")
            ),
        ),
        "statuses",
    )
    total_revenue = per_status.agg(F.expr("double(sum(revenue))")).scalar()
    return per_status.withColumn(
        "revenue_share", F.try_divide(F.expr("double(revenue)"), total_revenue)
    )


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, as charting tools expect."""
    return report.selectExpr(
        *(
            f"double({c}) AS {c}" if dtype.startswith("decimal") else c
            for c, dtype in report.dtypes
        )
    )
