"""Sales rollups by date and geography, with exact distinct counts of orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years
from starmart.functions.numbers import share
from starmart.operators.joins import look_up
from starmart.operators.merge import union_all
from starmart.reports.sales import filter_calendar_days, aggregate_sales_by
from starmart.storage.scratch import materialize


def calendar_rollup(sales: DataFrame, years: Years = CALENDAR_YEARS) -> DataFrame:
    """Roll up sales by day, month, quarter and year, with a grand total.

    Each order or customer is counted on the first day it appears in a period. This makes the
    distinct counts additive, so the rollup runs on daily totals instead of replicating every
    order line for each grain.
    """
    calendar_sales = filter_calendar_days(sales, years)
    daily_totals = union_all(
        [
            aggregate_sales_by(calendar_sales, "fecha_id"),
            _count_first_occurrences(calendar_sales, "id_pedido", "new_orders"),
            _count_first_occurrences(calendar_sales, "cliente_id", "new_customers"),
        ]
    ).selectExpr(
        "*",
        "int(fecha_id div 10000) AS anio",
        f"{_quarter_sql('fecha_id')} AS trimestre",
        "int(fecha_id div 100 % 100) AS mes",
    )
    level_expr = "bit_count(grouping_id())"
    return (
        daily_totals.rollup("anio", "trimestre", "mes", "fecha_id")
        .agg(
            F.expr(
                f"array('day', 'month', 'quarter', 'year', 'total')[{level_expr}] AS grain"
            ),
            F.expr("sum(n_lines) AS n_lines"),
            F.expr(f"sum(if(new_up_to >= {level_expr}, new_orders, 0)) AS n_orders"),
            F.expr(
                f"sum(if(new_up_to >= {level_expr}, new_customers, 0)) AS n_customers"
            ),
            F.expr("sum(units) AS units"),
            F.expr("sum(revenue) AS revenue"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def geography_rollup(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up sales by city, country and grand total, with each row's share of parent revenue.

    Each customer belongs to one city, so customer totals and counts of single-customer orders are
    additive. Only the rare orders with lines from multiple customers need a distinct count.
    """
    orders = sales.groupBy("id_pedido").agg(
        F.expr("min(cliente_id) AS cliente_id"),
        F.expr("max(cliente_id) AS last_customer"),
    )
    single_customer_order_counts = (
        orders.filter("cliente_id = last_customer").groupBy("cliente_id").count()
    )
    customer_totals = aggregate_sales_by(sales, "cliente_id").join(
        single_customer_order_counts, "cliente_id", "left"
    )
    multi_customer_orders = materialize(
        orders.filter("cliente_id != last_customer"), "orders"
    )
    multi_customer_lines = sales.select("id_pedido", "cliente_id").join(
        multi_customer_orders, "id_pedido", "left_semi"
    )

    def roll_up_by_location(df: DataFrame, *agg_exprs: str) -> DataFrame:
        joined_df = look_up(df, "cliente_id", customers, "pais", "ciudad")
        level_expr = "bit_count(grouping_id()) AS level"
        return joined_df.rollup("pais", "ciudad").agg(
            *map(F.expr, (level_expr, *agg_exprs))
        )

    measures = ["n_customers", "n_orders", "units", "revenue"]
    sum_exprs = [f"sum({name}) AS {name}" for name in measures]
    partial_rollups = [
        roll_up_by_location(
            customer_totals.selectExpr("*", "1L AS n_customers", "count AS n_orders"),
            *sum_exprs,
        ),
        roll_up_by_location(
            multi_customer_lines, "count(DISTINCT id_pedido) AS n_orders"
        ),
    ]
    location_totals = (
        union_all(partial_rollups)
        .groupBy("level", "pais", "ciudad")
        .agg(*map(F.expr, sum_exprs))
    )
    location_totals = materialize(location_totals, "places")
    parent_totals = location_totals.filter("level > 0").selectExpr(
        "struct(level, pais) AS parent", "revenue AS parent_revenue"
    )
    parent_key_expr = "struct(level + 1 AS level, if(level = 0, pais, NULL) AS pais)"
    return (
        location_totals.selectExpr("*", f"{parent_key_expr} AS parent")
        .join(parent_totals, "parent", "left")
        .withColumn("parent_share", share("revenue", "parent_revenue"))
        .selectExpr(
            "array('city', 'country', 'total')[level] AS grain",
            "pais",
            "ciudad",
            *measures,
            "parent_share",
        )
    )


def monthly_category_totals(
    sales: DataFrame, products: DataFrame, measure: str, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Materialize one row per category, with `by_month` mapping month number to units or revenue.

    The map has at most one entry per month of the calendar.
    """
    product_totals = aggregate_sales_by(
        filter_calendar_days(sales, years), "producto_id", "month"
    )
    return materialize(
        look_up(product_totals, "producto_id", products, "categoria")
        .groupBy("categoria", "month")
        .agg(F.expr(f"sum({measure}) AS amount"))
        .groupBy("categoria")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, amount))) AS by_month")
        ),
        "categories",
    )


def category_growth(
    sales: DataFrame, products: DataFrame, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Return monthly revenue per category, with YTD totals and MoM and YoY growth.

    Each category has a row for every month from the first sale overall to the last.
    """
    category_totals = monthly_category_totals(sales, products, "revenue", years)
    month_range = category_totals.agg(
        F.expr(
            "sequence(min(array_min(map_keys(by_month))), max(array_max(map_keys(by_month))))"
        )
    ).scalar()

    def build_growth_expr(lag_months: int) -> str:
        prior_revenue = f"by_month[month - {lag_months}]"
        return f"if({prior_revenue} > 0, double(revenue) / double({prior_revenue}) - 1, NULL)"

    return (
        category_totals.withColumn("months", month_range)
        .selectExpr("categoria", "by_month", "explode(months) AS month")
        .selectExpr(
            "*", "int(month div 12) AS anio", "coalesce(by_month[month], 0) AS revenue"
        )
        .selectExpr(
            "categoria",
            "anio",
            "month % 12 + 1 AS mes",
            "revenue",
            "sum(revenue) OVER (PARTITION BY categoria, anio ORDER BY month) AS revenue_ytd",
            f"{build_growth_expr(1)} AS growth_mom",
            f"{build_growth_expr(12)} AS growth_yoy",
        )
    )


def _quarter_sql(date_key: str) -> str:
    return f"int(({date_key} div 100 % 100 + 2) div 3)"


def _count_first_occurrences(
    sales: DataFrame, id_column: str, count_column: str
) -> DataFrame:
    """Count distinct ids per day and `new_up_to` level.

    `new_up_to` is the coarsest period in which this is the id's first occurrence, from 0 (day) to
    4 (all time). Each window partition holds one id's distinct days, so its size is bounded by
    the calendar.
    """
    previous_date_expr = (
        f"lag(fecha_id) OVER (PARTITION BY {id_column} ORDER BY fecha_id)"
    )
    same_quarter_expr = f"{_quarter_sql('previous')} = {_quarter_sql('fecha_id')}"
    return (
        sales.select(id_column, "fecha_id")
        .distinct()
        .selectExpr("*", f"{previous_date_expr} AS previous")
        .selectExpr(
            "fecha_id",
            f"""CASE WHEN previous IS NULL THEN 4
                     WHEN previous div 10000 != fecha_id div 10000 THEN 3
                     WHEN NOT {same_quarter_expr} THEN 2
                     WHEN previous div 100 != fecha_id div 100 THEN 1
                     ELSE 0 END AS new_up_to""",
        )
        .groupBy("fecha_id", "new_up_to")
        .agg(F.expr(f"count(*) AS {count_column}"))
    )
