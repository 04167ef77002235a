"""Report queries. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import filter_valid
from starmart.plans.dimensions import fill_calendar
from starmart.plans.opinion_fact import validate_opinions
from starmart.plans.queries import TRIAL_OPTIONS
from starmart.plans.staging import stage_sources
from starmart.reports import opinions, rollups, sales
from starmart.reports.ad_hoc import run_sql
from starmart.reports.dashboard import publish_dashboard
from starmart.reports.load_reports import (
    DIMENSION_REPORTS,
    FACT_REPORTS,
    publish_reports,
)
from starmart.reports.sales import cast_decimals_to_double
from starmart.sources.base import PRODUCTS
from starmart.sources.landed import read_landed_orders_and_lines, get_landed_sources
from starmart.storage.folder import (
    folder_snapshot,
    read_table,
    read_tables,
    create_sandbox,
)
from starmart.tables import (
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    OPINION_FEED,
    SALES_FACT,
)

BEST_WEEKS = """
SELECT row_number() OVER (ORDER BY revenue DESC, anio, semana) AS posicion,
       anio, semana, n_orders, double(revenue) AS revenue
FROM (SELECT d.anio, d.semana,
             count(DISTINCT s.id_pedido) AS n_orders, sum(s.monto_total) AS revenue
      FROM hechos_ventas s JOIN dim_fecha d ON d.id = s.fecha_id
      GROUP BY d.anio, d.semana)
ORDER BY posicion
"""


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units, revenue and average order value across all sales."""
    return cast_decimals_to_double(
        sales.exact_kpis(read_table(spark, data_dir, SALES_FACT))
    )


def units_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold in each of the first 18 months with sales from 2023 onward."""
    return sales.monthly_units(read_table(spark, data_dir, SALES_FACT)).drop("posicion")


def top_countries_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customer countries by units sold."""
    return sales.top_countries(*read_tables(spark, data_dir, SALES_FACT, DIM_CUSTOMER))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and rank of each product category."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT)
    return cast_decimals_to_double(
        sales.category_revenue(sales.product_totals(*tables))
    )


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 product names by units sold."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT)
    return sales.top_product_names(sales.product_totals(*tables))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 products by revenue."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT)
    return cast_decimals_to_double(sales.top_products(*tables))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 products by revenue in each customer country."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER)
    return cast_decimals_to_double(sales.top_products_in_each_country(*tables))


def sales_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the sales fact table with dimension names and dates."""
    return sales.flat_sales(
        *read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER)
    )


def revenue_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down source database revenue by order status, e.g. cancelled, returned or pending."""
    return cast_decimals_to_double(
        sales.revenue_by_status(*read_landed_orders_and_lines(spark, data_dir))
    )


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day, month, quarter and year, with a grand total."""
    return cast_decimals_to_double(
        rollups.calendar_rollup(read_table(spark, data_dir, SALES_FACT))
    )


def sales_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by city and country, with each location's share of its parent's revenue."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_CUSTOMER)
    return cast_decimals_to_double(rollups.geography_rollup(*tables))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with YTD totals and MoM and YoY growth."""
    tables = read_tables(spark, data_dir, SALES_FACT, DIM_PRODUCT)
    return cast_decimals_to_double(rollups.category_growth(*tables))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean rating and percentage of valid opinions per sentiment."""
    return cast_decimals_to_double(
        opinions.sentiment_summary(_read_valid_opinions(spark, data_dir))
    )


def opinions_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize valid opinions with dimension names and dates."""
    dimensions = read_tables(spark, data_dir, DIM_PRODUCT, DIM_CHANNEL)
    return opinions.flat_opinions(
        _read_valid_opinions(spark, data_dir), *dimensions, "opinion_no"
    )


def channel_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment, rating and anonymity per opinion channel and month."""
    return opinions.monthly_channel_summary(
        *read_tables(spark, data_dir, OPINION_FEED, DIM_CHANNEL)
    )


def product_sales_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and rating metrics for every product."""
    tables = read_tables(spark, data_dir, DIM_PRODUCT, SALES_FACT, OPINION_FEED)
    return cast_decimals_to_double(opinions.sales_and_ratings(*tables))


def verified_purchase_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each opinion to the purchase that preceded it, if any."""
    return opinions.verified_purchases(
        *read_tables(spark, data_dir, OPINION_FEED, SALES_FACT)
    )


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales dashboard to a sandbox warehouse and return the stored table."""
    return publish_dashboard(
        create_sandbox(spark, data_dir, SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER)
    )


def dimension_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products, populate the date dimension and publish the five dimension load reports."""
    warehouse = create_sandbox(spark, data_dir, SALES_FACT, DIM_PRODUCT, DIM_CUSTOMER)
    stage_sources(warehouse, get_landed_sources(data_dir), TRIAL_OPTIONS, [PRODUCTS])
    with warehouse.transaction() as transaction:
        fill_calendar(transaction)
    return publish_reports(warehouse, "dimensions", DIMENSION_REPORTS)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad hoc SQL query that returns the top 14 weeks by revenue."""
    return run_sql(folder_snapshot(spark, data_dir, SALES_FACT), BEST_WEEKS)


def _read_valid_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = folder_snapshot(spark, data_dir, DIM_PRODUCT, DIM_CUSTOMER, DIM_CHANNEL)
    return filter_valid(
        validate_opinions(read_table(spark, data_dir, OPINION_FEED), snapshot)
    )
