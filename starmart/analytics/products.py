"""Product analytics: revenue Pareto analysis, days of stock cover and price history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years, date_from_key
from starmart.functions.labels import compact_label
from starmart.functions.numbers import share
from starmart.operators.constraints import filter_valid
from starmart.operators.merge import get_latest_per_key
from starmart.operators.ordering import running_sum
from starmart.operators.runs import collapse_value_runs
from starmart.reports.sales import filter_calendar_days, aggregate_sales_by
from starmart.sources.base import ARRIVAL_COLUMN, PRODUCTS
from starmart.sources.rest import parse_responses


def compute_revenue_pareto(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue in descending order, with their cumulative share."""
    revenues = (
        aggregate_sales_by(sales, "producto_id")
        .filter("revenue > 0")
        .select("producto_id", "revenue")
    )
    return running_sum(revenues, [F.desc("revenue"), "producto_id"], "revenue").select(
        "producto_id",
        F.expr("position AS posicion"),
        "revenue",
        share("revenue", "total").alias("revenue_share"),
        share("running", "total").alias("running_share"),
        compact_label("revenue").alias("revenue_label"),
    )


def days_of_cover(
    products: DataFrame,
    sales: DataFrame,
    lookback_days: int = 90,
    years: Years = CALENDAR_YEARS,
) -> DataFrame:
    """Compute stock cover per product from demand in the `lookback_days` up to the latest sale overall."""
    dated_sales = filter_calendar_days(sales, years)
    last_day = (
        dated_sales.agg(date_from_key("max(fecha_id)", years)).first()[0]
        or years.first_day
    )
    period_start = last_day - timedelta(days=lookback_days - 1)
    demand = dated_sales.groupBy("producto_id").agg(
        F.expr(f"sum(if(fecha_id >= {period_start:%Y%m%d}, cantidad, 0)) AS units"),
        date_from_key("max(fecha_id)", years).alias("last_sale"),
    )
    return (
        products.selectExpr("id AS producto_id", "stock")
        .join(demand, "producto_id", "left")
        .selectExpr(
            "producto_id",
            "stock",
            f"coalesce(units, 0) AS units_{lookback_days}d",
            "last_sale",
            f"if(units > 0, {lookback_days}D * if(stock < 0, 0, stock) / units, NULL) AS days_of_cover",
        )
    )


def build_price_history(responses: DataFrame) -> DataFrame:
    """Build each product's price history from the API responses, with SCD Type 2 validity ranges."""
    prices = (
        filter_valid(parse_responses(PRODUCTS, responses))
        .filter("precio IS NOT NULL")
        .selectExpr("id AS producto_id", "precio", f"{ARRIVAL_COLUMN}.*")
    )
    observations = get_latest_per_key(
        prices, ["producto_id", "response_id"], ["posicion"]
    ).join(responses.select("response_id", "fetched_at"), "response_id")
    runs = collapse_value_runs(
        observations, "producto_id", "response_id", "precio", "fetched_at"
    )
    return runs.selectExpr(
        "producto_id",
        "int(run_no) AS version_no",
        "precio",
        "starts AS valid_from",
        "ends AS valid_to",
        "n_rows AS n_responses",
    )
