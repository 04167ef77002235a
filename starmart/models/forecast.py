"""Monthly demand forecasting per category, based on trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_YEARS, Years, period_label
from starmart.models.metrics import report_metrics
from starmart.reports.rollups import monthly_category_totals
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse
from starmart.tables import DIM_PRODUCT, SALES_FACT

# Historical units at which a category's own seasonality and the global one have equal weight.
_PRIOR_UNITS = 10_000


def forecast_demand(
    warehouse: Warehouse, years: Years = CALENDAR_YEARS, months: int = 6
) -> DataFrame:
    """Forecast the first `months` of the final year from prior years, alongside actual units.

    The absolute error is recorded in the warehouse's model metrics, along with that of a flat
    baseline: the previous year's monthly average.
    """
    snapshot, year = warehouse.snapshot(), years.last
    history = monthly_category_totals(
        snapshot.read(SALES_FACT), snapshot.read(DIM_PRODUCT), "units", years
    )
    observation = Observation()
    forecast = (
        _fit(history, year)
        .selectExpr(
            "*", f"explode(sequence({year * 12}, {year * 12 + months - 1})) AS month"
        )
        .select(
            "categoria",
            period_label("month").alias("periodo"),
            F.expr("coalesce(by_month[month], 0) AS actual_units"),
            F.expr("year_units * month_shares[month % 12] AS forecast_units"),
            "baseline",
        )
        .observe(
            observation,
            F.expr("sum(abs(forecast_units - actual_units)) AS absolute_error"),
            F.expr("sum(abs(baseline - actual_units)) AS baseline_absolute_error"),
        )
    )
    materialized = materialize(forecast, "forecast")
    report_metrics(warehouse, "demand", observation.get)
    return materialized.drop("baseline")


def _fit(history: DataFrame, year: int) -> DataFrame:
    """Estimate each category's `year_units` and `month_shares` for `year` from prior years only.

    A linear trend over the years gives the annual total. Monthly shares follow the category's own
    seasonality, shrunk towards the global seasonality when its history is sparse.
    """
    training_data = (
        history.selectExpr(
            "*", "int(array_min(map_keys(by_month)) div 12) AS first_year"
        )
        .filter(f"first_year < {year}")
        .selectExpr(
            "*", f"explode(sequence(first_year * 12, {year * 12 - 1})) AS month"
        )
        .selectExpr(
            "*",
            f"month div 12 - {year} AS age",
            "coalesce(by_month[month], 0) AS units",
        )
    )
    monthly_exprs = [
        f"sum(if(month % 12 = {n}, greatest(units, 0), 0))" for n in range(12)
    ]
    total_expr = "sum(greatest(units, 0))"
    global_shares = ", ".join(
        f"({units} + 1) / ({total_expr} + 12)" for units in monthly_exprs
    )
    shrinkage_expr = (
        f"(units + {_PRIOR_UNITS} * shop_share) / (all_units + {_PRIOR_UNITS})"
    )
    return (
        training_data.groupBy("categoria")
        .agg(
            F.expr("any_value(by_month) AS by_month"),
            F.expr("coalesce(regr_intercept(units, age), avg(units)) AS mean_month"),
            F.expr(f"array({', '.join(monthly_exprs)}) AS seasons"),
            F.expr(f"{total_expr} AS all_units"),
            F.expr("sum(if(age = -1, units, 0)) / 12 AS baseline"),
        )
        .withColumn(
            "shop_shares", training_data.agg(F.expr(f"array({global_shares})")).scalar()
        )
        .selectExpr(
            "*",
            "12 * greatest(mean_month, 0) AS year_units",
            f"zip_with(seasons, shop_shares, (units, shop_share) -> {shrinkage_expr}) AS month_shares",
        )
    )
