"""Query entry points for the models. Each takes a Spark session and a data directory.

Models are saved to scratch space. Those that support evaluation are trained on data before 2026
and tested on data from 2026 onwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.customers import build_purchase_profiles
from starmart.models.forecast import forecast_demand
from starmart.models.recommendations import recommend_and_evaluate
from starmart.models.segments import assign_segments, fit_segments
from starmart.models.sentiment import classify_feed
from starmart.models.topics import extract_complaint_themes
from starmart.reports.sales import cast_decimals_to_double
from starmart.storage.folder import read_table, read_tables, create_sandbox
from starmart.storage.scratch import new_scratch_path
from starmart.tables import DIM_PRODUCT, OPINION_FEED, SALES_FACT

TEST_PERIOD_START = datetime(2026, 1, 1)


def comment_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's predicted sentiment and its rating-derived label, if any."""
    feed = read_table(spark, data_dir, OPINION_FEED)
    model_path = new_scratch_path(spark, "sentiment-model")
    return classify_feed(
        create_sandbox(spark, data_dir), feed, TEST_PERIOD_START, model_path
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments and return each buyer's profile and segment."""
    warehouse = create_sandbox(spark, data_dir)
    profiles = build_purchase_profiles(read_table(spark, data_dir, SALES_FACT))
    fit_segments(warehouse, profiles)
    return cast_decimals_to_double(assign_segments(warehouse, profiles))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not bought yet."""
    sales = read_table(spark, data_dir, SALES_FACT)
    return recommend_and_evaluate(
        create_sandbox(spark, data_dir), sales, int(f"{TEST_PERIOD_START:%Y%m%d}")
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for the first half of 2026."""
    return forecast_demand(create_sandbox(spark, data_dir, SALES_FACT, DIM_PRODUCT))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of low-rated comments and their frequency per product category."""
    return extract_complaint_themes(
        *read_tables(spark, data_dir, OPINION_FEED, DIM_PRODUCT)
    )
