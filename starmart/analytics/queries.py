"""Analytics query entry points. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import baskets, customers, products, sketches
from starmart.reports.sales import cast_decimals_to_double
from starmart.sources.landed import read_landed_responses
from starmart.storage.folder import read_table, read_tables, create_sandbox
from starmart.tables import DIM_CUSTOMER, DIM_PRODUCT, SALES_FACT


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue."""
    profiles = customers.build_purchase_profiles(
        read_table(spark, data_dir, SALES_FACT)
    )
    return cast_decimals_to_double(customers.compute_rfm_scores(profiles))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time buyers."""
    return cast_decimals_to_double(
        customers.compute_cohort_retention(read_table(spark, data_dir, SALES_FACT))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer account to a cluster based on shared contact details."""
    return customers.resolve_customer_identities(
        read_table(spark, data_dir, DIM_CUSTOMER)
    )


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with their cumulative share."""
    return cast_decimals_to_double(
        products.compute_revenue_pareto(read_table(spark, data_dir, SALES_FACT))
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of stock cover at its trailing 90-day sales rate."""
    return products.days_of_cover(
        *read_tables(spark, data_dir, DIM_PRODUCT, SALES_FACT)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild price history from the API responses, since the product dimension overwrites it."""
    return products.build_price_history(read_landed_responses(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return baskets.get_top_copurchased_products(
        baskets.build_order_baskets(read_table(spark, data_dir, SALES_FACT))
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        baskets.build_order_baskets(read_table(spark, data_dir, SALES_FACT))
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products ordered together."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, SALES_FACT))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per country and period from stored monthly sketches."""
    warehouse = create_sandbox(spark, data_dir, SALES_FACT, DIM_CUSTOMER)
    sketches.store_buyer_sketches(warehouse)
    return sketches.estimate_buyers_by_period(warehouse.read(sketches.BUYER_SKETCHES))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per country."""
    return sketches.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, SALES_FACT, DIM_CUSTOMER)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products on at least 0.5% of all order lines, with approximate counts."""
    return sketches.estimate_best_sellers(read_table(spark, data_dir, SALES_FACT))
