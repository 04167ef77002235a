"""Every exact query against the DuckDB SQL that states its result."""

from functools import partial

import pytest

from starmart.analytics import queries as analytics
from starmart.analytics import sql as analytics_sql
from starmart.plans import queries as loads
from starmart.plans import sql as load_sql
from starmart.quality import queries as quality
from starmart.quality import sql as quality_sql
from starmart.reports import queries as reports
from starmart.reports import sql as report_sql
from starmart.session import run_concurrently
from starmart.sources import queries as sources
from starmart.sources import sql as source_sql
from tests.support import assert_matches_sql

EXACT_QUERIES = [
    (loads.etl_multi_source, load_sql.SALES_FROM_ALL_SOURCES),
    (loads.etl_strict_run, load_sql.STRICT_RUN_OUTCOME),
    (loads.load_star_from_staging, load_sql.SALES_FROM_DATABASE),
    (loads.reload_facts, load_sql.TABLES_AFTER_RELOAD),
    (loads.clear_facts, load_sql.TABLES_AFTER_CLEARING),
    (loads.quarantine_summary, load_sql.QUARANTINE_BY_REASON),
    (sources.extract_rest_products, source_sql.API_PRODUCT_RECORDS),
    (sources.extract_rest_customers, source_sql.API_CUSTOMER_RECORDS),
    (sources.extract_database, source_sql.DATABASE_RECORDS),
    (loads.relational_export, load_sql.DATABASE_AFTER_EXPORT),
    (loads.quarantine_replay, load_sql.SALES_AFTER_REPLAY),
    (loads.refresh_impact, load_sql.REFRESH_REVENUE_BRIDGE),
    (loads.sales_lookup, load_sql.SALES_LOOKUP_RESULTS),
    (loads.opinion_lookup, load_sql.OPINION_LOOKUP_RESULTS),
    (loads.sales_summary_refresh, load_sql.RECOMPUTED_SUMMARIES),
    (loads.extraction_counts, load_sql.RECORDS_PER_SOURCE),
    (loads.dim_date_fill, load_sql.CALENDAR_WITH_LINES),
    (loads.dim_channel_seed, load_sql.SEEDED_CHANNELS),
    (loads.sales_fact_incremental_merge, load_sql.MERGED_SALES),
    (quality.check_not_null, quality_sql.MISSING_VALUES),
    (quality.check_unique, quality_sql.DUPLICATE_KEYS),
    (quality.check_foreign_keys, quality_sql.ORPHAN_KEYS),
    (quality.check_opinion_rules, quality_sql.OPINION_RULE_VIOLATIONS),
    (quality.date_key_audit, quality_sql.DATE_VALIDATION_RESULTS),
    (quality.source_conflicts, quality_sql.OVERRIDDEN_CSV_VALUES),
    (quality.dimension_changes, quality_sql.CHANGED_DIMENSION_VALUES),
    (quality.label_variants, quality_sql.LABEL_VARIANTS),
    (quality.unmatched_orders_and_lines, quality_sql.UNMATCHED_ORDERS),
    (quality.repeated_line_impact, quality_sql.DUPLICATE_LINE_TOTALS),
    (quality.amount_price_audit, quality_sql.LIST_PRICE_COMPARISON),
    (quality.fact_source_reconciliation, quality_sql.FACT_DATABASE_RECONCILIATION),
    (reports.sales_dashboard, report_sql.DASHBOARD_PANELS),
    (reports.dimension_load_reports, report_sql.DIMENSION_REPORT_CELLS),
    (reports.sales_kpis, report_sql.KPIS),
    (reports.units_by_month, report_sql.MONTHLY_UNITS),
    (reports.top_countries_by_units, report_sql.TOP_COUNTRIES),
    (reports.revenue_by_category, report_sql.CATEGORY_REVENUE),
    (reports.top_products_by_units, report_sql.TOP_PRODUCT_NAMES),
    (reports.top_products_by_revenue, report_sql.TOP_PRODUCTS),
    (reports.sentiment_distribution, report_sql.SENTIMENT_SUMMARY),
    (reports.sales_denormalized, report_sql.FLAT_SALES),
    (reports.opinions_denormalized, report_sql.FLAT_OPINIONS),
    (reports.warehouse_sql, report_sql.BEST_WEEKS),
    (reports.sales_calendar_rollup, report_sql.CALENDAR_ROLLUP),
    (reports.sales_geography_rollup, report_sql.GEOGRAPHY_ROLLUP),
    (reports.monthly_category_growth, report_sql.CATEGORY_GROWTH),
    (reports.top_products_per_country, report_sql.TOP_PRODUCTS_IN_EACH_COUNTRY),
    (reports.revenue_by_order_status, report_sql.REVENUE_BY_STATUS),
    (reports.product_sales_and_ratings, report_sql.SALES_AND_RATINGS),
    (reports.channel_sentiment_by_month, report_sql.MONTHLY_CHANNEL_SUMMARY),
    (reports.verified_purchase_opinions, report_sql.VERIFIED_PURCHASES),
    (analytics.product_price_history, analytics_sql.PRICE_HISTORY),
    (analytics.product_revenue_pareto, analytics_sql.REVENUE_PARETO),
    (analytics.stock_cover, analytics_sql.DAYS_OF_COVER),
    (analytics.customer_rfm_scores, analytics_sql.RFM_SCORES),
    (analytics.customer_cohort_retention, analytics_sql.COHORT_RETENTION),
    (analytics.customer_identity_clusters, analytics_sql.IDENTITY_CLUSTERS),
    (analytics.products_bought_together, analytics_sql.BOUGHT_TOGETHER),
    (analytics.product_copurchase_rank, analytics_sql.COPURCHASE_RANK),
    (analytics.frequent_baskets, analytics_sql.FREQUENT_SETS),
]


@pytest.mark.parametrize(
    "query, sql", EXACT_QUERIES, ids=[q.__name__ for q, _ in EXACT_QUERIES]
)
def test_query_matches_its_sql(spark, sample_shop, awkward_shop, query, sql):
    def check(data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    run_concurrently(spark, [partial(check, sample_shop), partial(check, awkward_shop)])
