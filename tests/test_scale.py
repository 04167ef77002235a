"""Test the query plan properties that jobs rely on for large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import look_up, splittable_join
from starmart.operators.merge import get_latest_per_key
from starmart.operators.ordering import RANGE_COLUMN, sort_into_ranges
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.sources.base import LINES, PRODUCTS
from starmart.sources.landed import LandedCsvSource, LandedRestSource
from tests.support import column, get_final_plan


@pytest.fixture
def hot_rows(spark, configure, like_a_cluster):
    """Return a DataFrame with a third of its rows on one key, and configure AQE to detect the skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id AS n", "if(id % 3 = 0, 1, id) AS k"
    )


def test_lookup_uses_skew_join(spark, hot_rows):
    assert "skew=true" in get_final_plan(
        look_up(hot_rows, "k", spark.range(30_000), "id * 2 AS twice")
    )


def test_skew_join_applies_between_aggregations_on_join_key(hot_rows):
    min_per_key_df = hot_rows.groupBy("k").agg(F.expr("min(n) AS lowest"))
    result_df = (
        splittable_join(hot_rows, min_per_key_df, ["k"])
        .groupBy("k")
        .agg(F.expr("sum(n - lowest)"))
    )
    assert "skew=true" in get_final_plan(result_df)


def test_partial_deduplication_runs_before_shuffle(hot_rows):
    plan = get_final_plan(get_latest_per_key(hot_rows, ["k"], ["n"]))
    assert re.search(
        r"Exchange hashpartitioning\(k.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_skewed_key_is_spread_across_ranges(hot_rows):
    range_sizes = column(
        sort_into_ranges(hot_rows, ["k", "n"]).groupBy(RANGE_COLUMN).count(), "count"
    )
    assert max(range_sizes) < 30_000 / 10


def test_parsing_runs_once_and_stays_in_jvm(spark, sample_shop):
    lines_df = (
        LandedCsvSource(sample_shop).records(spark, LINES).filter("reason IS NULL")
    )
    assert get_final_plan(lines_df).count("RLIKE(quantity") == 1
    products_df = LandedRestSource(sample_shop).records(spark, PRODUCTS)
    assert not re.search("Python|Arrow", get_final_plan(products_df))


def test_units_by_month_prunes_columns_and_pushes_down_year_filter(
    spark, configure, sample_shop
):
    configure({"spark.sql.maxMetadataStringLength": "500"})
    plan = get_final_plan(reports.units_by_month(spark, sample_shop))
    assert "ReadSchema: struct<fecha_id:int,cantidad:bigint>" in plan
    assert "GreaterThanOrEqual(fecha_id,20230101)" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_denormalized,
        reports.opinions_denormalized,
        reports.top_products_per_country,
        reports.verified_purchase_opinions,
        quality.check_foreign_keys,
        quality.fact_source_reconciliation,
    ],
)
def test_unbounded_tables_are_not_forced_into_broadcast_or_single_partition(
    spark, like_a_cluster, sample_shop, query
):
    plan = get_final_plan(query(spark, sample_shop))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)
