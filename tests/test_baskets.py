"""Test shuffle volume and edge cases when counting co-purchased product pairs."""

import random
from itertools import combinations

import pytest

from starmart.analytics.baskets import get_top_copurchased_products
from starmart.operators.baskets import Baskets
from starmart.session import create_small_df
from tests.support import rows, sum_stage_metric

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_baskets(spark, lines):
    return Baskets.from_lines(
        create_small_df(spark, lines, "basket bigint, item bigint")
    )


def test_small_baskets_shuffle_each_distinct_pair_once_despite_skew(spark):
    rng = random.Random(1)
    orders = [{0, 1, *rng.sample(range(2, 100), 2)} for _ in range(5_000)]
    lines = [
        (order_id, item) for order_id, order in enumerate(orders) for item in order
    ]
    pairs = {pair for order in orders for pair in combinations(sorted(order), 2)}
    assert make_baskets(spark, lines).tile_rows().count() == len(pairs)
    n_shuffled = sum_stage_metric(
        spark,
        lambda: get_top_copurchased_products(make_baskets(spark, lines)).collect(),
        "shuffleWriteRecords",
    )
    assert n_shuffled < len(lines)


def test_deduplicates_items_and_counts_nulls_in_orders_but_not_pairs(spark):
    lines = [
        (1, 10),
        (1, 10),
        (1, 20),
        (1, None),
        (2, 10),
        (3, None),
        (None, 10),
        (None, 20),
    ]
    assert rows(get_top_copurchased_products(make_baskets(spark, lines))) == [
        (10, 1, 20, 1, 1 / 3, 1 / 3 * 4 / 2),
        (20, 1, 10, 1, 1 / 2, 1 / 2 * 4 / 3),
    ]


def test_large_basket_with_null_id_produces_no_pairs(spark):
    assert (
        rows(
            get_top_copurchased_products(
                make_baskets(spark, [(None, n) for n in range(50)])
            )
        )
        == []
    )


def test_empty_input_produces_no_pairs(spark):
    assert rows(get_top_copurchased_products(make_baskets(spark, []))) == []
