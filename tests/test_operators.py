"""Test shared operators on multi-partition inputs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, groupby, permutations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import constraints
from starmart.operators.baskets import Baskets, sum_over_baskets
from starmart.operators.components import connected_components
from starmart.operators.joins import as_of_join, splittable_join
from starmart.operators.merge import priority_union
from starmart.operators.ordering import number_rows, running_sum, top_k
from starmart.operators.runs import collapse_value_runs
from starmart.plans.dimensions import build_calendar
from starmart.session import create_small_df
from tests.support import rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RECORDS = st.lists(
    st.tuples(st.integers(0, 4), st.none() | st.integers(0, 9)), max_size=8
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(deliveries=st.lists(RECORDS, min_size=1, max_size=3))
def test_priority_union_keeps_last_record_per_key(spark, deliveries):
    source_dfs = [
        create_small_df(
            spark, [(*r, n) for n, r in enumerate(records)], "k int, v int, arrival int"
        )
        for records in deliveries
    ]
    expected = dict(record for records in deliveries for record in records)
    assert rows(priority_union(source_dfs, ["k"], "arrival")) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    pairs = [(5 if n % 3 == 0 else n * 10**15, n) for n in range(-100, 100)]
    numbered_df = number_rows(
        create_small_df(spark, pairs, "a bigint, b int"), ["a", "b"], "id", after=10
    )
    assert rows(numbered_df) == [
        (n, *pair) for n, pair in enumerate(sorted(pairs), start=11)
    ]


def test_number_rows_handles_empty_input(spark):
    assert rows(number_rows(create_small_df(spark, [], "a int"), ["a"], "id")) == []


def test_running_sum_is_exact_across_ranges(spark):
    amounts = sorted((Decimal(n) / 10000 + 10**13 for n in range(300)), reverse=True)
    amounts_df = create_small_df(
        spark, [(amount,) for amount in amounts], "amount decimal(18,4)"
    )
    result_df = running_sum(amounts_df, [F.desc("amount")], "amount")
    expected = [
        (n, running_total, sum(amounts))
        for n, running_total in enumerate(accumulate(amounts), 1)
    ]
    assert rows(result_df, "position", "running", "total") == expected


def test_top_k_breaks_ties_by_code_point_with_nulls_first(spark):
    names_df = create_small_df(
        spark, [("🌍",), ("～",), (None,), ("a",), ("Z",)], "name string"
    )
    assert rows(top_k(names_df, ["name"], 4)) == [
        (1, None),
        (2, "Z"),
        (3, "a"),
        (4, "～"),
    ]


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_splittable_join_matches_standard_join(spark, kind):
    left_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (-1, "c"), (None, "d")], f"k {kind}, x string"
    )
    right_df = create_small_df(spark, [(1, "one"), (0, "zero")], "k bigint, y string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert rows(splittable_join(left_df, right_df, ["k"], how)) == rows(
            left_df.join(right_df, "k", how)
        )


def test_as_of_join_matches_latest_event_on_or_before_day(spark):
    choice = random.Random(1).choice
    keys = [1, 1, 1, 2, 3, None]
    days = [*range(8), None]
    lookups = [(n, choice(keys), choice(days)) for n in range(60)]
    events = [(n, choice(keys), choice(days[2:])) for n in range(25)]

    def find_latest_event_id(key, day):
        candidates = [
            (d, n)
            for n, k, d in events
            if None not in (k, d, day) and k == key and d <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_small_df(spark, lookups, "n int, k bigint, day int"),
        create_small_df(spark, events, "id int, k bigint, day int"),
        ["k"],
        "day",
        tie_break="id",
    )
    assert rows(joined_df, "n", "event.id") == [
        (n, find_latest_event_id(key, day)) for n, key, day in lookups
    ]


def test_value_runs_are_merged_across_ranges(spark):
    rng = random.Random(2)
    histories = {
        1: [rng.choice("aab") for _ in range(150)] + ["c"] * 200,
        2: ["c"],
        3: ["a", "b", "a"],
    }
    history_rows = [
        (k, n, v, -n) for k, values in histories.items() for n, v in enumerate(values)
    ]
    expected = []
    for key, values in histories.items():
        start = 0
        for run_number, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            valid_to = -end if end < len(values) else None
            expected.append((key, run_number, value, -start, valid_to, end - start))
            start = end
    history_df = create_small_df(
        spark, history_rows, "k int, place int, v string, t int"
    )
    assert rows(collapse_value_runs(history_df, "k", "place", "v", "t")) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 140), 40)
    components = [list(range(40)), shuffled_nodes]
    edges = [pair for chain in components for pair in zip(chain, chain[1:])]
    edges += [(299, leaf) for leaf in range(200, 299)] + [(7, 7), (-5, -5), (0, 1)]
    components.append(list(range(200, 300)))
    result_df = connected_components(
        create_small_df(spark, edges, "node bigint, other bigint")
    )
    assert rows(result_df) == sorted(
        (n, min(component)) for component in components for n in sorted(component)[1:]
    )


@pytest.mark.parametrize("pairs_per_tile", [30, 10**6])
def test_basket_counts_are_independent_of_tile_size(spark, pairs_per_tile):
    rng = random.Random(4)
    orders = [rng.choices(range(30), k=rng.choice([1, 2, 3, 5, 12])) for _ in range(40)]
    orders += [list(range(20, 60)), [99] * 10]
    pair_counts = Counter(
        pair for order in orders for pair in permutations(set(order), 2)
    )
    partners = defaultdict(list)
    for (item, other), n in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        partners[item].append((item, other, n, len(partners[item]) + 1))

    lines = [
        (basket_id, item) for basket_id, order in enumerate(orders) for item in order
    ]
    lines_df = create_small_df(spark, lines, "basket bigint, item bigint")
    baskets = Baskets.from_lines(lines_df, pairs_per_tile)
    assert baskets.n_baskets == len(orders)
    assert rows(baskets.top_partners(3)) == sorted(
        p for ranked in partners.values() for p in ranked[:3]
    )
    assert rows(baskets.partner_counts()) == sorted(
        (i, len(p)) for i, p in partners.items()
    )
    values_df = spark.range(100).selectExpr("id AS item", "id + 1 AS value")
    assert rows(sum_over_baskets(baskets.members, values_df)) == [
        (
            item,
            sum(other + 1 for order in orders if item in order for other in set(order)),
        )
        for item in sorted({item for _, item in lines})
    ]


def test_large_overlapping_baskets_shuffle_far_fewer_rows_than_item_pairs(spark):
    rng = random.Random(0)
    orders = [set(rng.sample(range(5_000), 2_000)) for _ in range(20)]
    lines = [
        (basket_id, item) for basket_id, order in enumerate(orders) for item in order
    ]
    baskets = Baskets.from_lines(
        create_small_df(spark, lines, "basket bigint, item bigint")
    )
    shuffle_stats = (
        baskets.tile_rows()
        .selectExpr("count(*)", "sum(size(items) + size(others))")
        .first()
    )
    assert shuffle_stats[0] < 1_000 and shuffle_stats[1] < 20 * 2_000**2 / 100
    counts = dict(rows(baskets.partner_counts()))
    for item in list(orders[0])[:50]:
        assert counts[item] == len(set().union(*(o for o in orders if item in o))) - 1


def test_validate_reports_all_violations_and_nulls_fail_only_not_null(spark):
    opinions_df = create_small_df(
        spark,
        [
            (1, 1, 20240229, 5),
            (2, 9, 20230229, 0),
            (3, None, None, None),
            (4, 1, 20240101, 6),
        ],
        "n int, product bigint, day int, rating int",
    )
    rules = [
        constraints.not_null("product"),
        constraints.foreign_key("product", spark.range(3)),
        constraints.foreign_key("day", build_calendar(spark)),
        constraints.domain("rating", "BETWEEN 1 AND 5"),
    ]
    assert rows(constraints.validate(opinions_df, rules), "n", "reason") == [
        (1, None),
        (2, "product: foreign_key; day: foreign_key; rating: domain"),
        (3, "product: not_null"),
        (4, "rating: domain"),
    ]
