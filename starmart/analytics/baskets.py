"""Market basket analysis. Each order is treated as a set of distinct products."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.baskets import Baskets, sum_over_baskets
from starmart.operators.joins import splittable_join
from starmart.operators.merge import union_all
from starmart.storage.scratch import materialize, release


def build_order_baskets(sales: DataFrame) -> Baskets:
    return Baskets.from_lines(
        sales.selectExpr("id_pedido AS basket", "producto_id AS item")
    )


def get_top_copurchased_products(baskets: Baskets, k: int = 5) -> DataFrame:
    """Return the top `k` co-purchased products for each product, with confidence and lift."""
    items = baskets.contents.selectExpr("explode(items) AS item")
    item_counts = materialize(
        items.groupBy("item").agg(F.expr("count(*) AS n_item")), "popularity"
    )
    return (
        baskets.top_partners(k)
        .join(item_counts, "item")
        .transform(splittable_join, item_counts.toDF("other", "n_other"), ["other"])
        .selectExpr(
            "item AS producto_id",
            "posicion",
            "other AS other_id",
            "n_together",
            "n_together / n_item AS confidence",
            f"confidence * {baskets.n_baskets} / n_other AS lift",
        )
    )


def compute_copurchase_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by the number of shared orders.

    Scores propagate from products to orders and back, so the edge list is never materialized.
    """
    sizes = (
        baskets.members.groupBy("basket")
        .agg(F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    members = materialize(
        splittable_join(baskets.members, sizes, ["basket"]), "members"
    )
    agg_exprs = F.expr("sum(size - 1) AS weight"), F.expr("count(*) AS n_orders")
    weights = members.groupBy("item").agg(*agg_exprs)
    weights = materialize(weights, "weights")
    uniform_score = 1 / max(weights.count(), 1)
    scores = weights.withColumn("score", F.lit(uniform_score))
    to_release = weights
    incoming_score = "(total - n_orders * score / weight)"
    next_score = F.expr(
        f"{(1 - damping) * uniform_score}D + {damping}D * {incoming_score}"
    )
    for _ in range(iterations):
        contribs = sum_over_baskets(
            members, scores.selectExpr("item", "score / weight AS value")
        )
        updated = (
            scores.join(contribs, "item").withColumn("score", next_score).drop("total")
        )
        scores = materialize(updated, "scores")
        release(to_release)
        to_release = scores
    release(members)
    return scores.join(baskets.partner_counts(), "item").selectExpr(
        "item AS producto_id", "n_partners AS n_neighbours", "score"
    )


def find_frequent_itemsets(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_orders` and `min_support`.

    Each pass extends the previous pass's materialized itemsets by one product. A candidate is
    counted only in orders containing two frequent itemsets that differ only in their last product.
    The number of frequent products per order is at most the mean order size / `min_support`.
    """
    baskets = build_order_baskets(sales)
    # Count from the membership rows so that no task has to hold all the products of an order.
    n_baskets = baskets.members.select("basket").distinct().count()
    is_frequent = f"n_orders >= {max(min_orders, math.ceil(min_support * n_baskets))}"
    # Each row represents `copies` orders containing the prefix `chosen` and a later product `item`.
    candidates = baskets.members.selectExpr(
        "*", "array()::array<bigint> AS chosen", "1L AS copies"
    )
    itemsets_by_level = []
    to_release = baskets.members
    while True:
        counts = candidates.groupBy("chosen", "item").agg(
            F.expr("sum(copies) AS n_orders")
        )
        itemsets_by_level.append(materialize(counts.filter(is_frequent), "sets"))
        # Apriori property: a frequent itemset of size n + 1 needs n + 1 frequent subsets of size n.
        if itemsets_by_level[-1].count() <= len(itemsets_by_level):
            break
        extensions = materialize(
            splittable_join(
                candidates, itemsets_by_level[-1], ["chosen", "item"], "left_semi"
            )
            .groupBy("basket", "copies", "chosen")
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
            .filter("size(items) > 1")
            .groupBy("chosen", "items")
            .agg(F.expr("sum(copies) AS copies"), F.expr("min(basket) AS basket")),
            "choices",
        )
        release(to_release)
        to_release = extensions
        candidates = extensions.selectExpr(
            "*", "posexplode(items) AS (place, next)"
        ).selectExpr(
            "basket",
            "copies",
            "array_append(chosen, next) AS chosen",
            "explode(slice(items, place + 2, size(items))) AS item",
        )
    release(to_release)
    return (
        union_all(itemsets_by_level)
        .filter("size(chosen) > 0")
        .selectExpr(
            "array_join(array_append(chosen, item), ',') AS productos",
            "size(chosen) + 1 AS n_products",
            "n_orders",
            f"try_divide(n_orders, {n_baskets}) AS support",
        )
    )
