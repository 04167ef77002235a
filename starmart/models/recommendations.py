"""Product recommendations based on the purchases of customers in the same preference cluster.

Each cluster (`taste`) is a distribution over all products. A customer needs only one narrow row per
purchased product, and product pairs are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.metrics import report_metrics
from starmart.models.tastes import fit_preference_clusters
from starmart.operators.joins import splittable_join
from starmart.operators.merge import union_all
from starmart.operators.ordering import number_rows
from starmart.storage.scratch import materialize, temporary_copies
from starmart.storage.warehouse import Warehouse
from starmart.tables import Table

# One row per cluster and product: its `share` of cluster purchases and 0-based rank (`place`).
SUGGESTION_MODEL = Table(
    "suggestion_model",
    "taste int, place bigint, producto_id bigint, share double",
    ("taste", "producto_id"),
)
CUSTOMER_CLUSTERS = Table(
    "customer_tastes", "cliente_id bigint, taste int", ("cliente_id",)
)
# Pseudo-cluster of all customers, which ranks products by number of buyers.
GLOBAL_CLUSTER_ID = -1
# Rankings are split into pages sized to fit a bigint bitmask, one bit per rank.
_PAGE_SIZE = 64


def recommend_and_evaluate(
    warehouse: Warehouse, sales: DataFrame, test_start: int, k: int = 10
) -> DataFrame:
    """Train on sales before the date key `test_start`, save the model, and recommend `k` products.

    Records how many customers later bought a recommendation, for the model and popularity baseline.
    """
    train_purchases = materialize(
        purchases(sales.filter(f"fecha_id < {test_start}")), "purchases"
    )
    learn_suggestions(warehouse, train_purchases)
    recommendations = materialize(
        recommend_products(warehouse, train_purchases, k), "suggestions"
    )
    hits = count_hits(
        recommendations, purchases(sales.filter(f"fecha_id >= {test_start}"))
    )
    report_metrics(
        warehouse, "suggestions", {f"{method}_hits": n for method, n in hits.items()}
    )
    return recommendations.filter("method = 'model'").drop("method")


def purchases(sales: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs, excluding returns and zero-quantity gifts."""
    return sales.filter("cantidad > 0").select("cliente_id", "producto_id").distinct()


@temporary_copies()
def learn_suggestions(
    warehouse: Warehouse, bought: DataFrame, n_tastes: int = 16, n_passes: int = 5
) -> None:
    """Train on all purchases, and save the cluster assignments and each cluster's full ranking."""
    assignments, products = fit_preference_clusters(bought, n_tastes, n_passes)
    exploded = products.selectExpr(
        "producto_id", "posexplode(shares) AS (entry, share)"
    )
    shares = exploded.selectExpr(
        "producto_id", f"{GLOBAL_CLUSTER_ID} + entry AS taste", "share"
    )
    ranked = number_rows(
        shares, ["taste", F.desc("share"), "producto_id"], "place", after=-1
    )
    model = ranked.withColumn("place", F.col("place") % max(products.count(), 1))
    with warehouse.transaction() as transaction:
        transaction.replace(SUGGESTION_MODEL, model)
        transaction.replace(CUSTOMER_CLUSTERS, assignments)


def recommend_products(
    warehouse: Warehouse, bought: DataFrame, k: int = 10
) -> DataFrame:
    """Return each customer's top `k` unpurchased products per `method`: 'model' and 'popularity'.

    For a customer with n purchased products, these are always within the first n + `k` ranks. This
    avoids a cross join with the catalogue without missing any candidate. Customers unknown to the
    model fall back to the popularity ranking.
    """
    snapshot = warehouse.snapshot()
    ranking = snapshot.read(SUGGESTION_MODEL)
    customers = (
        bought.groupBy("cliente_id")
        .agg(F.expr(f"count(*) + {k} AS depth"))
        .join(snapshot.read(CUSTOMER_CLUSTERS), "cliente_id", "left")
        .fillna(GLOBAL_CLUSTER_ID, "taste")
    )
    pages = _select_candidate_pages(
        materialize(customers, "customers"), bought, ranking, k
    )
    pages = materialize(pages, "pages")
    bits = f"sequence(0, least(bit_count(owned) + {k}, {_PAGE_SIZE}) - 1)"
    unset_bits = (
        f"slice(filter({bits}, bit -> getbit(owned, bit) = 0), 1, {k} - n_before)"
    )
    candidates = pages.selectExpr(
        "*", f"posexplode({unset_bits}) AS (nth, bit)"
    ).withColumns(
        {
            "posicion": F.expr("n_before + nth + 1"),
            "place": F.expr(f"page * {_PAGE_SIZE} + bit"),
        }
    )
    # Few distinct pages are needed. Materialize them so Spark can tell when to broadcast them.
    paged_ranking = ranking.selectExpr("*", f"place div {_PAGE_SIZE} AS page")
    page_keys = materialize(pages.select("taste", "page").distinct(), "opened")
    pruned_ranking = materialize(
        paged_ranking.join(page_keys, ["taste", "page"], "left_semi").drop("page"),
        "shown",
    )
    top_k = splittable_join(candidates, pruned_ranking, ["taste", "place"])
    return top_k.selectExpr(
        "method", "cliente_id", "posicion", "producto_id", "share AS score"
    )


def count_hits(recommendations: DataFrame, test_purchases: DataFrame) -> dict[str, int]:
    """Count, per method, the customers who later bought at least one recommended product."""
    hits = (
        recommendations.join(test_purchases, ["cliente_id", "producto_id"], "left_semi")
        .groupBy("method")
        .agg(F.expr("count(DISTINCT cliente_id)"))
    )
    return {"model": 0, "popularity": 0, **dict(hits.collect())}


def _select_candidate_pages(
    customers: DataFrame, bought: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return the ranking pages holding the top `k` unpurchased products per method and customer.

    `owned` is a bitmask of purchased products; `n_before` counts unpurchased ones on earlier pages.
    """
    group_keys = ["method", "cliente_id", "taste"]
    methods_expr = f"stack(2, 'model', taste, 'popularity', {GLOBAL_CLUSTER_ID}) AS (method, taste)"
    customer_methods = customers.selectExpr("cliente_id", "depth", methods_expr)
    max_depths = F.broadcast(
        customer_methods.groupBy("taste").agg(F.expr("max(depth) AS depth"))
    )
    product_ranks = (
        ranking.join(max_depths, "taste")
        .filter("place < depth")
        .groupBy(F.expr("producto_id AS ranked"))
        .agg(F.expr("map_from_entries(collect_list(struct(taste, place))) AS places"))
    )
    bitmask_expr = f"shiftleft(1L, int(place % {_PAGE_SIZE}))"
    purchase_masks = (
        splittable_join(bought, customers, ["cliente_id"])
        .join(product_ranks, F.expr("producto_id <=> ranked"))
        .selectExpr("cliente_id", "depth", "places", methods_expr)
        .selectExpr("*", "try_element_at(places, taste) AS place")
        .filter("place < depth")
        .selectExpr(
            *group_keys, f"place div {_PAGE_SIZE} AS page", f"{bitmask_expr} AS owned"
        )
    )
    pages_expr = f"explode(sequence(0L, depth div {_PAGE_SIZE})) AS page"
    running_count_expr = f"sum(bit_count(~owned)) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY page)"
    return (
        union_all(
            [
                purchase_masks,
                customer_methods.selectExpr(*group_keys, pages_expr, "0L AS owned"),
            ]
        )
        .groupBy(*group_keys, "page")
        .agg(F.expr("bit_or(owned) AS owned"))
        .filter("~owned != 0")
        .selectExpr("*", f"int({running_count_expr}) - bit_count(~owned) AS n_before")
        .filter(f"n_before < {k}")
    )
