"""Self-join nodes on shared keys without materializing pairs or replicating a node for each key.

Nodes are grouped into *neighbourhoods* by the smallest node id they share a key with. Each
neighbourhood is hash-partitioned into *pages* whose weight stays bounded even for hot keys. A node
is assigned to one page as a *resident* and replicated as a *guest* to other pages that may hold a
match. Any two nodes with a common key are compared on exactly one page, where at least one of them
is a resident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import splittable_join

_SMALL_COMPONENT_PAGES = 3


def assign_neighbourhoods(node_keys: DataFrame) -> DataFrame:
    """Assign a neighbourhood to each node that shares a key with another node.

    Takes (node, weight, key) rows and returns each `node`'s `weight`, shared `keys` and `hood`.
    """
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter("leader < last")
    )
    return (
        splittable_join(node_keys, shared_keys.drop("last"), ["key"])
        .groupBy("node")
        .agg(
            F.max("weight").alias("weight"),
            F.collect_set("key").alias("keys"),
            F.expr("struct(min(leader) AS leader, false AS settled) AS hood"),
        )
    )


def isolate_large_components(
    nodes: DataFrame, components: DataFrame, page_weight: int
) -> DataFrame:
    """Move each connected component that exceeds `page_weight` into its own neighbourhood.

    The neighbourhood is marked `settled`, so its pages are not compared with each other.
    """
    labelled = splittable_join(nodes, components, ["node"], "left")
    large_components = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > page_weight)
    )
    hood_expr = (
        "if(total IS NULL, hood, struct(component AS leader, true AS settled)) AS hood"
    )
    with_totals = splittable_join(labelled, large_components, ["component"], "left")
    return with_totals.selectExpr("node", "weight", "keys", hood_expr)


def assign_pages(nodes: DataFrame, page_weight: int) -> DataFrame:
    """Add each node's `page`, along with its neighbourhood's `n_pages` and `rank` by weight."""
    hood_weights = nodes.groupBy("hood").agg(F.sum("weight").alias("total"))
    return (
        splittable_join(nodes, hood_weights, ["hood"])
        .withColumn("n_pages", F.ceil(F.col("total") / page_weight))
        .withColumn("page", F.pmod(F.xxhash64("node"), F.col("n_pages")))
        .withColumn("rank", F.struct("total", "hood"))
        .select("node", "weight", "keys", "hood", "n_pages", "page", "rank")
    )


def crowds(paged_nodes: DataFrame) -> DataFrame:
    """Return nodes in neighbourhoods with too many pages for a direct all-pairs comparison."""
    return paged_nodes.filter(F.col("n_pages") > _SMALL_COMPONENT_PAGES)


def build_local_page_assignments(paged_nodes: DataFrame, pages_expr: str) -> DataFrame:
    """Assign each node to the pages of its own neighbourhood given by the SQL array `pages_expr`.

    Returns (node, weight, hood, page, is_guest) rows.
    """
    node_cols = ["node", "weight", "hood"]
    exploded = paged_nodes.selectExpr(
        *node_cols, "page AS home", f"explode({pages_expr}) AS page"
    )
    return exploded.selectExpr(*node_cols, "page", "page != home AS is_guest")


def visits(paged_nodes: DataFrame) -> DataFrame:
    """Return all page assignments for each node.

    A node is assigned to its own page, to earlier pages of its neighbourhood (unless `settled`),
    and to every page of each higher-ranked neighbourhood that it shares a key with.
    """
    node_keys = paged_nodes.selectExpr(
        "node", "weight", "rank", "n_pages", "explode(keys) AS key"
    )
    target_hoods = node_keys.selectExpr("key", "rank AS host", "n_pages").distinct()
    all_pages_expr = "explode(sequence(0, n_pages - 1)) AS page"
    remote_assignments = (
        splittable_join(node_keys.drop("n_pages"), target_hoods, ["key"])
        .filter("rank < host")
        .select("node", "weight", "host.hood", "n_pages")
        .distinct()
        .selectExpr("node", "weight", "hood", all_pages_expr, "true AS is_guest")
    )
    return build_local_page_assignments(
        paged_nodes, "sequence(if(hood.settled, page, 0), page)"
    ).unionByName(remote_assignments)


def assign_guest_batches(assignments: DataFrame, guest_weight: int) -> DataFrame:
    """Split each page's guests into batches of about `guest_weight`, numbered by `shift`.

    The page's residents are replicated to every batch.
    """
    page_keys = ["hood", "page"]
    batch_count_expr = f"sum(if(is_guest, weight, 0)) div {guest_weight} + 1"
    n_batches = F.expr(
        f"least({batch_count_expr}, greatest(count_if(is_guest), 1)) AS n_shifts"
    )
    batch_ids_expr = "if(is_guest, array(pmod(xxhash64(~node), n_shifts)), sequence(0, n_shifts - 1))"
    with_counts = splittable_join(
        assignments, assignments.groupBy(*page_keys).agg(n_batches), page_keys
    )
    return with_counts.selectExpr(
        *assignments.columns, f"explode({batch_ids_expr}) AS shift"
    )
