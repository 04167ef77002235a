"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.joins import splittable_join
from starmart.storage.scratch import materialize, release


def link_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build (node, other) edges connecting all nodes with the same `value`, one edge per node."""
    return _join_group_min(node_values, "value", "node").selectExpr(
        "node", "lowest AS other"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in (node, other) edges with its `component`: the lowest reachable node.

    The lowest node of each component is omitted from the result.
    """
    oriented = edges.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges, fingerprint = _materialize_edges(oriented)
    while fingerprint["n_edges"]:
        previous_edges = edges
        previous_fingerprint = fingerprint
        edges, fingerprint = _materialize_edges(_small_star(_large_star(edges)))
        release(previous_edges)
        if fingerprint == previous_fingerprint:
            break
    return edges.selectExpr("high AS node", "low AS component")


def _join_group_min(df: DataFrame, group_col: str, node_col: str) -> DataFrame:
    group_mins = df.groupBy(group_col).agg(F.expr(f"min({node_col}) AS lowest"))
    return splittable_join(df, group_mins, [group_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    parents = edges.groupBy("high").agg(F.expr("min(low)")).toDF("low", "parent")
    with_parents = splittable_join(edges, parents, ["low"], "left")
    return with_parents.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    return _join_group_min(edges, "high", "low").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the distinct edges and compute a fingerprint used to detect convergence."""
    fingerprint = Observation()
    observed = (
        edges.filter("high != low")
        .distinct()
        .observe(
            fingerprint,
            F.expr("count(*) AS n_edges"),
            F.expr("bit_xor(xxhash64(high, low)) AS checksum"),
        )
    )
    return materialize(observed, "edges"), dict(fingerprint.get)
