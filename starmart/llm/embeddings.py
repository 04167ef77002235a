"""Find near-duplicate embeddings by exact comparison of vectors sharing a spherical-cap filter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import batches, neighbourhoods
from starmart.llm.cap_filters import get_cap_filters, unit
from starmart.llm.frames import map_groups
from starmart.llm.tally import FingerprintBatch, tally
from starmart.operators.components import connected_components
from starmart.operators.joins import splittable_join
from starmart.operators.merge import union_all
from starmart.storage.scratch import materialize, release

_VECTOR_BATCH_SIZE = 1024
_LINKS_SCHEMA = "node bigint, vector_key binary, n_linked bigint, others array<bigint>"
_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    n_codes: int = 20,
    page_size: int = 2048,
) -> DataFrame:
    """Link rows (vec_id, embedding, label) with the same label and dimension by cosine similarity.

    For each row, returns `vec_id`, `n_links` (the number of directly linked rows), `component_id`
    (the minimum id in its connected component) and `kept` (whether that id is the row's own).

    Similarity is computed in double precision, and pairs below `threshold` are never linked. Recall
    is above 0.99 at a similarity of 0.98 and higher for closer pairs; a lower threshold needs a
    larger `n_codes`. Exact duplicates, and large clusters tight enough to be guaranteed cliques,
    are counted without pairwise comparison. Other vectors are compared in blocks of about
    `page_size`, and each task emits only link counts and a spanning set of edges.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Repeated rows count as duplicates of each other, and rows with
    the same id share a component. Other columns are never read, and empty input produces empty
    output.
    """
    hashes_expr = (
        "xxhash64(label, embedding), xxhash64(embedding, label, size(embedding))"
    )
    key_expr = f"if({_VALID_VECTOR_CONDITION}, unhex(format_string('%016x%016x', {hashes_expr})), NULL) AS vector_key"
    keyed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", key_expr
    )
    unique_vectors = (
        keyed.filter("vector_key IS NOT NULL")
        .groupBy("vector_key", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    unique_vectors = materialize(unique_vectors, "vectors")
    links = _find_links(unique_vectors, threshold, n_codes, page_size)

    link_counts = (
        unique_vectors.selectExpr("vector_key", "node", "copies - 1 AS n_linked")
        .unionByName(links.drop("others"))
        .groupBy("vector_key", "node")
        .agg(F.sum("n_linked").alias("n_links"))
    )
    with_counts = splittable_join(
        keyed.select("vec_id", "vector_key"), link_counts, ["vector_key"], "left"
    )
    with_counts = materialize(with_counts.drop("vector_key"), "link-counts")
    duplicate_edges = with_counts.filter("vec_id != node").selectExpr(
        "node", "vec_id AS other"
    )
    edges = links.selectExpr("node", "explode(others) AS other").unionByName(
        duplicate_edges
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    release(unique_vectors, links)
    return splittable_join(with_counts, components, ["vec_id"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def _find_links(
    unique_vectors: DataFrame, threshold: float, n_codes: int, page_size: int
) -> DataFrame:
    """Materialize each vector's partial link counts (`n_linked`) and spanning edges (`others`)."""
    followers = materialize(_join_on_filters(unique_vectors, n_codes), "filters")
    leaders = followers.selectExpr("key AS node", "key").distinct()
    entries = followers.union(leaders).withColumn("weight", F.lit(1))
    members = materialize(
        neighbourhoods.assign_neighbourhoods(entries), "neighbourhoods"
    )
    pages = materialize(neighbourhoods.assign_pages(members, page_size), "pages")
    intermediates = [followers, members, pages]
    link_dfs = []
    oversized = neighbourhoods.crowds(pages)
    if not oversized.isEmpty():
        regrouped = neighbourhoods.isolate_large_components(
            members, _find_cliques(unique_vectors, oversized, threshold), page_size
        )
        pages = materialize(neighbourhoods.assign_pages(regrouped, page_size), "pages")
        link_dfs.append(
            _count_clique_links(unique_vectors, pages.filter("hood.settled"))
        )
        intermediates.append(pages)
    page_assignments = materialize(neighbourhoods.visits(pages), "visits")
    link_dfs.append(
        _compare_candidates(
            unique_vectors,
            neighbourhoods.assign_guest_batches(page_assignments, 2 * page_size),
            threshold,
        )
    )
    links = materialize(union_all(link_dfs), "links")
    release(*intermediates, page_assignments)
    return links


def _join_on_filters(unique_vectors: DataFrame, n_codes: int) -> DataFrame:
    """Pair each `node` with the minimum node (`key`) of each filter it passes, excluding itself.

    Nearly all filters match a single vector, so they are shuffled in packed form instead of being
    exploded into rows.
    """

    def build_pairs(
        ids: pa.Table, offsets: np.ndarray, min_nodes: np.ndarray
    ) -> pa.Table:
        nodes = np.repeat(ids["node"].to_numpy(), np.diff(offsets))
        followers = pa.table({"node": nodes, "key": min_nodes}).filter(
            min_nodes < nodes
        )
        return followers.group_by(["node", "key"], use_threads=False).aggregate([])

    space_expr = "xxhash64(label, size(embedding)) AS space"
    return tally(
        unique_vectors.selectExpr("node", "vector_key", space_expr, "embedding"),
        partial(_hash_matching_filters, n_codes),
        np.minimum,
        build_pairs,
        "node bigint, key bigint",
        content="embedding",
        marks_per_row=str(3 * n_codes),
    )


def _hash_matching_filters(n_codes: int, batch: pa.RecordBatch) -> FingerprintBatch:
    """Fingerprint each filter that a vector passes, including its label and dimension in the hash."""
    dimensions = batch["embedding"].value_lengths().to_numpy()
    rows = []
    filter_ids = []
    for dimension in np.unique(dimensions).tolist():
        for chunk in batched(
            np.flatnonzero(dimensions == dimension), _VECTOR_BATCH_SIZE
        ):
            indices = np.array(chunk)
            vectors = (
                batch["embedding"]
                .take(indices)
                .flatten()
                .to_numpy()
                .reshape(-1, dimension)
            )
            matched_rows, matched_filters = get_cap_filters(dimension, n_codes).passed(
                unit(vectors)
            )
            rows.append(indices[matched_rows])
            filter_ids.append(matched_filters)
    order = np.argsort(np.concatenate(rows), kind="stable")
    rows = np.concatenate(rows)[order]
    filter_ids = np.concatenate(filter_ids)[order]
    hash_inputs = np.stack([batch["space"].to_numpy()[rows], filter_ids]).view(
        np.uint64
    )
    offsets = batches.offsets_from_sizes(np.bincount(rows, minlength=len(batch)))
    return FingerprintBatch(
        offsets, batches.hash_windows(hash_inputs, 2).T, batch["node"].to_numpy()[rows]
    )


def _find_cliques(
    unique_vectors: DataFrame, clusters: DataFrame, threshold: float
) -> DataFrame:
    """Assign one `component` to each cluster's nodes within half the threshold angle of its centroid.

    By the triangle inequality, every pair of these nodes meets the threshold.
    """

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (s, x) -> s + x)"

    unit_vectors = (
        splittable_join(clusters.select("node", "hood"), unique_vectors, ["node"])
        .withColumn("crowd", F.expr("struct(hood, label, size(embedding))"))
        .withColumn(
            "norm", F.expr(f"greatest(sqrt({dot('embedding', 'embedding')}), 1e-100)")
        )
        .selectExpr(
            "node", "crowd", "norm", "transform(embedding, x -> x / norm) AS unit"
        )
    )
    unit_vectors = materialize(unit_vectors, "crowds")
    centroids = (
        unit_vectors.selectExpr("crowd", "posexplode(unit) AS (place, x)")
        .groupBy("crowd", "place")
        .agg(F.avg("x").alias("x"))
        .groupBy("crowd")
        .agg(F.expr("sort_array(collect_list(struct(place, x))).x AS centre"))
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    is_near_centroid = f"{dot('unit', 'centre')} > {half_angle_cosine}D * sqrt({dot('centre', 'centre')})"
    clique_members = (
        splittable_join(unit_vectors, centroids, ["crowd"])
        .groupBy("node")
        .agg(
            F.min("crowd").alias("crowd"),
            F.expr(f"count(*) = 1 AND any({is_near_centroid}) AS is_inside"),
        )
    )
    clique_members = materialize(clique_members.filter("is_inside"), "cliques")
    release(unit_vectors)
    component_ids = clique_members.groupBy("crowd").agg(
        F.min("node").alias("component")
    )
    return splittable_join(clique_members, component_ids, ["crowd"]).select(
        "node", "component"
    )


def _count_clique_links(unique_vectors: DataFrame, cliques: DataFrame) -> DataFrame:
    vectors = splittable_join(cliques.select("node", "hood"), unique_vectors, ["node"])
    clique_sizes = vectors.groupBy("hood").agg(F.sum("copies").alias("total"))
    return splittable_join(vectors, clique_sizes, ["hood"]).selectExpr(
        "node",
        "vector_key",
        "total - copies AS n_linked",
        "array(hood.leader) AS others",
    )


def _compare_candidates(
    unique_vectors: DataFrame, page_assignments: DataFrame, threshold: float
) -> DataFrame:
    page_key = ["hood", "shift", "page", "label", "dimension"]
    candidates = (
        splittable_join(page_assignments, unique_vectors, ["node"])
        .withColumn("dimension", F.size("embedding"))
        .select(*page_key, "is_guest", "node", "vector_key", "copies", "embedding")
    )
    compare = partial(_compare_page, threshold)
    return map_groups(
        candidates, page_key, ["is_guest", "node"], compare, _LINKS_SCHEMA
    )


def _compare_page(
    threshold: float, page: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each linked vector with its link count in this page and enough edges for connectivity.

    The page's own rows are the build side, and rows flagged `is_guest` are the probe side.
    """
    groups = groupby(rows, itemgetter(0))
    is_probe_only, build_rows = next(groups)
    if is_probe_only:
        return
    nodes, keys, counts, unit_vectors = _unpack_rows(build_rows)
    neighbourhood, batch_index, *_ = page
    if neighbourhood["settled"]:
        n_linked = np.zeros_like(counts)
        roots = np.full_like(nodes, neighbourhood["leader"])
    else:
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        adjacency = adjacency | adjacency.T
        # Build rows are replicated to every probe batch, so count their mutual links only in the first.
        n_linked = adjacency @ counts * (batch_index == 0)
        roots = nodes[_label_components(adjacency)]
    for _, probe_rows in groups:
        for chunk in batched(probe_rows, _VECTOR_BATCH_SIZE):
            probe_nodes, probe_keys, probe_counts, probe_vectors = _unpack_rows(chunk)
            adjacency = probe_vectors @ unit_vectors.T >= threshold
            n_linked += probe_counts @ adjacency
            for row in np.flatnonzero(adjacency.any(axis=1)):
                linked_roots = np.unique(roots[adjacency[row]])
                yield probe_nodes[row], probe_keys[row], adjacency[
                    row
                ] @ counts, linked_roots
    for row in np.flatnonzero(n_linked):
        yield nodes[row], keys[row], n_linked[row], roots[row : row + 1]


def _unpack_rows(
    rows: Iterator[tuple],
) -> tuple[np.ndarray, tuple, np.ndarray, np.ndarray]:
    _, nodes, keys, counts, embeddings = zip(*rows)
    return np.array(nodes), keys, np.array(counts), unit(np.array(embeddings))


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the minimum index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
