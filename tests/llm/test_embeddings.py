from itertools import product

import numpy as np
import pytest

from starmart.llm import neighbourhoods, queries, sql
from starmart.llm.cap_filters import CapFilters, list_decode, unit
from starmart.llm.embeddings import find_near_duplicate_vectors
from tests.llm.corpus import documents, brute_force_components
from tests.support import assert_matches_sql, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_every_direction_above_the_threshold():
    scores = np.random.default_rng(0).normal(size=(3, 20, 6))
    assert set(zip(*list_decode(scores, 2.5))) == {
        (row, 36 * a + 6 * b + c)
        for row, a, b, c in product(range(20), *[range(6)] * 3)
        if scores[0, row, a] + scores[1, row, b] + scores[2, row, c] >= 2.5
    }


@pytest.mark.parametrize("dimension", [3, 64, 385])
def test_recall_at_the_threshold(dimension):
    rng = np.random.default_rng(1)
    filters = CapFilters(dimension, 20)
    vectors = unit(rng.normal(size=(1_000, dimension)))
    shared = set(zip(*filters.passed(vectors))) & set(
        zip(*filters.passed(rotate_vectors(rng, vectors, 0.98)))
    )
    assert len({row for row, _ in shared}) > 990


def test_dense_clusters_spanning_many_pages_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(2)
    centers = unit(rng.normal(size=(60, 16)))
    loose_cluster = rotate_vectors(rng, np.repeat(centers[:1], 200, axis=0), 0.985)
    near = rotate_vectors(rng, centers[:30], 0.9801)
    far = rotate_vectors(rng, centers[30:], 0.9799)
    tight_cluster = rotate_vectors(
        rng, np.repeat(centers[1:2], 200, axis=0), rng.uniform(0.99, 1, (200, 1))
    )
    vectors = np.concatenate(
        [
            centers,
            loose_cluster,
            loose_cluster[:40],
            tight_cluster,
            tight_cluster[:40],
            near,
            far,
        ]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    input_rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert rows(
        find_near_duplicate_vectors(
            documents(spark, input_rows, VECTORS_SCHEMA), page_size=30
        )
    ) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_skewed_page_is_split_into_batches_with_its_members_replicated(spark):
    assignments = spark.range(5_000).selectExpr(
        "id AS node", "1 hood", "0 page", "id >= 7 is_guest"
    )
    batches = neighbourhoods.assign_guest_batches(
        assignments.selectExpr("*", "1 AS weight"), guest_weight=100
    )
    sizes = rows(batches.groupBy("is_guest", "shift").count())
    guest_counts = [n for is_guest, _, n in sizes if is_guest]
    assert sum(guest_counts) == 4_993 and max(guest_counts) < 150
    assert [n for is_guest, _, n in sizes if not is_guest] == [7] * len(guest_counts)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    input_rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (1, [1e200, 2e200], 0),
        (2, [1e-200, 2e-200], 0),
        *[(3, [1.0, 2.0], 0)] * 2,
    ]
    input_rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [1.0, 2.0], 1)]
    input_rows += [(7, [1.0, 2.0, 0.0], 0), (None, [1.0, 2.0], 0)]
    assert rows(
        find_near_duplicate_vectors(documents(spark, input_rows, VECTORS_SCHEMA))
    ) == [
        (None, 0, None, True),
        *[(n, 3, 1, n == 1) for n in (1, 2, 3, 3)],
        *[(n, 0, n, True) for n in (4, 5, 6, 7, *range(10, 22))],
    ]
    assert (
        find_near_duplicate_vectors(documents(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, larger_shop):
    result = queries.embedding_near_dedup(spark, larger_shop)
    assert_matches_sql(result, sql.COSINE_COMPONENTS, larger_shop)
