import random
from collections import Counter
from fractions import Fraction

import numpy as np

from starmart.llm import jaccard, neighbourhoods, queries, sql
from starmart.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from starmart.llm.jaccard import drop_near_duplicates, find_jaccard_components
from tests.llm.corpus import (
    documents,
    replace_words,
    brute_force_jaccard_groups,
    generate_words,
    text,
)
from tests.support import assert_matches_sql, rows


def assert_matches_brute_force(spark, data, shingle_size, threshold, **options):
    result = rows(
        find_jaccard_components(
            documents(spark, data), shingle_size, threshold, **options
        )
    )
    assert Counter(result) == Counter(
        brute_force_jaccard_groups(data, shingle_size, threshold)
    )
    return {doc_id: component for doc_id, _, component in result}


def test_tree_candidates_match_brute_force_bound_check():
    rng = np.random.default_rng(0)
    bases = [rng.integers(2**62, size=size) for size in (5, 60, 70, 400)]
    sets = [base[rng.random(len(base)) < 0.93] for base in bases for _ in range(150)]
    points = np.stack(list(map(count_vector, sets)))
    sizes = np.array(list(map(len, sets)))
    tree = CountTree(points, sizes)
    threshold = Fraction(17, 20)
    for point, size in zip(points[::7], sizes[::7]):
        is_candidate = meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), sizes + size, threshold
        )
        assert sorted(tree.candidates(point, size, threshold)) == list(
            np.flatnonzero(is_candidate)
        )


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base = generate_words(0, 23)
    long_words = generate_words(1, 100_000)
    data = [
        (1, text(base)),
        (2, text(base[:20])),
        (3, text(base[:18])),
        (4, text(base[4:])),
        (5, "a b c"),
        (6, "A\tB\nC "),
        (7, "a b b c"),
        (8, "É"),
        (9, "é"),
        (10, None),
        (11, None),
        (12, " "),
        (13, ""),
        (None, text(base)),
        (14, "twice"),
        (14, "twice"),
        (15, "twice"),
        (15, "a b c"),
        (16, text(long_words)),
        (-17, text(replace_words(long_words, 5, 50_000))),
    ]
    components = assert_matches_brute_force(spark, data, 4, 0.85)
    assert [components[n] for n in (2, 3, 4, 6, 7, 9, 11, 14, 16)] == [
        1,
        1,
        4,
        5,
        7,
        9,
        11,
        5,
        -17,
    ]


def test_large_near_duplicate_clusters_across_multiple_pages(spark, like_a_cluster):
    rng = random.Random(0)
    base = generate_words(0, 60)
    footer = generate_words(1, 25)
    edits = [rng.sample(range(60), rng.randint(0, 2)) for _ in range(150)]
    texts = [text(replace_words(base, *positions)) for positions in edits]
    texts += [text(base[rng.randint(0, 25) : rng.randint(35, 60)]) for _ in range(80)]
    texts += [text(generate_words(n, rng.randint(1, 8)), footer) for n in range(2, 70)]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 3, 0.88, page_shingles=3_000
    )


def test_skewed_page_is_batched_without_losing_edges(spark, monkeypatch):
    batch_sizes = Counter()
    map_groups = jaccard.map_groups

    def spy_map_groups(df, *args):
        batch_sizes.clear()
        batch_sizes.update(rows(df, "hood", "page", "shift"))
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    # Synthetic documents share a long template, but only the two in each pair meet the threshold.
    template = generate_words("form", 60)
    texts = [
        text(template, generate_words(n // 2, 9), generate_words(f"twin{n}", 1))
        for n in range(300)
    ]
    components = assert_matches_brute_force(
        spark, list(enumerate(texts)), 5, 0.8, page_shingles=2_000
    )
    assert len(set(components.values())) == 150
    first_page_size = sum(
        n_sets for (_, page, _), n_sets in batch_sizes.items() if page == 0
    )
    assert first_page_size >= len(texts) and max(batch_sizes.values()) < 60


def test_batch_count_is_capped_at_guest_count(spark):
    assignments_df = spark.range(4).selectExpr(
        "id AS node",
        "1000000 AS weight",
        "1 AS hood",
        "0 AS page",
        "id > 0 AS is_guest",
    )
    non_guest_df = neighbourhoods.assign_guest_batches(
        assignments_df, guest_weight=10
    ).filter("NOT is_guest")
    assert rows(non_guest_df, "shift") == [(0,), (1,), (2,)]


def test_matches_documents_larger_than_page_size(spark):
    base = generate_words(0, 2_000)
    data = [(n, text(replace_words(base, n))) for n in range(3)]
    assert set(
        assert_matches_brute_force(spark, data, 5, 0.8, page_shingles=300).values()
    ) == {0}


def test_dedup_keeps_first_document_per_component_and_preserves_columns(spark):
    base = generate_words(0, 100)
    data = [
        (3, text(base)),
        (4, None),
        (None, "a"),
        *[(2, text(replace_words(base, 50)))] * 2,
    ]
    docs = documents(spark, data)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "component_id") == [
        (None, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


def test_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, larger_shop):
    result = queries.ngram_jaccard_join(spark, larger_shop)
    assert_matches_sql(result, sql.SHINGLE_COMPONENTS, larger_shop)
