import random
from collections import Counter

import pytest

from starmart.llm import queries, sql
from starmart.llm.substrings import (
    find_longest_duplicate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    brute_force_dedup_words,
    generate_words,
    text,
    split_words,
)
from tests.support import assert_matches_sql, rows


def assert_matches_brute_force(spark, data, window, **options):
    result = remove_duplicate_substrings(
        documents(spark, data), window, **options
    ).collect()
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in result
    )
    assert Counter(
        (r.doc_id, r.n_words, *split_words(r.text)) for r in result
    ) == Counter(
        (doc_id, n_words, *words)
        for doc_id, n_words, words in brute_force_dedup_words(data, window)
    )
    return {row.doc_id: row for row in result}


def test_edge_cases_and_window_boundaries(spark):
    shared = generate_words(0, 120)
    data = [
        (-5, text(generate_words(1, 30), shared)),
        (2, "One line.\n" + "\t".join(shared[:50]) + "\r\nAnother  line.\n"),
        (3, text(generate_words(3, 9), shared[10:59], generate_words(4, 9))),
        (4, text(replace_words(shared, 60))),
        (5, text(generate_words(5, 60), generate_words(5, 60))),
        (6, text(shared).upper()),
        (7, " ".join(shared)),
        (8, None),
        (9, ""),
        (10, " \n\v\f "),
        (None, text(shared)),
        (11, text(generate_words(6, 70))),
        (11, text(generate_words(6, 70))),
        (11, text(generate_words(6, 70), shared)),
        (12, text(generate_words(7, 150_000), shared, generate_words(8, 5))),
        (13, "spam " * 5_000),
        (2**62, "spam " * 50),
    ]
    result = assert_matches_brute_force(spark, data, 50)
    assert result[2].text == "One line.\nAnother  line.\n"
    assert [result[n].n_removed for n in (3, 4, 5, 12, 13, 2**62)] == [
        0,
        119,
        0,
        120,
        0,
        50,
    ]
    assert (result[8].text, result[8].n_words, result[8].document.spans) == (
        None,
        0,
        "mine",
    )


@pytest.mark.parametrize("window", [1, 7, 12])
def test_overlapping_duplicates_without_broadcast_joins(spark, like_a_cluster, window):
    rng = random.Random(window)
    data = [(n, text(rng.choices("ab", k=rng.randint(0, 40)))) for n in range(80)]
    assert_matches_brute_force(spark, data, window, shortest=3)


def test_empty_input_and_input_without_duplicates(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert_matches_brute_force(
        spark, [(1, text(generate_words(1, 80))), (2, "short")], 50
    )


def test_window_size_doubles_until_no_duplicates_are_found(spark):
    shared = generate_words(0, 70)
    data = [
        (1, text(shared)),
        (2, text(generate_words(1, 9), shared)),
        (3, text(shared[:31])),
        (4, "a b"),
    ]
    assert rows(find_longest_duplicate_windows(documents(spark, data))) == [
        (1, 64),
        (2, 64),
        (3, 16),
    ]


def test_query_matches_reference_sql(spark, larger_shop):
    result = queries.substring_dedup(spark, larger_shop)
    assert_matches_sql(result, sql.WORDS_LEFT_AFTER_DEDUP, larger_shop)
