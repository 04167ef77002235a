import random
import re
from collections import Counter

import pytest

from starmart.llm import queries
from starmart.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents, generate_words, text
from tests.support import column, run_duckdb_query, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_detects_items_of_any_length_at_any_offset(spark):
    lengths = (1, 2, 5, 8, 13, 14, 22, 30, 42, 60, 300)
    items = {n: generate_words(f"item{n}", n, "pqrstuvwxy") for n in lengths}
    input_rows = [
        (
            1000 * n + offset,
            text(generate_words(offset, offset), item, generate_words(n, offset % 3)),
        )
        for n, item in items.items()
        for offset in range(17)
    ]
    benchmark = documents(
        spark, [(n, text(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    actual = find_contamination(documents(spark, input_rows), benchmark).collect()
    assert len(actual) == len(input_rows)
    for row in actual:
        assert (row.doc_id // 1000, 1.0) in [
            (m.item_id, m.similarity) for m in row.matches
        ]


def brute_force_best_passages(docs, items, config):
    """Score every passage and yield (doc_id, item_id, similarity, first_word) for each match."""

    def get_shingles(words, item):
        width = min(len(item), config.shingle_words)
        return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]

    item_counts = Counter(
        shingle for item in items.values() for shingle in set(get_shingles(item, item))
    )
    for item_id, item in items.items():
        weights = {
            shingle: item_counts[shingle] ** -0.5
            for shingle in get_shingles(item, item)
        }
        span = len(item) + 2 * (len(item) // 8)
        total = sum(weights.values())
        for doc_id, words in enumerate(docs):
            scored = [(0, 0)]
            for start, shingle in enumerate(get_shingles(words, item)):
                if shingle in weights:
                    overlap = weights.keys() & get_shingles(
                        words[start : start + span], item
                    )
                    scored.append(
                        (round(sum(map(weights.get, overlap)) / total, 9), -start)
                    )
            similarity, negated_start = max(scored)
            if similarity >= config.threshold:
                yield doc_id, item_id, similarity, -negated_start


def collect_matched_passages(spark, docs, items, config):
    docs_df = documents(spark, [(n, text(words)) for n, words in enumerate(docs)])
    benchmark = documents(
        spark, [(n, text(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    return {
        (row.doc_id, match.item_id, round(match.similarity, 9), match.first_word)
        for row in find_contamination(docs_df, benchmark, config).collect()
        for match in row.matches
    }


def test_detects_items_edited_in_the_middle_at_any_offset(spark):
    items = {
        n: generate_words(f"item{n}", n, "pqrstuvwxy")
        for n in (24, 29, 30, 34, 39, 42, 45, 59)
    }
    # Synthetic contamination: benchmark items with words replaced, inserted or deleted midway.
    docs = [
        generate_words(offset, offset)
        + item[: n // 2]
        + generate_words(n, added)
        + item[n // 2 + dropped :]
        for n, item in items.items()
        for size in (1, 2, 3)
        for added, dropped in ((size, size), (size, 0), (0, size))
        for offset in range(10)
    ]
    expected = set(brute_force_best_passages(docs, items, MatchConfig()))
    assert len(docs) / 2 < len(expected) < len(docs)
    assert collect_matched_passages(spark, docs, items, MatchConfig()) == expected


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(3, 0.5), MatchConfig(8, 1.0)]
)
def test_detected_passages_match_brute_force(spark, matching):
    rng = random.Random(0)
    instruction = generate_words("instruction", 30)
    items = {n: generate_words(f"item{n}", n) for n in (1, 4, 9, 17, 33, 60, 120)}
    items |= {200 + n: instruction + generate_words(n, 6 + n) for n in range(6)}
    items[300] = generate_words("refrain", 7) * 4
    # Synthetic contamination: benchmark items with words replaced, inserted, deleted and repeated.
    docs = []
    for doc_id, item in enumerate([*items.values()] * 30):
        words = list(item)
        for _ in range(rng.randrange(5)):
            position = rng.randint(0, len(words))
            added = rng.choice(
                [generate_words(position, rng.randrange(8)), words[:position][-4:]]
            )
            words[position : position + rng.randrange(3)] = added
        docs.append(
            generate_words(doc_id, rng.randrange(150))
            + words
            + generate_words(0, doc_id % 7)
        )
    expected = set(brute_force_best_passages(docs, items, matching))
    assert {item_id for _, item_id, _, _ in expected} == items.keys()
    assert collect_matched_passages(spark, docs, items, matching) == expected


def test_handles_edits_partial_items_and_edge_case_rows(spark, like_a_cluster):
    item = generate_words(0, 56)
    filler = generate_words(1, 40)
    benchmark = [
        (7, text(item)),
        (7, text(item)),
        (8, None),
        (9, "?!"),
        (None, text(generate_words(2, 20))),
    ]
    input_rows = [
        (1, text(filler) + "\n" + ",\n".join(item).upper() + "%%%"),
        (2, text(filler, item[:3], ["swapped"], item[4:], filler)),
        (3, text(filler) + text(item) + text(filler)),
        (4, text(generate_words(3, 120_000), item)),
        (5, text(generate_words(2, 20))),
        (6, text(item)),
        (6, text(item)),
        (None, text(item)),
        (6, text(filler)),
        (10, text(filler, item[:40], filler)),
        (11, text(item[::-1])),
        (12, None),
        (13, ""),
    ]
    docs = documents(spark, input_rows)
    items = documents(spark, benchmark, ITEMS_SCHEMA)
    assert rows(
        find_contamination(docs, items), "doc_id", "round(similarity * 52)"
    ) == [
        (None, 52),
        (1, 52),
        (2, 48),
        (3, 50),
        (4, 52),
        (5, 52),
        (6, 0),
        (6, 52),
        (6, 52),
        (10, 0),
        (11, 0),
        (12, 0),
        (13, 0),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert column(clean_df, "doc_id") == [6, 10, 11, 12, 13]


def test_shared_instructions_alone_are_not_contamination(spark):
    instruction = generate_words(0, 50)
    items = documents(
        spark,
        [(n, text(instruction, generate_words(n, 8))) for n in range(1, 17)],
        ITEMS_SCHEMA,
    )
    input_rows = [
        (1, text(instruction, generate_words(99, 8))),
        (2, text(instruction, generate_words(5, 8))),
    ]
    docs = documents(spark, input_rows)
    assert rows(find_contamination(docs, items), "doc_id", "matches.item_id") == [
        (1, []),
        (2, [5]),
    ]


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c")])
    items = documents(spark, [(1, "a b c")], ITEMS_SCHEMA)
    assert column(find_contamination(docs, items.limit(0)), "contaminated") == [False]
    assert find_contamination(docs.limit(0), items).collect() == []


def test_query_flags_every_verbatim_match_and_no_unrelated_text(spark, larger_shop):
    def load_normalized_words(table):
        _, records = run_duckdb_query(f"SELECT #1, text FROM {table}", larger_shop)
        return {
            key: re.findall(r"[^\W_]+", content.lower()) for key, content in records
        }

    items = load_normalized_words("benchmark").values()
    docs = {
        doc_id: text(words)
        for doc_id, words in load_normalized_words("documents").items()
    }
    verbatim_ids = {
        n for n, doc in docs.items() if any(text(item) in doc for item in items)
    }
    affixes = [text(affix) for item in items for affix in (item[:7], item[-7:])]
    partial_ids = {
        n for n, doc in docs.items() if any(affix in doc for affix in affixes)
    }
    result = queries.benchmark_decontamination(spark, larger_shop)
    assert (
        set()
        < verbatim_ids
        <= set(column(result.filter("contaminated"), "doc_id"))
        <= partial_ids
    )
