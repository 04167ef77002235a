import pytest
from pyspark.sql import functions as F

from starmart.llm import findings, frames
from starmart.llm.decontamination import drop_contaminated, find_contamination
from starmart.llm.findings import attach, sieve
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.session import create_small_df
from tests.llm.corpus import (
    documents,
    replace_words,
    brute_force_dedup_words,
    generate_words,
    text,
)
from tests.support import column, rows


@pytest.fixture
def sieved(monkeypatch):
    """Record the block count of each Bloom filter built during the test."""
    block_counts = []

    def sieve_spy(df, keys, n_blocks):
        block_counts.append(n_blocks)
        return sieve(df, keys, n_blocks)

    monkeypatch.setattr(findings, "sieve", sieve_spy)
    return block_counts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers = spark.range(100_000).select(F.col("id").cast("int"))
    passed, rejected = sieve(numbers, spark.range(0, 100_000, 10), n_blocks=5)
    assert rejected.filter("id % 10 = 0").count() == 0
    assert 10_000 <= passed.count() == 100_000 - rejected.count() < 10_500


@pytest.mark.parametrize("limit, filters", [(10**6, []), (5_000, [1, 1, 1]), (0, [])])
def test_attach_returns_same_rows_for_every_join_strategy(
    spark, configure, monkeypatch, sieved, limit, filters
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    ids = [None, 0, *range(1_000)]
    docs = documents(spark, [(n, None) for n in ids], "doc_id int, text string")
    findings_df = create_small_df(
        spark, [(n, -n) for n in range(0, 8_000, 2)], "doc_id bigint, score int"
    )
    expected = [(n, "mine", None if n is None or n % 2 else -n) for n in ids]

    def collect_joined(how, *columns):
        return rows(
            attach(docs, findings_df, ["doc_id"], how),
            "doc_id",
            "document.score",
            *columns,
        )

    assert collect_joined("left", "score") == expected
    assert collect_joined("inner", "score") == [
        row for row in expected if row[2] is not None
    ]
    assert collect_joined("left_anti") == [
        row[:2] for row in expected if row[2] is None
    ]
    assert sieved == filters


def test_operators_return_correct_results_with_bloom_filter(
    spark, configure, monkeypatch, sieved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(findings, "is_small", lambda *_: False)
    original = generate_words(0, 200)
    item = generate_words(1, 30)
    input_rows = [
        (None, text(original)),
        (1, text(original)),
        (2, text(replace_words(original, 100))),
        *[(3, text(generate_words(3, 70), item))] * 2,
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, input_rows)
    items = documents(spark, [(1, text(item))], "item_id bigint, text string")

    assert column(drop_near_duplicates(docs), "doc_id") == [None, 1, 3, 4, 5]
    assert column(drop_contaminated(docs, items), "doc_id") == [None, 1, 2, 4, 5]
    assert column(find_contamination(docs, items).filter("contaminated"), "doc_id") == [
        3,
        3,
    ]
    assert rows(remove_duplicate_substrings(docs), "doc_id", "n_words - n_removed") == [
        (doc_id, len(remaining))
        for doc_id, _, remaining in brute_force_dedup_words(input_rows, 50)
    ]
    assert sieved
