"""Test sequence packing against the reference tokenizer, naive best fit and the lower bound."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starmart.llm.bpe import BpeTokenizer
from starmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starmart.llm.packing_plan import (
    best_fit_decreasing,
    count_sequences,
    split_into_equal_groups,
    plan_packing,
)
from starmart.llm.queries import best_fit_packing, tokenizer_file
from starmart.session import create_small_df
from tests.llm.corpus import generate_edge_case_texts, documents, generate_words, text
from tests.support import rows

SHARES = (2 / 5, 1 / 3, 1 / 4)


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer(tokenizer_file("word_bpe_49k.json"))


def reference_pieces(docs, capacity):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, content in docs:
        ids = [
            *reference_tokenizer.encode(content or "", add_special_tokens=False).ids,
            0,
        ]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_valid_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def planned_lengths(plan):
    lengths = Counter()
    for pattern in plan:
        for length, count in pattern.slots:
            lengths[length] += count * pattern.copies
    return lengths


def test_groups_are_balanced_by_splitting_frequent_lengths():
    assert [
        list(group) for group in split_into_equal_groups({9: 1, 8: 5, 7: 1, 6: 1}, 3)
    ] == [
        [[9, 1], [8, 2]],
        [[8, 3]],
        [[7, 1], [6, 1]],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_best_fit_leaves_same_free_space_as_naive_best_fit(seed):
    lengths = random.Random(seed).choices(range(1, 5 + 3 * seed), k=200)
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((64 if best_fit is None else best_fit) - length)
    plan = best_fit_decreasing([], Counter(lengths), 64)
    assert sorted(
        pattern.room for pattern in plan for _ in range(pattern.copies)
    ) == sorted(free_space)


@pytest.mark.parametrize("seed", range(40))
def test_plan_assigns_each_piece_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 100, 2048])
    counts = [1, 1, 2, 50, 10**12]
    histogram = {rng.randint(1, capacity): rng.choice(counts) for _ in range(seed)}
    plan = plan_packing(histogram, capacity, 12, SHARES)
    assert planned_lengths(plan) == histogram
    for pattern in plan:
        used_capacity = sum(length * count for length, count in pattern.slots)
        assert 0 < used_capacity == capacity - pattern.room <= capacity


def test_plan_is_near_optimal_on_best_fit_worst_case():
    histogram = {1030: 6 * 10**9, 524: 6 * 10**9, 518: 6 * 10**9, 500: 12 * 10**9}
    assert count_sequences(best_fit_decreasing([], histogram, 2048)) == 11 * 10**9
    assert count_sequences(plan_packing(histogram, 2048, 48, SHARES)) < 9 * 10**9 + 20


def test_plan_for_trillion_pieces_is_compact_with_high_utilization():
    rng = random.Random(0)
    lengths = Counter(
        int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(100_000)
    )
    histogram = {length: n * 10**7 + length for length, n in lengths.items()}
    plan = plan_packing(histogram, 2048, 48, SHARES)
    assert len(plan) < 3 * 2048
    assert 2048 * count_sequences(plan) < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_packed_token_ids_match_reference_tokenizer_on_edge_cases(spark, tokenizer):
    data = [
        *enumerate(generate_edge_case_texts(3, 60)),
        *[(100, "a " * 31), (101, "a " * 32), (102, text(generate_words(1, 20_000)))],
        *[(103, "Twice.")] * 2,
        (None, "No id."),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, data), tokenizer, capacity=32), capacity=32
    )
    count_valid_sequences(packed_df, 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    unpacked = Counter()
    for *piece, length, _, sequence_id, offset in packed_df.collect():
        sequence = sequences[sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(offset)] == piece[0]
        unpacked[
            *piece, length, bytes(sequence.token_ids[4 * offset :][: 4 * length])
        ] += 1
    assert unpacked == Counter(reference_pieces(data, 32))


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, configure
):
    data = [(n, 0, 5 if n % 3 == 0 else n % 40 + 1, "old", "mine") for n in range(600)]
    pieces_df = documents(
        spark, data, "doc_id int, piece int, length int, offset string, at string"
    )
    packed_df = pack_pieces(pieces_df.coalesce(1), capacity=40)
    assert rows(packed_df.select("at", "count").distinct()) == [("mine", "mine")]
    assert count_valid_sequences(packed_df, 40) <= sum(row[2] for row in data) / 40 + 3
    expected = rows(packed_df)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert rows(pack_pieces(pieces_df, capacity=40)) == expected


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert rows(pack_pieces(tokenize_and_split(documents(spark, []), tokenizer))) == []
    pieces_df = create_small_df(spark, [(None,), (0,), (9,), (8,)], "length int")
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_pieces(pieces_df, capacity=8, key=["length"])


def test_generated_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_shop):
    docs = pq.read_table(f"{sample_shop}/documents.parquet").to_pydict()
    pieces = list(reference_pieces(zip(docs["doc_id"], docs["text"]), 2048))
    packed_df = best_fit_packing(spark, sample_shop)
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_valid_sequences(packed_df, 2048)
        <= sum(piece[3] for piece in pieces) / 2048 + 2
    )
