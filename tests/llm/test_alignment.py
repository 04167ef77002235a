"""Test token alignment against a reference that encodes full texts and enumerates every link."""

import hashlib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.alignment import TokenizerPair, align_tokens
from starmart.llm.queries import cross_tokenizer_alignment, tokenizer_file
from starmart.storage.scratch import materialize
from tests.llm.corpus import generate_edge_case_texts, documents, generate_words, text
from tests.support import rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(*map(tokenizer_file, TOKENIZER_FILES))


@cache
def libraries():
    a = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=tokenizer_file(TOKENIZER_FILES[1]))


def get_alignment_groups(content):
    """Return the alignment groups of a text as (A token IDs, B token IDs) pairs."""
    if not content:
        return []
    a, b = libraries()
    encoded = a.encode(f" {content}", add_special_tokens=False)
    b_ids = b.encode(content)
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.encode()
        )
        for piece in (b.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {content}".encode():
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((encoded.ids, b_ids)):
        for token_id, end in zip(ids, end_offsets[side]):
            groups[bisect_left(shared_boundaries, end)][side].append(token_id)
    return groups


def brute_force_scores(docs):
    groups = [get_alignment_groups(content) for _, content in docs]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, doc_links in zip(docs, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            hashlib.sha256(serialized.encode()).hexdigest() if doc_groups else "",
        )


def scores(docs, tokenizers, **kwargs):
    aligned = align_tokens(docs, tokenizers)
    return rows(aligned.score(materialize(aligned.count_links()), **kwargs))


@pytest.mark.parametrize("max_broadcast_pairs", [1 << 20, 50, 0])
def test_scores_match_brute_force_for_any_broadcast_limit(
    spark, tokenizers, max_broadcast_pairs
):
    input_rows = [
        *enumerate(generate_edge_case_texts(4, 400)),
        *[
            (500, text(generate_words(1, 30_000))),
            (501, "x" + "a" * 400),
            (502, "a▁sign"),
            (503, " "),
        ],
        *[(504, "Twice over.")] * 2,
        (None, "No id."),
    ]
    assert tokenizers.by_words
    actual = scores(
        documents(spark, input_rows),
        tokenizers,
        max_broadcast_pairs=max_broadcast_pairs,
    )
    assert Counter(actual) == Counter(brute_force_scores(input_rows))


def test_alignment_returns_token_ids_per_group(spark, tokenizers):
    input_rows = [(1, "Unbelievable café, 2048 🌿"), (2, None)]
    actual = rows(align_tokens(documents(spark, input_rows), tokenizers).groups())
    assert actual == [
        (doc_id, get_alignment_groups(content)) for doc_id, content in input_rows
    ]


def test_all_tied_pairs_are_marked_best(spark, tokenizers):
    [([a_id], b_ids)] = get_alignment_groups("2048")
    aligned = align_tokens(
        documents(spark, [(1, "2048 2048"), (2, "2048")]), tokenizers
    )
    assert rows(aligned.count_links()) == sorted(
        (a_id, b_id, 2, True) for b_id in b_ids
    )


def test_long_run_without_shared_boundaries_is_not_exploded(spark, tokenizers):
    content = "{" * 400_000
    n_links = sum(
        len(a_ids) * len(b_ids) for a_ids, b_ids in get_alignment_groups(content)
    )
    assert n_links > 10**9
    [actual] = scores(documents(spark, [(1, content)]), tokenizers)
    assert actual[4:7] == (n_links, n_links, n_links)


def test_handles_empty_input_and_invalid_utf8(spark, tokenizers):
    assert scores(documents(spark, []), tokenizers) == []
    # Simulate corruption with 0xFF, which is never valid in UTF-8.
    corrupt_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert scores(corrupt_df, tokenizers) == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_query_matches_brute_force_on_generated_corpus(spark, sample_shop):
    docs = pq.read_table(f"{sample_shop}/documents.parquet").to_pydict()
    expected = brute_force_scores(list(zip(docs["doc_id"], docs["text"])))
    assert rows(cross_tokenizer_alignment(spark, sample_shop)) == sorted(expected)
