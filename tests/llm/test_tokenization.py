import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starmart.llm import queries
from starmart.llm.tokenization import PieceModel, decode, encode
from starmart.session import create_small_df
from tests.llm.corpus import documents, generate_words, text
from tests.support import run_duckdb_query, rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Internationalization notwithstanding, the  quick\tbrown fox\r\n jumps.  ",
    "a" * 301,
    " " * 150 + "x",
    "=" * 97 + "-" * 70,
    "ab" * 120,
    "thereupontheinterestingthingsaretheotherthingsthatarethere" * 4,
    "日本語の文章です" * 9 + "\U0001f600\U0001f9ec\x00 <s> </s> <0x41>",
    "x" * 16,
    "y" * 17,
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def local_model(model_file):
    return PieceModel(model_file)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.text("the rain=\n\r."), min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(local_model, library, texts):
    ids = local_model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert local_model.decode(ids).to_pylist() == [t.replace("▁", " ") for t in texts]


@pytest.mark.parametrize("chunk_chars", [16, 37])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, like_a_cluster, model_file, library, chunk_chars
):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    encoded_df = encode(docs, PieceModel(model_file), chunk_chars)
    assert rows(encoded_df, "doc_id", "token_ids") == list(
        enumerate(library.encode(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_encoding_finds_most_likely_segmentation(
    spark, tmp_path, model_file, byte_fallback
):
    # Build a unigram model from the BPE vocabulary with random scores.
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del proto.pieces[3:259]
    rng = random.Random(0)
    for piece in proto.pieces:
        piece.score = -rng.randint(200, 1000) / 64
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())

    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    for row in encode(docs, PieceModel(tmp_path / "unigram.model"), 23).collect():
        expected = reference.encode(EDGE_CASE_TEXTS[row.doc_id])
        assert sum(map(reference.get_score, row.token_ids)) == sum(
            map(reference.get_score, expected)
        )
        assert reference.decode(row.token_ids) == reference.decode(expected)


def test_edge_cases_round_trip(spark, model_file, library):
    long_text = text(generate_words(0, 60_000))
    data = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (None, "a"),
        (3, "b"),
    ]
    result = queries.tokenize(documents(spark, data), PieceModel(model_file)).collect()
    assert all(row.round_trip for row in result)
    assert Counter((row.doc_id, *(row.token_ids or ())) for row in result) == Counter(
        (doc_id, *library.encode(content or "")) for doc_id, content in data
    )
    assert (
        queries.tokenize(documents(spark, []), PieceModel(model_file)).collect() == []
    )


def test_decode_handles_special_and_invalid_token_ids(spark, model_file, library):
    hello_ids = library.encode("hello")
    data = [
        (1, [1, *hello_ids, 2]),
        (2, [*hello_ids, 10**6, None]),
        (3, [3 + 0xFF]),
        (4, None),
    ]
    ids_df = create_small_df(spark, data, "n int, ids array<int>")
    assert rows(ids_df.select("n", decode("ids", PieceModel(model_file)))) == [
        (1, "hello"),
        (2, "hello ⁇  ⁇ "),
        (3, "�"),
        (4, None),
    ]


def test_query_token_ids_match_sentencepiece(spark, larger_shop, library):
    _, docs = run_duckdb_query(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", larger_shop
    )
    result = queries.sentencepiece_round_trip(spark, larger_shop)
    assert rows(result, "doc_id", "round_trip", "token_ids") == [
        (doc_id, True, library.encode(content)) for doc_id, content in docs
    ]
