"""Test word-by-word encoding against full-text encoding by the tokenizer libraries."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.bpe import BpeTokenizer, pretokenize
from starmart.llm.queries import tokenizer_file
from tests.llm.corpus import generate_edge_case_texts


def reference_token_ids(path, texts, plain_specials=False):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_library(name, plain_specials):
    codepoint_texts = [f"{c}, a{c}b {c}{c}.\n{c} x" for c in map(chr, range(0x3100))]
    texts = [*generate_edge_case_texts(1, 2_000), *codepoint_texts]
    path = tokenizer_file(name)
    tokenizer = BpeTokenizer(path, plain_specials)
    assert tokenizer.by_words
    assert tokenizer.encode(pa.array(texts)).tolist() == reference_token_ids(
        path, texts, plain_specials
    )
    for batch in ([], [None], ["a"], ["1"]):
        assert tokenizer.encode(
            pa.array(batch, pa.string())
        ).tolist() == reference_token_ids(path, batch)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("aé世 \n,. ") | st.text(), max_size=5))
def test_pretokenized_words_concatenate_to_original_text(texts):
    words = pretokenize(pa.array(["skipped", *texts])[1:])
    decoded = words.vocabulary.take(words.codes).tolist()
    joined = ["".join(decoded[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
    assert joined == [text or "" for text in texts]


def test_no_sentencepiece_token_crosses_a_word_boundary():
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    regular_ids = range(model.piece_to_id("<0xFF>") + 1, model.vocab_size())
    pieces = [model.id_to_piece(token_id).replace("▁", " ") for token_id in regular_ids]
    assert len(pretokenize(pa.array(pieces)).codes) == len(pieces)


def test_incompatible_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    tokenizer = BpeTokenizer(str(path))
    texts = generate_edge_case_texts(2, 50)
    assert not tokenizer.by_words
    assert tokenizer.encode(pa.array(texts)).tolist() == reference_token_ids(
        str(path), texts
    )
