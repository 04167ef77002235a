import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.session import create_small_df
from starmart.storage.scratch import materialize
from tests.llm.corpus import documents, replace_words, generate_words, text
from tests.support import column, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    original = generate_words(0, 200)
    benchmark_words = generate_words(1, 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [text(benchmark_words)]}),
        tmp_path / "benchmark.parquet",
    )
    texts = [
        (1, text(original)),
        (2, text(replace_words(original, 100))),
        (3, text(generate_words(3, 70), original[:60])),
        (4, text(original[100:160])),
        (5, text(generate_words(5, 20), benchmark_words)),
        *[(6, text(generate_words(6, 20_000)))] * 2,
        (None, text(generate_words(7, 20))),
        (8, None),
        (9, ""),
        (10, "123 456"),
    ]
    data = [
        (doc_id, content, "aa" if doc_id else None, None, None)
        for doc_id, content in texts
    ]
    docs = documents(spark, data, DOCUMENTS_SCHEMA)
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = results[name] = materialize(stage(spark, docs, str(tmp_path)))

    assert {name: column(result, "doc_id") for name, result in results.items()} == {
        "language_id": [None, 1, 2, 3, 4, 5, 6, 6],
        "near_duplicates": [None, 1, 3, 4, 5, 6],
        "substring_dedup": [None, 1, 3, 5, 6],
        "decontamination": [None, 1, 3, 6],
        "sentencepiece": [None, 1, 3, 6],
    }
    trimmed_df = results["decontamination"].filter("doc_id = 3")
    expected_text = text(generate_words(3, 70))
    assert rows(trimmed_df, "text", "n_chars", "n_words") == [
        (expected_text, len(expected_text), "mine")
    ]
    assert column(docs, "round_trip") == [True] * 4


def test_empty_tables_produce_no_tokens(spark, tmp_path, sample_shop):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_shop}/{name}").slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_id_labels_documents_and_drops_unknown_languages_and_gibberish(
    spark, larger_shop
):
    # Synthetic texts that are not in any of the corpus languages.
    unknown_language_texts = [
        "今天天气很好，我们一起去公园散步，然后回家吃晚饭。" * 5,
        "Сегодня хорошая погода, и мы вместе идём гулять в парк. " * 5,
        "الطقس جميل اليوم وسنذهب معا إلى الحديقة",
        "xqzj kkkk",
        "asdf qwer zxcv jkl hjkl wxyz qqq vbnm " * 5,
    ]
    corpus = spark.read.parquet(f"{larger_shop}/documents.parquet")
    sample = corpus.orderBy("doc_id").first()
    noisy_text = f"{sample.text[:30]} qzkxv7jwkq2xjzvkq {sample.text[30:60]}"
    extra_rows = [
        (-1, noisy_text, None, None, None),
        *((-2, t, None, None, None) for t in unknown_language_texts),
    ]
    docs = corpus.unionByName(create_small_df(spark, extra_rows, DOCUMENTS_SCHEMA))
    actual = rows(
        corpus_pipeline.language_id(spark, docs, larger_shop), "doc_id", "lang"
    )
    assert actual == [(-1, sample.lang), *rows(corpus, "doc_id", "lang")]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_unlabelled_null_and_empty_texts(spark, sample_shop, name):
    docs = documents(
        spark, [(1, None), (2, ""), (3, " \n"), (4, text(generate_words(4, 60)))]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_shop)
    assert column(result, "doc_id") == ([4] if name == "language_id" else [1, 2, 3, 4])


def test_missing_tokenizer_fails_before_reading_input(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="Set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "no such folder")
