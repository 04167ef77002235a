import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.byte_network import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    train_network,
)
from starmart.llm.language import (
    LanguageModel,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import documents, generate_words, text
from tests.support import column, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru"],
    "bb": ["sch", "ün", "ber", "tz"],
    "cc": ["да", "ну", "ко"],
}


def generate_language_text(lang, seed, n_words):
    return text(generate_words(seed, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def training(spark):
    data = [
        (n, generate_language_text(lang, n, 3 + n), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    data += [
        (1, None, "aa"),
        (2, "", "dd"),
        (3, "12 34", "ee"),
        (None, "kalo", None),
        data[0],
    ]
    return documents(spark, data, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, steps=80)


def test_gradients_match_finite_differences():
    data = np.frombuffer(b"the quick fox" + b"der flinke Fuchs", np.uint8)
    offsets = np.array([0, 13, 29])
    classes = np.array([0, 1])
    initial_network = train_network(
        data, offsets, classes, filters_per_width=2, steps=1
    )
    network = ByteNetwork(*(weights.astype(float) for weights in initial_network))
    windows = extract_windows(data, offsets[:-1], offsets[1:])

    def compute_loss():
        return -np.log(network.probabilities(windows)[[0, 1], classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        delta = np.random.default_rng(0).normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_forward_pass_matches_naive_implementation(model):
    network = model.network
    content = list(generate_language_text("bb", 7, 4).encode())
    symbols = content + [256] * (WINDOW_BYTES - len(content))
    width = max(FILTER_WIDTHS)
    pooled = [
        max(
            network.embedding[symbols[n : n + width]].ravel() @ kernel
            for n in range(WINDOW_BYTES - 4)
        )
        for kernel in network.filters.T
    ]
    logits = (
        np.maximum(pooled + network.filter_bias, 0) @ network.output
        + network.output_bias
    )
    windows = extract_windows(
        np.array(content), np.array([0]), np.array([len(content)])
    )
    expected = np.exp(logits - np.logaddexp.reduce(logits))
    assert network.probabilities(windows)[0] == pytest.approx(
        expected, rel=1e-3, abs=1e-30
    )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = LanguageModel(
        model.languages, ByteNetwork(*map(np.zeros_like, model.network))
    )
    predictions_df = documents(spark, [(1, "tz")]).select(
        uniform_model.predict().alias("guess")
    )
    assert rows(predictions_df, "guess.lang_pred", "round(guess.score, 2)") == [
        ("aa", 0.33)
    ]


def test_training_uses_text_after_long_numeric_prefix(spark):
    data = [
        (1, "0 " * 20_000 + generate_language_text(lang, 1, 20), lang)
        for lang in SYLLABLES
    ]
    model = train_language_model(documents(spark, data, LABELLED_SCHEMA), steps=40)
    docs = documents(
        spark,
        [(1, generate_language_text(lang, 2, 20), lang) for lang in SYLLABLES],
        LABELLED_SCHEMA,
    )
    assert rows(docs.select("lang", model.predict()["lang_pred"])) == [
        (n, n) for n in SYLLABLES
    ]


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    data = [
        (1, generate_language_text("aa", 100, 8).upper()),
        (
            2,
            generate_language_text("aa", 101, 2_000)
            + " "
            + generate_language_text("bb", 102, 100_000),
        ),
        (3, generate_language_text("cc", 103, 2)),
        (3, generate_language_text("cc", 103, 2)),
        (None, generate_language_text("bb", 104, 9)),
        (4, None),
        (5, ""),
        (6, "12 + 30 = 42 \U0001f600"),
    ]
    docs = documents(spark, data)
    predictions_df = docs.select("doc_id", model.predict().alias("guess"))
    assert model.languages == ("aa", "bb", "cc")
    assert rows(predictions_df, "doc_id", "guess.lang_pred", "round(guess.score)") == [
        (None, "bb", 1),
        (1, "aa", 1),
        (2, "bb", 1),
        (3, "cc", 1),
        (3, "cc", 1),
        (4, "und", 0),
        (5, "und", 0),
        (6, "und", 0),
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, column(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 1, 2, 3, 3],
    )


def test_training_on_capped_sample_is_independent_of_partitioning(training):
    model_a, model_b = (
        train_language_model(training.repartition(n), 30, steps=3) for n in (1, 4)
    )
    assert model_a.languages == model_b.languages
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_untrained_model_predicts_undetermined_language(spark, training):
    untrained = train_language_model(training.limit(0))
    assert rows(documents(spark, [(1, "kalo")]).select(untrained.predict())) == [
        (("und", 0.0),)
    ]
    assert filter_by_language_score(training.limit(0), untrained).collect() == []
    assert filter_by_language_score(training, untrained).count() == training.count() - 3


def test_held_out_accuracy(spark, larger_shop):
    ground_truth_df = spark.read.parquet(f"{larger_shop}/documents.parquet")
    result = (
        queries.language_id(spark, larger_shop)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(result) == ground_truth_df.count() and all(
        0 <= row.score <= 1 for row in result
    )
    assert np.mean([row.lang_pred == row.lang for row in result if row.held_out]) > 0.97
