"""Test toxicity scoring. The insults in this module are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.boosting import fit_forest, fit_isotonic
from starmart.llm.toxicity import train_toxicity_model
from starmart.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tests.llm.corpus import documents, generate_words, text
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grobnik"]), np.array([[0.5]]))
    texts = pa.array(["YOU are 5tup1d!! so very i.d.i.o.t grobnik you", "idiot", None])
    sentence_features, word_features, null_features = extract_features(
        texts, lexicon, np.zeros(3, int)
    )
    assert dict(zip(FEATURES, sentence_features)) == {
        "abuse_density": 2.5 / 8,
        "learned_density": 0.5 / 8,
        "stem_density": 0,
        "insult_density": 2 / 8,
        "n_abusive": 2,
        "second_person_density": 2 / 8,
        "second_person_near_abuse": 2.5 / 8,
        "capitals": 1 / 8,
        "punctuation": 2 / 8,
        "exclamations": 2 / 8,
        "obfuscation": 2 / 8,
        "n_words": 8,
    }
    assert word_features[FEATURES.index("second_person_near_abuse")] == 0
    assert not null_features.any()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2_000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 2] < 0.6)).astype(int)
    forest = fit_forest(features[:1_500], labels[:1_500], n_trees=20, depth=2)
    assert np.mean((forest.log_odds(features[1_500:]) > 0) == labels[1_500:]) > 0.96


def test_isotonic_fit_pools_ties_and_violators():
    knots = fit_isotonic(np.array([1, 2, 3, 3, 4, 5]), np.array([0, 1, 1, 0, 0, 1]))
    assert list(np.interp([0, 2, 3, 4, 4.5, 9], *knots)) == [0, 0.5, 0.5, 0.5, 0.75, 1]


def test_learns_out_of_lexicon_insults_and_scores_edge_cases(spark):
    train_data = [
        (n, text(generate_words(n, 30), ["Grobnik,"] * (n % 5 == 0)))
        for n in range(200)
    ]
    train_data += [train_data[0], (200, None), (201, ""), (None, "grobnik")]
    labels = [(n, int(n % 5 == 0 and n < 200)) for n in range(202)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = train_toxicity_model(
        documents(spark, train_data), documents(spark, labels, LABELS_SCHEMA), 150
    )
    test_data = [
        (1, text(generate_words(300, 30), ["GR0BNIK!"])),
        (2, text(generate_words(301, 100_000), ["grobnik"] * 4_000)),
        (3, text(generate_words(302, 30))),
        (4, None),
        (5, ""),
    ]
    scores = rows(documents(spark, test_data).select("doc_id", model.score()))
    assert [round(score) for _, score in scores] == [1, 1, 0, 0, 0]
    assert scores[3][1] == scores[4][1]
    assert documents(spark, []).select(model.score()).collect() == []


def test_untrained_model_returns_neutral_score(spark):
    docs = documents(spark, [(1, "you idiot")])
    model = train_toxicity_model(docs, documents(spark, [], LABELS_SCHEMA))
    assert docs.select(model.score()).first()[0] == pytest.approx(0.5)


def test_held_out_precision_and_recall(spark, larger_shop):
    labels = spark.read.parquet(f"{larger_shop}/labels.parquet")
    result = (
        queries.toxicity_scores(spark, larger_shop)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    toxic, predicted = np.array(rows(result, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() >= 0.75
    assert toxic[predicted == 1].mean() >= 0.9
