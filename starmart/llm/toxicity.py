"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

No fixed word list covers every language, so a lexicon is also learned from the labels. To avoid
target leakage, examples are split into folds and each example's features use a lexicon built from
the other folds only. The calibration is likewise fitted on out-of-fold predictions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import batches
from starmart.llm.boosting import Forest, fit_forest, fit_isotonic
from starmart.llm.frames import bounded_sample, limit_arrow_batches
from starmart.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_features,
    normalize_and_stem,
)
from starmart.storage.scratch import materialize, release

_N_FOLDS = 8
# Log-likelihood ratio thresholds for a term to enter the lexicon and to reach full strength.
_LEAST_EVIDENCE, _FULL_EVIDENCE = 4, 10


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, a tree ensemble and calibration knots mapping log odds to probability."""

    lexicon: Lexicon
    forest: Forest
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is toxic. Nulls are scored as empty strings."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._score(texts[s]) for s in batches.slice_by_size(texts)]
                )
            )

        limit_arrow_batches(SparkSession.active())
        return toxicity(F.make_valid_utf8(text))

    def _score(self, texts: pa.Array) -> np.ndarray:
        features = extract_features(texts, self.lexicon, np.zeros(len(texts), int))
        log_odds = self.forest.log_odds(features)
        # Blend in a little of the raw score to break ties introduced by isotonic calibration.
        return 0.999 * np.interp(log_odds, *self.calibration) + 0.001 / (
            1 + np.exp(-log_odds)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model using only the given documents (doc_id, text) and labels (doc_id, toxic).

    At most `max_examples` labelled documents are sampled deterministically, and only their features
    are collected to the driver. The lexicon keeps every qualifying term in the sample. Texts are
    deduplicated, conflicting labels resolve to toxic, and null ids and labels are dropped. With no
    training examples, every text scores 0.5.
    """
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").max("toxic")
    )
    sampled_labels = bounded_sample(
        doc_labels.toDF("doc_id", "toxic"), max_examples, "doc_id"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.make_valid_utf8("text").alias("text"))
        .agg(F.expr("int(max(toxic) > 0) AS toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)))
    )
    examples = materialize(examples, "toxicity-examples")
    lexicon = _learn_lexicon(examples)
    features, targets, folds = _build_feature_matrix(examples, lexicon, max_examples)
    release(examples)

    oof_log_odds = np.zeros(len(targets))
    for fold in np.unique(folds):
        fold_forest = fit_forest(
            features[folds != fold], targets[folds != fold], n_trees, depth
        )
        oof_log_odds[folds == fold] = fold_forest.log_odds(features[folds == fold])
    knots = (
        fit_isotonic(oof_log_odds, targets)
        if len(targets)
        else (np.zeros(1), np.full(1, 0.5))
    )
    full_lexicon = Lexicon(lexicon.terms, lexicon.strengths[:, _N_FOLDS:])
    return ToxicityModel(
        full_lexicon, fit_forest(features, targets, n_trees, depth), knots
    )


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn terms found mostly in toxic texts. Version k excludes fold k; the last uses all."""
    base_rate = examples.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    count_cols = [
        f"{label}{fold}" for fold in range(_N_FOLDS) for label in ("clean", "toxic")
    ]

    def count_terms(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_text_slices(partition):
            words = batches.split_words(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            normalized, stems = map(
                pa.Array.dictionary_encode, normalize_and_stem(words.vocabulary)
            )
            # Deduplicate words within each text. A stem still counts once per distinct word.
            row_ids = batches.segment_ids_from_offsets(words.offsets)
            row_word_keys = (
                row_ids * len(normalized.dictionary)
                + normalized.indices.to_numpy()[words.codes]
            )
            first_indices = np.unique(row_word_keys, return_index=True)[1]
            for terms in (normalized, stems):
                counts = np.zeros((len(count_cols), len(terms.dictionary)), np.int32)
                term_ids = terms.indices.to_numpy()[words.codes[first_indices]]
                np.add.at(counts, (col_indices[row_ids[first_indices]], term_ids), 1)
                yield pa.record_batch(
                    [terms.dictionary, *counts], names=["term", *count_cols]
                )

    def build_llr_expr(held_out_fold: int) -> str:
        toxic, clean = (
            f"({label} - {label}{held_out_fold})" if held_out_fold < _N_FOLDS else label
            for label in ("toxic", "clean")
        )
        toxic_rate = f"try_divide({toxic}, {toxic} + {clean})"
        clean_llr = f"{clean} * coalesce(ln((1 - {toxic_rate}) / {1 - base_rate}D), 0)"
        return f"if({toxic_rate} >= {(1 + base_rate) / 2}D, {toxic} * ln({toxic_rate} / {base_rate}D) + {clean_llr}, 0)"

    term_rows = (
        examples.mapInArrow(
            count_terms, f"term string, {' int, '.join(count_cols)} int"
        )
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .withColumn("clean", F.expr(" + ".join(count_cols[::2])))
        .withColumn("toxic", F.expr(" + ".join(count_cols[1::2])))
        .filter("toxic > 1")
        .selectExpr(
            "term",
            f"array({', '.join(map(build_llr_expr, range(_N_FOLDS + 1)))}) AS evidence",
        )
        .filter(F.array_max("evidence") >= _LEAST_EVIDENCE)
        .collect()
    )
    llrs = np.array([row.evidence for row in term_rows]).reshape(-1, _N_FOLDS + 1)
    strengths = np.minimum(llrs / _FULL_EVIDENCE, 1) ** 3 * (llrs >= _LEAST_EVIDENCE)
    return Lexicon(pa.array([row.term for row in term_rows], pa.string()), strengths)


def _build_feature_matrix(
    examples: DataFrame, lexicon: Lexicon, max_examples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the examples' features, labels and folds in an order independent of partitioning."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        versions = folds.to_numpy()
        chunks = [
            extract_features(texts[s], lexicon, versions[s])
            for s in batches.slice_by_size(texts)
        ]
        return pa.array(list(np.concatenate(chunks)))

    featurized = examples.select(
        featurize.asNondeterministic()("text", "fold"), "toxic", "fold"
    )
    featurized = featurized.toDF("features", "toxic", "fold")
    rows = (
        featurized.orderBy(F.xxhash64(*featurized.columns))
        .limit(max_examples)
        .collect()
    )
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    return (
        features,
        np.array([row.toxic for row in rows]),
        np.array([row.fold for row in rows]),
    )
