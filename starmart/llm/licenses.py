"""Licence detection with a paragraph classifier whose predictions are verified against templates.

The classifier is a multinomial logistic regression over a paragraph's word n-grams. It is fitted
once on a bounded set of examples, which also supply its vocabulary and any templates beyond the
standard notices. Scanning uses built-in Spark functions only.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import offsets_from_sizes
from starmart.llm.frames import bounded_sample, literal_frame
from starmart.llm.license_notices import UNKNOWN, generate_synthetic_examples, templates
from starmart.operators.joins import splittable_join

# A line break ends a paragraph unless it falls mid-sentence, as in wrapped text.
_PARAGRAPH_END_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\s{1,3}))"
# Each alternative of a dual licence is classified separately, unless a negation applies to both.
_ALTERNATIVE_LICENSE_PATTERN = r"(?i)\b(?:or|and)\s+(?=(?:under\s+)?the\s)"
_NEGATION_PATTERN = r"(?i)\b(?:not|never|longer)\s+\w+\s+under\b"
_STOP_WORDS = frozenset(
    "a and any be for in into is it may no not of or the this to v with you".split()
)
_MIN_CONTENT_WORDS = 2
_MIN_DOC_FREQUENCY = 3
_NGRAMS_EXPR = """
    array_distinct(flatten(transform(words, (word, i) -> array(
        word, concat_ws(' ', slice(words, i + 1, 2)), concat_ws(' ', slice(words, i + 1, 3))
    ))))
"""


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights, a row per n-gram and a column per family; `unknown` is the first family.

    `templates` maps each family to the n-gram indices of each of its templates.
    """

    families: list[str]
    grams: list[str]
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[list[int]]]


def build_notice_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in training examples (family, text); hand-labelled ones can be appended."""
    return _create_labelled_df(spark, list(generate_synthetic_examples()))


def train_license_model(
    examples: DataFrame, max_examples: int = 20_000
) -> LicenseModel:
    """Train the classifier on at most `max_examples` (family, text) rows, dropping rows with nulls.

    Any n-gram found in at least three examples of a family becomes a feature. Examples may add
    families, and one that matches no template of its family becomes a new template. Probabilities
    and the `unknown` prior are calibrated on a held-out 20% of the templates, using a separate
    model fitted on the rest.
    """

    def collect_ngrams(df: DataFrame) -> list[tuple[str, list[str]]]:
        rows = (
            df.select("family", _tokenize("text"))
            .selectExpr("family", _NGRAMS_EXPR)
            .collect()
        )
        return [
            (family, list(filter(_has_content_word, grams))) for family, grams in rows
        ]

    sample_df = bounded_sample(
        examples["family", "text"].dropna(), max_examples, "text", "family"
    )
    templates_df = _create_labelled_df(examples.sparkSession, list(templates()))
    return _learn(collect_ngrams(sample_df), collect_ngrams(templates_df))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_match: float = 0.6,
) -> DataFrame:
    """Return each row's `doc_id`, most likely verified `license` (or `unknown`) and all `notices`.

    A notice is a `paragraph` (zero-based) that is classified as a `family` with at least
    `min_probability` and contains at least the fraction `min_match` of the n-grams in one of that
    family's templates. A dual licence yields one notice per family. Notices are sorted by
    probability, then family name, both descending. Texts are scanned in full; null or empty texts
    have no notices. Rows with the same `doc_id`, including null, share their notices. Other columns
    are never read.
    """
    notices = (
        classify_paragraphs(docs, model)
        .filter(
            (F.col("probability") >= min_probability)
            & (F.col("template_match") >= min_match)
        )
        .groupBy(F.struct("doc_id").alias("document"))
        .agg(
            F.collect_set(
                F.struct("probability", "family", "template_match", "paragraph")
            )
        )
        .toDF("document", "notices")
    )
    doc_ids = docs.select("doc_id", F.struct("doc_id").alias("document"))
    return (
        splittable_join(doc_ids, notices, ["document"], "left")
        .withColumn("notices", F.expr("sort_array(coalesce(notices, array()), false)"))
        .selectExpr(
            "doc_id", f"nvl(get(notices, 0).family, '{UNKNOWN}') AS license", "notices"
        )
    )


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the `family`, `probability` and `template_match` of each candidate paragraph.

    Paragraphs with fewer than two of the templates' content words are `unknown` and are omitted.
    """
    spark = docs.sparkSession
    # Both lookup tables are bounded by the training sample, so they are safe to broadcast.
    weight_lookup = [
        {"gram": gram, "feature": i, "weights": row}
        for i, (gram, row) in enumerate(
            zip(model.grams, model.weights.round(3).tolist())
        )
    ]
    weight_lookup = literal_frame(
        spark, weight_lookup, "gram string, feature int, weights array<double>"
    )
    template_lookup = [
        {"family": family, "wordings": group}
        for family, group in model.templates.items()
    ]
    template_lookup = literal_frame(
        spark, template_lookup, "family string, wordings array<array<int>>"
    )

    template_features = {
        i for group in model.templates.values() for template in group for i in template
    }
    content_words = [
        model.grams[i] for i in sorted(template_features) if " " not in model.grams[i]
    ]
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(content_words))
    )
    clauses = F.split(
        "line",
        _ALTERNATIVE_LICENSE_PATTERN,
        F.when(F.col("line").rlike(_NEGATION_PATTERN), 1).otherwise(-1),
    )
    clause = F.explode(
        F.when(F.size(matched_words) >= _MIN_CONTENT_WORDS, clauses)
    ).alias("clause")
    # Duplicate rows repeat every n-gram equally, so mean * distinct count is the deduplicated sum.
    mean_weights = F.array(
        *(F.avg(F.col("weights")[k]) for k in range(len(model.families)))
    )
    bias = F.lit(model.bias.tolist())
    logits = F.zip_with(
        "means", bias, lambda mean, prior: mean * F.size("features") + prior
    )
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "line"
    )
    top_position = F.array_position("logits", F.col("top")).cast("int")
    containment_expr = (
        "wording -> size(array_intersect(wording, features)) / size(wording)"
    )
    return (
        docs.select("doc_id", paragraphs)
        .select("*", _tokenize("line"))
        .select("doc_id", "paragraph", clause)
        .select(
            "doc_id",
            "paragraph",
            F.xxhash64("clause").alias("version"),
            _tokenize("clause"),
        )
        .selectExpr(
            "doc_id", "paragraph", "version", f"explode({_NGRAMS_EXPR}) AS gram"
        )
        .join(F.broadcast(weight_lookup), "gram")
        .groupBy("doc_id", "paragraph", "version")
        .agg(F.collect_set("feature").alias("features"), mean_weights.alias("means"))
        .withColumn("logits", logits)
        .withColumn("top", F.array_max("logits"))
        .withColumn("family", F.element_at(F.lit(model.families), top_position))
        .join(F.broadcast(template_lookup), "family", "left")
        .selectExpr(
            "doc_id",
            "paragraph",
            "family",
            "round(1 / aggregate(logits, 0D, (sum, x) -> sum + exp(x - top)), 6) AS probability",
            f"coalesce(array_max(transform(wordings, {containment_expr})), 0) AS template_match",
        )
    )


def _create_labelled_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in pairs]
    return literal_frame(spark, rows, "family string, text string")


def _tokenize(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0).alias("words")


def _has_content_word(gram: str) -> bool:
    return any(not word.isdigit() and word not in _STOP_WORDS for word in gram.split())


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _learn(
    examples: Sequence[tuple[str, list[str]]],
    standard_templates: Sequence[tuple[str, list[str]]],
) -> LicenseModel:
    doc_frequency = Counter(
        (family, gram) for family, grams in examples for gram in grams
    )
    frequent_pairs = {
        pair for pair, n in doc_frequency.items() if n >= _MIN_DOC_FREQUENCY
    }
    vocab = sorted(
        {gram for _, gram in frequent_pairs}.union(
            *(grams for _, grams in standard_templates)
        )
    )
    gram_ids = {gram: i for i, gram in enumerate(vocab)}
    families = [UNKNOWN, *sorted({family for family, _ in examples} - {UNKNOWN})]
    # The last feature is the bias term, present in every example.
    features = [
        [*(gram_ids[g] for g in grams if g in gram_ids), len(vocab)]
        for _, grams in examples
    ]
    classes = np.array([families.index(family) for family, _ in examples], int)

    templates_by_family = defaultdict(list)
    for family, grams in standard_templates:
        templates_by_family[family].append(set(grams))
    is_holdout = np.zeros(len(examples), bool)
    for row, (family, grams) in enumerate(examples):
        frequent_grams = {gram for gram in grams if (family, gram) in frequent_pairs}
        template = _find_or_add_template(frequent_grams, templates_by_family[family])
        is_holdout[row] = zlib.crc32(" ".join(sorted(template)).encode()) % 5 == 0
    templates_by_family.pop(UNKNOWN, None)

    shape = len(vocab) + 1, len(families)
    train_weights = _fit(
        list(compress(features, ~is_holdout)), classes[~is_holdout], shape
    )
    holdout_logits = _logits(train_weights, list(compress(features, is_holdout)))
    weights = _calibrate(
        _fit(features, classes, shape), holdout_logits, classes[is_holdout]
    )
    encoded_templates = {
        name: [sorted(map(gram_ids.get, t)) for t in group]
        for name, group in templates_by_family.items()
    }
    return LicenseModel(families, vocab, weights[:-1], weights[-1], encoded_templates)


def _find_or_add_template(
    grams: set[str], family_templates: list[set[str]]
) -> set[str]:
    """Return the closest matching template, or else `grams`, adding it as one if large enough."""
    matches = [
        template
        for template in family_templates
        if 5 * len(template & grams) >= 3 * len(template)
    ]
    if not matches and len(grams) > _MIN_CONTENT_WORDS:
        family_templates.append(grams)
    return min(matches, key=lambda template: len(template ^ grams), default=grams)


def _logits(weights: np.ndarray, features: Sequence[list[int]]) -> np.ndarray:
    starts = offsets_from_sizes(list(map(len, features)))[:-1]
    return (
        np.add.reduceat(weights[np.concatenate(features)], starts)
        if features
        else weights[:0]
    )


def _fit(
    features: Sequence[list[int]], classes: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Fit weights by SGD with momentum, using soft thresholding to keep them sparse."""
    rng = np.random.default_rng(0)
    weights, velocity = np.zeros((2, *shape), np.float32)
    for _ in range(600 if len(classes) else 0):
        rows = rng.integers(len(classes), size=128)
        batch = [features[row] for row in rows]
        errors = np.exp(_log_softmax(_logits(weights, batch)))
        errors[np.arange(len(rows)), classes[rows]] -= 1
        gradients = np.repeat(errors / len(rows), list(map(len, batch)), axis=0)
        velocity *= 0.9
        np.subtract.at(velocity, np.concatenate(batch), gradients)
        weights += velocity
        weights -= np.clip(weights, -2e-4, 2e-4)
    return weights.astype(float)


def _calibrate(
    weights: np.ndarray, logits: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Apply the temperature and `unknown` bias offset that minimize held-out log loss."""
    is_unknown = np.arange(weights.shape[1]) == 0
    if not len(classes):
        return weights
    # As in Platt scaling, label smoothing prevents overconfidence when held-out accuracy is 100%.
    targets = 0.99 * np.eye(len(is_unknown))[classes] + 0.01 / len(is_unknown)

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets * _log_softmax(logits / params[0] + params[1] * is_unknown)
        ).sum()

    temperature, offset = min(
        product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13)), key=log_loss
    )
    calibrated = weights / temperature
    calibrated[-1] += offset * is_unknown
    return calibrated
