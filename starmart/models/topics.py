"""Extract recurring complaint themes and break them down by product category.

A comment often covers several issues, so themes are extracted per sentence. A sentence's *fault*
is its highest-scoring n-gram among those that are far more frequent in low-rated comments than in
the rest. Its *subject* is the noun after its first definite article. Positive comments mention the
same subjects, so comparing frequencies cannot identify them. Every n-gram is counted, however rare
or short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import has_content, words
from starmart.operators.joins import look_up, splittable_join
from starmart.operators.merge import get_latest_per_key
from starmart.operators.ordering import top_k_per_group
from starmart.reports.opinions import deduplicate_feed, filter_rated_opinions
from starmart.storage.scratch import materialize

_MAX_PHRASE_WORDS = 3
_MIN_COMPLAINTS = 3
_MIN_LIFT = 5
_MAX_RELATED = 5
# Skip nouns that end a clause, as in "la verdad, ...": they are not the sentence's subject.
_SUBJECT_PATTERN = r"(?iU)\b(?:el|la|los|las)\s+(\w+)\s"


def extract_complaint_themes(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Count complaints per theme and category, with their share of the category's complaints.

    `kind` is 'subject' or 'fault', `related` lists the themes of the other kind that co-occur most
    often, and `example` is the theme's most frequent sentence. Complaints are comments rated 1 or 2
    about known products. Sentences without a fault are ignored.
    """
    comments = deduplicate_feed(
        filter_rated_opinions(feed).filter(has_content("comentario")),
        "producto_id",
        "calificacion < 3 AS is_complaint",
        "comentario",
    )
    comments = materialize(
        look_up(comments, "producto_id", products, "categoria"), "comments"
    )
    complaints = comments.filter("is_complaint")
    theme_key = ["kind", "theme"]
    mentions = (
        materialize(
            _extract_faults_and_subjects(
                complaints, extract_complaint_phrases(comments)
            ),
            "sentences",
        )
        .selectExpr(
            "*",
            "stack(2, 'fault', fault, subject, 'subject', subject, fault) (kind, theme, other)",
        )
        .filter("theme IS NOT NULL")
    )
    examples = get_latest_per_key(
        mentions.groupBy(*theme_key, "sentence").count(),
        key=theme_key,
        order=["count", "-length(sentence)", "sentence"],
    )
    cooccurrences = (
        mentions.filter("other IS NOT NULL").groupBy(*theme_key, "other").count()
    )
    related = (
        top_k_per_group(
            cooccurrences, theme_key, [F.desc("count"), "other"], _MAX_RELATED
        )
        .groupBy(*theme_key)
        .agg(
            F.expr("sort_array(collect_list(struct(posicion, other))).other AS others")
        )
    )
    category_totals = (
        complaints.groupBy("categoria").count().toDF("category", "n_complaints")
    )
    return (
        mentions.groupBy(*theme_key, "categoria")
        .agg(F.expr("count(DISTINCT opinion_no) AS n_comments"))
        .join(examples.join(related, theme_key, "left"), theme_key)
        .join(category_totals, F.expr("categoria <=> category"))
        .selectExpr(
            *theme_key,
            "concat_ws(', ', others) AS related",
            "sentence AS example",
            "categoria",
            "n_comments",
            "n_comments / n_complaints AS share",
        )
    )


def extract_complaint_phrases(comments: DataFrame) -> DataFrame:
    """Return each `phrase` that is far more likely in complaints than in other comments.

    The `evidence` score increases with the phrase's complaint count, lift and length.
    """
    counts = [
        F.expr("count_if(is_complaint) n_bad"),
        F.expr("count_if(NOT is_complaint) n_other"),
    ]
    n_bad, n_other = comments.agg(*counts).first()
    lift = f"(n_bad / {n_bad + 1}D) / ((n_other + 1) / {n_other + 1}D)"
    return (
        comments.select("is_complaint", words("comentario").alias("words"))
        .selectExpr("is_complaint", f"explode({_ngrams_sql('words')}) AS phrase")
        .groupBy("phrase")
        .agg(*counts)
        .filter(f"n_bad >= {_MIN_COMPLAINTS}")
        .filter(f"n_bad * {n_other}D >= {_MIN_LIFT} * n_other * {n_bad}D")
        .selectExpr(
            "phrase", f"n_bad * log1p({lift}) * size(split(phrase, ' ')) AS evidence"
        )
    )


def _extract_faults_and_subjects(
    complaints: DataFrame, scored_phrases: DataFrame
) -> DataFrame:
    """Return sentences containing a complaint phrase, with their `fault` and `subject`, if any."""
    sentences = (
        complaints.selectExpr(
            "*", r"explode(split(comentario, r'[.!?;\n]+')) AS sentence"
        )
        .select("opinion_no", "categoria", F.trim("sentence").alias("sentence"))
        .withColumns({"words": words("sentence"), "sentence_key": F.md5("sentence")})
    )
    join_key = ["opinion_no", "sentence_key"]
    phrases = sentences.selectExpr(
        *join_key, f"explode({_ngrams_sql('words')}) AS phrase"
    )
    faults = (
        splittable_join(phrases, scored_phrases, ["phrase"])
        .groupBy(*join_key)
        .agg(F.expr("max(struct(evidence, phrase)).phrase AS fault"))
    )
    subject = F.get(words(f"regexp_extract(sentence, r'{_SUBJECT_PATTERN}')"), 0).alias(
        "subject"
    )
    return sentences.join(faults, join_key).select(
        "opinion_no", "categoria", "sentence", "fault", subject
    )


def _ngrams_sql(tokens: str) -> str:
    """Build SQL for the distinct n-grams of up to `_MAX_PHRASE_WORDS` words."""
    ngrams = (
        f"concat_ws(' ', slice({tokens}, i + 1, {n + 1}))"
        for n in range(_MAX_PHRASE_WORDS)
    )
    return f"array_distinct(flatten(transform({tokens}, (word, i) -> array({', '.join(ngrams)}))))"
