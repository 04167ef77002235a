"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory. All but the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.language import filter_by_language_score, train_language_model
from starmart.llm.queries import (
    PIECE_MODEL,
    default_piece_model,
    read_table,
    tokenize,
    tokenizer_file,
)
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.storage.scratch import materialize, release


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts in no known language.

    Drops null texts, texts with no letters, unseen scripts and gibberish. Rows with a null `lang`
    are filtered the same way and assigned the predicted language. If there are no labels, or the
    column is missing, every text that contains a letter is kept.
    """
    labelled = (
        docs
        if "lang" in docs.columns
        else docs.selectExpr("text", "string(NULL) AS lang")
    )
    return filter_by_language_score(
        docs, train_language_model(labelled, reject_foreign=True)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the lowest `doc_id`.

    Rows with a null id or no words are kept. Duplicate rows count as one document and are kept once.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and update `n_chars`.

    A document is dropped if all its words are removed. Those with no words or no id are unchanged.
    """
    trimmed_document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        trimmed_document = trimmed_document.withField("n_chars", n_chars)
    document = F.when(F.col("n_removed") > 0, trimmed_document).otherwise(
        F.col("document")
    )
    deduped = remove_duplicate_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped.withColumn("document", document).select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with an item in the benchmark table; keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids round-trip to its text; null text gives null ids."""
    return tokenize(docs, default_piece_model())


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents table, materializing each stage's output."""
    # Fail fast if the tokenizer is missing, even though only the last stage needs it.
    tokenizer_file(PIECE_MODEL)
    docs = read_table(spark, sf_dir, "documents")
    to_release = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*to_release)
        to_release = [docs]
    return docs
