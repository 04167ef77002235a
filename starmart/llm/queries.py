"""Queries that run the corpus operators. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.alignment import TokenizerPair, align_tokens
from starmart.llm.bpe import BpeTokenizer
from starmart.llm.decontamination import find_contamination
from starmart.llm.embeddings import find_near_duplicate_vectors
from starmart.llm.html_text import extract_visible_text
from starmart.llm.jaccard import find_jaccard_components
from starmart.llm.language import train_language_model
from starmart.llm.licenses import (
    build_notice_examples,
    scan_licenses,
    train_license_model,
)
from starmart.llm.packing import tokenize_and_split, pack_pieces
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.llm.tokenization import PieceModel, encode
from starmart.llm.toxicity import train_toxicity_model
from starmart.storage.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if "TOKENIZER_DIR" not in os.environ or not os.path.isfile(path):
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return path


def default_piece_model() -> PieceModel:
    """Load the default SentencePiece model, which has a 32,000-piece vocabulary."""
    return PieceModel(tokenizer_file(PIECE_MODEL))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = docs.withColumn("guess", model.predict("text"))
    return predictions.select("doc_id", "held_out", "guess.lang_pred", "guess.score")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "similarity",
        "size(matches) AS n_items",
        "array_join(sort_array(matches.item_id), ',') AS items",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely licence family, its evidence, and all detected families."""
    model = train_license_model(build_notice_examples(spark))
    return scan_licenses(read_table(spark, data_dir, "documents"), model).selectExpr(
        "doc_id",
        "license",
        "get(notices, 0).probability AS probability",
        "get(notices, 0).template_match AS template_match",
        "array_join(sort_array(array_distinct(notices.family)), ',') AS families",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=50
    )
    # The pattern skips single spaces, which avoids most of the replacements.
    whitespace_pattern = r" [\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a tree ensemble trained on two of three label folds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that decoding reproduces its text exactly."""
    return tokenize(read_table(spark, data_dir, "documents"), default_piece_model())


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `round_trip` and `token_ids` per row; null text has 0 tokens."""
    return encode(docs, model).select(
        "doc_id",
        F.coalesce(F.array_size("token_ids"), F.lit(0))
        .cast("bigint")
        .alias("n_tokens"),
        "round_trip",
        "token_ids",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_jaccard_components(docs, shingle_words=4, threshold=0.85)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences; return each one's position and checksum."""
    tokenizer = BpeTokenizer(tokenizer_file("word_bpe_49k.json"))
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer, capacity=2048
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, capacity=2048)


def cross_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens; score how typical each document's alignment is."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", PIECE_MODEL))
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), TokenizerPair(*files)
    )
    return aligned.score(materialize(aligned.count_links(), "links"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, or null if `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
