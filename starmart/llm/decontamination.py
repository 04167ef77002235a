"""Detect benchmark contamination in documents using only built-in Spark functions.

This is a weighted prefix filter. Each item is indexed by enough of its highest-weight shingles that
the remaining weight is below the threshold. Any passage that meets the threshold therefore contains
an indexed shingle, regardless of its position or edits, which no SimHash distance on the whole item
can guarantee. Documents are hashed at every word position, a single equi-join finds the indexed
shingles, and every passage around each hit is then verified against all of the item's shingles.

Words are lowercased runs of letters and digits; each Chinese or Japanese character is one word. For
all functions in this module:

- A document or item whose text is null or has no words matches nothing.
- Texts of any length are searched in full. An item shorter than a shingle must occur verbatim.
- Results depend only on the text, so null and duplicate ids pass through unchanged.
- Other columns are never read, whatever their names. With no items, every document is clean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.findings import attach
from starmart.llm.frames import broadcast_if_small, text_key
from starmart.operators.joins import splittable_join
from starmart.session import create_empty_df
from starmart.storage.scratch import materialize, release

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}&&\p{L}]"
_WORD_HASHES_EXPR = "transform(words, word -> xxhash64(word))"
# Passage length in words: the item's length plus slack for insertions.
_PASSAGE_LENGTH_EXPR = "int(n_words + 2 * (n_words div 8))"
# Floating-point tolerance: may index an extra shingle, but never omits a required one.
_ROUNDING_MARGIN = 1e-9
_MATCHES_SCHEMA = "text_key binary, matches array<struct<similarity:double,item_id:bigint,first_word:int>>"
_MATCHES_BYTES_EXPR = "40 * size(matches)"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark item.

    A passage is any run of words that starts with one of the item's shingles and is up to 25%
    longer than the item. Its similarity is the fraction of the item's shingle weight that it
    contains, and must be at least `threshold`. Shingles that occur in many items are down-weighted,
    so shared instructions contribute little.
    """

    shingle_words: int = 5
    threshold: float = 0.8


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search documents (doc_id, text) for benchmark items (item_id, text).

    For each row, returns `doc_id`, `contaminated`, the highest match `similarity` (0 if there are
    no matches) and `matches`: the best passage per matched item, with ties going to the earliest.
    """
    matches = _find_verified_matches(docs, items, config)
    return attach(docs, matches, ["text_key"], "left", _MATCHES_BYTES_EXPR).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches[0].similarity, 0) AS similarity",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item and return the rest unchanged."""
    contaminated_keys = _find_verified_matches(docs, items, config).select("text_key")
    return attach(docs, contaminated_keys, ["text_key"], "left_anti").select(
        "document.*"
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute and materialize the verified matches for each contaminated text."""
    items = materialize(_shingle_items(benchmark, config.shingle_words), "items")
    window_sizes = sorted(
        size for (size,) in items.select("window_size").distinct().collect()
    )
    if not window_sizes:
        return create_empty_df(docs.sparkSession, _MATCHES_SCHEMA)
    index = materialize(_build_shingle_index(items, config.threshold), "item-index")
    candidate = F.expr(
        f"struct(item, n_words, int(position div {_PASSAGE_LENGTH_EXPR}) AS section)"
    )
    candidates = (
        _fingerprint_windows(docs, window_sizes)
        .join(broadcast_if_small(index), "fingerprint")
        .groupBy("text_key")
        .agg(F.collect_set(candidate).alias("candidates"))
    )
    candidates = materialize(candidates, "candidates")
    matches = materialize(
        _verify_candidates(docs, candidates, items, config), "verdicts"
    )
    release(items, index, candidates)
    return matches


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _shingles(words_col: str, width_col: str) -> str:
    starts_expr = f"sequence(1, greatest(size({words_col}) - {width_col} + 1, 1))"
    return f"transform({starts_expr}, i -> concat_ws(' ', slice({words_col}, i, {width_col})))"


def _shingle_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct items with their weighted shingles and window sizes."""
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), _tokenize("text"))
        .filter("size(words) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("n_words", F.size("words"))
        .withColumn("window_size", F.least("n_words", F.lit(shingle_words)))
    )
    shingles_expr = f"array_distinct({_shingles('words', 'window_size')})"
    shingles = items.selectExpr("item", f"explode({shingles_expr}) AS shingle")
    weights = shingles.groupBy("shingle").agg(F.expr("1 / sqrt(count(*)) AS weight"))
    weighted_shingles = (
        splittable_join(shingles, weights, ["shingle"])
        .groupBy("item")
        .agg(F.expr("sort_array(collect_list(struct(shingle, weight))) AS shingles"))
    )
    return items.drop("words").join(weighted_shingles, "item")


def _build_shingle_index(items: DataFrame, threshold: float) -> DataFrame:
    """Index enough of each item's shingles by `fingerprint` that every match contains one.

    Weight ties go to the longest shingles, which are the least likely to occur by chance.
    """
    order_by = "ORDER BY weight DESC, length(shingle) DESC, shingle"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_weight_expr = (
        f"coalesce(sum(weight) OVER (PARTITION BY item {order_by} {window_frame}), 0)"
    )
    return (
        items.select("item", "n_words", F.inline("shingles"))
        .withColumn(
            "share_left",
            F.expr(f"1 - {prefix_weight_expr} / sum(weight) OVER (PARTITION BY item)"),
        )
        .filter(F.col("share_left") >= threshold - _ROUNDING_MARGIN)
        .withColumn("words", F.split("shingle", " "))
        .selectExpr("item", "n_words", f"xxhash64({_WORD_HASHES_EXPR}) AS fingerprint")
    )


def _fingerprint_windows(docs: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Return the `position` and `fingerprint` of every sliding word window of the given sizes."""
    last_start_expr = "size(hashes) - width"
    fingerprint_expr = "xxhash64(slice(hashes, position + 1, width)) AS fingerprint"
    return (
        docs.select(text_key(), _tokenize("text"))
        .selectExpr("text_key", f"{_WORD_HASHES_EXPR} AS hashes")
        .withColumn("width", F.explode(F.lit(window_sizes)))
        .selectExpr(
            "*",
            f"explode(if({last_start_expr} >= 0, sequence(0, {last_start_expr}), NULL)) AS position",
        )
        .selectExpr("text_key", "position", fingerprint_expr)
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Score every passage that overlaps a candidate section against the full item.

    A section is one passage long, so only the section and its two neighbours need to be scanned.
    """
    total_weight_expr = (
        "aggregate(shingles, 0D, (so_far, s) -> so_far + s.weight) AS total"
    )
    shingles = items.selectExpr(
        "item",
        "item_id",
        total_weight_expr,
        "shingles.weight AS weights",
        "shingles.shingle AS shingles",
    )
    row_bytes_expr = "2 * octet_length(to_json(arrays_zip(shingles, weights)))"
    shingles = broadcast_if_small(shingles, row_bytes_expr)
    candidate_sections = (
        attach(docs, candidates, ["text_key"], "inner", "40 * size(candidates)")
        .select("text_key", "candidates", "document.text")
        .dropDuplicates(["text_key"])
        .select("text_key", "candidates", _tokenize("text"))
        .select("text_key", "words", F.inline("candidates"))
    )
    region_expr = (
        f"slice(words, start + 1, (section + 2) * {_PASSAGE_LENGTH_EXPR} - start)"
    )
    regions = (
        candidate_sections.withColumn(
            "width", F.least("n_words", F.lit(config.shingle_words))
        )
        .withColumn(
            "start", F.expr(f"greatest(section - 1, 0) * {_PASSAGE_LENGTH_EXPR}")
        )
        .withColumn("region", F.expr(region_expr))
        .withColumn("held", F.expr(_shingles("region", "width")))
        .selectExpr(
            "text_key",
            "item",
            "start",
            "held",
            f"{_PASSAGE_LENGTH_EXPR} - width + 1 AS reach",
        )
    )
    # Map each shingle in the region to its 1-based index in the item's shingles, or 0 if absent.
    indices_expr = "transform(held, s -> int(array_position(shingles, s)))"
    overlap_expr = (
        "sort_array(array_distinct(array_remove(slice(numbers, i + 1, reach), 0)))"
    )
    weight_expr = (
        f"aggregate({overlap_expr}, 0D, (so_far, n) -> so_far + weights[n - 1])"
    )
    score_expr = (
        f"struct({weight_expr} / total AS similarity, -(start + i) AS earliness)"
    )
    best_score_expr = f"array_max(transform(numbers, (number, i) -> if(number > 0, {score_expr}, NULL)))"
    match_expr = "struct(best.similarity, item_id, -best.earliness AS first_word)"
    return (
        splittable_join(regions, shingles, ["item"])
        .withColumn("numbers", F.expr(indices_expr))
        .withColumn("best", F.expr(best_score_expr))
        .groupBy("text_key", "item_id")
        .agg(F.expr("max(best) AS best"))
        .filter(F.col("best.similarity") >= config.threshold)
        .groupBy("text_key")
        .agg(F.expr(f"sort_array(collect_list({match_expr}), false) AS matches"))
    )
