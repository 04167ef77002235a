"""Join an operator's annotations back to the documents while shuffling as little text as possible.

Annotations are much smaller than the corpus, but they grow with it. Their measured size selects
one of three join strategies, all of which return the same rows:

1. Annotations within the broadcast threshold are broadcast, so no text is shuffled.
2. Otherwise a Bloom filter of their join keys is broadcast, at one or two bytes per key. Only
   documents that pass the filter are shuffled; the rest are guaranteed to have no annotation.
3. If even the Bloom filter would exceed the threshold, all documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import get_broadcast_threshold, is_small, text_key
from starmart.operators.joins import splittable_join
from starmart.storage.scratch import materialize

# Matches the size of Spark's built-in bitmaps. All bits for a given key fall in the same block.
_BLOCK_BYTES = 4096
_BITS_SET_PER_KEY = 4


def attach(
    docs: DataFrame,
    annotations_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    variable_bytes: str = "0",
) -> DataFrame:
    """Join annotations to documents on `doc_id`, `text_key` or both, using `join_annotations`.

    Each input row is nested in a `document` struct to avoid column name collisions.
    """
    nested_df = docs.select(F.struct("*").alias("document"), "doc_id", text_key())
    return join_annotations(nested_df, annotations_df, key, how, variable_bytes)


def join_annotations(
    df: DataFrame,
    annotations_df: DataFrame,
    key: Sequence[str],
    how: str,
    variable_bytes: str = "0",
) -> DataFrame:
    """Join wide rows to a narrow, materialized table with an `inner`, `left` or `left_anti` join.

    `variable_bytes` is a SQL expression for the size of an annotation's arrays and strings. `df`
    may be scanned twice, so it should also be materialized.
    """
    if is_small(annotations_df, variable_bytes):
        return splittable_join(df, F.broadcast(annotations_df), key, how)
    n_keys = annotations_df.count()
    max_blocks = get_broadcast_threshold(df.sparkSession) // _BLOCK_BYTES
    if n_keys >= max_blocks * _BLOCK_BYTES:
        return splittable_join(df, annotations_df, key, how)
    n_blocks = min(2 * n_keys // _BLOCK_BYTES + 1, max_blocks)
    candidates_df, unmatched_df = sieve(df, annotations_df.select(*key), n_blocks)
    joined_df = splittable_join(candidates_df, annotations_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def sieve(
    df: DataFrame, keys_df: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a Bloom filter of `keys_df`.

    At most `n_blocks` 4 KB bitmaps are broadcast, regardless of the number of keys.
    """
    # Cast both sides to the same types, since equal numbers of different types can hash differently.
    cast_keys = ", ".join(f"CAST({name} AS {dtype})" for name, dtype in keys_df.dtypes)
    hash_expr = f"xxhash64({cast_keys}) AS _hash"
    block_expr = f"pmod(_hash, {n_blocks}) AS _block"
    bit_exprs = [
        f"pmod(xxhash64(_hash, {i}), {8 * _BLOCK_BYTES})"
        for i in range(_BITS_SET_PER_KEY)
    ]
    # Repartition the hashes before aggregating; otherwise every task would shuffle a full filter.
    bitmaps_df = (
        keys_df.selectExpr(hash_expr)
        .selectExpr("_hash", block_expr)
        .repartition("_block")
        .selectExpr("_block", f"explode(array({', '.join(bit_exprs)})) AS bit")
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    all_bits_set = " AND ".join(
        f"getbit(int(conv(hex(substr(_bitmap, {bit} div 8 + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in bit_exprs
    )
    might_match = F.expr(f"coalesce({all_bits_set}, false)")
    probed_df = (
        df.selectExpr("*", hash_expr)
        .selectExpr("*", block_expr)
        .join(F.broadcast(materialize(bitmaps_df, "sieve")), "_block", "left")
    )
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)
