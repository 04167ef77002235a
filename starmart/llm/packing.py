"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The planner sees only a histogram of piece lengths. Its plan gives the position of the n-th piece of
each length, so tasks place their pieces independently while packing is optimized across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import offsets_from_sizes, segment_ids_from_offsets
from starmart.llm.bpe import BpeTokenizer, coalesce_batches
from starmart.llm.frames import arrow_schema, limit_arrow_batches
from starmart.llm.packing_plan import PackingPattern, plan_packing
from starmart.operators.ordering import number_rows
from starmart.storage.scratch import materialize, release

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = 2048,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `separator_id` and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). A null or empty text yields one piece containing only the
    separator. Every row is treated as a document, including duplicates and rows with a null id.
    Invalid UTF-8 is replaced with U+FFFD, and other columns are never read.
    """
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(partition):
            encoded = tokenizer.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], separator_id
            ).astype(_TOKEN_ID_DTYPE)
            n_tokens = np.diff(offsets) + 1
            piece_offsets = offsets_from_sizes(-(-n_tokens // capacity))
            doc_idx = segment_ids_from_offsets(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            blobs = [
                piece.tobytes()
                for piece in np.split(token_ids, np.cumsum(lengths))[:-1]
            ]
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                lengths,
                blobs,
            ]
            yield pa.record_batch(columns, schema=schema)

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    key: Sequence[str] = ("doc_id", "piece"),
    n_groups: int = 48,
    large_thresholds: Sequence[float] = (2 / 5, 1 / 3, 1 / 4),
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, with no gaps between pieces.

    Each of `large_thresholds` is a fraction of `capacity`. Longer pieces are split into `n_groups`
    equal-count groups and rounded up to their group's maximum length, and the best combinations of
    those sizes are found. The actual pieces then fill those slots, and the rest are placed by best
    fit. The threshold that needs the fewest sequences is used.

    Pieces of equal `length` are ordered by a hash of `key`, so the result does not depend on
    partitioning. Duplicate rows and null keys are packed like any other row. All columns are kept,
    but existing `sequence_id` and `offset` columns are replaced. Empty input gives empty output.
    Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    materialized = materialize(
        pieces.select(
            F.struct("*").alias("given"),
            F.when(F.col("length").between(1, capacity), F.col("length")).alias(
                "length"
            ),
            F.xxhash64(*key).alias("lot"),
            F.monotonically_increasing_id().alias("copy_no"),
        ),
        "pieces",
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    ranked = number_rows(materialized, ["length", "lot", "copy_no"], "rank", after=-1)
    release(materialized)
    plan = plan_packing(histogram, capacity, n_groups, large_thresholds)
    input_cols = [
        F.col("given")[c].alias(c) for c in pieces.drop("sequence_id", "offset").columns
    ]
    return ranked.withColumn("at", _placement_expr(plan)).select(
        *input_cols, "at.sequence_id", "at.offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's `token_ids`, with `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _placement_expr(plan: Sequence[PackingPattern]) -> Column:
    """Map a piece's `rank` by length to its sequence and offset; each slot covers a rank range."""
    slots, first_sequence = [], 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.slots:
            slots.append(
                (length, first_sequence, offset, count, count * pattern.copies)
            )
            offset += length * count
        first_sequence += pattern.copies
    lengths, sequences, offsets, counts, sizes = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    first_ranks = offsets_from_sizes(sizes)

    def lookup_placement(rank: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, rank.to_numpy(), side="right") - 1
        copy_idx, position = np.divmod(
            rank.to_numpy() - first_ranks[slot], counts[slot]
        )
        columns = [sequences[slot] + copy_idx, offsets[slot] + position * lengths[slot]]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return F.arrow_udf(lookup_placement, "sequence_id bigint, offset bigint")("rank")
