"""Removing passages that an earlier document already has, found by level-wise doubling.

A window can repeat only if the shorter windows inside it repeat. All short windows of the corpus
are counted, and only unbroken stretches of repeated ones go on to the next level, whose windows
are twice as long. A chance match at a lower level merely keeps a candidate too many. The level
that decides compares 96-bit fingerprints within a hash bucket.

Words are the runs between ASCII white space, compared exactly. In every function here:

- A null or blank text has no words. A text of any length is searched whole.
- Rows with the same `doc_id` are each judged alone, and neither is earlier than the other.
- A row without a `doc_id` is neither earlier nor later than any, and stays as it is.
- Other columns are never read, whatever their names, and no rows give no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import batches
from starmart.llm.findings import attach, join_annotations
from starmart.llm.frames import arrow_schema, text_key
from starmart.llm.tally import FingerprintBatch, tally
from starmart.operators.merge import union_all
from starmart.storage.scratch import materialize, release

_DOCUMENT_KEY = ["doc_id", "text_key"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "first_word"]
_SPANS_SCHEMA = "spans array<struct<start: bigint, stop: bigint>>"
_SPAN_BYTES = "32 * size(spans)"
_REPEATS_SCHEMA = f"doc_id bigint, text_key binary, first_word bigint, {_SPANS_SCHEMA}"
_REWRITTEN_SCHEMA = "text binary, n_words bigint, n_removed bigint"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shortest: int = 10
) -> DataFrame:
    """Cut every word that lies in `window` words which a lower `doc_id` has too.

    Windows are judged on the input, not on what is left. The first level has windows of at least
    `shortest` words, which changes the cost but not the result.

    Returns for each row `doc_id`, the remaining `text` with its own spacing, `n_words`,
    `n_removed`, the removed word ranges `spans` (they may overlap) and the row as `document`.
    """
    passages, spent = _docs_to_passages(docs), []
    for length in _shorter_window_lengths(window, shortest):
        repeats = materialize(
            _find_duplicate_spans(passages, length, window), "repeats"
        )
        passages = materialize(_spans_to_passages(passages, repeats), "passages")
        release(*spent, repeats)
        spent = [passages]
        if passages.isEmpty():
            break
    removals = materialize(_find_spans_in_earlier_docs(passages, window), "removals")
    release(*spent)

    marked = attach(docs, removals, _DOCUMENT_KEY, "left", _SPAN_BYTES)
    marked = marked.withColumn("spans", F.coalesce("spans", F.array()))
    kind = pa.struct(arrow_schema(_REWRITTEN_SCHEMA))

    @F.arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), spans.to_pylist())
        return pa.array(
            [_remove_spans(text.as_py(), cuts) for text, cuts in rows], kind
        )

    # Marked as nondeterministic, a function is not run a second time for a later filter.
    rewritten = rewrite.asNondeterministic()("document.text", "spans")
    result = marked.withColumn("new", rewritten).select(
        "doc_id", "new.*", "spans", "document"
    )
    return result.withColumn("text", F.col("text").cast("string"))


def find_longest_duplicate_windows(docs: DataFrame, shortest: int = 16) -> DataFrame:
    """Double the window from `shortest` words until nothing repeats; this helps to choose one.

    Returns `doc_id` and `window`, the longest level at which the document has a window that occurs
    again, in itself or elsewhere. Documents without a repeat are left out.
    """
    passages = _docs_to_passages(docs)
    length = shortest
    levels = []
    while True:
        repeats = materialize(
            _find_duplicate_spans(passages, length, length, lanes=2), "repeats"
        )
        levels.append(repeats.select("doc_id", F.lit(length).alias("window")))
        if repeats.isEmpty():
            return (
                union_all(levels).groupBy("doc_id").agg(F.max("window").alias("window"))
            )
        passages = materialize(_spans_to_passages(passages, repeats), "passages")
        length = 2 * length


def _shorter_window_lengths(window: int, shortest: int) -> list[int]:
    """Lengths that double up to `window`; two halves overlap where a length is odd."""
    if window < 1 or shortest < 1:
        raise ValueError("Windows need at least one word")
    half = (window + 1) // 2
    return (
        [*_shorter_window_lengths(half, shortest), half]
        if shortest <= half < window
        else []
    )


def _docs_to_passages(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), text_key(), F.expr("0L AS first_word"), "text"
    )


def _find_duplicate_spans(
    passages: DataFrame, length: int, min_words: int, lanes: int = 1
) -> DataFrame:
    """Per passage, the stretches of `min_words` or more in which every window repeats."""

    def settle(
        identities: pa.Table, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        return _hits_to_spans(identities, offsets, counts > 1, length, min_words)

    mark = partial(_hash_windows, length=length, lanes=lanes)
    return tally(passages, mark, np.add, settle, _REPEATS_SCHEMA).distinct()


def _find_spans_in_earlier_docs(passages: DataFrame, window: int) -> DataFrame:
    """Per document, the word ranges whose windows also start under a lower id."""

    def mark(batch: pa.RecordBatch) -> FingerprintBatch:
        marks = _hash_windows(batch, window, lanes=2)
        return marks._replace(
            values=np.repeat(batch["doc_id"].to_numpy(), np.diff(marks.offsets))
        )

    def settle(
        identities: pa.Table, offsets: np.ndarray, lowest_ids: np.ndarray
    ) -> pa.Table:
        own_ids = np.repeat(identities["doc_id"].to_numpy(), np.diff(offsets))
        return _hits_to_spans(identities, offsets, lowest_ids < own_ids, window, window)

    in_document = F.expr(
        "struct(first_word + start AS start, first_word + stop AS stop)"
    )
    return (
        tally(passages, mark, np.minimum, settle, _REPEATS_SCHEMA)
        .select(*_PASSAGE_KEY, F.inline("spans"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(in_document)).alias("spans"))
    )


def _spans_to_passages(passages: DataFrame, repeats: DataFrame) -> DataFrame:
    """The surviving stretches as passages of their own."""
    return (
        join_annotations(passages, repeats, _PASSAGE_KEY, "inner", _SPAN_BYTES)
        .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
        .select(*_PASSAGE_KEY, "words", F.inline("spans"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "first_word + start AS first_word",
            "concat_ws(' ', slice(words, start + 1, stop - start)) AS text",
        )
    )


def _hash_windows(batch: pa.RecordBatch, length: int, lanes: int) -> FingerprintBatch:
    """Every window of `length` words, counted once."""
    words = batches.split_words(batch["text"])
    n_windows = np.maximum(np.diff(words.offsets) - length + 1, 0)
    hashes = batches.hash_windows(batches.hash_words(words, lanes), length)
    hashes = hashes.take(batches.ranges(words.offsets[:-1], n_windows), axis=0)
    return FingerprintBatch(
        batches.offsets_from_sizes(n_windows), hashes, np.ones(len(hashes), np.int64)
    )


def _hits_to_spans(
    identities: pa.Table,
    offsets: np.ndarray,
    is_hit: np.ndarray,
    length: int,
    min_words: int,
) -> pa.Table:
    """Turn runs of consecutive hit windows into word ranges; passages without any are dropped."""
    hits = np.flatnonzero(is_hit)
    rows = np.searchsorted(offsets, hits, side="right") - 1
    opens = np.flatnonzero(np.diff(hits + rows, prepend=-2) > 1)
    n_words = np.diff(opens, append=len(hits)) + length - 1
    opens = opens[n_words >= min_words]
    n_words = n_words[n_words >= min_words]
    starts = hits[opens] - offsets[rows[opens]]
    kept_rows, n_spans = np.unique(rows[opens], return_counts=True)
    spans = pa.StructArray.from_arrays([starts, starts + n_words], ["start", "stop"])
    per_row = pa.LargeListArray.from_arrays(batches.offsets_from_sizes(n_spans), spans)
    return identities.take(kept_rows).append_column("spans", per_row)


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]]
) -> tuple[bytes | None, int, int]:
    """The text without these words and the space after them, its words, and the number removed."""
    data = np.frombuffer(text or b"", np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
    if not spans:
        return text, len(starts), 0
    kept = np.ones(len(starts), bool)
    for span in spans:
        kept[span["start"] : span["stop"]] = False
    rest = data[starts[0] :][np.repeat(kept, np.diff(starts, append=len(data)))]
    remaining = text[: starts[0]] + rest.tobytes()
    return (
        remaining if kept[-1] else remaining.rstrip(),
        len(starts),
        int((~kept).sum()),
    )
