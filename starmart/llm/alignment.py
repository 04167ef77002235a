"""Byte-level token alignment between two tokenizers, for cross-vocabulary distillation.

Both id sequences are split at every byte offset where they share a token boundary. The tokens
between two shared boundaries form a *group*, formatted as `a1,a2|b1`. Every A token in a group is
*linked* to every B token in that group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starmart.llm.batches import (
    TokenizedTexts,
    offsets_from_sizes,
    segment_ids_from_offsets,
    ranges,
    slice_by_size,
    utf8_bytes,
)
from starmart.llm.bpe import (
    ID_LIST_TYPE,
    PROBE_TEXT,
    BpeTokenizer,
    pretokenize,
    coalesce_batches,
    concat_word_lists,
    as_single_words,
)
from starmart.llm.frames import arrow_schema, limit_arrow_batches
from starmart.operators.joins import splittable_join
from starmart.storage.scratch import materialize

_GROUPS_SCHEMA = (
    "doc_id bigint, groups array<struct<a_ids: array<int>, b_ids: array<int>>>"
)
_SCORED_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string, rare array<struct<pair: bigint, times: bigint>>"
)
_GROUPS_PER_CHUNK = 1 << 19
# Pack a token id pair into a single 64-bit key.
_PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) + b_id AS pair"
_LOW_32_BITS_MASK = (1 << 32) - 1


class TokenizerPair:
    """A byte-level BPE (A) and a SentencePiece model (B), both applied to space-prefixed text.

    The model files are read on the driver and serialized with the tasks. Special token strings are
    treated as plain text.
    """

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str) -> None:
        self._a = BpeTokenizer(byte_bpe_path, plain_specials=True)
        model = sentencepiece_model_pb2.ModelProto.FromString(
            Path(sentencepiece_path).read_bytes()
        )
        model.normalizer_spec.add_dummy_prefix = False
        self._b_model = model.SerializeToString()
        self._a_bytes, self._b_bytes = _bpe_token_bytes(
            self._a
        ), _sentencepiece_token_bytes(self._b)
        words = pretokenize(pa.array([PROBE_TEXT]))
        per_word_ids = concat_word_lists(words, self._encode_b(words.vocabulary))
        self.by_words = self._a.by_words and per_word_ids.equals(
            self._encode_b(pa.array([PROBE_TEXT]))
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_b"}

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_model)

    def align(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct groups and each text's indices into them.

        Groups never cross word boundaries, so each distinct word is aligned only once.
        """
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        words = pretokenize(prefixed) if self.by_words else as_single_words(prefixed)
        slices = slice_by_size(words.vocabulary, 1 << 18)
        groups = pa.concat_arrays(
            [self._align_words(words.vocabulary[rows]) for rows in slices]
        )
        is_unaligned = pc.list_value_length(groups).to_numpy() == 0
        if is_unaligned.any():
            words = _mask_texts(
                words, _sum_by_segment(is_unaligned[words.codes], words.offsets) > 0
            )
        encoded = groups.values.dictionary_encode()
        group_indices = pa.ListArray.from_arrays(groups.offsets, encoded.indices)
        return encoded.dictionary, concat_word_lists(words, group_indices)

    def _align_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's groups, or an empty list if either encoding does not round-trip."""
        a, b = self._a.encode_words(words), self._encode_b(words)
        is_lossless = pc.and_(
            _tokens_match_words(a, self._a_bytes, words),
            _tokens_match_words(b, self._b_bytes, words),
        )
        a, b = (
            pc.if_else(is_lossless, ids, pa.scalar([], ID_LIST_TYPE)) for ids in (a, b)
        )
        a_ends = _token_byte_offsets(a, self._a_bytes)
        b_ends = _token_byte_offsets(b, self._b_bytes)
        a_index = dict(zip(a_ends, count()))
        b_index = dict(zip(b_ends, count()))
        common_ends = sorted(a_index.keys() & b_index.keys())
        a_bounds = np.fromiter(map(a_index.get, common_ends), np.int32)
        b_bounds = np.fromiter(map(b_index.get, common_ends), np.int32)
        groups = _format_groups(
            a.values, np.diff(a_bounds), b.values, np.diff(b_bounds)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(a_bounds, a.offsets.to_numpy()), groups
        )

    def _encode_b(self, words: pa.Array) -> pa.ListArray:
        id_lists = self._b.encode(words.tolist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return pa.ListArray.from_arrays(
            offsets_from_sizes(list(map(len, id_lists))), ids
        )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> Alignments:
    """Align the two encodings of each row's `text` and materialize the result.

    A text has no groups if it is null or empty, or if either encoding does not decode back to the
    space-prefixed text (e.g. invalid UTF-8). Every row is treated as a document, including
    duplicates and rows with a null `doc_id`. Texts are never truncated, other columns are never
    read, and empty input produces empty output.
    """

    def align_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(partition):
            groups, group_indices = tokenizers.align(batch["text"])
            for rows in slice_by_size(group_indices, _GROUPS_PER_CHUNK):
                chunk = _serialize_chunk(
                    batch["doc_id"][rows], groups, group_indices[rows]
                )
                yield pa.record_batch({"parcel": [chunk]})

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.try_validate_utf8("text").alias("text")
    )
    return Alignments(
        materialize(texts.mapInArrow(align_partition, "parcel binary"), "aligned")
    )


@dataclass(frozen=True)
class Alignments:
    """Alignment groups for all documents.

    Each row of `parcels` is a serialized chunk of a few hundred documents with dictionary-encoded
    groups. This keeps the table about the size of the corpus, and each distinct group is expanded
    into links only once per chunk.
    """

    parcels: DataFrame

    def groups(self) -> DataFrame:
        """Return each document's `doc_id` and ordered `groups` of `a_ids` and `b_ids`."""

        def decode_groups(doc_ids: pa.Array, groups: TokenizedTexts) -> list:
            distinct = pa.StructArray.from_arrays(
                _parse_groups(groups), ["a_ids", "b_ids"]
            )
            return [
                doc_ids,
                pa.ListArray.from_arrays(groups.offsets, distinct.take(groups.codes)),
            ]

        return self._map(decode_groups, _GROUPS_SCHEMA)

    def count_links(self) -> DataFrame:
        """Return the document frequency `n_docs` of each linked (`a_id`, `b_id`) pair.

        `is_best` flags the most frequent pair for each `a_id`, including ties.
        """

        def count_documents(_: pa.Array, groups: TokenizedTexts) -> list:
            links, _ = _extract_token_links(groups, *_parse_groups(groups))
            pair_codes, _, _ = _count_distinct_by_segment(links.codes, links.offsets)
            return [links.vocabulary, np.bincount(pair_codes)]

        return (
            self._map(count_documents, "pair bigint, n_docs bigint")
            .groupBy("pair")
            .agg(F.sum("n_docs").alias("n_docs"))
            .selectExpr(
                "int(pair >> 32) AS a_id",
                f"int(pair & {_LOW_32_BITS_MASK}) AS b_id",
                "n_docs",
            )
            # Each window partition is bounded by B's vocabulary size.
            .selectExpr("*", "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best")
        )

    def score(self, counts: DataFrame, max_broadcast_pairs: int = 1 << 20) -> DataFrame:
        """Score how typical each document's links are, using materialized `count_links` output.

        Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links with `is_best` set),
        `count_sum` (summed over links) and `groups_sha256`, the digest of the groups joined by `;`.
        Documents without groups get zeros and an empty digest. Pairs not in `counts` count as 0.

        Up to `max_broadcast_pairs` of the most frequent pairs are broadcast for a map-side lookup.
        Only the remaining links go through a shuffle join, which avoids skew from hot keys.
        """
        min_count = _min_broadcast_count(counts, max_broadcast_pairs)
        counts = counts.selectExpr(
            _PAIR_KEY_EXPR, "n_docs", "tinyint(is_best) AS is_best"
        )
        frequent_pairs = (
            counts.filter(F.col("n_docs") >= min_count).toArrow().sort_by("pair")
        )
        # Append a sentinel row of zeros for pairs that are not broadcast.
        padded = [np.append(column.to_numpy(), 0) for column in frequent_pairs.columns]
        broadcast_counts = counts.sparkSession.sparkContext.broadcast(padded)

        def score_chunk(doc_ids: pa.Array, groups: TokenizedTexts) -> list:
            keys, n_docs, is_best = broadcast_counts.value
            sides = _parse_groups(groups)
            links, link_counts = _extract_token_links(groups, *sides)
            pairs = links.vocabulary.to_numpy()
            indices = np.searchsorted(keys[:-1], pairs)
            indices = np.where(keys[indices] == pairs, indices, len(keys) - 1)[
                links.codes
            ]
            is_rare = indices == len(keys) - 1
            rare_links = pa.record_batch(
                {"pair": pairs[links.codes[is_rare]], "times": link_counts[is_rare]}
            )
            rare_offsets = offsets_from_sizes(is_rare)[links.offsets]
            return [
                doc_ids,
                *(
                    _sum_by_segment(np.diff(ids.offsets)[groups.codes], groups.offsets)
                    for ids in sides
                ),
                np.diff(groups.offsets),
                *(
                    _sum_by_segment(link_counts * weight, links.offsets)
                    for weight in (1, is_best[indices], n_docs[indices])
                ),
                _hash_groups(groups),
                pa.ListArray.from_arrays(rare_offsets, rare_links.to_struct_array()),
            ]

        scored = self._map(score_chunk, _SCORED_SCHEMA)
        return (
            scored.drop("rare") if min_count == 1 else _add_rare_links(scored, counts)
        )

    def _map(
        self, transform: Callable[[pa.Array, TokenizedTexts], list], ddl: str
    ) -> DataFrame:
        """Apply `transform` to each chunk's document ids and groups, with output schema `ddl`."""
        schema = arrow_schema(ddl)

        def map_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chain.from_iterable(batch["parcel"] for batch in partition):
                yield pa.record_batch(
                    transform(*_deserialize_chunk(chunk.as_buffer())), schema=schema
                )

        limit_arrow_batches(self.parcels.sparkSession)
        return self.parcels.mapInArrow(map_partition, ddl)


def _serialize_chunk(
    doc_ids: pa.Array, groups: pa.Array, group_indices: pa.ListArray
) -> bytes:
    """Serialize documents as compressed Arrow IPC, keeping only the groups they reference."""
    referenced = group_indices.flatten().dictionary_encode()
    chunk_groups = pa.DictionaryArray.from_arrays(
        referenced.indices, groups.take(referenced.dictionary)
    )
    doc_groups = pa.ListArray.from_arrays(
        offsets_from_sizes(np.diff(group_indices.offsets)), chunk_groups
    )
    batch = pa.record_batch({"doc_id": doc_ids, "groups": doc_groups})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_chunk(chunk: pa.Buffer) -> tuple[pa.Array, TokenizedTexts]:
    stream = pa.ipc.open_stream(chunk, options=pa.ipc.IpcReadOptions(use_threads=False))
    doc_ids, doc_groups = stream.read_next_batch().columns
    offsets = doc_groups.offsets.to_numpy().astype(np.int64)
    return doc_ids, TokenizedTexts(
        doc_groups.values.dictionary, doc_groups.values.indices.to_numpy(), offsets
    )


def _format_groups(
    a: pa.Array, a_sizes: np.ndarray, b: pa.Array, b_sizes: np.ndarray
) -> pa.Array:
    """Split both id sequences into groups of the given sizes and format each as `a1,a2|b1;`."""
    run_lengths = np.stack([a_sizes, b_sizes], axis=1).ravel()
    is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = a, b
    text, offsets = utf8_bytes(
        pc.binary_join_element_wise(pa.array(ids).cast("string"), ",", "")
    )
    text = text.copy()
    offsets = offsets[offsets_from_sizes(run_lengths)]
    text[offsets[1::2] - 1], text[offsets[2::2] - 1] = ord("|"), ord(";")
    group_offsets = pa.py_buffer(offsets[::2].astype(np.int32))
    return pa.StringArray.from_buffers(len(a_sizes), group_offsets, pa.py_buffer(text))


def _parse_groups(groups: TokenizedTexts) -> list[pa.ListArray]:
    """Parse each distinct group into its A ids and B ids."""
    sides = pc.split_pattern(pc.ascii_rtrim(groups.vocabulary, ";"), "|")
    return [
        pc.split_pattern(pc.list_element(sides, i), ",").cast(ID_LIST_TYPE)
        for i in (0, 1)
    ]


def _hash_groups(groups: TokenizedTexts) -> list[str]:
    text, offsets = utf8_bytes(groups.vocabulary.take(groups.codes))
    return [
        hashlib.sha256(text[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in pairwise(offsets[groups.offsets])
    ]


def _extract_token_links(
    groups: TokenizedTexts, a: pa.ListArray, b: pa.ListArray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each document's linked id pairs and the link count of each entry.

    Two tokenizers may share no boundary across a long run of one character. Aggregating duplicate
    ids first keeps the expansion of such a group from being quadratic in its length.
    """
    a_ids, a_counts, a_offsets = _count_distinct_by_segment(
        a.values.to_numpy(), a.offsets.to_numpy()
    )
    b_ids, b_counts, b_offsets = _count_distinct_by_segment(
        b.values.to_numpy(), b.offsets.to_numpy()
    )
    group_ids = segment_ids_from_offsets(a_offsets)
    fanout = np.diff(b_offsets)[group_ids]
    b_indices = ranges(b_offsets[group_ids], fanout)
    pairs = pa.array(
        np.repeat(a_ids << 32, fanout) | b_ids[b_indices]
    ).dictionary_encode()
    link_counts = np.repeat(a_counts, fanout) * b_counts[b_indices]
    link_offsets = offsets_from_sizes(fanout)[a_offsets]

    group_codes, group_counts, doc_offsets = _count_distinct_by_segment(
        groups.codes, groups.offsets
    )
    n_links = np.diff(link_offsets)[group_codes]
    link_indices = ranges(link_offsets[group_codes], n_links)
    codes = pairs.indices.to_numpy()[link_indices]
    offsets = offsets_from_sizes(n_links)[doc_offsets]
    return TokenizedTexts(pairs.dictionary, codes, offsets), link_counts[
        link_indices
    ] * np.repeat(group_counts, n_links)


def _count_distinct_by_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's distinct values, their counts, and the resulting segment offsets."""
    keys, counts = np.unique(
        segment_ids_from_offsets(offsets) << 32 | values, return_counts=True
    )
    return (
        keys & _LOW_32_BITS_MASK,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that selects at most `max_pairs` pairs."""
    n_pairs = 0
    histogram = counts.groupBy(F.length(F.bin("n_docs"))).count().collect()
    for n_bits, bucket_size in sorted(histogram, reverse=True):
        n_pairs += bucket_size
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


def _add_rare_links(scored: DataFrame, counts: DataFrame) -> DataFrame:
    materialized = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_totals = (
        splittable_join(materialized.select("row", F.inline("rare")), counts, ["pair"])
        .groupBy("row")
        .agg(
            F.expr("sum(times * is_best) AS more_best"),
            F.expr("sum(times * n_docs) AS more"),
        )
    )
    total_exprs = {
        "n_best": "n_best + nvl(more_best, 0)",
        "count_sum": "count_sum + nvl(more, 0)",
    }
    joined = materialized.drop("rare").join(rare_totals, "row", "left")
    return joined.selectExpr(
        *(f"{total_exprs.get(c, c)} AS {c}" for c in scored.drop("rare").columns)
    )


def _bpe_token_bytes(tokenizer: BpeTokenizer) -> pa.Array:
    """Decode each token id to bytes. Only non-printable bytes are remapped, starting at U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = map(
        tokenizer.library.id_to_token, range(tokenizer.library.get_vocab_size())
    )
    return pa.array(
        [token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens]
    )


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.Array:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id).replace("▁", " ")
        return bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()

    return pa.array(map(decode_token, range(model.vocab_size())), pa.binary())


def _tokens_match_words(
    ids: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> pa.Array:
    tokens = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values))
    return pc.equal(pc.binary_join(tokens, b""), words.cast(pa.binary()))


def _token_byte_offsets(ids: pa.ListArray, token_bytes: pa.Array) -> list[int]:
    """Return the cumulative byte offsets of the flattened tokens, starting at 0."""
    return offsets_from_sizes(
        pc.binary_length(token_bytes).take(ids.values).to_numpy()
    ).tolist()


def _mask_texts(words: TokenizedTexts, is_masked: np.ndarray) -> TokenizedTexts:
    sizes = np.where(is_masked, 0, np.diff(words.offsets))
    codes = words.codes[ranges(words.offsets[:-1], sizes)]
    return TokenizedTexts(words.vocabulary, codes, offsets_from_sizes(sizes))


def _sum_by_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(offsets_from_sizes(values)[offsets])
