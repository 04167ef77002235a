"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A document that fits in one chunk is encoded without a shuffle. Longer ones are split into
fixed-length chunks. Each chunk yields a small transfer matrix, a max-plus scan over the matrices
selects the state at every boundary, and each chunk is then backtraced independently. The token ids
do not depend on the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from starmart.llm import batches
from starmart.llm.frames import map_groups, map_rows, text_key
from starmart.llm.piece_lattice import Chunk, Lattice, find_boundary_states
from starmart.operators.joins import splittable_join
from starmart.storage.scratch import materialize

_SPACE_MARK = "▁"
_CHUNK_KEY_SCHEMA = "text_key binary, chunk int"
_ENCODED_SCHEMA = "token_ids array<int>, round_trip boolean"
_BYTES_PER_BATCH = 1 << 20


class PieceModel:
    """A unigram or BPE model without user-defined pieces. Its file is read once, on creation."""

    def __init__(self, model_file: str | Path) -> None:
        self._bytes = Path(model_file).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._bytes)
        spec = model.trainer_spec
        has_special = any(p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces)
        if has_special or spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError(
                "The model must be unigram or BPE, without user-defined pieces"
            )
        self.unknown_id = spec.unk_id
        self.has_byte_fallback = spec.byte_fallback
        self.longest_piece = max(len(p.piece) for p in model.pieces)
        self._has_dummy_prefix = model.normalizer_spec.add_dummy_prefix

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self._bytes)

    def normalize(self, text: str) -> str:
        return self._normalizer.normalize(text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, preserving nulls."""
        normalized = [self.normalize(text or "") for text in texts.to_pylist()]
        ids, offsets = self.lattice.encode(pa.array(normalized, pa.string()))
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        data, offsets = batches.utf8_bytes(self._surfaces.take(ids))
        bounds = offsets[
            batches.offsets_from_sizes(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        prefix = " " if self._has_dummy_prefix else ""
        decoded = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(bounds)
        )
        texts = [text.removeprefix(prefix) for text in decoded]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._bytes)

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = sentencepiece_model_pb2.ModelProto.FromString(self._bytes)

        def decode_piece(
            entry: sentencepiece_model_pb2.ModelProto.SentencePiece,
        ) -> bytes:
            if entry.type == entry.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            special = {entry.CONTROL: "", entry.UNKNOWN: model.trainer_spec.unk_surface}
            return special.get(
                entry.type, entry.piece.replace(_SPACE_MARK, " ")
            ).encode()

        return pa.array(map(decode_piece, model.pieces), pa.large_binary())


def encode(docs: DataFrame, model: PieceModel, chunk_chars: int = 1 << 15) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and `round_trip` (whether they decode to its text).

    The token ids match the SentencePiece library's, without BOS and EOS tokens, except that ties
    between equally likely unigram segmentations may be broken differently. Null text gives null
    `token_ids` and empty text gives an empty array. Null and duplicate `doc_id` values are
    preserved, other columns are never read, and empty input produces empty output.
    """
    if chunk_chars < model.longest_piece:
        raise ValueError("A chunk must be at least as long as the longest piece")

    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_text_slices(partition, _BYTES_PER_BATCH):
            doc_ids, texts = batch.columns
            ids = model.encode(texts)
            round_trip = pc.equal(model.decode(ids), texts).fill_null(True)
            yield pa.record_batch(
                {"doc_id": doc_ids, "token_ids": ids, "round_trip": round_trip}
            )

    is_large = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    columns = F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    small_docs = docs.filter(~is_large).select(*columns)
    large_docs = (
        docs.filter(is_large).select(*columns).withColumn("text_key", text_key())
    )
    encoded_large = _encode_in_chunks(
        large_docs.select("text_key", "text"), model, chunk_chars
    )
    encoded = small_docs.mapInArrow(
        encode_partition, f"doc_id bigint, {_ENCODED_SCHEMA}"
    ).unionByName(
        splittable_join(large_docs.drop("text"), encoded_large, ["text_key"]).drop(
            "text_key"
        )
    )
    if model.has_byte_fallback:
        return encoded
    # Collapse each run of unknown characters into a single token.
    is_token_start = f"id != {model.unknown_id} OR NOT get(token_ids, i - 1) <=> id"
    return encoded.withColumn(
        "token_ids", F.expr(f"filter(token_ids, (id, i) -> {is_token_start})")
    )


def decode(token_ids: str | Column, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text, preserving nulls.

    Control tokens are dropped, out-of-vocabulary ids become the model's unknown marker, and invalid
    UTF-8 becomes U+FFFD. As in SentencePiece, a U+2581 in the original text decodes to a space.
    """

    @F.arrow_udf("string")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        parts = batches.slice_by_size(id_lists, _BYTES_PER_BATCH // 4)
        return pa.concat_arrays([model.decode(id_lists[part]) for part in parts])

    return decode_lists(token_ids)


def _encode_in_chunks(
    texts: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Encode texts in chunks, returning `token_ids` and `round_trip` per distinct `text_key`."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, raw_text in rows:
            text = model.normalize(raw_text)
            for chunk_idx, begin in enumerate(range(0, max(len(text), 1), chunk_chars)):
                context_start = max(begin - model.longest_piece, 0)
                end = min(begin + chunk_chars, len(text))
                with_context = text[context_start : end + model.longest_piece]
                yield key, chunk_idx, with_context, begin - context_start, end - context_start

    def compute_transfers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, chunk_idx, *chunk in rows:
            matrix = model.lattice.transfer(Chunk(*chunk))
            yield key, chunk_idx, list(matrix), list(matrix.values())

    def resolve_boundaries(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        matrices = [dict(zip(map(tuple, states), scores)) for _, states, scores in rows]
        for chunk_idx, endpoints in enumerate(pairwise(find_boundary_states(matrices))):
            yield *key, chunk_idx, *endpoints

    def backtrace_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, chunk_idx, *chunk, entry_state, exit_state in rows:
            ids = model.lattice.backtrace(Chunk(*chunk), entry_state, exit_state)
            yield key, chunk_idx, np.array(ids, np.int32)

    key_cols = ["text_key", "chunk"]
    chunks = map_rows(
        texts,
        split_into_chunks,
        f"{_CHUNK_KEY_SCHEMA}, text string, begin int, end int",
    )
    chunks = materialize(chunks.dropDuplicates(key_cols), "chunks")
    matrices = map_rows(
        chunks,
        compute_transfers,
        f"{_CHUNK_KEY_SCHEMA}, states array<array<int>>, scores array<double>",
    )
    boundaries = map_groups(
        matrices,
        key_cols[:1],
        key_cols[1:],
        resolve_boundaries,
        f"{_CHUNK_KEY_SCHEMA}, entry int, leaving int",
    )
    concat_ids_expr = (
        "flatten(sort_array(collect_list(struct(chunk, ids))).ids) AS token_ids"
    )
    return (
        map_rows(
            chunks.join(boundaries, key_cols),
            backtrace_chunks,
            f"{_CHUNK_KEY_SCHEMA}, ids array<int>",
        )
        .groupBy("text_key")
        .agg(F.expr(concat_ids_expr))
        .withColumn(
            "round_trip", text_key(decode("token_ids", model)) == F.col("text_key")
        )
    )
