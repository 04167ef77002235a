"""Viterbi search over a SentencePiece segmentation lattice, in the max-plus semiring.

A state is a position and the piece that ends there. In a unigram model, an edge's weight is its
piece's score. In a BPE model, the weight is 0 if running BPE on two adjacent pieces' characters
reproduces those pieces, and negative infinity otherwise; the only finite path is then the BPE
encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

A *cut point* lies between two bytes that are never adjacent within a piece, so every path passes
through it. Segments between cut points are deduplicated and encoded independently.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

from starmart.llm import batches

_MAX_CACHE_ENTRIES = 400_000
_STATE_BASE = 1 << 10

# Maps (entry state, exit state) to the best path score. Unreachable pairs are omitted.
TransferMatrix = dict[tuple[int, int], float]


class Chunk(NamedTuple):
    """The slice `text[begin:end]`, with the rest of `text` as context on either side.

    A boundary state identifies the piece covering the character before the boundary. It packs the
    piece's length and its overhang past the boundary into one integer. Documents start in state 0.
    """

    text: str
    begin: int
    end: int


class Lattice:
    """Encoder for normalised text, built from a serialised SentencePiece model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        spec = model.trainer_spec
        self._is_bpe = spec.model_type == spec.BPE
        self._scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        self._ids = {p.piece: token_id for token_id, p in enumerate(model.pieces)}
        self._unknown_id = None if spec.byte_fallback else spec.unk_id
        self._unknown_weight = 0.0 if self._is_bpe else min(self._scores.values()) - 10
        # Index every piece prefix. Only complete pieces get a finite weight.
        self._weights = {
            piece[:n]: -inf for piece in self._scores for n in range(2, len(piece))
        }
        self._weights |= (
            dict.fromkeys(self._scores, 0.0) if self._is_bpe else self._scores
        )
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._joined[pair] = True
        self._solved: dict[str, bytes] = {}
        self._stable: dict[str, bool] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        data, offsets = batches.utf8_bytes(texts)
        is_cut = self._is_cut(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = pa.py_buffer(cuts), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *buffers
        ).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._solved.get(segment) or self._solve(segment) for segment in distinct
        ]
        ids, byte_offsets = batches.utf8_bytes(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )
        return ids.view(np.int32), byte_offsets[np.searchsorted(cuts, offsets)] // 4

    def transfer(self, chunk: Chunk) -> TransferMatrix:
        """Compute the chunk's transfer matrix, omitting the constant score between its outer cuts."""
        cuts = self._outer_cuts(chunk)
        matrix = {}
        for entry_state in self._entry_states(chunk):
            start, prev_piece = _decode_entry_state(chunk, entry_state)
            head_score = 0.0
            if cuts:
                head = self._forward(chunk.text, start, prev_piece, cuts[0])
                head_score, _ = head.get(cuts[0], (-inf, ""))
                start, prev_piece = cuts[1], ""
            for pos, (score, piece) in self._forward(
                chunk.text, start, prev_piece, chunk.end
            ).items():
                if pos >= chunk.end and head_score > -inf:
                    matrix[
                        entry_state, (pos - chunk.end) * _STATE_BASE + len(piece)
                    ] = (head_score + score)
        return matrix

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> list[int]:
        """Return the ids of pieces starting in the chunk, on the best path between two states."""
        start, prev_piece = _decode_entry_state(chunk, entry_state)
        ids = []
        if cuts := self._outer_cuts(chunk):
            ids = self._path(chunk.text, start, prev_piece, cuts[0], cuts[0])
            ids += self.encode(pa.array([chunk.text[cuts[0] : cuts[1]]]))[0].tolist()
            start, prev_piece = cuts[1], ""
        end = chunk.end + exit_state // _STATE_BASE
        return ids + self._path(chunk.text, start, prev_piece, chunk.end, end)

    def _forward(
        self, text: str, start: int, entry_piece: str, stop: int
    ) -> dict[int, tuple[float, str]]:
        """Return the best score and last piece per position, using pieces starting before `stop`."""
        best = {start: (0.0, entry_piece)}
        weights, unreachable = self._weights, (-inf, "")
        for pos in range(start, stop):
            score, prev_piece = best.get(pos, unreachable)
            piece, end = text[pos], pos + 1
            weight = weights.get(piece, self._unknown_weight)
            while weight is not None:
                if score + weight > best.get(end, unreachable)[0] and self._fits(
                    prev_piece, piece
                ):
                    best[end] = score + weight, piece
                end += 1
                piece = text[pos:end]
                weight = weights.get(piece) if end <= len(text) else None
        return best

    def _only_path(self, text: str) -> dict[int, tuple[float, str]]:
        """Search a BPE segment depth-first for its only finite path, in the format of `_forward`."""
        best, stack, pos, last_piece = {}, [], 0, ""
        weights, length = self._weights, len(text)
        while pos < length:
            stack.append((pos + 1, last_piece, text[pos]))
            for end in range(pos + 2, length + 1):
                weight = weights.get(piece := text[pos:end])
                if weight is None:
                    break
                if weight == 0:
                    stack.append((end, last_piece, piece))
            pos, prev_piece, last_piece = stack.pop()
            while pos in best or not self._fits(prev_piece, last_piece):
                pos, prev_piece, last_piece = stack.pop()
            best[pos] = 0.0, last_piece
        return best

    def _path(
        self, text: str, start: int, entry_piece: str, stop: int, end: int
    ) -> list[int]:
        return self._trace(self._forward(text, start, entry_piece, stop), start, end)

    def _trace(
        self, best: dict[int, tuple[float, str]], start: int, end: int
    ) -> list[int]:
        ids = []
        while end > start:
            piece = best[end][1]
            end -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._unknown_id is None:
                ids += [
                    self._ids[f"<0x{byte:02X}>"] for byte in reversed(piece.encode())
                ]
            else:
                ids.append(self._unknown_id)
        return ids[::-1]

    def _solve(self, segment: str) -> bytes:
        length = len(segment)
        best = (
            self._only_path(segment)
            if self._is_bpe
            else self._forward(segment, 0, "", length)
        )
        ids = array("i", self._trace(best, 0, length)).tobytes()
        return _cache_put(self._solved, segment, ids) if length <= 64 else ids

    def _fits(self, prev_piece: str, piece: str) -> bool:
        """Return whether `piece` may follow `prev_piece`, which is empty at a cut point."""
        if not self._is_bpe:
            return True
        # A space is a safe cache key delimiter because normalised text has no plain spaces.
        cached = self._stable.get(cache_key := f"{prev_piece} {piece}")
        if cached is not None:
            return cached
        symbols = list(prev_piece + piece)
        get_score = self._scores.get
        scores = [get_score(left + right, -inf) for left, right in pairwise(symbols)]
        while (best_score := max(scores, default=-inf)) > -inf:
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del scores[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(scores))):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        expected = [prev_piece, piece] if prev_piece else [piece]
        return _cache_put(self._stable, cache_key, symbols == expected)

    def _is_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of cut points over all byte offsets, including the end offset."""
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = ~self._joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_cut

    def _outer_cuts(self, chunk: Chunk) -> tuple[int, int] | None:
        data = np.frombuffer(chunk.text.encode(), np.uint8)
        is_cut_before_char = self._is_cut(data)[:-1][data & 0xC0 != 0x80]
        cuts = chunk.begin + np.flatnonzero(is_cut_before_char[chunk.begin : chunk.end])
        return (int(cuts[0]), int(cuts[-1])) if len(cuts) else None

    def _entry_states(self, chunk: Chunk) -> Iterator[int]:
        if chunk.begin == 0:
            yield 0
        for start in range(chunk.begin):
            for end in range(
                chunk.begin, min(start + chunk.begin, len(chunk.text)) + 1
            ):
                if end - start == 1 or chunk.text[start:end] in self._scores:
                    yield (end - chunk.begin) * _STATE_BASE + end - start


def find_boundary_states(transfers: Sequence[TransferMatrix]) -> list[int]:
    """Return the best path's state at each chunk boundary, including the end of the document.

    The max-plus product is associative, so adjacent matrices are combined in a balanced tree
    reduction. A top-down pass then follows each product's backpointers to recover the state
    between its two halves.
    """
    backpointer_levels = []
    while len(transfers) > 1:
        products = [
            _max_plus_product(*pair) for pair in zip(transfers[::2], transfers[1::2])
        ]
        backpointer_levels.append([backpointers for _, backpointers in products])
        transfers = [matrix for matrix, _ in products] + list(
            transfers[2 * len(products) :]
        )
    states = list(max(transfers[0], key=transfers[0].get))
    for level in reversed(backpointer_levels):
        expanded = states[:1]
        for i, endpoints in enumerate(pairwise(states)):
            expanded += (
                [level[i][endpoints], endpoints[1]]
                if i < len(level)
                else [endpoints[1]]
            )
        states = expanded
    return states


def _max_plus_product(
    left: TransferMatrix, right: TransferMatrix
) -> tuple[TransferMatrix, dict[tuple[int, int], int]]:
    successors = defaultdict(list)
    for (mid, dst), score in right.items():
        successors[mid].append((dst, score))
    matrix, backpointers = {}, {}
    for (src, mid), score in left.items():
        for dst, right_score in successors[mid]:
            if score + right_score > matrix.get((src, dst), -inf):
                matrix[src, dst], backpointers[src, dst] = score + right_score, mid
    return matrix, backpointers


def _decode_entry_state(chunk: Chunk, state: int) -> tuple[int, str]:
    """Unpack a chunk's entry state into a start position and the preceding piece."""
    overhang, length = divmod(state, _STATE_BASE)
    start = chunk.begin + overhang
    return start, chunk.text[start - length : start]


def _cache_put[K, V](cache: dict[K, V], key: K, value: V) -> V:
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value
