"""Vectorised work on the Arrow batches that a task receives."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """The words of some texts: text i has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Row ranges of at most `limit` bytes of texts, or elements of lists, and one more row."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = measure(values).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff(offsets_from_sizes(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(values)])
    ]


def iter_text_slices(
    partition: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """A partition's rows in `slices` of their texts, or of another `column`."""
    for batch in partition:
        release_memory()
        yield from (batch[part] for part in slice_by_size(batch[column], limit))
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system.

    Workers are reused, and the allocators of Arrow and of NumPy would each keep their own peak.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges `starts[i]` to `starts[i] + sizes[i]`, one after the other."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of the texts. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    offsets = offsets_from_sizes(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), offsets)


def hash_words(words: TokenizedTexts, lanes: int = 1) -> np.ndarray:
    """One row of one or two independent 64-bit hashes for every word."""
    spellings = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, spellings)), np.uint64)
    return digests.reshape(-1, 2)[:, :lanes].take(words.codes, axis=0)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every `length` consecutive rows, built by joining two shorter windows."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * _SPREAD + hashes[step:] + np.uint64(step)
        hashes ^= hashes >> np.uint64(32)
        hashes *= _SCRAMBLE
        hashes ^= hashes >> np.uint64(29)
        covered += step
    return hashes


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 256
) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most `size` rows."""
    for some in batched(rows, size):
        yield pa.record_batch([list(column) for column in zip(*some)], schema=schema)
