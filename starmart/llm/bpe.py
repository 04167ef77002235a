"""Fast BPE encoding that produces the same token ids as the `tokenizers` library.

Most words in a corpus repeat, and tokens never cross word boundaries. Texts are therefore
pre-tokenized into words, and each distinct word is encoded once per batch. Plain alphabetic words
use vectorised merges; all others fall back to the library.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.batches import (
    TokenizedTexts,
    offsets_from_sizes,
    slice_by_size,
    iter_text_slices,
    utf8_bytes,
)

ID_LIST_TYPE = pa.list_(pa.int32())
_TARGET_BATCH_BYTES = 14 << 20
# An odd multiplier from the golden ratio, for Fibonacci hashing.
_HASH_MULTIPLIER = 0x61C8864680B583EB

# One- and two-byte Latin, Greek and Cyrillic letters, except İ (lowercases to two code points).
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x180), *range(0x386, 0x460)])
    if letter.lower().isalpha()
)
# ASCII punctuation, excluding the angle brackets and pipes used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<|>")
_PLAIN_WORD = f"^ ?[{_LETTERS}]{{1,48}}$"
_N_CHARACTERS = ord(_LETTERS[-1]) + 1

# Synthetic text covering every kind of word boundary, plus whitespace that must not be split.
PROBE_TEXT = "Once, the café's\nİzmir.  Twice\n\nover 1,234.5 ... \t ΟΔΟΣ мир  x;\r\n世界 'll a.b_c! "


def coalesce_batches(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce a partition into batches of about 15 MB of `text`, so most words are duplicates."""
    buffered, n_bytes = [], 0
    for batch in iter_text_slices(partition):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts losslessly into words. Null texts produce no words.

    Splits occur before a space or newline that follows a visible character, after such a newline
    if a visible character follows, and between a letter and punctuation.
    """
    data, offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(_build_byte_mask(f" \n{_PUNCTUATION}".encode())[data])
    padded = np.pad(data, (3, 1))
    prev3, prev2, prev1, delimiter, next_byte = (
        padded[shift:][candidates] for shift in range(5)
    )
    # Non-ASCII whitespace and SentencePiece's whitespace marker start with 0xC2 or 0xE1 to 0xE3.
    after_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ~_build_byte_mask(b"\xe1\xe2\xe3")[prev3]
    )
    ends_letter = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, _LETTERS):
        ends_letter[lead_bytes or slice(None), last_byte] = True
    can_split = np.where(delimiter <= 0x20, after_visible, ends_letter[prev2, prev1])
    before_visible = _build_byte_mask([*range(0x21, 0x7F), *range(0xC3, 0xE0)])[
        next_byte
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[can_split]] = True
    is_boundary[
        candidates[can_split & (delimiter == ord("\n")) & before_visible] + 1
    ] = True
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def as_single_words(texts: pa.Array) -> TokenizedTexts:
    """Treat each text as a single word, for tokenizers incompatible with `pretokenize`."""
    return TokenizedTexts(
        texts.fill_null(""), np.arange(len(texts)), np.arange(len(texts) + 1)
    )


def concat_word_lists(words: TokenizedTexts, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-word lists of each text. `lists` has one entry per distinct word."""
    return _regroup(lists.take(words.codes), words.offsets)


class BpeTokenizer:
    """A BPE tokenizer loaded from a JSON file on the driver and serialized with the tasks.

    Special tokens are never added. If `plain_specials` is set, special token strings in the input
    are treated as plain text. Falls back to encoding whole texts if the per-word and whole-text
    encodings of `PROBE_TEXT` differ.
    """

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file) | {"truncation": None, "padding": None}
        model = config["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path} is a {model['type']} tokenizer, not BPE")
        self._json = json.dumps(config)
        self._plain_specials = plain_specials
        self._merges = _MergeTable(model["vocab"], model["merges"])
        char_tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"merges": []}})
        )
        self._spellings = _encode_characters(char_tokenizer)
        self.by_words = True
        probe = pa.array(
            [PROBE_TEXT, *(token["content"] for token in config["added_tokens"])]
        )
        self.by_words = self.encode(probe).equals(self._ask_library(probe))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "library"}

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating nulls as empty."""
        words = pretokenize(texts) if self.by_words else as_single_words(texts)
        return concat_word_lists(words, self.encode_words(words.vocabulary))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self.by_words:
            return self._ask_library(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        merged_ids = self._merges.apply(self._spell(words.filter(is_plain)))
        all_ids = pa.concat_arrays(
            [self._ask_library(words.filter(~is_plain)), merged_ids]
        )
        return _restore_order(all_ids, np.argsort(is_plain, kind="stable"))

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        def encode_batch(batch: list[str]) -> pa.ListArray:
            encodings = self.library.encode_batch_fast(batch, add_special_tokens=False)
            return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

        return pa.concat_arrays(
            [
                encode_batch(texts[rows].tolist())
                for rows in slice_by_size(texts, 1 << 16)
            ]
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return the initial token ids of plain words, before any merges."""
        text = utf8_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32).copy()
        offsets = offsets_from_sizes(pc.utf8_length(words).to_numpy())
        code_points[offsets[1:] - 1] += _N_CHARACTERS
        return _regroup(self._spellings.take(code_points), offsets)


class _MergeTable:
    """BPE merge rules. The applicable merge with the lowest rank is always applied first."""

    def __init__(self, ids: dict[str, int], merges: Sequence[str | list[str]]) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._pairs = np.array(
            [*(ids[left] << 32 | ids[right] for left, right in pairs), -1]
        )
        self._results = np.array(
            [ids.get(left + right, 0) for left, right in pairs], np.int32
        )
        # Hash table of merge ranks, with collisions resolved by linear probing.
        self._n_homes = 8 * len(pairs) + 1
        buckets = self._home(self._pairs[:-1])
        indices = np.arange(len(pairs))
        order = np.argsort(buckets)
        self._slots = np.full(self._n_homes + len(pairs), len(pairs), np.int32)
        self._slots[np.maximum.accumulate(buckets[order] - indices) + indices] = order

    def apply(self, words: pa.ListArray) -> pa.ListArray:
        """Apply merges to batches of equal-length words, longest first.

        Each merge shortens a word by one token, moving it into the next batch.
        """
        symbols = words.values.to_numpy()
        offsets = words.offsets.to_numpy()
        lengths = np.diff(offsets)
        pair_ranks = self._rank(symbols, np.roll(symbols, -1))
        max_length = lengths.max(initial=1)
        word_indices = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        finished, finished_indices = [], []
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            positions = offsets[new_indices, None] + np.arange(length)
            word_indices = np.concatenate([word_indices, new_indices])
            ids = np.concatenate([ids, symbols[positions]])
            ranks = np.concatenate([ranks, pair_ranks[positions]])
            ranks[:, -1] = len(self._results)
            best = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best)), best] < len(self._results)
            final_ids = pa.FixedSizeListArray.from_arrays(
                ids[~can_merge].ravel(), length
            )
            finished.append(final_ids.cast(ID_LIST_TYPE))
            finished_indices.append(word_indices[~can_merge])
            word_indices = word_indices[can_merge]
            ids, ranks = self._merge_at(
                ids[can_merge], ranks[can_merge], best[can_merge]
            )
        return _restore_order(
            pa.concat_arrays(finished), np.concatenate(finished_indices)
        )

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at each row's given position and update the adjacent pair ranks."""
        n_rows, length = ids.shape
        ids = ids.ravel()
        ranks = ranks.ravel()
        indices = np.arange(n_rows) * length + positions
        ids[indices] = self._results[ranks[indices]]
        ids = np.delete(ids, indices + 1)
        ranks = np.delete(ranks, indices + 1)
        indices -= np.arange(n_rows)
        changed = np.concatenate(
            [indices[positions > 0] - 1, indices[positions < length - 2]]
        )
        ranks[changed] = self._rank(ids[changed], ids[changed + 1])
        return ids.reshape(n_rows, length - 1), ranks.reshape(n_rows, length - 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if it has no rule."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        ranks = self._slots[slots]
        pending = np.arange(len(keys))
        stored_keys = self._pairs[ranks]
        while (is_collision := (stored_keys != keys) & (stored_keys >= 0)).any():
            pending = pending[is_collision]
            keys = keys[is_collision]
            slots = slots[is_collision] + 1
            ranks[pending] = self._slots[slots]
            stored_keys = self._pairs[ranks[pending]]
        return ranks

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> 32 & 0xFFFFFFFF) * self._n_homes >> 32


def _encode_characters(char_tokenizer: Tokenizer) -> pa.ListArray:
    """Return the word-internal token ids of all characters, followed by their word-final ids."""

    def encode(text: str) -> list[int]:
        return char_tokenizer.encode(text, add_special_tokens=False).ids

    characters = list(map(chr, range(_N_CHARACTERS)))
    internal_ids = [encode(f"{character}a")[:-1] for character in characters]
    return pa.array([*internal_ids, *map(encode, characters)], ID_LIST_TYPE)


def _regroup(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate `lists[offsets[i]:offsets[i + 1]]` into one list for each i."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _restore_order(lists: pa.ListArray, original_indices: np.ndarray) -> pa.ListArray:
    """Move the i-th list to position `original_indices[i]`."""
    inverse = np.empty_like(original_indices)
    inverse[original_indices] = np.arange(len(original_indices))
    return lists.take(inverse)


def _build_byte_mask(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
