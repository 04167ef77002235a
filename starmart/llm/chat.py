"""Build chat training transcripts from an event log of streamed, edited and regenerated messages.

An event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. Messages are ordered
by `turn`, then `message_id`, and each message's events are applied in `seq` order:

- `start` and `regenerate` reset the text, and `delta` appends to it.
- `edit` replaces the text and closes the stream, so late deltas are ignored.
- `delete` removes the message, unless a later event recreates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.findings import join_annotations
from starmart.llm.frames import map_groups, map_rows
from starmart.operators.joins import splittable_join
from starmart.operators.ordering import number_rows
from starmart.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

_EVENT_TYPES = ("start", "delta", "edit", "regenerate", "delete")
# Event kind of the marker row added to block 0 when its conversation has other blocks.
_CONTINUED = "continued"
# A block is oversized if it has more than `_EVENTS_PER_TURN * block_turns` events.
_EVENTS_PER_TURN = 64
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_PART_SCHEMA = (
    "conv_id bigint, block bigint, part int, text string, "
    "loss_spans array<struct<start: bigint, stop: bigint>>"
)
_FORMATTED_SCHEMA = f"{_PART_SCHEMA}, is_whole boolean"
_DIGESTS_SCHEMA = (
    "n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary, "
    "formatted_chars bigint"
)


def format_chats(
    events: DataFrame, block_turns: int = 256, part_chars: int = 1 << 18
) -> DataFrame:
    """Replay the events to get the final messages, and render them as transcripts.

    Returns `conv_id`, `block`, `part`, the rendered `text` and `loss_spans`, the code point ranges
    of the assistant's text. A typical conversation produces one row, flagged `is_whole`. A large
    one is split across tasks in blocks of `block_turns` turns, and into rows of about `part_chars`
    characters; concatenate its rows by block and part to reconstruct it. If a conversation is
    skewed by many messages sharing a turn, its blocks hold `block_turns` messages instead. Messages
    are never split or truncated.

    A message's events are deduplicated on `seq`, keeping the first by kind, role and text. Events
    with a null or unknown kind are ignored. Null text and a role that no event sets default to the
    empty string. Null ids, turns and sequence numbers are valid and sort last. Other columns are
    never read, and a conversation with no remaining messages produces no rows.
    """

    def render_block(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows)
        is_continued = first[3] == _CONTINUED
        event_groups = groupby(
            rows if is_continued else chain([first], rows), itemgetter(0, 1)
        )
        messages = (
            _apply_message_events(row[2:] for row in group) for _, group in event_groups
        )
        parts = _render_messages(filter(None, messages), part_chars)
        first_parts = list(islice(parts, 2))
        is_whole = key[1] == 0 and len(first_parts) == 1 and not is_continued
        for part_index, part in enumerate(chain(first_parts, parts)):
            yield *key, part_index, *part, is_whole

    sort_columns = ["turn", "message_id", "seq", "kind", "role", "text"]
    event_log = events.filter(F.col("kind").isin(*_EVENT_TYPES)).select(
        F.col("conv_id").cast("bigint"),
        *sort_columns[:4],
        F.make_valid_utf8("role").alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    event_log = _assign_blocks(event_log, block_turns)
    markers = (
        event_log.filter("block IS DISTINCT FROM 0")
        .selectExpr("conv_id", "0L AS block", f"'{_CONTINUED}' AS kind")
        .distinct()
    )
    with_markers = event_log.unionByName(markers, allowMissingColumns=True)
    markers_first = [F.col("kind") != _CONTINUED, *map(F.asc_nulls_last, sort_columns)]
    return map_groups(
        with_markers,
        ["conv_id", "block"],
        markers_first,
        render_block,
        _FORMATTED_SCHEMA,
    )


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse rendered conversations and hash their turns and the text under the loss mask.

    The digests can be compared with the source to verify that formatting is lossless.
    `turns_sha256` covers the role, a newline, the text and a newline for each turn. Single-row
    conversations are hashed map-side. Only the text of split conversations is shuffled, and it is
    hashed incrementally.
    """

    def digest_unsplit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, text, spans, is_whole in rows:
            if is_whole:
                yield *part_key, None, None, _digest_transcript([(text, spans)])
            else:
                yield *part_key, text, spans, None

    def finalize_digest(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        first = next(parts)
        precomputed = first[4]
        rendered = (part[2:4] for part in chain([first], parts))
        yield *key, *(
            precomputed.values() if precomputed else _digest_transcript(rendered)
        )

    parts = transcripts.select(
        "conv_id", "block", "part", "text", "loss_spans", "is_whole"
    )
    parts = map_rows(
        parts, digest_unsplit, f"{_PART_SCHEMA}, ready struct<{_DIGESTS_SCHEMA}>"
    )
    sort_columns = [F.asc_nulls_last("block"), "part"]
    digests = map_groups(
        parts,
        ["conv_id"],
        sort_columns,
        finalize_digest,
        f"conv_id bigint, {_DIGESTS_SCHEMA}",
    )
    return digests.withColumns(
        {c: F.lower(F.hex(c)) for c in ("turns_sha256", "loss_sha256")}
    )


def escape(text: str) -> str:
    """Escape special tokens by inserting one backslash between `<` and `|`."""
    return re.sub(r"<(?=\\*+\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text)


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    for match in _TURN_PATTERN.finditer(transcript):
        yield unescape(match[1]).replace("%0A", "\n").replace("%25", "%"), unescape(
            match[2]
        )


def _assign_blocks(events: DataFrame, block_turns: int) -> DataFrame:
    """Add a `block` column derived from the turn, or from message rank in skewed conversations."""
    with_blocks = events.selectExpr(
        "*", f"turn div {block_turns} AS block", "struct(conv_id) AS chat"
    )
    block_sizes = with_blocks.groupBy("chat", "block").count()
    oversized_blocks = block_sizes.filter(
        F.col("count") > _EVENTS_PER_TURN * block_turns
    )
    skewed_chats = materialize(
        oversized_blocks.select("chat").distinct(), "crowded-chats"
    )
    if skewed_chats.isEmpty():
        return with_blocks.drop("chat")
    message_key = ["conv_id", "turn", "message_id"]
    skewed_events = join_annotations(with_blocks, skewed_chats, ["chat"], "inner")
    sort_columns = [F.asc_nulls_last(column) for column in message_key]
    message_ranks = number_rows(
        skewed_events.select(*message_key).distinct(), sort_columns, "place"
    )
    ranked_events = splittable_join(skewed_events, message_ranks, message_key)
    regular_events = join_annotations(
        with_blocks, skewed_chats, ["chat"], "left_anti"
    ).select(*events.columns, "block")
    return regular_events.union(
        ranked_events.selectExpr(*events.columns, f"place div {block_turns}")
    )


def _digest_transcript(
    parts: Iterable[tuple[str, list]],
) -> tuple[int, bytes, int, bytes, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for text, spans in parts:
        n_chars += len(text)
        for role, content in parse_turns(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in spans:
            loss_text = unescape(text[span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), n_chars


def _apply_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Apply a message's events and return its final role and text, or None if it is deleted."""
    role, chunks, is_streaming = "", [], True
    for _, same_seq_events in groupby(events, itemgetter(0)):
        _, kind, event_role, text = next(same_seq_events)
        role = role if event_role is None else event_role
        if kind == "delete":
            chunks, is_streaming = None, False
        elif kind != "delta":
            chunks, is_streaming = [text], kind != "edit"
        elif is_streaming:
            chunks.append(text)
    return None if chunks is None else (role, "".join(chunks))


def _render_messages(
    messages: Iterable[tuple[str, str]], part_chars: int
) -> Iterator[tuple[str, list]]:
    turns, spans, length = [], [], 0
    for role, text in messages:
        encoded_role = role.replace("%", "%25").replace("\n", "%0A")
        header = f"{TURN_START}{escape(encoded_role)}\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((length + len(header), length + len(header) + len(body)))
        turns.append(f"{header}{body}{TURN_END}\n")
        length += len(turns[-1])
        if length >= part_chars:
            yield "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield "".join(turns), spans
