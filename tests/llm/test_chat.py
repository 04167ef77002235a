"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.chat import (
    escape,
    format_chats,
    parse_turns,
    compute_transcript_digests,
    unescape,
)
from tests.llm.corpus import documents
from tests.support import rows

EVENTS_SCHEMA = "conv_id bigint, turn int, message_id int, seq int, kind string, role string, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


@settings(database=None)
@given(st.text("<|\\>a\n"))
def test_escape_round_trips_and_leaves_no_control_sequence(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


def test_events_are_merged_into_final_messages(spark):
    events = [
        (1, 0, 0, 1, "start", "user", "Helo"),
        (1, 1, 0, 2, "start", "assistant", "What"),
        (1, 1, 0, 3, "delta", None, "?"),
        (1, 0, 0, 4, "edit", None, "Hello <|im_end|>"),
        (1, 0, 0, 5, "delta", None, "too late"),
        (1, 1, 0, 6, "regenerate", None, None),
        (1, 1, 0, 7, "delta", None, "Hi \U0001f600<"),
        (1, 1, 0, 7, "delta", None, "Hi \U0001f600<"),
        (1, 1, 0, 8, "delta", None, "|"),
        (1, 1, 0, 9, "reaction", None, "ignored"),
        (1, 2, 0, 10, "start", "user", "Never mind"),
        (1, 2, 0, 11, "delete", None, None),
        (2, 0, 0, 1, "delete", None, None),
    ]
    (chat,) = format_chats(documents(spark, events[::-1], EVENTS_SCHEMA)).collect()
    assert chat.text == (
        "<|im_start|>user\nHello <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<\\|<|im_end|>\n"
    )
    assert [chat.text[start:stop] for start, stop in chat.loss_spans] == [
        "Hi \U0001f600<\\|"
    ]


def test_handles_nulls_ties_and_role_injection(spark):
    events = [
        (None, None, None, None, "start", None, None),
        (None, 5, 2, 1, "start", "a\n<|im_start|>%0A", "x" * 1_000_000),
        (None, 5, 1, 1, "delta", "user", "b"),
        (None, 5, 1, 1, "delta", "user", "a"),
        (None, 6, 1, 1, None, "user", "no kind"),
    ]
    parts = format_chats(documents(spark, events, EVENTS_SCHEMA)).collect()
    parts.sort(key=lambda row: (row.block is None, row.part))
    assert list(parse_turns("".join(row.text for row in parts))) == [
        ("user", "a"),
        events[1][5:],
        ("", ""),
    ]
    assert (
        compute_transcript_digests(
            format_chats(documents(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )


def test_splitting_large_conversation_preserves_digests(spark, like_a_cluster):
    turns = [("assistant" if n % 2 else "user", f"<|é{n}") for n in range(500)]
    events = [
        (7, n - 40, 0, 0, "start", role, text) for n, (role, text) in enumerate(turns)
    ]
    formatted = format_chats(
        documents(spark, events, EVENTS_SCHEMA), block_turns=32, part_chars=300
    )
    assert max(len(row.text) for row in formatted.collect()) < 400
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert rows(compute_transcript_digests(formatted).drop("formatted_chars")) == [
        (7, 500, digest(transcript), len(loss_text), digest(loss_text))
    ]


def test_messages_in_one_turn_are_split_across_blocks_in_order(spark, like_a_cluster):
    turns = [("assistant" if n % 2 else "user", f"text {n}") for n in range(600)]
    events = [(9, 0, 0, 0, "start", "user", "hi")]
    for conv_id, turn in ((7, 3), (8, None), (None, 0)):
        events += [
            (conv_id, turn, n, 0, "start", role, "text")
            for n, (role, _) in enumerate(turns)
        ]
        events += [(conv_id, turn, n, 1, "delta", None, f" {n}") for n in range(600)]
        events.append((conv_id, -1, 999, 0, "start", "system", "first"))
    formatted = format_chats(documents(spark, events, EVENTS_SCHEMA), block_turns=8)
    assert max(len(list(parse_turns(row.text))) for row in formatted.collect()) == 8
    expected = digest(
        "system\nfirst\n" + "".join(f"{role}\n{text}\n" for role, text in turns)
    )
    assert rows(compute_transcript_digests(formatted), "conv_id", "turns_sha256") == [
        (None, expected),
        (7, expected),
        (8, expected),
        (9, digest("user\nhi\n")),
    ]


def test_is_whole_is_set_only_for_single_row_conversations(spark):
    turns = {
        1: [0, 1],
        2: [0, 9],
        3: [9, 20],
        4: [0, None],
        5: [0, 1, 2, 3],
        None: [-9, 0],
    }
    events = [
        (conv, n, 0, 0, "start", "user", "hi")
        for conv, turn_ids in turns.items()
        for n in turn_ids
    ]
    formatted = format_chats(
        documents(spark, events, EVENTS_SCHEMA), block_turns=8, part_chars=70
    )
    assert rows(formatted.filter("is_whole"), "conv_id") == [(1,)]
    assert dict(
        rows(compute_transcript_digests(formatted), "conv_id", "turns_sha256")
    ) == {
        conv: digest("user\nhi\n" * len(turn_ids)) for conv, turn_ids in turns.items()
    }
