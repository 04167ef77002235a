"""Test conversation repair against an exhaustive search of edit sequences, using synthetic chats."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from starmart.llm.conversation_repair import repair_conversations, build_repair_reports
from starmart.llm.edit_paths import (
    FINAL_LAYER,
    END,
    START,
    find_shortest_path,
    compute_min_weights,
    row_layer,
)
from starmart.session import create_small_df
from tests.llm.corpus import documents
from tests.support import column, get_final_plan, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "agent", "", None]
TEXTS = [
    "Hi.",
    "Why?",
    "Yes! \n",
    "cut off",
    "wide。",
    "end. ",
    " \t\v\f\r\n",
    "",
    None,
]
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def brute_force_min_cost_repair(labeled_rows):
    """Return the minimum-cost repair of (role, text, fault) rows as (cost, audit, messages).

    Tries every edit at every position. Partial repairs are only pruned against others with the
    same role sequence.
    """
    candidates = {"": (0, "", ())}

    def expand_candidates(edits):
        best = {}
        for initials, (edit_cost, edit_code, added) in product(candidates, edits):
            cost, audit, messages = candidates[initials]
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            if re.fullmatch("s?(ua)*u?", next_initials):
                entry = cost + edit_cost, audit + edit_code, messages + added
                best[next_initials] = min(entry, best.get(next_initials, entry))
        return best

    insertions = [
        (0, "", ()),
        *((2, "I", ((role, ""),)) for role in ("user", "assistant")),
    ]
    for row in [*labeled_rows, None]:
        for _ in range(3):
            candidates = expand_candidates(insertions)
        if row:
            role, text, fault = row
            penalty, edits = fault == "truncated", [(3, "D", ())]
            if fault in (None, "truncated"):
                edits.append((penalty, "K", ((role, text),)))
                edits += [
                    (2 + penalty, "R", ((new_role, text),))
                    for new_role in ("user", "assistant")
                ]
            candidates = expand_candidates(edits)
    return min(
        entry
        for initials, entry in candidates.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def brute_force_reports(input_rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    reports = {}
    for conv_id, conv_rows in conversations.items():
        labeled_rows = []
        for _, _, role, text in sorted(conv_rows):
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            faults = {
                "blank": not visible,
                "duplicate": any(
                    (role, text) == previous[:2] for previous in labeled_rows
                ),
                "truncated": visible and visible[-1] not in ".!?",
            }
            labeled_rows.append((role, text, next(filter(faults.get, faults), None)))
        turns = {turn for has_turn, turn, _, _ in conv_rows if has_turn}
        cost, audit, messages = brute_force_min_cost_repair(labeled_rows)
        reports[conv_id] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(
                [row[2] for row in labeled_rows].count(f)
                for f in ("blank", "duplicate", "truncated")
            ),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(labeled_rows)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
        )
    return reports


def reports(turns, **kwargs):
    report_rows = rows(build_repair_reports(repair_conversations(turns, **kwargs)))
    return {row[0]: row[1:] for row in report_rows}


def generate_malformed_chats(seed, lengths):
    choice = random.Random(seed).choice
    return [
        (
            conv_id,
            choice([None, *range(2 * length)]),
            choice(ROLES),
            choice([choice(TEXTS), f"Line {n}."]),
        )
        for conv_id, length in lengths.items()
        for n in range(length)
    ]


def test_shortest_path_minimizes_cost_then_audit_for_all_short_chats():
    kinds = [
        *product(["system", "user", "assistant", "tool"], [None, "truncated"]),
        ("", "blank"),
    ]
    for chat in (chat for length in range(5) for chat in product(kinds, repeat=length)):
        path = list(
            find_shortest_path(
                [*(row_layer(*kind) for kind in chat), FINAL_LAYER], START, END
            )
        )
        actual = sum(edge.cost for edge in path), "".join(edge.letters for edge in path)
        assert (
            actual
            == brute_force_min_cost_repair([(role, "", fault) for role, fault in chat])[
                :2
            ]
        ), chat


def test_weight_encodes_cost_followed_by_padded_edit_codes():
    layers = [
        row_layer("assistant", "truncated"),
        row_layer("user", "blank"),
        FINAL_LAYER,
    ]
    assert compute_min_weights(layers, END)[START] == int.from_bytes(b"\x06D\0D\0\0\0")
    layers[0] = row_layer("assistant", None)
    assert compute_min_weights(layers, END)[START] == int.from_bytes(b"\x05IKD\0\0\0")


@pytest.mark.parametrize("block_bytes", [1 << 20, 3_500, 1])
def test_reports_match_brute_force_for_any_block_size(spark, block_bytes):
    input_rows = generate_malformed_chats(
        1, {None: 12, -1: 40, **{n: n % 9 + 1 for n in range(60)}}
    )
    input_rows += [(100, 3, "user", "Again.")] * 6 + [(101, None, None, None)]
    turns = documents(spark, input_rows, TURNS_SCHEMA)
    assert reports(turns, block_bytes=block_bytes) == brute_force_reports(input_rows)


def test_large_conversation_is_split_across_partitions_with_same_repair(
    spark, like_a_cluster
):
    input_rows = (
        generate_malformed_chats(2, {1: 900})
        + [(2, 7, "user", "Same turn, same text.")] * 900
    )
    turns = create_small_df(spark, input_rows, TURNS_SCHEMA).repartition(3)
    blocks = repair_conversations(turns, block_bytes=50_000)
    partitions = blocks.selectExpr(
        "conv_id", "spark_partition_id()", "length(audit) <= 100"
    ).distinct()
    assert rows(partitions) == list(product([1, 2], range(4), [True]))
    assert reports(turns, block_bytes=50_000) == reports(turns)


def test_repaired_messages_preserve_text_and_record_edit_code(spark):
    long_answer = "word " * 400_000 + "done."
    input_rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", long_answer),
        (1, 3, "user", "  "),
        (1, 4, "user", "And then"),
        (1, 5, "user", "Nothing more."),
    ]
    repaired = (
        repair_conversations(create_small_df(spark, input_rows, TURNS_SCHEMA))
        .orderBy("block")
        .collect()
    )
    assert [tuple(message) for block in repaired for message in block.messages] == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (2, "assistant", long_answer, "K"),
        (4, "user", "And then", "K"),
        (5, "assistant", "Nothing more.", "R"),
    ]


def test_small_conversations_are_shuffled_and_sorted_once(spark):
    turns = create_small_df(
        spark, generate_malformed_chats(3, {1: 4, 2: 5}), TURNS_SCHEMA
    )
    plan = get_final_plan(build_repair_reports(repair_conversations(turns)))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_expected_conversations_without_rows_get_an_empty_report(spark):
    empty_df = repair_conversations(create_small_df(spark, [], TURNS_SCHEMA))
    assert rows(build_repair_reports(empty_df)) == []
    expected_ids = create_small_df(spark, [(None,), (4,), (4,)], "conv_id bigint")
    empty_report = (0, 0, 0, 0, 0, 0, "", EMPTY_SHA256)
    assert rows(build_repair_reports(empty_df, expected_ids)) == [
        (None, *empty_report),
        (4, *empty_report),
    ]


def test_gap_count_is_capped_at_max_bigint(spark):
    input_rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert column(
        repair_conversations(create_small_df(spark, input_rows, TURNS_SCHEMA)), "gaps"
    ) == [2**63 - 1]
