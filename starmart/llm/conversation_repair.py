"""Repair conversations at minimum cost into an optional system message plus user/assistant pairs.

A row has `conv_id`, `turn`, `role` and `text`. Its fault is the first of these that applies:

- *blank*: the text contains only ASCII whitespace.
- *duplicate*: an earlier row of the conversation has the same role and text.
- *truncated*: the last non-whitespace character is not one of `.!?`.

The edits are Keep, Rerole (to user or assistant), Delete (required for blank and duplicate rows)
and Insert (an empty message). `edit_paths` defines their costs and finds the minimum-cost sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.edit_paths import (
    FINAL_LAYER,
    END,
    ROLES,
    START,
    Edge,
    find_shortest_path,
    condense_layers,
    next_speaker,
    build_layer,
    row_layer,
)
from starmart.llm.findings import join_annotations
from starmart.llm.frames import map_groups, text_key
from starmart.operators.ordering import running_sum
from starmart.storage.scratch import materialize, release

REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_METRICS_SCHEMA = ", ".join(f"{name} bigint" for name in REPAIR_METRICS)
_REPAIRED_SCHEMA = (
    f"conv_id bigint, block bigint, {_METRICS_SCHEMA}, audit string, "
    "messages array<struct<turn: bigint, role: string, text: string, edit: string>>"
)
_REPORT_SCHEMA = (
    f"conv_id bigint, {_METRICS_SCHEMA}, audit string, repaired_sha256 string"
)
_BLOCK_SUMMARY_SCHEMA = (
    "conv_id bigint, block bigint, last_turn bigint, last_role string, "
    "edges array<struct<source: int, target: int, cost: bigint, letters: string>>"
)
_BLOCK_BOUNDARY_SCHEMA = "conv_id bigint, block bigint, start int, goal int, last_turn bigint, last_role string"
_SORT_COLUMNS = ["turn", "role", "text"]
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_BIGINT = (1 << 63) - 1
# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 1024


def repair_conversations(turns: DataFrame, block_bytes: int = 1 << 20) -> DataFrame:
    """Detect each conversation's faults and apply the minimum-cost edits.

    Returns `conv_id`, `block`, the `REPAIR_METRICS`, the one-letter edit codes in `audit`, and the
    repaired `messages`, each with its `edit`; inserted messages have a null `turn`. Cost ties are
    broken by the ASCII order of `audit`. `gaps` counts skipped turn numbers, capped at the maximum
    bigint, and `illegal` counts adjacent pairs whose role initials are not su, ua or au.

    A typical conversation is shuffled once and produces one row, flagged `is_whole`. One larger
    than `block_bytes` (text plus 1 KB of overhead per row) is split across tasks in blocks of that
    size. Concatenating its rows by `block` and summing the metrics gives the same repair.

    Rows are ordered by `turn` (nulls first), then role and text. A null role or text is treated as
    empty, and rows with a null `conv_id` form one conversation. Other columns are never read, text
    is never truncated, and empty input produces empty output.
    """
    last_char_expr = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
    rows = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        *(
            f"make_valid_utf8(coalesce({name}, '')) AS {name}"
            for name in ("role", "text")
        ),
    ).selectExpr(
        "*",
        f"""decode({last_char_expr}, '', 'blank', '.', NULL, '!', NULL, '?', NULL, 'truncated')
            AS fault""",
        f"bigint(octet_length(text)) + {_ROW_BYTES} AS size",
        # Wrap the id in a struct to get a null-safe join key.
        "struct(conv_id) AS conversation",
    )
    sizes = rows.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = materialize(
        sizes.filter(F.col("size") > block_bytes).drop("size"), "huge"
    )
    if oversized.isEmpty():
        return _repair_unsplit(rows)
    regular_rows = join_annotations(rows, oversized, oversized.columns, "left_anti")
    blocks = _split_into_blocks(
        join_annotations(rows, oversized, oversized.columns, "inner"), block_bytes
    )
    return _repair_unsplit(regular_rows).union(_repair_in_blocks(blocks))


def build_repair_reports(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its `REPAIR_METRICS`, `audit` and `repaired_sha256`.

    The digest covers the repaired messages as `role:text` lines. A `conv_id` in `expected` with no
    rows gets zero metrics, an empty audit and the digest of the empty string. Hashing is
    sequential, so the blocks of a split conversation are streamed through one task, a few at a
    time.
    """

    def aggregate_blocks(key: tuple, blocks: Iterator[tuple]) -> Iterator[tuple]:
        totals, audits, digest, separator = (
            [0] * len(REPAIR_METRICS),
            [],
            hashlib.sha256(),
            "",
        )
        for _, *metrics, audit, lines in blocks:
            totals = [min(sum(pair), _MAX_BIGINT) for pair in zip(totals, metrics)]
            audits.append(audit)
            if lines:
                digest.update(f"{separator}{lines}".encode())
                separator = "\n"
        yield *key, *totals, "".join(audits), digest.hexdigest()

    lines = F.expr(
        r"array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\n')"
    )
    digest = F.sha2(lines, 256).alias("repaired_sha256")
    unsplit = repairs.filter("is_whole").select(
        "conv_id", *REPAIR_METRICS, "audit", digest
    )
    blocks = repairs.filter("NOT is_whole")
    blocks = blocks.select(
        "conv_id", "block", *REPAIR_METRICS, "audit", lines.alias("lines")
    )
    reports = unsplit.union(
        map_groups(blocks, ["conv_id"], ["block"], aggregate_blocks, _REPORT_SCHEMA)
    )
    if expected is None:
        return reports
    expected_ids = expected.selectExpr("bigint(conv_id) AS expected_id").distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        reports.join(expected_ids, F.expr("conv_id <=> expected_id"), "full")
        .selectExpr("coalesce(conv_id, expected_id) AS conv_id", *reports.columns[1:])
        .fillna(dict.fromkeys(REPAIR_METRICS, 0) | defaults)
    )


def _repair_unsplit(turns: DataFrame) -> DataFrame:
    def repair_conversation(
        key: tuple, conversation: Iterator[tuple]
    ) -> Iterator[tuple]:
        classified_rows, seen = [], set()
        for turn, role, text, fault in conversation:
            is_duplicate = fault != "blank" and (role, text) in seen
            classified_rows.append(
                (turn, role, text, "duplicate" if is_duplicate else fault)
            )
            seen.add((role, text))
        yield *key, 0, *_repair_turns(classified_rows)

    turns = turns.select("conv_id", *_SORT_COLUMNS, "fault")
    return map_groups(
        turns, ["conv_id"], _SORT_COLUMNS, repair_conversation, _REPAIRED_SCHEMA
    ).selectExpr("*", "true is_whole")


def _split_into_blocks(turns: DataFrame, block_bytes: int) -> DataFrame:
    """Assign `block` and `position`, flag duplicates across blocks, and materialize the result."""
    # A unique tiebreaker lets the sort spread a heavily duplicated row across tasks.
    with_ids = materialize(
        turns.withColumn("copy_no", F.monotonically_increasing_id()), "turns"
    )
    with_positions = running_sum(
        with_ids, ["conv_id", *_SORT_COLUMNS, "copy_no"], "size"
    ).select("*", text_key())
    release(with_ids)
    dedup_key = ["conv_id", "role", "text_key"]
    duplicates = (
        with_positions.groupBy(*dedup_key)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .filter("first < last")
    )
    annotated = join_annotations(
        with_positions, materialize(duplicates), dedup_key, "left", "octet_length(role)"
    )
    blocks = annotated.selectExpr(
        "conv_id",
        f"running div {block_bytes} AS block",
        "position",
        *_SORT_COLUMNS,
        "if(position > first AND fault IS DISTINCT FROM 'blank', 'duplicate', fault) AS fault",
    )
    return materialize(blocks, "blocks")


def _repair_in_blocks(df: DataFrame) -> DataFrame:
    """Summarise each block, find the shortest path across blocks, and repair each block along it."""

    def summarise_block(key: tuple, block: Iterator[tuple]) -> Iterator[tuple]:
        _, turns, roles, faults = zip(*block)
        yield *key, turns[-1], roles[-1], condense_layers(
            list(map(row_layer, roles, faults))
        )

    def resolve_boundaries(key: tuple, summaries: Iterator[tuple]) -> Iterator[tuple]:
        blocks, turns, roles, edges = zip(*summaries)
        layers = [
            build_layer([Edge(**edge) for edge in block_edges]) for block_edges in edges
        ]
        path = find_shortest_path([*layers, FINAL_LAYER], START, END)
        for block, edge, turn, role in zip(
            blocks, path, [None, *turns], [None, *roles]
        ):
            yield *key, block, edge.source, (
                END if block == blocks[-1] else edge.target
            ), turn, role

    def repair_block(key: tuple, block: Iterator[tuple]) -> Iterator[tuple]:
        boundary = next(block)[-4:]
        yield *key, *_repair_turns([row[1:5] for row in block], *boundary)

    block_key = ["conv_id", "block"]
    turn_metadata = df.select(
        *block_key, "position", "turn", F.expr("left(role, 1) AS role"), "fault"
    )
    summaries = map_groups(
        turn_metadata, block_key, ["position"], summarise_block, _BLOCK_SUMMARY_SCHEMA
    )
    boundaries = map_groups(
        summaries, ["conv_id"], ["block"], resolve_boundaries, _BLOCK_BOUNDARY_SCHEMA
    )
    # A boundary row has a null position, so it sorts first in its block.
    combined = df.unionByName(boundaries, allowMissingColumns=True)
    return map_groups(
        combined, block_key, ["position"], repair_block, _REPAIRED_SCHEMA
    ).selectExpr("*", "false is_whole")


def _repair_turns(
    rows: Sequence[tuple],
    start: int = START,
    goal: int = END,
    prev_turn: int | None = None,
    prev_role: str | None = None,
) -> tuple:
    """Repair (turn, role, text, fault) rows and return the metrics, audit and messages.

    `prev_turn` and `prev_role` describe the last row of the preceding block, if any.
    """
    turns, roles, _, faults = zip(*rows)
    layers = [*map(row_layer, roles, faults), *([FINAL_LAYER] if goal == END else [])]
    path = list(find_shortest_path(layers, start, goal))
    messages = []
    for edge, (turn, role, text, _) in zip(path, [*rows, (None,) * 4]):
        state = edge.source
        for edit in edge.letters:
            state = next_speaker(state)
            if edit == "I":
                messages.append((None, ROLES[state], "", edit))
            elif edit != "D":
                messages.append(
                    (turn, role if edit == "K" else ROLES[state], text, edit)
                )
    turn_numbers = [turn for turn in (prev_turn, *turns) if turn is not None]
    role_initials = [role[:1] for role in (prev_role, *roles) if role is not None]
    return (
        min(
            sum(
                max(next_turn - turn - 1, 0)
                for turn, next_turn in pairwise(turn_numbers)
            ),
            _MAX_BIGINT,
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            transition not in _VALID_ROLE_TRANSITIONS
            for transition in pairwise(role_initials)
        ),
        sum(edge.cost for edge in path),
        "".join(edge.letters for edge in path),
        messages,
    )
