"""Find the minimum-cost edits that make roles alternate, as a shortest path with integer weights.

The graph has one layer of edges per row, and each state represents the last speaker. A weight packs
the cost into its high bits, followed by one two-byte field per layer holding that layer's edit
codes, right-padded with zeros. The fields are prefix-free, so weights sort by cost and then by the
ASCII order of their edit codes. Taking the minimum therefore minimizes cost and breaks ties in one
step, and the path can be decoded from the resulting weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, END = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Cost per edit code: Keep, Rerole (change the role), Delete and Insert.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

_FIELD_BYTES = 2
_FIELD_BITS = 8 * _FIELD_BYTES
_SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class Edge(NamedTuple):
    source: int
    target: int
    cost: int
    letters: str


# A layer's edges, keyed by (source state, encoded edit field).
Layer = Mapping[tuple[int, int], Edge]


def next_speaker(state: int) -> int:
    """Return the speaker that must follow `state`."""
    return ASSISTANT if state == USER else USER


def build_layer(edges: Sequence[Edge]) -> Layer:
    def encode_field(edge: Edge) -> int:
        return int.from_bytes(edge.letters.encode().ljust(_FIELD_BYTES, b"\0"))

    return {(edge.source, encode_field(edge)): edge for edge in edges}


def row_layer(role: str, fault: str | None) -> Layer:
    """Return the layer of valid edits for a row. Only the first character of `role` is used."""
    return _ROW_LAYERS[_SPEAKERS.get(role[:1]), fault]


def compute_min_weights(layers: Sequence[Layer], goal: int) -> dict[int, int]:
    """Return the minimum path weight from each state that can reach `goal` through the layers."""
    weights = {goal: 0}
    cost_shift = _FIELD_BITS * len(layers)
    for field_index, layer in enumerate(reversed(layers)):
        next_weights, weights = weights, {}
        for (source, field), (_, target, cost, _) in layer.items():
            if target in next_weights:
                weight = (
                    next_weights[target]
                    + (cost << cost_shift)
                    + (field << _FIELD_BITS * field_index)
                )
                weights[source] = min(weight, weights.get(source, weight))
    return weights


def find_shortest_path(
    layers: Sequence[Layer], start: int, goal: int
) -> Iterator[Edge]:
    """Yield the shortest path's edge in each layer, decoded from the path's weight."""
    n_bits = _FIELD_BITS * len(layers)
    fields = (compute_min_weights(layers, goal)[start] & (1 << n_bits) - 1).to_bytes(
        n_bits // 8
    )
    for layer, offset in zip(layers, range(0, len(fields), _FIELD_BYTES)):
        edge = layer[start, int.from_bytes(fields[offset : offset + _FIELD_BYTES])]
        start = edge.target
        yield edge


def condense_layers(layers: Sequence[Layer]) -> list[Edge]:
    """Collapse the layers into one, with an edge for the shortest path between each pair of states.

    Each edge gets a single placeholder letter that preserves the sort order of the paths' edit codes.
    """
    paths = [
        (*divmod(weight, 1 << _FIELD_BITS * len(layers)), source, target)
        for target in STATES
        for source, weight in compute_min_weights(layers, target).items()
    ]
    ranked_paths = enumerate(sorted(paths, key=lambda path: path[1]), ord("A"))
    return [
        Edge(source, target, cost, chr(rank))
        for rank, (cost, _, source, target) in ranked_paths
    ]


def _row_edges(speaker: int | None, fault: str | None) -> Iterator[Edge]:
    """Yield the candidate edges for a row.

    Consecutive insertions are omitted because they never help. Insert-then-delete is omitted
    because delete-then-insert is preferred.
    """
    penalty = TRUNCATION_COST if fault == "truncated" else 0
    for source in STATES:
        yield Edge(source, source, EDIT_COSTS["D"], "D")
        if fault in ("blank", "duplicate"):
            continue
        transitions = [("K", SYSTEM)] if (source, speaker) == (START, SYSTEM) else []
        for prefix, target in (
            ("", next_speaker(source)),
            ("I", next_speaker(next_speaker(source))),
        ):
            transitions.append((prefix + ("K" if speaker == target else "R"), target))
        for edits, target in transitions:
            yield Edge(source, target, sum(map(EDIT_COSTS.get, edits)) + penalty, edits)


_ROW_LAYERS = {
    (speaker, fault): build_layer(list(_row_edges(speaker, fault)))
    for speaker in (*_SPEAKERS.values(), None)
    for fault in ("blank", "duplicate", "truncated", None)
}

# Trailing insertions that make a non-empty conversation end with an assistant message.
FINAL_LAYER = build_layer(
    [
        Edge(state, END, EDIT_COSTS["I"] * len(edits), edits)
        for state, edits in {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}.items()
    ]
)
