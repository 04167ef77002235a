"""Partition a database table into balanced ranges of an integer key for parallel reads."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence


def build_range_predicates(
    fetch_one: Callable[[str], Sequence[int]], table: str, key: str, n_ranges: int
) -> list[str]:
    """Build SQL predicates such that every row matches exactly one, for any key distribution.

    Ranges are bisected until each fits the target row count or covers a single key, producing at
    most `2 * n_ranges` predicates. `fetch_one` runs a database query and returns its first row.
    """

    def get_range_stats(predicate: str) -> Sequence[int]:
        return fetch_one(
            f"SELECT MIN({key}), MAX({key}), COUNT(*) FROM {table} WHERE {predicate}"
        )

    if n_ranges <= 1:
        return ["1 = 1"]
    pending = [get_range_stats(f"{key} IS NOT NULL")]
    target_rows = math.ceil(pending[0][2] / n_ranges)
    bounds, partition_rows = [], 0
    while pending:
        low, high, n_rows = pending.pop()
        if n_rows > target_rows and low < high:
            middle = (low + high) // 2
            pending.append(get_range_stats(f"{key} > {middle} AND {key} <= {high}"))
            pending.append(get_range_stats(f"{key} >= {low} AND {key} <= {middle}"))
        elif partition_rows and partition_rows + n_rows > target_rows:
            bounds.append(low)
            partition_rows = n_rows
        else:
            partition_rows += n_rows
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {start} AND {key} < {end}" for start, end in zip(bounds, bounds[1:])
    ]
    return [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]
