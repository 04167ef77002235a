"""Deduplication and upserts by key. The latest row is kept whole; columns are never coalesced."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values for each key. Nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row per
    key regardless of how many duplicates it has.
    """
    order_desc = ", ".join(f"{column} DESC" for column in order)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_desc})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def priority_union(
    batches: Sequence[DataFrame],
    key: Sequence[str],
    arrival_col: str,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union and deduplicate batches in one shuffle, preferring later batches, then later arrivals.

    The type of `arrival_col` may differ per batch, since it is never compared across batches.
    `repartition` can supply the shuffle by partitioning on a subset of the key.
    """
    arrival_cols = [f"_arrival_{rank}" for rank in range(len(batches))]
    ranked = union_all(
        df.selectExpr(
            f"* EXCEPT ({arrival_col})", f"{rank} AS _rank", f"{arrival_col} AS {alias}"
        )
        for rank, (df, alias) in enumerate(zip(batches, arrival_cols))
    )
    ranked = repartition(ranked) if repartition else ranked
    return get_latest_per_key(ranked, key, ["_rank", *arrival_cols]).drop(
        "_rank", *arrival_cols
    )


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`."""
    return df.join(other.selectExpr(*key), list(key), "left_anti")


def upsert(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `current` with rows inserted or replaced from `batch`, whose keys must be unique."""
    return union_all([anti_join(current, batch, key), batch])
