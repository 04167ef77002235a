"""Joins that tolerate heavily skewed keys.

Dimensions grow with the business, so none of them gets a broadcast hint. A side is broadcast only
after it has been measured as small; otherwise Spark shuffles both sides and splits the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import get_latest_per_key, union_all
from starmart.storage.scratch import materialize

MAX_LISTED_KEYS = 4_096
MAX_BROADCAST_KEYS = 1 << 21


@dataclass(frozen=True)
class KeySet:
    """A set of keys for membership tests on a large DataFrame, avoiding a shuffle where possible.

    Small sets are `listed` as SQL literals, which are pushed down to the Parquet scan. Larger sets
    are `stored` in an `id` column and joined: with a broadcast for up to `MAX_BROADCAST_KEYS`
    integer keys, otherwise with a shuffle.
    """

    listed: tuple[str, ...] = ()
    stored: DataFrame | None = None

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a key set from the distinct non-null values of a single-column DataFrame."""
        [(_, dtype)], distinct_keys = keys.dtypes, keys.toDF("id").dropna().distinct()
        is_integer = dtype in ("int", "bigint")
        literal = (
            "id"
            if is_integer
            else f"""concat("string(X'", hex(string(id)), "')::{dtype}")"""
        )
        first_keys = distinct_keys.selectExpr(literal).take(MAX_LISTED_KEYS + 1)
        if len(first_keys) <= MAX_LISTED_KEYS:
            return cls(tuple(str(value) for (value,) in sorted(first_keys)))
        stored = materialize(distinct_keys, "keys")
        can_broadcast = is_integer and stored.count() <= MAX_BROADCAST_KEYS
        return cls(stored=F.broadcast(stored) if can_broadcast else stored)

    def __bool__(self) -> bool:
        return bool(self.listed) or self.stored is not None

    def contains(self, column: str) -> str:
        """Build a SQL membership predicate for `column`, to apply to the output of `attach`."""
        if self.stored is not None:
            return f"_found_{column} IS NOT NULL"
        return f"{column} IN ({', '.join(self.listed)})" if self.listed else "false"

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        return df if self.stored is None else mark_found(df, column, self.stored)

    def select_from(self, df: DataFrame, column: str) -> DataFrame:
        return self.attach(df, column).filter(self.contains(column)).select(*df.columns)


def mark_found(df: DataFrame, key: str, target: DataFrame) -> DataFrame:
    """Add `_found_<key>`, which is null unless the key is one of the target's unique ids."""
    return look_up(df, key, target, f"true AS _found_{key}", how="left")


def look_up(
    df: DataFrame, key: str, dimension: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add attributes (SQL expressions) from the dimension row whose `id` matches `key`."""
    return df.join(dimension.selectExpr(f"id AS {key}", *attributes), key, how)


def splittable_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join without losing skew join optimization next to an aggregation on the same key.

    Spark splits a hot key only if both sides come directly from a shuffle and no later step reuses
    the join's partitioning. A derived join key guarantees both. `right` must not have null keys.
    """
    dtypes = dict(left.dtypes)
    is_bigint = len(key) == 1 and dtypes[key[0]] == "bigint"
    derived_key = f"~{key[0]}" if is_bigint else f"struct({', '.join(key)})"
    value_cols = [column for column in right.columns if column not in key]
    return (
        left.selectExpr("*", f"{derived_key} AS _key")
        .join(right.selectExpr(*value_cols, f"{derived_key} AS _key"), "_key", how)
        .drop("_key")
    )


def as_of_join(
    df: DataFrame, events: DataFrame, key: Sequence[str], date_col: str, tie_break: str
) -> DataFrame:
    """Add an `event` struct with the key's latest event on or before the row's date, or null.

    Both sides are first deduplicated to one row per key and date, so a key's window partition has
    at most two rows per calendar day. Null keys and dates never match.
    """
    join_key = [*key, date_col]
    lookups = df.selectExpr(*join_key).dropna().distinct()
    relevant = splittable_join(
        events.dropna(subset=date_col), lookups.drop(date_col), key, "left_semi"
    )
    daily = get_latest_per_key(relevant, join_key, [tie_break]).selectExpr(
        *join_key, "struct(*) AS event"
    )
    latest_event = (
        f"last(event, true) OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    )
    matches = (
        union_all([daily, lookups])
        .selectExpr(
            *join_key, "event IS NULL AS is_question", f"{latest_event} AS answer"
        )
        .filter("is_question AND answer IS NOT NULL")
        .selectExpr(*join_key, "answer AS event")
    )
    return splittable_join(df, matches, join_key, "left")
