"""Exact item co-occurrence counts for baskets of any size.

Items are hashed into blocks, which splits the co-occurrence matrix into tiles. The matrix is
symmetric, so only tiles on or above the diagonal are computed. A wide basket emits one row per
tile, holding its items from the tile's two blocks. Each tile counts its pairs in memory and returns
only the requested result, so a wide basket's pairs are never shuffled or materialized. Narrow
baskets would emit about one row per pair anyway, so their pairs are pre-aggregated and each
distinct pair is sent once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.joins import splittable_join
from starmart.operators.ordering import top_k_per_group
from starmart.storage.scratch import materialize

PAIRS_PER_TILE = 2_000_000

# Maps a tile's pairs (item, other, n_together), sorted by item and other, to its output columns.
Reduction = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Baskets:
    """A dataset of (basket, item) rows. Derived DataFrames are materialized on first access."""

    lines: DataFrame
    pairs_per_tile: int

    @classmethod
    def from_lines(
        cls, lines: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE
    ) -> Baskets:
        """Build from (basket, item) rows, which may repeat. Tile size affects only performance."""
        return cls(lines, pairs_per_tile)

    @cached_property
    def members(self) -> DataFrame:
        """The distinct (basket, item) rows."""
        return materialize(self.lines.distinct(), "members")

    @cached_property
    def contents(self) -> DataFrame:
        """One row per basket, with its distinct non-null `items`."""
        items = F.expr("collect_set(item) AS items")
        return materialize(self.lines.groupBy("basket").agg(items), "contents")

    @property
    def n_baskets(self) -> int:
        return self._totals.n_baskets

    @property
    def n_blocks(self) -> int:
        n_partitions = int(
            self.lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tiles = max(self._totals.n_pairs / self.pairs_per_tile, n_partitions)
        return math.ceil(math.sqrt(2 * n_tiles))

    @cached_property
    def _totals(self) -> Row:
        n_pairs = "coalesce(sum(pow(size(items), 2)), 0) AS n_pairs"
        return self.contents.selectExpr("count(*) AS n_baskets", n_pairs).first()

    def top_partners(self, k: int) -> DataFrame:
        """Return each item's top `k` co-occurring items as (item, other, n_together, posicion)."""

        def take_top_k(
            item: np.ndarray, other: np.ndarray, n: np.ndarray
        ) -> dict[str, np.ndarray]:
            rank = np.arange(len(item)) - np.searchsorted(item, item)
            top_idx = np.lexsort((-n, item))[rank < k]
            return {
                "item": item[top_idx],
                "other": other[top_idx],
                "n_together": n[top_idx],
            }

        candidates = self._reduce_tiles(
            take_top_k, "item bigint, other bigint, n_together bigint"
        )
        return top_k_per_group(candidates, ["item"], [F.desc("n_together"), "other"], k)

    def partner_counts(self) -> DataFrame:
        """Return each item's number of distinct co-occurring items as (item, n_partners)."""

        def count_partners(item: np.ndarray, *_: np.ndarray) -> dict[str, np.ndarray]:
            return dict(zip(("item", "n"), np.unique(item, return_counts=True)))

        counts = self._reduce_tiles(count_partners, "item bigint, n bigint")
        return counts.groupBy("item").agg(F.expr("sum(n) AS n_partners"))

    def tile_rows(self) -> DataFrame:
        """Return all rows that are shuffled to the tiles.

        Hot pairs do not cause skew: narrow baskets are pre-aggregated to one row per pair, and a
        wide basket emits a row to most tiles regardless of its contents.
        """
        baskets = self.contents.filter("basket IS NOT NULL")
        is_wide = F.size("items") > 2 * self.n_blocks
        narrow = baskets.filter(~is_wide)
        wide = baskets.filter(is_wide)
        return self._pair_rows(narrow).unionByName(self._segment_rows(wide))

    def _block(self, item_col: str) -> str:
        return f"pmod(xxhash64({item_col}), {self.n_blocks})"

    def _pair_rows(self, baskets: DataFrame) -> DataFrame:
        block = self._block("item")
        other_block = self._block("other")
        return (
            baskets.selectExpr("items", "explode(items) AS item")
            .selectExpr("item", "explode(items) AS other")
            .filter(
                f"{block} < {other_block} OR {block} = {other_block} AND item < other"
            )
            .groupBy("item", "other")
            .agg(F.expr("count(*) AS copies"))
            .selectExpr(
                f"{block} AS block",
                f"{other_block} AS other_block",
                "array(item) AS items",
                "array(other) AS others",
                "copies",
            )
        )

    def _segment_rows(self, baskets: DataFrame) -> DataFrame:
        segments = (
            baskets.selectExpr("basket", "explode(items) AS item")
            .groupBy("basket", F.expr(f"{self._block('item')} AS block"))
            .agg(F.expr("sort_array(collect_list(item)) AS items"))
        )
        return (
            splittable_join(
                segments, segments.toDF("basket", "other_block", "others"), ["basket"]
            )
            .filter("block < other_block OR block = other_block AND size(items) > 1")
            .selectExpr("block", "other_block", "items", "others", "1L AS copies")
        )

    def _reduce_tiles(self, reducer: Reduction, schema: str) -> DataFrame:
        def count_pairs(tile: pa.Table) -> pa.Table:
            left = tile["items"].combine_chunks()
            right = tile["others"].combine_chunks()
            items, item_codes = np.unique(left.flatten(), return_inverse=True)
            others, other_codes = np.unique(right.flatten(), return_inverse=True)
            # Build the Cartesian product of each row's left and right lists.
            row_idx = left.value_parent_indices()
            right_lists = pa.ListArray.from_arrays(right.offsets, other_codes).take(
                row_idx
            )
            left_idx = right_lists.value_parent_indices().to_numpy()
            pair_codes = (
                item_codes[left_idx] * len(others) + right_lists.flatten().to_numpy()
            )
            pairs, pair_idx = np.unique(pair_codes, return_inverse=True)
            counts = np.bincount(
                pair_idx, tile["copies"].take(row_idx).to_numpy()[left_idx]
            )
            item = items[pairs // len(others)]
            other = others[pairs % len(others)]
            # Drop the self-pairs and reversed pairs that wide baskets produce in diagonal tiles.
            mask = (item < other) | (tile["block"][0] != tile["other_block"][0])
            item = item[mask]
            other = other[mask]
            n = counts[mask].astype(np.int64)
            mirror_idx = np.argsort(other, kind="stable")
            directions = (item, other, n), (
                other[mirror_idx],
                item[mirror_idx],
                n[mirror_idx],
            )
            return pa.concat_tables(
                pa.table(reducer(*direction)) for direction in directions
            )

        return (
            self.tile_rows()
            .groupBy("block", "other_block")
            .applyInArrow(count_pairs, schema)
        )


def sum_over_baskets(members: DataFrame, values: DataFrame) -> DataFrame:
    """Sum (item, value) rows over each item's baskets into `total`, including its own value."""
    basket_sums = (
        splittable_join(members, values, ["item"])
        .groupBy("basket")
        .agg(F.expr("sum(value) AS basket_sum"))
    )
    members_with_sums = splittable_join(members, basket_sums, ["basket"])
    return members_with_sums.groupBy("item").agg(F.expr("sum(basket_sum) AS total"))
