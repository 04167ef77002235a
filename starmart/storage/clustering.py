"""Ordering the rows of a file so that Parquet can skip most of it for any of several columns.

Sorting by one column serves only that one. Rows are sorted along a Z-order curve instead, so that
every row group and every page covers a narrow range of each column. Any Parquet reader profits;
nothing but the files' own statistics and Bloom filters is kept.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.storage.layout import Layout

_BITS_PER_AXIS = 5
SAMPLE_ROWS = 10_000
FEWEST_GROUP_ROWS = 1 << 14
_MOST_GROUP_ROWS = 1 << 18
_MIN_PAGE_ROWS = 512


@dataclass(frozen=True)
class Clustering:
    """Where each column's slices start, and the Parquet `options` that let readers skip rows."""

    starts: dict[str, list[int]]
    options: dict[str, int | bool]

    @classmethod
    def fit(
        cls, layout: Layout, like: DataFrame, sample_of: int | None = None
    ) -> Clustering:
        """Cut each column into equally filled slices, by a sample of rows `like` those to write.

        Slices follow ranks, so neither outlying ids nor a best seller can crowd the curve. Rows
        that already are a `sample_of` so many rows are neither counted nor sampled again.
        """
        sample = like
        n_rows = sample_of
        n_slices = 1 << _BITS_PER_AXIS
        if sample_of is None:
            n_rows = like.count()
            sample = like.sample(min(1.0, SAMPLE_ROWS / max(n_rows, 1)), seed=0)
        shares = ", ".join(str(n / n_slices) for n in range(1, n_slices))
        quantiles = (
            f"percentile_approx({c}, array({shares}), 500)" for c in layout.clustered_by
        )
        found = zip(layout.clustered_by, sample.selectExpr(*quantiles).first())
        return cls(
            {c: starts for c, starts in found if starts},
            _parquet_options(layout, n_rows),
        )

    def arrange(self, rows: DataFrame, partition: str) -> DataFrame:
        """Sort each task's rows by their partition and then along the curve, without a shuffle."""
        columns, slices = rows.columns, dict.fromkeys(self.starts, "0")
        # A binary search with one projection for each step stays in generated code.
        for step in (1 << bit for bit in reversed(range(_BITS_PER_AXIS))):
            halved = (
                f"{at} + if({_bigint_array_sql(self.starts[c])}[{at} + {step - 1}] <= {c}, {step}, 0) AS _{c}"
                for c, at in slices.items()
            )
            rows, slices = rows.selectExpr(*columns, *halved), {
                c: f"_{c}" for c in slices
            }
        places = (
            f"{_bigint_array_sql(_interleave_bits(n, axis, len(slices)) for n in range(1 << _BITS_PER_AXIS))}[{number}]"
            for axis, number in enumerate(slices.values())
        )
        placed = rows.selectExpr(*columns, f"{' + '.join(places) or 0} AS _curve")
        return placed.sortWithinPartitions(partition, "_curve").drop("_curve")


def _bigint_array_sql(numbers: Iterable[int]) -> str:
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS array<bigint>)"


def _interleave_bits(number: int, axis: int, n_axes: int) -> int:
    """A slice's bits, dealt out between those of the other axes. The first leads by one bit."""
    lead = n_axes if axis == 0 else 0
    return sum(
        (number >> bit & 1) << (bit + 1) * n_axes - axis + lead
        for bit in range(_BITS_PER_AXIS)
    )


def _parquet_options(layout: Layout, n_rows: int) -> dict[str, int | bool]:
    group_rows = min(max(n_rows // 64, FEWEST_GROUP_ROWS), _MOST_GROUP_ROWS)
    options = {
        "parquet.block.row.count.limit": group_rows,
        "parquet.page.row.count.limit": max(group_rows // 128, _MIN_PAGE_ROWS),
    }
    for column in layout.filtered_by:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = group_rows // 2
    return options
