"""Global row numbers and running sums without a single-partition sort.

Rows are range-partitioned and materialized, which keeps the ranges stable even if executors are
lost. Per-range totals then give each range its starting offset. For data that is too large to store
twice, `KeyRanges` uses fixed range boundaries instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from starmart.session import estimate_task_count
from starmart.storage.scratch import materialize

RANGE_COLUMN = "_range"
_SLOT_COLUMN = "_slot"
# A slot is a `monotonically_increasing_id`: the partition id, then this many bits of row index.
_SLOT_BITS = 33
_SUM_TYPE = "decimal(36,4)"
SAMPLES_PER_RANGE = 50

Order = Sequence[str | Column]


@dataclass(frozen=True)
class KeyRanges:
    """A partitioning of a key into `count` ranges. `sql` computes a row's range from its key alone.

    The boundaries are literals, so the assignment is deterministic across passes and task retries.
    One pass can therefore count rows per range and another number them, with no intermediate copy.
    """

    key: tuple[str, ...]
    count: int = 1
    sql: str = "0"

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        key: Sequence[str],
        rows_per_task: int,
        total_rows: int | None = None,
    ) -> KeyRanges:
        """Compute balanced ranges from a sample. Later key columns split a skewed first column.

        If `df` is already a sample, pass the full table's `total_rows` to skip counting and sampling.
        """
        n_rows = df.count() if total_rows is None else total_rows
        n_ranges = estimate_task_count(df.sparkSession, n_rows, rows_per_task)
        if n_ranges == 1:
            return cls(tuple(key))
        keys = df.select(F.struct(*key).alias("key"))
        if total_rows is None:
            keys = keys.sample(min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0)
        quantile = f"get(keys, int(n * size(keys) / {n_ranges}))"
        quantiles = f"transform(sequence(1L, {n_ranges - 1}), n -> {quantile})"
        sorted_keys = keys.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        [encoded] = sorted_keys.selectExpr(f"hex(to_json({quantiles}))").first()
        bounds = f"from_json(string(X'{encoded}'), 'array<{keys.dtypes[0][1]}>')"
        return cls(tuple(key), n_ranges, _binary_search_sql(key, bounds, n_ranges - 1))

    def number(
        self, df: DataFrame, sizes: Mapping[int, int], name: str, after: int
    ) -> DataFrame:
        """Number the rows in key order from `after + 1`, given each range's row count in `sizes`."""
        starts = accumulate(
            (sizes.get(n, 0) for n in range(self.count - 1)), initial=after + 1
        )
        offsets = {
            index: start - (index << _SLOT_BITS) for index, start in enumerate(starts)
        }
        position = (
            f"monotonically_increasing_id() + {_range_lookup_sql(offsets, 'bigint')}"
        )
        return (
            df.selectExpr("*", f"{self.sql} AS {RANGE_COLUMN}")
            .repartitionById(self.count, RANGE_COLUMN)
            .sortWithinPartitions(*self.key)
            .selectExpr(f"{position} AS {name}", f"* EXCEPT ({RANGE_COLUMN})")
        )


def top_k(df: DataFrame, order: Order, k: int, name: str = "posicion") -> DataFrame:
    """Return the first `k` rows in `order`, rank column first. Only those rows are coalesced."""
    top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.selectExpr(f"int(monotonically_increasing_id()) + 1 AS {name}", "*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    k: int,
    name: str = "posicion",
) -> DataFrame:
    """Return each group's first `k` rows with their rank. Tasks shuffle only `k` rows per group."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, position).filter(f"{name} <= {k}")


def sort_into_ranges(df: DataFrame, order: Order) -> DataFrame:
    """Sort into balanced range partitions and materialize the rows with their partition id."""
    return materialize(_sort_with_partition_ids(df, order).drop(_SLOT_COLUMN), "ranges")


def number_rows(df: DataFrame, order: Order, name: str, after: int = 0) -> DataFrame:
    """Number the rows consecutively in `order`, starting at `after + 1`.

    Tied rows land in the same range, so `order` should end with a tiebreaker.
    """
    materialized, range_totals = _materialize_with_totals(
        _sort_with_partition_ids(df, order)
    )
    position = _global_position_sql(range_totals, after)
    return materialized.selectExpr(
        f"{position} AS {name}", f"* EXCEPT ({RANGE_COLUMN}, {_SLOT_COLUMN})"
    )


def running_sum(df: DataFrame, order: Order, measure: str) -> DataFrame:
    """Add `position`, the `running` sum of a count or amount in `order`, and its `total`."""
    amount = f"coalesce(sum({measure}), 0) AS amount"
    materialized, range_totals = _materialize_with_totals(
        _sort_with_partition_ids(df, order), amount
    )
    offsets, total = {}, Decimal(0)
    with localcontext(prec=38):
        for row in range_totals:
            offsets[row[RANGE_COLUMN]] = total
            total += row.amount
    local_sum = f"sum({measure}) OVER (PARTITION BY {RANGE_COLUMN} ORDER BY {_SLOT_COLUMN} ROWS UNBOUNDED PRECEDING)"
    return materialized.selectExpr(
        f"* EXCEPT ({RANGE_COLUMN}, {_SLOT_COLUMN})",
        f"{_global_position_sql(range_totals, 0)} AS position",
        f"{_range_lookup_sql(offsets, _SUM_TYPE)} + ({local_sum})::{_SUM_TYPE} AS running",
        f"'{total}'::{_SUM_TYPE} AS total",
    )


def _binary_search_sql(key: Sequence[str], bounds: str, n_bounds: int) -> str:
    """Build a SQL binary search that counts the sorted `bounds` less than or equal to the key."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(n_bounds.bit_length())))
    condition = f"get({bounds}, _passed + _step - 1) <= struct({', '.join(key)})"
    return f"aggregate(array({steps}), 0, (_passed, _step) -> _passed + if({condition}, _step, 0))"


def _sort_with_partition_ids(df: DataFrame, order: Order) -> DataFrame:
    return df.orderBy(*order).selectExpr(
        "*",
        f"spark_partition_id() AS {RANGE_COLUMN}",
        f"monotonically_increasing_id() AS {_SLOT_COLUMN}",
    )


def _materialize_with_totals(
    sorted_df: DataFrame, *sums: str
) -> tuple[DataFrame, list[Row]]:
    """Return the materialized DataFrame and one row of totals per range partition."""
    totals = [
        F.expr(total)
        for total in ("count(*) n_rows", f"min({_SLOT_COLUMN}) first_slot", *sums)
    ]
    observation = Observation()
    last_range = F.expr(f"max({RANGE_COLUMN}) AS {RANGE_COLUMN}")
    materialized = materialize(
        sorted_df.observe(observation, last_range, *totals), "ranges"
    )
    if observation.get[RANGE_COLUMN] == 0:
        return materialized, [Row(**observation.get)]
    return materialized, sorted(
        materialized.groupBy(RANGE_COLUMN).agg(*totals).collect()
    )


def _global_position_sql(range_totals: Sequence[Row], after: int) -> str:
    """Build SQL that offsets each range's slots to form consecutive global row numbers."""
    offsets = {}
    for row in range_totals:
        offsets[row[RANGE_COLUMN]] = after + 1 - row.first_slot
        after += row.n_rows
    return f"{_SLOT_COLUMN} + {_range_lookup_sql(offsets, 'bigint')}"


def _range_lookup_sql(values: Mapping[int, int | Decimal], dtype: str) -> str:
    literals = ",".join(
        str(values.get(index, 0)) for index in range(max(values, default=0) + 1)
    )
    return f"CAST(split('{literals}', ',') AS array<{dtype}>)[{RANGE_COLUMN}]"
