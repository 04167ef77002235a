"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.batches import iter_rows, to_batches

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 96
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_key(text: str | Column = "text") -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key, or null for null text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("text_key")


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by a hash of `key`."""
    fraction = max_rows / max(rows.count(), 1)
    return (
        rows.where(deterministic_uniform(*key) < fraction)
        .orderBy(deterministic_uniform(*key), *key)
        .limit(max_rows)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the larger of `BROADCAST_BYTES` and the session's threshold, or -1 if disabled."""
    session_threshold = spark._jconf.autoBroadcastJoinThreshold()
    return max(BROADCAST_BYTES, session_threshold) if session_threshold >= 0 else -1


def is_small(stored: DataFrame, variable_bytes: str = "0") -> bool:
    """Scan a materialized table to check whether it fits within the broadcast threshold.

    `variable_bytes` is a SQL expression for the size of a row's arrays and strings.
    """
    threshold = get_broadcast_threshold(stored.sparkSession)
    if threshold < 0:
        return False
    return (
        stored.selectExpr(f"sum({_ROW_BYTES}L + {variable_bytes})").first()[0] or 0
    ) <= threshold


def broadcast_if_small(stored: DataFrame, variable_bytes: str = "0") -> DataFrame:
    """Add a broadcast hint if a materialized table `is_small`; otherwise leave it to be shuffled."""
    return F.broadcast(stored) if is_small(stored, variable_bytes) else stored


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Build a DataFrame of model parameters from one SQL literal, so no Python worker is needed."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{ddl}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, several copies of each batch are held in untracked off-heap memory.
    The setting is not restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 << 20)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply the generator `step` to each partition, streaming its rows in order as tuples."""
    limit_arrow_batches(rows.sparkSession)
    schema = arrow_schema(ddl)
    return rows.mapInArrow(
        lambda batches: to_batches(step(iter_rows(batches)), schema), ddl
    )


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    step: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Call `step(key, rows)` for each group, streaming its non-key columns sorted by `order`.

    Spark's sort spills to disk, so a group never has to fit in memory.
    """
    n_key_cols = len(key)
    value_cols = [column for column in rows.columns if column not in key]

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key_values, group in groupby(partition, lambda row: row[:n_key_cols]):
            yield from step(key_values, (row[n_key_cols:] for row in group))

    sorted_df = (
        rows.select(*key, *value_cols)
        .repartition(*key)
        .sortWithinPartitions(*key, *order)
    )
    return map_rows(sorted_df, process_partition, ddl)
