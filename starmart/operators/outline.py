"""Single-scan profiling of a large table, for jobs to use before shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import materialize


@dataclass(frozen=True)
class TableProfile:
    """All foreign key `values` in a table, and a `sample` of its `n_rows` rows.

    Both have the table's columns. A row of `values` may have one key set and all other columns null.
    """

    values: DataFrame
    sample: DataFrame
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, foreign_keys: Sequence[str], n_rows: int, sample_size: int
    ) -> TableProfile:
        """Materialize the distinct foreign key values and about `sample_size` full rows.

        Tables too small to sample are used as is. The table needs at least one column besides the
        foreign keys, to distinguish sampled rows from key-only rows.
        """
        modulus = n_rows // sample_size
        if modulus <= 1:
            return cls(df, df, n_rows)

        def build_key_struct(key: str) -> Column:
            fields = (
                c if c == key else f"if(_drawn, {c}, NULL) AS {c}" for c in df.columns
            )
            return F.expr(f"struct({', '.join(fields)})")

        # Sample by hash so that a retried task shuffles every value to the same partition.
        flagged = df.withColumn("_drawn", F.xxhash64(*df.columns) % modulus == 0)
        exploded = flagged.select(
            F.inline(F.array(*map(build_key_struct, foreign_keys)))
        )
        materialized = materialize(exploded.distinct(), "outline")
        non_key_cols = [column for column in df.columns if column not in foreign_keys]
        return cls(
            materialized, materialized.dropna("all", subset=non_key_cols), n_rows
        )
