"""Runs of equal values per key (gaps and islands), even if a key's history is too big for a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import RANGE_COLUMN, sort_into_ranges


def collapse_value_runs(
    df: DataFrame, key: str, order: str, value: str, time: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `value` into one row.

    Returns key, run_no, value, `starts` and `ends` (the `time` of the first row of this run and of
    the next) and n_rows. Histories are split into segments by balanced range partitioning. Windows
    process either one segment's rows or one summary per segment, never a key's full history.
    """
    segment_key = [key, RANGE_COLUMN]
    row_window = f"PARTITION BY {key}, {RANGE_COLUMN} ORDER BY {order}"
    summary_window = f"PARTITION BY {key} ORDER BY {RANGE_COLUMN}"
    partitioned = sort_into_ranges(df, [key, order])

    row_summaries = (
        partitioned.groupBy(*segment_key)
        .agg(F.expr(f"max_by({value}, {order}) AS closing"), F.expr("count(*) AS n"))
        .selectExpr(
            *segment_key,
            f"lag(closing) OVER ({summary_window}) AS carried",
            f"sum(n) OVER ({summary_window}) - n AS rows_before",
            f"sum(n) OVER (PARTITION BY {key}) AS rows_in_all",
        )
    )
    run_starts = (
        partitioned.join(row_summaries, segment_key)
        .selectExpr(
            "*",
            f"coalesce(lag({value}) OVER ({row_window}), carried) AS previous",
            f"struct(rows_before + row_number() OVER ({row_window}) AS place, {time} AS at) AS opening",
        )
        .filter(f"NOT previous <=> {value}")
    )
    run_summaries = (
        run_starts.groupBy(*segment_key)
        .agg(F.expr("min(opening) AS first_opening"), F.expr("count(*) AS n"))
        .selectExpr(
            *segment_key,
            f"sum(n) OVER ({summary_window}) - n AS runs_before",
            f"lead(first_opening) OVER ({summary_window}) AS following",
        )
    )
    return (
        run_starts.join(run_summaries, segment_key)
        .selectExpr(
            "*",
            f"runs_before + row_number() OVER ({row_window}) AS run_no",
            f"coalesce(lead(opening) OVER ({row_window}), following) AS closing",
        )
        .selectExpr(
            key,
            "run_no",
            value,
            "opening.at AS starts",
            "closing.at AS ends",
            "coalesce(closing.place, rows_in_all + 1) - opening.place AS n_rows",
        )
    )
