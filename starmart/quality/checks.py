"""Report warehouse constraint violations in any table: missing values, duplicate and orphan keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    CALENDAR_YEARS,
    Years,
    is_calendar_day,
    date_key_from_text,
)
from starmart.operators.merge import union_all
from starmart.storage.warehouse import Snapshot
from starmart.tables import DIM_CUSTOMER, DIM_PRODUCT, SALES_FACT


def count_missing_values(
    table_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count nulls and blank strings per column in a single scan. Only nulls would fail a load."""
    dtypes = dict(df.dtypes)
    profiles = ", ".join(
        f"""struct('{column}' AS columna, count(*) AS n_rows, count(*) - count({column}) AS n_null,
                   {f"count_if(trim({column}) = '')" if dtypes[column] == "string" else "0L"}
                       AS n_blank)"""
        for column in columns
    )
    return (
        df.agg(F.expr(f"array({profiles}) AS profiles"))
        .selectExpr(f"'{table_name}' AS tabla", "inline(profiles)")
        .selectExpr("*", "n_null = 0 AS passed")
    )


def find_duplicate_keys(
    table_name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find duplicate one- or two-column keys in an export. `n_versions` is 1 for exact duplicates."""
    value_columns = ", ".join(
        column for column in df.columns if column not in (*key, "line_no")
    )
    second_key = key[1] if len(key) > 1 else "bigint(NULL)"
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count(DISTINCT struct({value_columns})) AS n_versions"),
            F.expr("min(line_no) AS first_line_no"),
            F.expr("max(line_no) AS last_line_no"),
        )
        .filter("n_rows > 1")
        .selectExpr(
            f"'{table_name}' AS tabla",
            f"{key[0]} AS key_1",
            f"{second_key} AS key_2",
            f"* EXCEPT ({', '.join(key)})",
        )
    )


def find_orphan_keys(
    table_name: str, df: DataFrame, column: str, target_ids: DataFrame
) -> DataFrame:
    """Return non-null values of `column` missing from the single-column `target_ids`, with counts.

    Values are aggregated before the join, so frequent keys cause no skew.
    """
    counts = _value_counts(df, column)
    orphan_keys = counts.join(target_ids.toDF("missing_id"), "missing_id", "left_anti")
    return orphan_keys.selectExpr(
        f"'{table_name}' AS tabla", f"'{column}' AS columna", "*"
    )


def find_orphan_date_keys(
    table_name: str, df: DataFrame, column: str, years: Years = CALENDAR_YEARS
) -> DataFrame:
    """Like `find_orphan_keys`, for date keys that are not in the calendar."""
    orphan_keys = _value_counts(df.filter(~is_calendar_day(column, years)), column)
    return orphan_keys.selectExpr(
        f"'{table_name}' AS tabla", f"'{column}' AS columna", "*"
    )


def validate_date_strings(dates: DataFrame, years: Years = CALENDAR_YEARS) -> DataFrame:
    """Return each distinct `fecha` string, its date key, and whether a load would accept it."""
    status = (
        F.when(F.expr("fecha_id IS NULL"), "not_a_number")
        .when(is_calendar_day("fecha_id", years), "ok")
        .otherwise("not_in_calendar")
    )
    return (
        dates.groupBy("fecha")
        .agg(F.expr("count(*) AS n_rows"))
        .withColumn("fecha_id", date_key_from_text("fecha"))
        .select("fecha", "fecha_id", status.alias("verdict"), "n_rows")
    )


def compute_control_totals(star: Snapshot) -> DataFrame:
    """Return row counts, max ids and amount totals of the sales star tables, to compare snapshots."""
    amount_columns = {
        DIM_PRODUCT: "precio",
        DIM_CUSTOMER: "NULL",
        SALES_FACT: "monto_total",
    }
    return union_all(
        star.read(table).selectExpr(
            f"'{table.name}' AS tabla",
            "count(*) AS n_rows",
            "max(id) AS max_id",
            f"sum({column})::decimal(38,4) AS total",
        )
        for table, column in amount_columns.items()
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    values = df.filter(f"{column} IS NOT NULL").selectExpr(
        f"bigint({column}) AS missing_id"
    )
    return values.groupBy("missing_id").agg(F.expr("count(*) AS n_rows"))
