"""Integrity constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import KeySet, mark_found
from starmart.operators.merge import union_all
from starmart.session import run_concurrently

REASON = "reason"


class DuplicateKeyError(ValueError):
    """Raised when a table contains duplicate keys."""


@dataclass(frozen=True, eq=False)
class Rule:
    """A constraint on one column. `broken` is a SQL predicate that is true for violating rows."""

    column: str
    kind: str
    broken: str
    target: DataFrame | None = None


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", f"{column} IS NULL")


def domain(column: str, condition: str) -> Rule:
    """The value must satisfy `allowed`, such as 'BETWEEN 1 AND 5'. Null passes."""
    return Rule(column, "domain", f"NOT ({column} {condition})")


def foreign_key(column: str, target: DataFrame) -> Rule:
    """Require values to match one of the target's unique ids. Nulls are allowed."""
    return Rule(
        column,
        "foreign_key",
        f"{column} IS NOT NULL AND _found_{column} IS NULL",
        target,
    )


def narrowed(rule: Rule, rows: DataFrame) -> Rule:
    """Reduce a foreign key rule to a check for the orphan keys in `rows`; leave other rules as is.

    Only distinct values are joined to the target, which may contain duplicate ids. The rows are
    then checked against the few orphan keys, which avoids shuffling them even for a large target.
    """
    if rule.target is None:
        return rule
    values = rows.selectExpr(f"{rule.column} AS id").distinct()
    # Use an outer join, because Spark would push an anti-join below the `distinct`.
    flagged = mark_found(values, "id", rule.target)
    orphan_keys = KeySet.of(flagged.filter("_found_id IS NULL").select("id"))
    return Rule(
        rule.column, rule.kind, orphan_keys.contains(rule.column), orphan_keys.stored
    )


def all_narrowed(rules: Sequence[Rule], rows: DataFrame) -> list[Rule]:
    """Apply `narrowed` to all rules concurrently. `rows` should already be materialized."""
    return run_concurrently(
        rows.sparkSession, [partial(narrowed, rule, rows) for rule in rules]
    )


def validate(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every row with its rule violations listed in `reason`, which is null for valid rows.

    Violations are appended to an existing `reason`, so rules can run before and after a join.
    """
    columns = rows.columns
    reason_exprs = [
        f"if({rule.broken}, '{rule.column}: {rule.kind}', NULL)" for rule in rules
    ]
    if REASON in columns:
        reason_exprs.insert(0, REASON)
    return _join_reference_targets(rows, rules).selectExpr(
        *(column for column in columns if column != REASON),
        f"nullif(concat_ws('; ', {', '.join(reason_exprs)}), '') AS {REASON}",
    )


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` column."""
    return rows.filter(f"{REASON} IS NULL").drop(REASON)


def filter_rejected(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{REASON} IS NOT NULL")


def find_violations(
    rows: DataFrame, rules: Sequence[Rule], *keep_cols: str
) -> DataFrame:
    """Return one row per violation on integer columns: `keep_cols`, columna, violation, bad_value."""
    checks = ", ".join(
        f"""struct('{rule.column}' AS columna, '{rule.kind}' AS violation,
                   bigint({rule.column}) AS bad_value, {rule.broken} AS broken)"""
        for rule in rules
    )
    invalid = _join_reference_targets(rows, rules).filter(
        " OR ".join(f"({r.broken})" for r in rules)
    )
    return (
        invalid.selectExpr(*keep_cols, f"inline(array({checks}))")
        .filter("broken")
        .drop("broken")
    )


def count_duplicate_values(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicated values and their rows in each named single-column DataFrame.

    The name is returned as `subject`. DataFrames without duplicates are omitted.
    """
    values = union_all(
        rows.toDF("value").selectExpr(
            f"'{subject}' AS subject", "string(value) AS value"
        )
        for subject, rows in columns.items()
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("subject", "value")
        .agg(F.expr("count(*) AS copies"))
        .filter("copies > 1")
        .groupBy("subject")
        .agg(F.expr("count(*) AS n_faults"), F.expr("sum(copies) AS n_rows"))
    )


def _join_reference_targets(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    for rule in rules:
        if rule.target is not None:
            rows = mark_found(rows, rule.column, rule.target)
    return rows
