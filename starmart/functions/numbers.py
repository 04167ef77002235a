"""Exact ratios and numeric parsers that return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"({text}) RLIKE r'^ *{pattern} *\z'"


def parse_integer(text: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring leading and trailing spaces.

    Returns null on invalid input or overflow.
    """
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _INTEGER)} THEN try_cast({text} AS bigint) END"
    )


def parse_money(text: str) -> Column:
    """A decimal number, perhaps with an exponent, rounded into decimal(18,4); else null."""
    amount = f"try_cast({text} AS decimal(18,4))"
    # Spark expands a number like 1e-999999999 digit by digit, which stalls or fails the task.
    magnitude = f"abs(try_cast({text} AS double))"
    return F.expr(f"""CASE WHEN {_full_match_sql(text, _DECIMAL)} THEN {amount}
                 WHEN NOT {_full_match_sql(text, f"{_DECIMAL}[eE]{_INTEGER}")} THEN NULL
                 WHEN {magnitude} < 1e-5 THEN 0
                 WHEN {magnitude} < 1e15 THEN {amount} END""")


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide a sum by a count using decimal arithmetic, rounding half away from zero.

    Binary floating point would round 2.675 to 2.67. Returns null if the denominator is zero.
    """
    return F.expr(
        f"round(try_divide(({numerator})::decimal(28,4), ({denominator})::bigint), {scale})"
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio as a double, or null if the denominator is zero."""
    return F.expr(f"try_divide(({numerator})::double, ({denominator})::double)")
