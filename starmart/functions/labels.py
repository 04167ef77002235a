"""Display formatting for report values. Numbers are rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_WIDTH = 36


def format_cell(value: str, width: int = CELL_WIDTH) -> Column:
    """Cast a value to a string, treating null as ''.

    Strings longer than `width` are truncated to `width - 2` characters plus an ellipsis.
    """
    text = f"coalesce(({value})::string, '')"
    return F.expr(
        f"if(length({text}) > {width}, concat(left({text}, {width - 2}), '…'), {text})"
    )


def whole_label(number: str) -> Column:
    """Round to an integer and add thousands separators, e.g. 1234.5 becomes '1,235'."""
    return F.expr(f"format_number(round({number}, 0), 0)")


def money_label(amount: str, unit: str = "") -> Column:
    """Format an amount as currency, e.g. 1234.5 as '$1,234.50', and append `unit`."""
    return F.concat(
        F.expr(f"concat('$', format_number(round({amount}, 2), 2))"), F.lit(unit)
    )


def compact_label(amount: str) -> Column:
    """Abbreviate a decimal amount for a chart label, e.g. '1.2M', '35k' or '999'."""
    return F.expr(
        f"""CASE WHEN {amount} >= 1000000 THEN concat(round({amount} / 1000000, 1), 'M')
                 WHEN {amount} >= 1000 THEN concat(round({amount} / 1000, 0), 'k')
                 ELSE string({amount} div 1) END"""
    )
