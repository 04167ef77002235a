"""Names, sentiments and identifiers derived from other columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opinion sentiment labels, ordered from highest to lowest rating.
SENTIMENTS = ("positivo", "neutro", "negativo")

_COMBINING_ACCENTS = "\u0301\u0303\u0308"


def full_name(first_name: str, last_name: str, strip: bool = True) -> Column:
    """Concatenate first and last names with a space, treating null as ''.

    `strip` trims leading and trailing Unicode whitespace, including tabs and non-breaking spaces.
    """
    name_sql = f"concat(coalesce({first_name}, ''), ' ', coalesce({last_name}, ''))"
    if not strip:
        return F.expr(name_sql)
    return F.expr(rf"regexp_replace({name_sql}, r'(?U)\A\s+|(?<!\s)\s++\z', '')")


def sentiment(rating: str) -> Column:
    """Map a rating to 'positivo' (> 3), 'neutro' (3) or 'negativo' (< 3), preserving nulls."""
    return F.expr(f"""CASE WHEN {rating} > 3 THEN 'positivo'
                 WHEN {rating} = 3 THEN 'neutro'
                 WHEN {rating} < 3 THEN 'negativo' END""")


def external_id(number: str) -> Column:
    """Format a zero-padded external ID, e.g. 1 as 'EXT-00001'. Longer numbers are not truncated."""
    return F.expr(f"format_string('EXT-%05d', {number})")


def has_content(text: str) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return F.expr(rf"{text} RLIKE r'(?U)\S'")


def words(text: str) -> Column:
    """Tokenize Spanish text into lowercase words, removing precomposed and combining accents."""
    normalized = (
        f"translate(lower(upper({text})), 'áéíóúüñ{_COMBINING_ACCENTS}', 'aeiouun')"
    )
    return F.expr(rf"regexp_extract_all({normalized}, r'[\p{{L}}\p{{N}}]+', 0)")
