"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_OPENING_WITH_BRACE = r"""r'"(\{|\\u007[bB])'"""
# Prefix for numeric literals encoded as strings. It starts with a Unicode noncharacter.
_NUMBER_MARKER = "\ufdd0number:"


def _parse_with_sentinel_sql(text: str, value_type: str) -> str:
    """Build SQL that parses `[text, [md5(text)]]`, using the hash as a sentinel.

    `from_json` ignores trailing content after the first value. The text cannot contain its own
    hash, so the sentinel is the second and last element only if the text is exactly one value.
    """
    wrapped_json = f"""concat('[', {text}, ',["', md5({text}), '"]]')"""
    return f"from_json({wrapped_json}, 'array<{value_type}>', {_STRICT_JSON_OPTIONS})"


def is_json(text: str) -> Column:
    """Check whether a string is exactly one valid JSON value."""
    trailing_elements = f"slice({_parse_with_sentinel_sql(text, 'string')}, 2, 2)"
    return F.expr(f"""{trailing_elements} <=> array(concat('["', md5({text}), '"]'))""")


def parse_json_array(text: str) -> Column:
    """Parse a JSON array into one entry per element, or null if not exactly one valid array.

    Objects are returned as JSON text and are the only entries that start with '{'.
    """
    parsed = _parse_with_sentinel_sql(text, "array<string>")
    # Parsed strings lose their quotes, so a string containing JSON can look like an object. To
    # tell them apart, parse again with the leading brace removed from such strings.
    without_braces = f"""regexp_replace({text}, {_STRING_OPENING_WITH_BRACE}, '"')"""
    objects_only = f"""zip_with(pair[0], from_json({without_braces}, 'array<string>'),
                               (entry, check) -> if(startswith(check, '{{'), entry, NULL))"""
    return F.expr(f"""transform(array({parsed}), pair ->
                CASE WHEN NOT slice(pair, 2, 2) <=> array(array(md5({text}))) THEN NULL
                     WHEN {text} RLIKE {_STRING_OPENING_WITH_BRACE} THEN {objects_only}
                     ELSE pair[0] END)[0]""")


def preserve_number_literals(text: str) -> Column:
    """Encode JSON numbers that Spark would reformat as strings prefixed with a marker.

    Invalid JSON stays invalid. `get_member` restores these numbers exactly as they were written.
    """
    skip_pattern = r'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!-0)-?[0-9]++(?![.eE])'
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
    pattern = rf"\G((?:{skip_pattern})*+)({number_pattern})(?!\s*+:)"
    return F.regexp_replace(text, pattern, f'$1"{_NUMBER_MARKER}$2"')


def parse_json_object(text: str) -> Column:
    """Parse a JSON object's top-level members into a string map for use with `get_member`."""
    return F.expr(f"from_json({text}, 'map<string,string>')")


def get_member(
    members: str, keys: Sequence[str], default: Column | None = None
) -> Column:
    """Return the value of the first of `keys` present, even if null; otherwise return `default`.

    Searches from the end because a plain map lookup would return a duplicate key's first value.
    """
    positions = [
        f"nullif(array_position(reverse(map_keys({members})), '{key}'), 0)"
        for key in keys
    ]
    position_from_end = f"coalesce({', '.join(positions)})"
    raw_value = F.expr(f"element_at(map_values({members}), -int({position_from_end}))")
    value = F.regexp_replace(
        raw_value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
    )
    if default is None:
        return value
    return F.when(F.expr(f"{position_from_end} IS NULL"), default).otherwise(value)
