"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs unclosed quotes and accepts numbers such as ``1e5`` or ``" 12"``, so it
cannot be used when every malformed line must be reported. These expressions enforce the format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that upstream sources use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Numeric patterns. A double guarantees only 15 significant decimal digits.
INTEGER = "-?[0-9]{1,15}"
WHOLE_NUMBER = rf"{INTEGER}(?:\.0+)?"
NUMBER = rf"{INTEGER}(?:\.[0-9]+)?"

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking and recursion on long fields.
ANY_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def numeric_field_pattern(number_pattern: str) -> str:
    """Build a regex for an optionally quoted field matching ``number_pattern`` or a null marker."""
    content = "|".join((number_pattern, *NULL_MARKERS))
    return f'(?:{content}|"(?:{content})")'


def matches_field_patterns(text: Column, *patterns: str) -> Column:
    """Check whether the entire text matches the given field patterns, separated by commas."""
    return text.rlike(rf"\A{','.join(patterns)}\z")


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({ANY_FIELD}),"), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def missing_to_null(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    return F.when(~text.isin(*null_markers), text)
