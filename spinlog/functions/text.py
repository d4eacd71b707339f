"""Text normalisation used for word counts.

Lines are lower-cased, trimmed of surrounding ASCII whitespace, then every
character that is not an ASCII letter, ASCII digit or ASCII whitespace is
deleted without leaving a space ('x-ray' becomes 'xray', 'Café' becomes
'caf'). Words are the non-empty pieces between runs of whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE = " \\t\\n\\r\\f\\x0B"
_TRIM = f"^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$"
_NOT_WORD_CHAR = f"[^a-z0-9{ASCII_SPACE}]"
_SPACE_RUN = f"[{ASCII_SPACE}]+"


def normalize(line: Column) -> Column:
    """Lower-case, trim, and keep only ASCII letters, digits and whitespace."""
    return F.regexp_replace(F.regexp_replace(F.lower(line), _TRIM, ""), _NOT_WORD_CHAR, "")


def words(normalized: Column) -> Column:
    """Array of the non-empty whitespace-separated words of a normalised line."""
    return F.filter(F.split(normalized, _SPACE_RUN), lambda w: w != "")


def raw_tokens(line: Column) -> Column:
    """Pieces of a line split on single spaces, empty pieces dropped, nothing else changed."""
    return F.filter(F.split(line, " "), lambda w: w != "")


def is_blank(s: Column) -> Column:
    """Null, or empty after trimming spaces."""
    return s.isNull() | (F.btrim(s, F.lit(" ")) == "")
