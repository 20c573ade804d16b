"""Column expressions for raw edge-list lines.

White space in edge files means exactly: space, tab, carriage return, line
feed, form feed and vertical tab.  Nothing else (no Unicode spaces) separates
tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters of edge files, as a regex character class body.
WHITE = " \\t\\r\\n\\f\\x0B"
TOKEN_PATTERN = f"[^{WHITE}]+"
# \\z, unlike $, does not also match before a final line separator.
BLANK_PATTERN = f"^[{WHITE}]*\\z"
COMMENT_PATTERN = f"^[{WHITE}]*#"
# Optional sign followed by decimal digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"


def is_blank(value: Column) -> Column:
    """True for an empty line or one made only of white space."""
    return value.rlike(BLANK_PATTERN)


def is_comment(value: Column) -> Column:
    """True when the first non-white character is ``#``."""
    return value.rlike(COMMENT_PATTERN)


def tokens(value: Column) -> Column:
    """Maximal runs of non-white characters, in order."""
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0)


def tab_fields(value: Column) -> Column:
    """Fields separated by tab only; empty fields are kept."""
    return F.split(value, "\t", -1)


def to_long(token: Column) -> Column:
    """The token as a signed 64-bit integer, or null if it is not one.

    A token qualifies if it is an optional sign and decimal digits whose value
    fits in 64 bits; leading zeros are allowed (``0006`` is 6).
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))
