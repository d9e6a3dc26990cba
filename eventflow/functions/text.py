"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore; every other
# character, accented and non-Latin letters included, separates tokens.
TOKEN_PATTERN = "[A-Za-z0-9_]+"


def tokens(text: str | Column) -> Column:
    """Array of the non-empty tokens of a text column, left to right (null text gives null)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), F.lit(0))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only (tokens hold nothing else)."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
