"""Text edits as column expressions.

Spark's ``reverse`` works by code point and its ``lower`` applies the full,
locale-independent Unicode mapping (including the word-final sigma rule), which is
exactly what these edits promise, so no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix appended to cleaned notes.
DEFAULT_SUFFIX = " and goodbye python!"


def reverse_text(c: Column) -> Column:
    """The string with its code points in reverse order."""
    return F.reverse(c)


def lower_text(c: Column) -> Column:
    """Full Unicode lower-case mapping."""
    return F.lower(c)


def replace_literal(c: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal (not a pattern)."""
    return F.replace(c, F.lit(old), F.lit(new))


def append_text(c: Column, suffix: str = DEFAULT_SUFFIX) -> Column:
    """The string followed by a suffix; NULL stays NULL."""
    return F.concat(c, F.lit(suffix))
