"""Strict parsing of typed-in amounts.

A malformed field becomes NULL instead of failing the job.  Spark's own casts are too
lenient for these rules (``CAST(' 12 ' AS INT)`` is 12, ``CAST('12.5f' AS DOUBLE)`` is 12.5),
so every cast sits behind a full-match pattern over ASCII characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then ASCII digits only, nothing around them.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with at most one '.', at least one digit,
# then an optional exponent of e or E, optional sign and digits.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# ASCII white space trimmed from decimal fields: space, tab, line feed, carriage return,
# form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"


def parse_int_strict(c: Column) -> Column:
    """INT when the whole string is an optional sign and ASCII digits that fit 32 bits, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal_number(c: Column) -> Column:
    """DOUBLE from a trimmed decimal string with optional exponent; NULL if malformed or not finite."""
    trimmed = F.btrim(c, F.lit(ASCII_WHITESPACE))
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
