"""Numeric column helpers with the library's rounding and NULL rules.

All of them are plain Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Bounds of BIGINT as doubles: -2**63 is exact, and 2**63 is the first double above the range.
_BIGINT_LOW = -9.223372036854775808e18
_BIGINT_HIGH = 9.223372036854775808e18

# Exact sums add salaries as decimals, so they do not depend on the order of the rows.
# Amounts below a million millions keep 18 decimals; larger ones, which a double gives with
# at most five decimals, are summed on their own so that they cannot blur the rest.
_SMALL_BELOW = 1e12
_SMALL_TYPE = "decimal(38,18)"
_LARGE_TYPE = "decimal(38,5)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; NULL for NULL, NaN, +Infinity and -Infinity."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_up(c: Column | str) -> Column:
    """Nearest integer as BIGINT, halves toward positive infinity (160.5 -> 161, -160.5 -> -160).

    NULL when the input is NULL, not finite, or outside the BIGINT range.  Spark's ``round``
    sends -160.5 to -161 and ``bround`` sends 160.5 to 160, so neither fits; ``floor(x + 0.5)``
    misrounds 0.49999999999999994, so the fraction is compared instead.
    """
    c = _col(c)
    in_range = (c >= F.lit(_BIGINT_LOW)) & (c < F.lit(_BIGINT_HIGH))
    whole = F.floor(c)
    bump = F.when(c - whole >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    return F.when(in_range, (whole + bump).cast("bigint"))


def truncate_to_int(c: Column | str) -> Column:
    """Drop the fraction toward zero as INT; NULL when not finite or outside the INT range."""
    return _col(c).try_cast("int")


def value_parts(c: Column | str) -> dict[str, Column]:
    """A double column split into the parts that exact sums add up one by one.

    ``huge`` holds amounts of 1e33 and more as doubles; nothing holds those exactly.
    """
    c = _col(c)
    small = F.when(F.abs(c) < F.lit(_SMALL_BELOW), c.try_cast(_SMALL_TYPE))
    large = F.when(F.abs(c) >= F.lit(_SMALL_BELOW), c.try_cast(_LARGE_TYPE))
    return {"small": small, "large": large, "huge": F.when(c.isNotNull() & small.isNull() & large.isNull(), c)}


def sum_parts(c: Column | str) -> dict[str, Column]:
    """Aggregates that together hold the exact sum of a double column."""
    return {name: F.sum(part) for name, part in value_parts(c).items()}


def exact_sum(a: Column, b: Column, kind: DataType) -> Column:
    """``a + b`` in their own type; NULL counts as 0.

    The sum of two decimals of the greatest width would lose a decimal, so they are narrowed first.
    """
    if isinstance(kind, DecimalType):
        narrow = DecimalType(min(kind.precision, 37), kind.scale)
        a, b = a.cast(narrow), b.cast(narrow)
    return (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast(kind)


def merged_parts(parts: dict[str, Column]) -> dict[str, Column]:
    """Aggregates that add up parts of several sums."""
    return {
        "small": F.sum(parts["small"]).cast(_SMALL_TYPE),
        "large": F.sum(parts["large"]).cast(_LARGE_TYPE),
        "huge": F.sum(parts["huge"]),
    }


def _no_large(parts: dict[str, Column]) -> Column:
    return F.coalesce(parts["large"], F.lit(0)) == F.lit(0)


def _with_huge(exact: Column, huge: Column) -> Column:
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)


def total_of(parts: dict[str, Column]) -> Column:
    """The exact sum as the nearest double; 0 when nothing was summed."""
    small = F.coalesce(parts["small"], F.lit(0).cast(_SMALL_TYPE))
    exact = F.when(_no_large(parts), small.cast("double")).otherwise((small + parts["large"]).cast("double"))
    return _with_huge(exact, parts["huge"])


def mean_of(parts: dict[str, Column], count: Column) -> Column:
    """The exact sum divided by ``count`` as the nearest double; NULL when nothing was summed.

    A decimal quotient keeps too few decimals, so the whole part and the rest are divided
    apart and put together with 24 decimals.
    """
    n = F.when(count > 0, count).cast("decimal(15,0)")
    small = F.coalesce(parts["small"], F.lit(0).cast(_SMALL_TYPE))
    rest = small % n
    whole = ((small - rest) / n).cast("decimal(13,0)")
    fraction = (rest.cast("decimal(33,18)") / n).cast("decimal(25,24)")
    exact = F.when(_no_large(parts), (whole + fraction).cast("double")).otherwise(
        ((small + parts["large"]) / n).cast("double")
    )
    return _with_huge(exact, parts["huge"] / n.cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double, NULL when the divisor is zero or NULL."""
    return F.try_divide(numerator, denominator)
