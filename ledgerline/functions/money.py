"""Rounding and summing money so that results do not depend on row order.

Amounts are rounded half to even at two places the way NumPy does it: scale,
round to the nearest integer (ties to even), unscale. ``rint(x * 100) / 100``
reproduces that exactly, where Spark's ``round`` (half up) and ``bround`` on the
decimal expansion do not.

Sums of already-rounded amounts are taken in whole cents, and sums of raw
amounts in a wide decimal, so that partitioning and task order cannot move the
last bits of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide decimal in which raw amounts are summed exactly.
EXACT_DECIMAL = "decimal(38,10)"


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, ties to even on the scaled value."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def cents(c: Column) -> Column:
    """A two-place amount as a whole number of cents."""
    return F.rint(c * F.lit(100.0)).cast("long")


def sum_rounded(c: Column) -> Column:
    """Exact sum of two-place amounts, as a double; 0 when there is nothing to sum."""
    return F.coalesce(F.sum(cents(c)), F.lit(0)).cast("double") / F.lit(100.0)


def sum_exact(c: Column) -> Column:
    """Order-independent sum of raw doubles, NULLs skipped, 0 when all are NULL."""
    return F.coalesce(F.sum(c.cast(EXACT_DECIMAL)), F.lit(0).cast(EXACT_DECIMAL)).cast("double")


def negate(c: Column) -> Column:
    """``0 - x``: unlike ``-x`` it never yields negative zero."""
    return F.lit(0.0) - c


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded; 0 when the denominator is 0 or NULL."""
    ratio = F.try_divide(numerator, denominator) * F.lit(100.0)
    return F.coalesce(round_half_even(ratio, places), F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
