"""Exact money arithmetic.

Measures are stored as doubles with at most four decimals.  Summing doubles
depends on the order of addition, which differs between runs, partitions
and engines, and can even split a tie in a ranking.  So every measure is
turned into an exact ``decimal(18, 4)`` before it is aggregated, sums are
exact decimals, and rounding is half away from zero on the exact value.
Results are handed back as doubles only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the stored measures (digits after the decimal point) and the
# decimal type that holds them exactly.
MEASURE_SCALE = 4
MEASURE_TYPE = "decimal(18,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(col: str | Column) -> Column:
    """A stored double as the exact decimal it was written as."""
    return _col(col).cast(MEASURE_TYPE)


def exact_sum(col: str | Column) -> Column:
    """Exact decimal sum of a double measure; null when all inputs are null."""
    return F.sum(exact(col))


def half_away_round(col: str | Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (``ROUND_HALF_UP`` on decimals)."""
    return F.round(_col(col), places)


def rounded_mean(total: str | Column, count: str | Column, places: int = 2,
                 scale: int = MEASURE_SCALE) -> Column:
    """``round(total / count, places)`` computed exactly, half away from zero.

    ``total`` is an exact decimal sum with ``scale`` decimals and ``count``
    the number of values summed.  With U the unscaled sum (an integer) and
    f = 10 ** (scale - places), the rounded mean in units of 10**-places is
    floor((2|U| + f * count) / (2 * f * count)).  The floor is taken with an
    exact decimal remainder, so no intermediate rounding can creep in.
    Null when count is 0 or total is null.
    """
    t, n = _col(total), _col(count)
    factor = 10 ** (scale - places)
    big_n = n.cast("decimal(38,0)")
    unscaled = F.abs(t * F.lit(10 ** scale)).cast("decimal(38,0)")
    numerator = (unscaled * F.lit(2) + big_n * F.lit(factor)).cast("decimal(38,0)")
    denominator = (big_n * F.lit(2 * factor)).cast("decimal(38,0)")
    quotient = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(t < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})"))


def as_double(col: str | Column) -> Column:
    """Hand an exact decimal result back as a double."""
    return _col(col).cast("double")
