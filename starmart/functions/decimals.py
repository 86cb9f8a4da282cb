"""Exact decimal arithmetic for money, rates and report ratios.

Spark keeps at most 38 digits and, when a quotient needs more, cuts the
fraction to six digits and rounds. Rounding that value again to two or four
places is wrong whenever the sixth digit sits on a boundary, so every ratio
here narrows its operands first, leaving Spark room for at least fifteen
fractional digits before the final round. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
RATE = "decimal(5,4)"
MARGIN = "decimal(10,4)"
SUM = "decimal(29,4)"
PCT = "decimal(20,2)"

# Sums are narrowed to this type before division; it holds values below 10^19.
_NARROW_SUM = "decimal(23,4)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2,
          factor: int = 1, out: str | None = None) -> Column:
    """round(factor × numerator / denominator, scale); null when the divisor is 0 or null."""
    num = col(numerator)
    if factor != 1:
        num = num * F.lit(factor)
    num = num.cast(_NARROW_SUM)
    den = col(denominator).cast(_NARROW_SUM)
    value = F.round(F.try_divide(num, F.when(den != 0, den)), scale)
    return value.cast(out or f"decimal(20,{scale})")


def money(c: Column | str) -> Column:
    """Round to four places and store as money."""
    return F.round(col(c), 4).cast(MONEY)


def pct(c: Column | str) -> Column:
    """Round to two places as a report percentage."""
    return F.round(col(c), 2).cast(PCT)
