"""Line measures and header-amount allocation, in exact decimals.

gross_revenue = quantity × unit_price; net_revenue = the line total rounded
to four places; total_cost = quantity × standard cost; gross_profit = net −
cost; margin = profit / net as a fraction when net > 0, else 0. Freight and
tax are spread over an order's lines by line total: the rate amount /
subtotal is rounded to twelve places, multiplied by the line total and
rounded to four; a zero subtotal gives null. There is no remainder
correction, so allocations need not add up to the header amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.decimals import MARGIN, MONEY

RATE_SCALE = 12


def line_measures(df: DataFrame) -> DataFrame:
    """Add the five line measures to rows with quantity, unit_price, line_total and standard_cost."""
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY)
    net = F.round(F.col("line_total"), 4).cast(MONEY)
    cost = (F.col("quantity") * F.col("standard_cost")).cast(MONEY)
    out = df.withColumn("gross_revenue", gross) \
        .withColumn("net_revenue", net) \
        .withColumn("total_cost", cost)
    out = out.withColumn("gross_profit", (F.col("net_revenue") - F.col("total_cost")).cast(MONEY))
    margin = F.when(
        F.col("net_revenue") > 0,
        F.round(F.col("gross_profit") / F.col("net_revenue"), 4),
    ).otherwise(F.lit(0))
    return out.withColumn("margin", margin.cast(MARGIN))


def allocated(amount: Column | str, subtotal: Column | str, line_total: Column | str) -> Column:
    """round(round(amount / subtotal, 12) × line_total, 4); null when the subtotal is 0.

    The rate is held as decimal(20,12) and the line total as decimal(17,6),
    so their product keeps all eighteen fractional digits before rounding.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    s = F.col(subtotal) if isinstance(subtotal, str) else subtotal
    t = F.col(line_total) if isinstance(line_total, str) else line_total
    rate = F.round(F.try_divide(a, F.when(s != 0, s)), RATE_SCALE).cast(f"decimal(20,{RATE_SCALE})")
    return F.round(rate * t.cast("decimal(17,6)"), 4).cast(MONEY)


def allocate_header_amounts(df: DataFrame) -> DataFrame:
    """Replace header freight and tax with each line's allocated share."""
    return df.withColumn("freight", allocated("freight", "subtotal", "line_total")) \
        .withColumn("tax", allocated("tax", "subtotal", "line_total"))
