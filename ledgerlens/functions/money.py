"""Exact decimal arithmetic for money and percentages.

Spark divides decimals at a limited scale (6 digits once operands are wide), and
rounding that already-rounded quotient again can move a value across a half
cent.  The helpers below therefore never round twice: they compute the quotient
in whole hundredths with an exact remainder and round halves away from zero,
the rule the reports use for every ratio.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
PRICE = "decimal(18,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to the report money type, decimal(38,2)."""
    return col(c).cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def rounded_ratio(numerator: Column | str, denominator: Column | str, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded to 2 places, halves away from zero.

    Exact for decimal and integer operands.  NULL when either operand is NULL or the
    denominator is zero.  Result type decimal(38,2).
    """
    n = col(numerator)
    d = col(denominator)
    abs_n = F.abs(n).cast("decimal(38,2)")
    abs_d = F.abs(d).cast("decimal(38,2)")
    # Hundredths of |n|/|d|, rounded half up: floor((200*f*|n| + |d|) / (2*|d|)).
    top = abs_n * (200 * factor) + abs_d
    bottom = abs_d * 2
    hundredths = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    value = (hundredths * F.lit(Decimal("0.01"))).cast(MONEY)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -value).otherwise(value)
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast(MONEY)).otherwise(signed)


def rounded_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` rounded to 2 places, halves away from zero."""
    return rounded_ratio(numerator, denominator, factor=100)


def vat_in_price(price: Column | str, rate: Column | str) -> Column:
    """VAT contained in a gross price at ``rate`` percent, rounded to cents: price*r/(100+r)."""
    p = col(price).cast(PRICE)
    r = col(rate).cast("int")
    return rounded_ratio(p * r, r + 100).cast(PRICE)
