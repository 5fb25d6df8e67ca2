"""Exact half-away-from-zero rounding of ratios, checked against Python's decimal module."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.money import rounded_pct, rounded_ratio, vat_in_price

CENTS = st.integers(min_value=-(10**15), max_value=10**15)
COUNTS = st.integers(min_value=-(10**9), max_value=10**9)


def expected(n: Decimal, d: Decimal, factor: int) -> Decimal | None:
    if d == 0:
        return None
    return _exact(n * factor, d)


def _exact(n: Decimal, d: Decimal) -> Decimal:
    # Exact rational rounding: |n|/|d| in hundredths, halves away from zero.
    num, den = abs(n) * 100, abs(d)
    q, r = divmod(num, den)
    if 2 * r >= den:
        q += 1
    value = Decimal(int(q)) / 100
    return -value if (n < 0) != (d < 0) and q != 0 else value


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(CENTS, COUNTS), min_size=1, max_size=30))
def test_ratio_of_money_by_count(spark, pairs):
    data = [(Decimal(n) / 100, d) for n, d in pairs]
    df = spark.createDataFrame(data, "n decimal(38,2), d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [expected(n, Decimal(d), 1) for n, d in data]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=1, max_size=30))
def test_percent_of_money(spark, pairs):
    data = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(data, "n decimal(38,2), d decimal(38,2)")
    got = [r[0] for r in df.select(rounded_pct("n", "d")).collect()]
    assert got == [expected(n, d, 100) for n, d in data]


def test_known_double_rounding_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("49999.96"), 10000000), (Decimal("2.01"), 2), (Decimal("-2.01"), 2), (None, 3), (Decimal("1"), 0)],
        "n decimal(38,2), d long",
    )
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [Decimal("0.00"), Decimal("1.01"), Decimal("-1.01"), None, None]


def test_vat_extracted_per_unit(spark):
    df = spark.createDataFrame(
        [(Decimal("50.00"), 10), (Decimal("440.00"), 10), (Decimal("2.01"), 20), (Decimal("3.00"), 20), (None, 20)],
        "price decimal(18,2), rate int",
    )
    got = [r[0] for r in df.select(vat_in_price("price", "rate")).collect()]
    assert got == [Decimal("4.55"), Decimal("40.00"), Decimal("0.34"), Decimal("0.50"), None]
