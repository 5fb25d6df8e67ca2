"""Order contribution, payment exceptions, payments by day and baskets, worked out by hand on the ten-order shop."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from ledgerlens.operators import baskets, settlement
from ledgerlens.sources.tables import SCHEMAS
from tests.shop_fixture import day, dec, rows, shop_tables

T = dt.datetime
FEE = Decimal("150.00")


def test_contribution(spark):
    """103 is cancelled after it was accepted; 105 is accepted in September at 115; 108 holds an unknown product."""
    t = shop_tables(spark)
    got = settlement.order_contribution(t.shop_orders, t.user_actions, t.courier_actions, t.products, t.vat_rates, t.tariffs, 20, FEE)
    rows = {r["order_id"]: tuple(r)[1:] for r in got.collect()}
    assert len(rows) == 10
    # 2 x 50.00 bread at 10 % (4.55 each) and 300.00 coffee at 20 % (50.00).
    assert rows[101] == (day("2022-08-25"), False, dec("400.00"), dec("59.10"), dec("150.00"), dec("140.00"), dec("50.90"))
    assert rows[103] == (day("2022-08-26"), True, *[dec("0.00")] * 5)
    # 440.00 beef (40.00) and a bag of 3.00 (0.50).
    assert rows[105] == (day("2022-08-31"), False, dec("443.00"), dec("40.50"), dec("150.00"), dec("115.00"), dec("137.50"))
    assert rows[108] == (day("2022-09-02"), False, dec("50.00"), dec("4.55"), dec("150.00"), dec("115.00"), dec("-219.55"))
    assert rows[109] == (day("2022-09-02"), False, dec("0.00"), dec("0.00"), dec("150.00"), dec("115.00"), dec("-265.00"))


def test_exceptions(spark):
    """One order per finding, and one with two."""
    shop, users, couriers = rows()
    couriers = [c for c in couriers if c[:3] != (7, 102, "deliver_order")]
    couriers += [c for c in couriers if c[1:3] == (104, "deliver_order")]
    couriers += [(8, 103, "deliver_order", T(2022, 8, 26, 23, 59)), (9, 103, "deliver_order", T(2022, 8, 27)), (9, 103, "deliver_order", T(2022, 8, 28))]
    couriers += [(9, 777, "deliver_order", T(2022, 8, 28))] * 2 + [(9, None, "deliver_order", T(2022, 8, 28))] * 2
    users += [(1, None, "cancel_order", T(2022, 8, 28)), (4, 109, "cancel_order", T(2022, 9, 30))]
    t = shop_tables(spark, shop + shop[:2], users, couriers)
    got = settlement.order_payment_exceptions(t.shop_orders, t.user_actions, t.courier_actions, t.products, FEE)
    assert sorted(map(tuple, got.collect())) == [
        (102, "paid_not_delivered", dec("442.01")),
        (103, "delivered_but_cancelled", dec("300.00")),
        (103, "delivery_paid_repeatedly", dec("300.00")),
        (104, "delivery_paid_repeatedly", dec("150.00")),
        (109, "delivered_but_cancelled", dec("0.00")),
        (777, "delivery_paid_repeatedly", dec("150.00")),
    ]


def test_payments_and_refunds(spark):
    """Order 103 is paid on the 26th and refunded on the 27th, on which nothing else happens."""
    t = shop_tables(spark)
    got = [tuple(r) for r in settlement.daily_payments_and_refunds(t.shop_orders, t.user_actions, t.products).collect()]
    assert got == [
        (day("2022-08-25"), dec("400.00"), dec("0.00"), dec("400.00"), dec("400.00")),
        (day("2022-08-26"), dec("792.01"), dec("0.00"), dec("792.01"), dec("1192.01")),
        (day("2022-08-27"), dec("0.00"), dec("300.00"), dec("-300.00"), dec("892.01")),
        (day("2022-08-31"), dec("443.00"), dec("0.00"), dec("443.00"), dec("1335.01")),
        (day("2022-09-02"), dec("1094.02"), dec("0.00"), dec("1094.02"), dec("2429.03")),
    ]


def test_later_cancellations_change_no_closed_day(spark):
    shop, users, couriers = rows()
    t = shop_tables(spark)
    late = shop_tables(spark, shop, [*users, (1, 101, "cancel_order", T(2022, 9, 9))], couriers)
    before, after = (settlement.daily_payments_and_refunds(x.shop_orders, x.user_actions, x.products).collect() for x in (t, late))
    assert after[:-1] == before and after[-1]["refunds"] == dec("400.00")


@pytest.mark.parametrize("k", [1, 10])
def test_companions_equal_brute_force(spark, k):
    """Made-up baskets: product 0 stands in most, one basket holds everything, many counts tie."""
    rnd = random.Random(k)
    orders = [(i, T(2022, 9, 1), [0, *(rnd.randrange(30) for _ in range(rnd.randint(0, 6)))]) for i in range(80)]
    orders += [(100, T(2022, 9, 1), list(range(33)) * 2), (101, T(2022, 9, 1), None), (102, T(2022, 9, 1), [None, 3, None, 4]), orders[0], (103, T(2022, 9, 1), [31, 5])]
    known = set(range(32))
    together: dict = {}
    for basket in {o[0]: {p for p in o[2] or [] if p in known} for o in orders if o[0] != 103}.values():
        for a, b in itertools.product(basket, repeat=2):
            together[a, b] = together.get((a, b), 0) + 1
    expected = set()
    for product in known:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product != b)[:k]
        for rank, (n, other) in enumerate(best, 1):
            share = (Decimal(-100 * n) / together[product, product]).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            expected.add((product, rank, other, -n, share))
    got = baskets.products_bought_together(
        spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        spark.createDataFrame([(1, 103, "cancel_order", T(2022, 9, 2)), (1, None, "cancel_order", T(2022, 9, 2))], SCHEMAS["user_actions"]),
        spark.createDataFrame([(i, "same name", None) for i in known], SCHEMAS["products"]),
        k,
    )
    assert {tuple(r) for r in got.collect()} == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
