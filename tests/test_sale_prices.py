"""Stored price periods and revenue at sale prices, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.operators.sale_prices import revenue_at_sale_prices
from ledgerlens.sources import price_history
from ledgerlens.sources.tables import SCHEMAS

T, D = dt.datetime, Decimal


def deliver(spark, target, at, prices):
    rows = [(i, None if p is None else D(p)) for i, p in prices.items()]
    return price_history.merge_prices(spark, target, at, spark.createDataFrame(rows, "product_id long, price decimal(18,2)"))


def test_periods(spark, scratch):
    """Product 2 keeps its price, 3 is withdrawn, 4 is new, 5 loses its price."""
    assert price_history.read_prices(spark, scratch).periods.count() == 0
    assert deliver(spark, scratch, T(2022, 9, 1), {1: "10.00", 2: "20.00", 3: "30.00", 5: "5.00"})
    assert deliver(spark, scratch, T(2022, 9, 5), {1: "11.00", 2: "20.00", 4: "40.00", 5: None})
    history = price_history.read_prices(spark, scratch)
    before = sorted(history.periods.collect(), key=str)
    assert {tuple(r) for r in before} == {
        (1, D("10.00"), T(2022, 9, 1), T(2022, 9, 5)), (1, D("11.00"), T(2022, 9, 5), None),
        (2, D("20.00"), T(2022, 9, 1), None),
        (3, D("30.00"), T(2022, 9, 1), T(2022, 9, 5)),
        (4, D("40.00"), T(2022, 9, 5), None),
        (5, D("5.00"), T(2022, 9, 1), T(2022, 9, 5)), (5, None, T(2022, 9, 5), None),
    }
    assert not deliver(spark, scratch, T(2022, 9, 5), {1: "99.00"}) and not deliver(spark, scratch, T(2022, 9, 1), {})
    assert sorted(price_history.read_prices(spark, scratch).periods.collect(), key=str) == before


def test_revenue_equals_a_lookup_per_unit(spark, scratch):
    """Made-up orders around deliveries at midnight and during the day."""
    rnd = random.Random(3)
    deliveries = [T(2022, 9, 2), T(2022, 9, 3, 12), T(2022, 9, 3, 18, 30), T(2022, 9, 5)]
    catalogues = [{i: f"{rnd.randint(1, 3) * i}.50" for i in range(1, 9) if rnd.random() < 0.9} for _ in deliveries]
    for at, prices in zip(deliveries, catalogues, strict=True):
        deliver(spark, scratch, at, prices)
    times = [T(2022, 9, 3, 12), T(2022, 9, 3, 11, 59, 59), T(2022, 9, 5), *(T(2022, 9, 1) + dt.timedelta(minutes=rnd.randrange(8000)) for _ in range(150))]
    orders = [(i, t, [rnd.choice([*range(1, 10), None]) for _ in range(rnd.randint(0, 5))]) for i, t in enumerate(times)]
    orders += [orders[5], (900, T(2022, 9, 20), [99]), (901, T(2022, 9, 21), [1]), (902, T(2022, 9, 22), None)]
    latest = {1: D("7.00"), 2: None}
    expected: dict = {}
    for _, time, basket in {o[0]: o for o in orders if o[0] != 901}.values():
        held = [c for at, c in zip(deliveries, catalogues, strict=True) if at <= time] or catalogues[:1]
        for product in basket or []:
            day = expected.setdefault(time.date(), [[], []])
            day[0] += [D(held[-1][product])] if product in held[-1] else []
            day[1] += [latest[product]] if latest.get(product) is not None else []
    got = revenue_at_sale_prices(
        spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        spark.createDataFrame([(1, 901, "cancel_order", T(2022, 10, 1))], SCHEMAS["user_actions"]),
        spark.createDataFrame([(i, "x", p) for i, p in latest.items()], SCHEMAS["products"]),
        price_history.read_prices(spark, scratch),
    )
    assert {r["date"]: tuple(r)[1:] for r in got.collect()} == {d: tuple(sum(x) if x else None for x in v) for d, v in expected.items()}
