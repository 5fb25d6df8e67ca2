"""Courier demand, customer scores and product profit, worked out by hand or by brute force."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from ledgerlens import jobs
from ledgerlens.operators import costs, customers, demand, profit, tax
from ledgerlens.rules import DEFAULT_RULES as R
from ledgerlens.sources.tables import SCHEMAS
from tests.shop_fixture import day, dec, rows, shop_tables

T = dt.datetime


def test_courier_demand(spark):
    """Made-up orders: one ends as another starts, one ends on the hour, one lasts four hours."""
    spans = {
        1: (T(2022, 9, 1, 10, 0), T(2022, 9, 1, 10, 30)),
        2: (T(2022, 9, 1, 10, 30), T(2022, 9, 1, 11, 0)),
        3: (T(2022, 9, 1, 10, 45), T(2022, 9, 1, 14, 15)),
        4: (T(2022, 9, 1, 14, 15), T(2022, 9, 1, 14, 15)),
        5: (T(2022, 9, 1, 20, 0), None),
    }
    rows = [(7, o, a, t) for o, ends in spans.items() for a, t in zip(("accept_order", "deliver_order"), ends, strict=True) if t]
    rows += [rows[0], (8, 1, "deliver_order", T(2022, 9, 1, 19)), (8, None, "accept_order", T(2022, 9, 1, 1)), (8, 2, " accept_order", T(2022, 9, 1, 1))]
    got = demand.courier_demand_hourly(spark.createDataFrame(rows, SCHEMAS["courier_actions"])).orderBy("hour").collect()
    assert [(r["hour"].hour, r["peak_orders"], r["average_orders"]) for r in got] == [
        (10, 2, 1.25), (11, 1, 1.0), (12, 1, 1.0), (13, 1, 1.0), (14, 1, 0.25),
    ]


@pytest.mark.parametrize("n", [1, 7, 200])
def test_score_cuts(spark, n):
    """Made-up values with many ties, spread over several blocks."""
    rnd = random.Random(n)
    values = [rnd.choice([1, 1, 5, 999, 1000, 1001, 5000, rnd.randrange(9000)]) for _ in range(n)]
    cuts = customers.score_cuts(spark.createDataFrame([("x", v) for v in values], "measure string, value long")).first()["cuts"]["x"]
    for v in values:
        assert 1 + sum(c is not None and v >= c for c in cuts) == 1 + 5 * sum(w < v for w in values) // n


def test_customer_scores(spark):
    """Order 103 is cancelled; orders 108 and 109 hold an unknown product and nothing."""
    t = shop_tables(spark)
    got = {r["user_id"]: tuple(r)[1:] for r in customers.customer_scores(t.shop_orders, t.user_actions, t.products).collect()}
    assert got == {
        1: (day("2022-09-02"), 3, dec("890.00"), 2, 5, 5),
        2: (day("2022-09-02"), 2, dec("492.01"), 2, 3, 4),
        3: (day("2022-08-31"), 1, dec("443.00"), 1, 1, 3),
        4: (day("2022-09-02"), 2, dec("304.02"), 2, 3, 2),
        5: (day("2022-09-02"), 1, dec("300.00"), 2, 1, 1),
    }


def test_product_profit(spark):
    """Each day's costs are shared by its orders with a known product, and by the units in each."""
    t = shop_tables(spark)
    taxes = tax.product_vat(t.products, t.vat_rates, R.default_vat)
    spent = costs.daily_costs(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee, R.min_deliveries)
    got = {r["product_id"]: r for r in profit.product_profit(t.shop_orders, t.user_actions, taxes, spent).collect()}
    by_day = {r["date"]: float(r["costs"]) for r in spent.collect()}
    baskets = {
        "2022-08-25": [[1, 1, 3]], "2022-08-26": [[2, 4], [1]], "2022-08-31": [[2, 5]], "2022-09-02": [[3, 4, 4], [2], [1], [3]],
    }
    expected: dict = collections.Counter()
    for date, orders in baskets.items():
        for basket in orders:
            for product in basket:
                expected[product] += by_day.get(day(date), 0.0) / len(orders) / len(basket)
    assert {p: r["costs"] for p, r in got.items()} == pytest.approx(dict(expected))
    assert {p: tuple(r)[1:4] for p, r in got.items()} == {
        1: (4, dec("200.00"), dec("18.20")),
        2: (3, dec("1320.00"), dec("120.00")),
        3: (3, dec("900.00"), dec("150.00")),
        4: (3, dec("6.03"), dec("1.02")),
        5: (1, dec("3.00"), dec("0.50")),
    }
    assert all(r["profit"] == pytest.approx(float(r["revenue"] - r["tax"]) - r["costs"]) for r in got.values())


def test_expected_days_follow_trend_and_weekday(spark):
    """Made-up totals: a steady rise, Mondays a tenth above it, one day with a fraction of its orders."""
    totals = {n: (1000 + 10 * n) * (1.1 if n % 7 == 0 else 1) for n in range(28)} | {15: 300}
    first = day("2022-08-01")
    table = spark.createDataFrame([(first + dt.timedelta(n), round(u)) for n, u in totals.items()], "date date, units long")
    got = demand.expected_days(table, first + dt.timedelta(28), 7).orderBy("date").collect()
    expected = [(1000 + 10 * n) * (1.1 if n % 7 == 0 else 1) for n in range(28, 35)]
    assert [r["part"] * sum(map(round, totals.values())) for r in got] == pytest.approx(expected, rel=0.02)


def test_forecast_ignores_later_rows(spark):
    """Order 101 is cancelled after the start; products 6 and 99 are never sold and not in the catalogue."""
    shop, users, couriers = rows()
    start = day("2022-08-31")
    t = shop_tables(spark, shop, users, couriers)
    early = shop_tables(spark, shop[:4], [*users[:5], (1, 101, "cancel_order", T(2022, 9, 1))], couriers)
    got, same = (
        {(r["date"], r["product_id"]): (r["forecast_units"], r["units"]) for r in demand.product_demand_forecast(x.shop_orders, x.user_actions, x.products, start).collect()}
        for x in (t, early)
    )
    assert len(got) == 7 * 6 and {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in same.items()}
    assert got[start, 2][1] == 1 and got[day("2022-09-02"), 4][1] == 2 and got[start, 6] == (0.0, 0)
    assert got[start, 1][0] > 0 and sum(v[1] for v in same.values()) == 0
    none = demand.product_demand_forecast(t.shop_orders, t.user_actions, t.products, day("2022-08-01"))
    assert {r["forecast_units"] for r in none.collect()} == {0.0}
    assert demand.product_demand_forecast(t.shop_orders, t.user_actions, t.products, None).count() == 0


def test_forecast_beats_last_week(spark, data_root):
    """Squared errors are at most 60 percent of those of repeating each product's units of a week before."""
    forecast = jobs.product_demand_forecast(spark, f"{data_root}/sf0.01").toPandas()
    sold = jobs.product_daily_revenue(spark, f"{data_root}/sf0.01").select("date", "product_id", "units").toPandas()
    sold = {(d, p): u for d, p, u in sold.itertuples(index=False)}
    week_before = [sold.get((d - dt.timedelta(7), p), 0) for d, p in zip(forecast["date"], forecast["product_id"], strict=True)]
    errors = ((forecast["forecast_units"] - forecast["units"]) ** 2).sum()
    assert errors <= 0.6 * ((week_before - forecast["units"]) ** 2).sum()
