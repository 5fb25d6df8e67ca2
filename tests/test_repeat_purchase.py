"""Repeat purchase cohorts on hand-built users with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.users import repeat_purchase_rate
from ledgerlens.sources.tables import SCHEMAS

T = dt.datetime(2022, 9, 1, 10, 0)


def test_repeat_purchase_rate_on_known_users(spark):
    shop = [
        (1, T, [1]), (2, T + dt.timedelta(days=3), [2]),  # user 1: second order after 3 days
        (3, T, [1]), (4, T, [2]),  # user 2: two orders at the same time
        (5, T, [1]), (6, T + dt.timedelta(days=10), [1]),  # user 3: second order after 10 days
        (7, T, [1]), (8, T + dt.timedelta(days=1), [1]),  # user 4: the second order is cancelled
        (9, T, [1]), (10, T + dt.timedelta(days=31), [1]),  # user 6: second order after 31 days
    ]
    shop = shop + [shop[0]]  # a re-sent copy of an order is still one order
    create = lambda user, order, time: (user, order, "create_order", time)
    users = [
        create(1, 1, T), create(1, 2, T + dt.timedelta(days=3)), create(1, 2, T + dt.timedelta(days=3)),
        create(2, 3, T), create(2, 4, T),
        create(3, 5, T), create(3, 6, T + dt.timedelta(days=10)),
        create(4, 7, T), create(4, 8, T + dt.timedelta(days=1)), (4, 8, "cancel_order", T + dt.timedelta(days=1)),
        (5, None, "create_order", T),  # a user with no order id: in the cohort, not a buyer
        create(6, 9, T), create(6, 10, T + dt.timedelta(days=31)),
        (7, None, "create_order", T + dt.timedelta(days=1)),  # a later cohort without buyers
    ]
    df = repeat_purchase_rate(
        spark.createDataFrame(shop, SCHEMAS["shop_orders"]), spark.createDataFrame(users, SCHEMAS["user_actions"])
    )
    got = {tuple(r) for r in df.collect()}
    assert got == {
        (T.date(), 6, 5, 2, 3, Decimal("40.00"), Decimal("60.00")),
        (T.date() + dt.timedelta(days=1), 1, 0, 0, 0, None, None),
    }
