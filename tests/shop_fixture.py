"""A ten-order shop built in the tests, with results derived by hand.

Products, orders and events are invented for the tests.  Each order has a
``create_order`` at its creation time and an ``accept_order`` five minutes
later; order 103 is cancelled just after midnight; every other order is
delivered 40 minutes after creation.  Order 108 holds an unknown product (99)
and order 109 an empty basket.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlens.sources.tables import SCHEMAS, ShopTables

D = Decimal
T = dt.datetime

PRODUCTS = [
    (1, "хлеб", D("50.00")),
    (2, "говядина", D("440.00")),
    (3, "кофе", D("300.00")),
    (4, "спички", D("2.01")),
    (5, "пакет", D("3.00")),
    (6, "чай", D("120.00")),
]
VAT_RATES = [("хлеб", 10), ("говядина", 10)]
TARIFFS = [
    (8, D("120000.00"), D("140.00"), D("400.00")),
    (9, D("150000.00"), D("115.00"), D("500.00")),
]

# order_id, creation_time, basket, user, courier
ORDERS = [
    (101, T(2022, 8, 25, 10, 0), [1, 1, 3], 1, 7),
    (102, T(2022, 8, 26, 9, 0), [2, 4], 2, 7),
    (103, T(2022, 8, 26, 23, 50), [3], 3, 8),
    (104, T(2022, 8, 26, 12, 0), [1], 1, 7),
    (105, T(2022, 8, 31, 23, 58), [2, 5], 3, 8),
    (106, T(2022, 9, 2, 10, 0), [3, 4, 4], 4, 7),
    (107, T(2022, 9, 2, 11, 0), [2], 1, 7),
    (108, T(2022, 9, 2, 12, 0), [1, 99], 2, 7),
    (109, T(2022, 9, 2, 13, 0), [], 4, 7),
    (110, T(2022, 9, 2, 14, 0), [3], 5, 7),
]
CANCELLED = {103: T(2022, 8, 27, 0, 10)}


def rows(orders=ORDERS, cancelled=CANCELLED):
    """shop_orders, user_actions and courier_actions rows of the fixture."""
    shop, users, couriers = [], [], []
    for order_id, created, basket, user, courier in orders:
        shop.append((order_id, created, basket))
        users.append((user, order_id, "create_order", created))
        couriers.append((courier, order_id, "accept_order", created + dt.timedelta(minutes=5)))
        if order_id in cancelled:
            users.append((user, order_id, "cancel_order", cancelled[order_id]))
        else:
            couriers.append((courier, order_id, "deliver_order", created + dt.timedelta(minutes=40)))
    return shop, users, couriers


def shop_tables(
    spark: SparkSession,
    shop=None,
    users=None,
    couriers=None,
    products=PRODUCTS,
    vat_rates=VAT_RATES,
    tariffs=TARIFFS,
) -> ShopTables:
    base_shop, base_users, base_couriers = rows()
    return ShopTables(
        shop_orders=spark.createDataFrame(base_shop if shop is None else shop, SCHEMAS["shop_orders"]),
        user_actions=spark.createDataFrame(base_users if users is None else users, SCHEMAS["user_actions"]),
        products=spark.createDataFrame(products, SCHEMAS["products"]),
        courier_actions=spark.createDataFrame(
            base_couriers if couriers is None else couriers, SCHEMAS["courier_actions"]
        ),
        vat_rates=spark.createDataFrame(vat_rates, SCHEMAS["vat_rates"]),
        tariffs=spark.createDataFrame(tariffs, SCHEMAS["tariffs"]),
    )


def dec(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
