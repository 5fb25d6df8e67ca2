"""Batch-by-batch merges equal the batch reports, replay idempotently and resume."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from ledgerlens.operators import users as user_ops
from ledgerlens.plans import reports
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import merge
from tests.shop_fixture import rows, shop_tables


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def batches(data, n):
    size = (len(data) + n - 1) // n
    return [data[i * size:(i + 1) * size] for i in range(n)]


@pytest.mark.parametrize("compact", [False, True])
def test_merge_daily_revenue(spark, scratch, compact):
    shop, users, couriers = rows()
    # A re-sent copy and a late cancellation arrive in the last batch.
    shop = shop + [shop[1]]
    users = users + [(1, 104, "cancel_order", dt.datetime(2022, 9, 5, 8, 0))]
    t = shop_tables(spark, shop, users, couriers)
    target = f"{scratch}/daily"
    parts = list(zip(batches(shop, 3), batches(users, 3)))
    for i, (o, u) in enumerate(parts, start=1):
        od = spark.createDataFrame(o, SCHEMAS["shop_orders"])
        ud = spark.createDataFrame(u, SCHEMAS["user_actions"])
        assert merge.merge_daily_revenue(spark, target, i, od, ud, t.products)
        if compact:
            merge.compact_logs(spark, target)
        if i == 2:
            # Replaying a merged batch is a no-op.
            assert not merge.merge_daily_revenue(spark, target, 2, od, ud, t.products)
    m = merge.read_manifest(spark, target)
    assert len(m["orders"]) == (1 if compact else 3) and len(m["cancels"]) == len(m["orders"])
    assert bag(merge.read_daily_revenue(spark, target)) == bag(reports.daily_revenue(t).select("date", "revenue"))


@pytest.mark.parametrize("compact", [False, True])
def test_merge_user_first_activity(spark, scratch, compact):
    shop, users, couriers = rows()
    users = users + [(1, 101, "cancel_order", dt.datetime(2022, 9, 5, 8, 0)),
                     (6, None, "create_order", dt.datetime(2022, 9, 6, 8, 0))]
    target = f"{scratch}/users"
    for i, u in enumerate(batches(users, 4), start=1):
        merge.merge_user_first_activity(spark, target, i, spark.createDataFrame(u, SCHEMAS["user_actions"]))
        if compact:
            merge.compact_logs(spark, target)
    m = merge.read_manifest(spark, target)
    assert len(m["pairs"]) == (1 if compact else 4)
    ua = spark.createDataFrame(users, SCHEMAS["user_actions"])
    expected = user_ops.first_activity(ua).join(user_ops.first_paid_activity(ua), "user_id", "left")
    assert bag(merge.read_user_first_activity(spark, target)) == bag(expected)


def test_cancelling_the_first_paid_order_moves_only_that_day(spark, scratch):
    day = lambda n: dt.datetime(2022, 9, n, 9, 0)
    steps = [
        ([(1, 10, "create_order", day(2)), (1, 11, "create_order", day(4)), (2, 20, "create_order", day(3))],
         {(1, dt.date(2022, 9, 2), dt.date(2022, 9, 2)), (2, dt.date(2022, 9, 3), dt.date(2022, 9, 3))}),
        ([(1, 10, "cancel_order", day(5)), (2, 20, "cancel_order", day(5))],
         {(1, dt.date(2022, 9, 2), dt.date(2022, 9, 4)), (2, dt.date(2022, 9, 3), None)}),
        # An older event arrives late.
        ([(2, 21, "create_order", day(1))],
         {(1, dt.date(2022, 9, 2), dt.date(2022, 9, 4)), (2, dt.date(2022, 9, 1), dt.date(2022, 9, 1))}),
    ]
    for i, (events, expected) in enumerate(steps, start=1):
        merge.merge_user_first_activity(spark, f"{scratch}/u", i, spark.createDataFrame(events, SCHEMAS["user_actions"]))
        assert bag(merge.read_user_first_activity(spark, f"{scratch}/u")) == collections.Counter(expected)


def test_a_date_loses_its_row_with_its_last_order(spark, scratch):
    t = shop_tables(spark)
    product = t.products.where("price > 0").first()
    order = [(900, dt.datetime(2022, 9, 9, 9, 0), [product["product_id"]] * 2)]
    orders = spark.createDataFrame(order, SCHEMAS["shop_orders"])
    cancel = [(1, 900, "cancel_order", dt.datetime(2022, 9, 12, 9, 0))]
    events = spark.createDataFrame(cancel, SCHEMAS["user_actions"])
    merge.merge_daily_revenue(spark, f"{scratch}/d", 1, orders, events.limit(0), t.products)
    assert [tuple(r) for r in merge.read_daily_revenue(spark, f"{scratch}/d").collect()] == [(dt.date(2022, 9, 9), 2 * product["price"])]
    merge.merge_daily_revenue(spark, f"{scratch}/d", 2, orders, events, t.products)
    assert merge.read_daily_revenue(spark, f"{scratch}/d").count() == 0


def test_orders_of_many_days_share_files(spark, scratch):
    """One order a day, invented for the test."""
    days = spark.range(40).selectExpr("id as order_id", "timestamp_ntz'2022-08-01' + make_dt_interval(id) as creation_time", "array(1L) as product_ids")
    actions = spark.createDataFrame([], SCHEMAS["user_actions"])
    products = spark.createDataFrame([(1, 10)], "product_id long, price int")
    target = f"{scratch}/days"
    merge.merge_daily_revenue(spark, target, 1, days.coalesce(1), actions, products)
    log = merge.read_manifest(spark, target)["orders"][0]
    assert len(spark.read.parquet(f"{target}/{log}").inputFiles()) < 40
    assert merge.read_daily_revenue(spark, target).count() == 40
