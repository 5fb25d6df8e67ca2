"""Stored order facts equal those of all rows at once, whatever the batches, and only touched parts are rewritten."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import merge, order_facts
from tests.shop_fixture import dec, rows, shop_tables

T = dt.datetime


def frames(spark, shop, users, couriers):
    named = zip(("shop_orders", "user_actions", "courier_actions"), (shop, users, couriers), strict=True)
    return [spark.createDataFrame(data, SCHEMAS[name]) for name, data in named]


def facts(spark, target):
    return {r["order_id"]: tuple(r)[1:] for r in order_facts.read_order_facts(spark, target).collect()}


def test_batches_in_any_order(spark, scratch):
    """Events come before their order, a copy of an order comes later, and event rows lack an order id."""
    shop, users, couriers = rows()
    users = [*users, (9, 101, "look", T(2022, 8, 25, 9, 0)), (8, 101, "look", T(2022, 8, 25, 9, 0)), (1, None, "cancel_order", T(2022, 8, 25))]
    couriers = [*couriers, (7, 555, "accept_order", T(2022, 8, 25))]
    products = shop_tables(spark).products
    target = f"{scratch}/facts"
    cut = [(shop[5:], users[8:], couriers[:3]), ([], users[:8], couriers[3:]), (shop[:5] + shop[9:], [], [])]
    for number, batch in enumerate(cut, 1):
        assert order_facts.merge_order_facts(spark, target, number, *frames(spark, *batch), products, part_ids=2)
    assert not order_facts.merge_order_facts(spark, target, 3, *frames(spark, *cut[0]), products)
    got = facts(spark, target)
    whole = f"{scratch}/whole"
    order_facts.merge_order_facts(spark, whole, 1, *frames(spark, shop, users, couriers), products)
    assert got == facts(spark, whole) and sorted(got) == list(range(101, 111))
    assert got[101] == (T(2022, 8, 25, 10, 0), 8, 3, dec("400.00"), None, T(2022, 8, 25, 10, 5), T(2022, 8, 25, 10, 40))
    assert got[103] == (T(2022, 8, 26, 23, 50), 3, 1, dec("300.00"), T(2022, 8, 27, 0, 10), T(2022, 8, 26, 23, 55), None)
    assert got[109][2:4] == (0, None)


def test_untouched_parts_keep_their_files(spark, scratch):
    shop, users, couriers = rows()
    products = shop_tables(spark).products
    target = f"{scratch}/parts"
    order_facts.merge_order_facts(spark, target, 1, *frames(spark, shop, users, couriers), products, part_ids=2)
    before = merge.read_manifest(spark, target)["parts"]
    late = [(1, 104, "cancel_order", T(2022, 9, 9))]
    order_facts.merge_order_facts(spark, target, 2, *frames(spark, [], late, []), products)
    after = merge.read_manifest(spark, target)["parts"]
    assert {part for part in after if after[part] != before[part]} == {"52"}
    assert facts(spark, target)[104][4] == T(2022, 9, 9)


def test_empty_batches(spark, scratch):
    target = f"{scratch}/empty"
    assert facts(spark, target) == {}
    assert order_facts.merge_order_facts(spark, target, 1, *frames(spark, [], [], []), shop_tables(spark).products)
    assert facts(spark, target) == {}


def test_events_of_unknown_orders_wait_in_one_part(spark, scratch):
    """Ids far from all orders, invented for the test, make no part each; a row leaves when its order comes."""
    shop, users, couriers = rows()
    products = shop_tables(spark).products
    target = f"{scratch}/waiting"
    stray = [(1, order_id, "cancel_order", T(2022, 9, 9)) for order_id in (10_000, 20_000, 30_000)]
    order_facts.merge_order_facts(spark, target, 1, *frames(spark, shop, [*users, *stray], couriers), products, part_ids=100)
    assert merge.read_manifest(spark, target)["parts"].keys() == {"1", order_facts.WAITING}
    for number, order_id in enumerate((10_000, 20_000, 30_000), 2):
        order_facts.merge_order_facts(spark, target, number, *frames(spark, [(order_id, T(2022, 9, 8), [])], [], []), products)
        assert facts(spark, target)[order_id][4] == T(2022, 9, 9)
    assert merge.read_manifest(spark, target)["parts"].keys() == {"1", "100", "200", "300"}
    assert len(facts(spark, target)) == 13
