"""One change to the ten-order shop per rule that is easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.products import product_revenue_share
from ledgerlens.plans import reports
from ledgerlens.rules import DEFAULT_RULES as R
from tests.shop_fixture import ORDERS, PRODUCTS, dec, day, rows, shop_tables


def as_dict(df, key="date"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_cancel_row_without_order_id_cancels_nothing(spark):
    shop, users, couriers = rows()
    users = users + [(9, None, "cancel_order", dt.datetime(2022, 8, 25, 11, 0))]
    base = reports.daily_revenue(shop_tables(spark)).collect()
    assert reports.daily_revenue(shop_tables(spark, users=users)).collect() == base


def test_cancel_variants_in_case_or_blanks_are_not_cancellations(spark):
    shop, users, couriers = rows()
    users = users + [(1, 101, " cancel_order", dt.datetime(2022, 8, 25, 11, 0)),
                     (1, 101, "CANCEL_ORDER", dt.datetime(2022, 8, 25, 11, 0))]
    got = as_dict(reports.daily_revenue(shop_tables(spark, users=users)))
    assert got[day("2022-08-25")]["revenue"] == dec("400.00")


def test_zero_previous_revenue_gives_null_change(spark):
    products = PRODUCTS + [(7, "подарок", Decimal("0.00"))]
    orders = [(101, ORDERS[0][1], [7], 1, 7)] + ORDERS[1:]
    shop, users, couriers = rows(orders)
    got = as_dict(reports.daily_revenue(shop_tables(spark, shop, users, couriers, products=products)))
    assert got[day("2022-08-25")]["revenue"] == dec("0.00")
    assert got[day("2022-08-26")]["revenue_change"] is None


def test_duplicated_create_counts_its_order_twice_where_pairs_are_counted(spark):
    shop, users, couriers = rows()
    users = users + [users[0]]
    t = shop_tables(spark, shop, users, couriers)
    assert as_dict(reports.daily_unit_economics(t))[day("2022-08-25")]["aov"] == dec("200.00")
    share = as_dict(reports.new_user_revenue_share(t))[day("2022-08-25")]
    assert share["new_users_revenue_share"] == dec("200.00")
    assert share["old_users_revenue_share"] == dec("-100.00")
    base = reports.running_unit_economics(shop_tables(spark)).collect()
    assert reports.running_unit_economics(t).collect() == base


def test_first_day_follows_action_time_not_creation_time(spark):
    shop, users, couriers = rows()
    users = [(1, 101, "create_order", dt.datetime(2022, 8, 24, 10, 0))] + users[1:]
    got = as_dict(reports.new_user_revenue_share(shop_tables(spark, shop, users, couriers)))
    assert got[day("2022-08-25")]["revenue"] == dec("400.00")
    assert got[day("2022-08-25")]["new_users_revenue"] is None


def test_threshold_tests_each_rounded_share(spark):
    products = [(1, "a", Decimal("4.95")), (2, "b", Decimal("4.94")), (3, "c", Decimal("990.11"))]
    orders = [(1, dt.datetime(2022, 9, 1, 10), [1], 1, 1), (2, dt.datetime(2022, 9, 1, 11), [2], 1, 1),
              (3, dt.datetime(2022, 9, 1, 12), [3], 1, 1)]
    shop, users, couriers = rows(orders, {})
    t = shop_tables(spark, shop, users, couriers, products=products)
    got = {r["product_name"]: r["share_in_revenue"] for r in
           product_revenue_share(t.shop_orders, t.user_actions, t.products, R.threshold, R.other_label).collect()}
    assert got == {"c": dec("99.01"), "a": dec("0.50"), "ДРУГОЕ": dec("0.49")}


def test_month_without_tariff_still_pays_deliveries(spark):
    moved = [(o, c.replace(month=10) if c.month == 9 else c, b, u, k) for o, c, b, u, k in ORDERS]
    shop, users, couriers = rows(moved)
    got = as_dict(reports.daily_gross_profit(shop_tables(spark, shop, users, couriers), R))
    assert got[day("2022-10-02")]["costs"] == dec("750.00")


def test_cancel_after_delivery_removes_assembly_only(spark):
    shop, users, couriers = rows()
    users = users + [(5, 110, "cancel_order", dt.datetime(2022, 9, 2, 15, 0))]
    got = as_dict(reports.daily_gross_profit(shop_tables(spark, shop, users, couriers), R))
    assert got[day("2022-09-02")]["costs"] == dec("151710.00")


def test_four_deliveries_earn_no_bonus(spark):
    shop, users, couriers = rows()
    couriers = [c for c in couriers if not (c[1] == 110 and c[2] == "deliver_order")]
    got = as_dict(reports.daily_gross_profit(shop_tables(spark, shop, users, couriers), R))
    assert got[day("2022-09-02")]["costs"] == dec("151175.00")


def test_empty_input_keeps_schemas(spark):
    t = shop_tables(spark, shop=[], users=[], couriers=[])
    for build in (reports.daily_revenue, reports.daily_unit_economics, reports.running_unit_economics,
                  reports.new_user_revenue_share):
        df = build(t)
        assert df.collect() == []
    gp = reports.daily_gross_profit(t, R)
    assert gp.collect() == [] and len(gp.columns) == 11


def test_courier_pay_reconciles_with_daily_costs(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators import costs as cost_ops

    t = shop_tables(spark)
    pay = cost_ops.courier_daily_pay(t.courier_actions, t.tariffs, R.delivery_fee, R.min_deliveries)
    per_day = {r["date"]: (r["d"], r["b"]) for r in
               pay.groupBy("date").agg(F.sum("delivery_pay").alias("d"), F.sum("bonus").alias("b")).collect()}
    costs = cost_ops.daily_cost_breakdown(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee,
                                          R.min_deliveries).where("deliveries > 0")
    assert per_day == {r["date"]: (r["delivery_costs"], r["bonus_costs"]) for r in costs.collect()}
    assert per_day[day("2022-09-02")] == (dec("750.00"), dec("500.00"))
