"""The seven reports on the ten-order shop, against results derived by hand."""

from __future__ import annotations

import pytest

from ledgerlens.operators.products import product_revenue_share
from ledgerlens.plans import reports
from ledgerlens.rules import DEFAULT_RULES as R
from tests.shop_fixture import dec, day, shop_tables


@pytest.fixture(scope="module")
def shop(spark):
    return shop_tables(spark)


def table(df):
    return [tuple(r) for r in df.collect()]


def test_daily_revenue(shop):
    assert table(reports.daily_revenue(shop)) == [
        (day("2022-08-25"), dec("400.00"), dec("400.00"), None),
        (day("2022-08-26"), dec("492.01"), dec("892.01"), dec("23.00")),
        (day("2022-08-31"), dec("443.00"), dec("1335.01"), dec("-9.96")),
        (day("2022-09-02"), dec("1094.02"), dec("2429.03"), dec("146.96")),
    ]


def test_daily_unit_economics(shop):
    assert table(reports.daily_unit_economics(shop)) == [
        (day("2022-08-25"), dec("400.00"), dec("400.00"), dec("400.00")),
        (day("2022-08-26"), dec("164.00"), dec("246.01"), dec("246.01")),
        (day("2022-08-27"), None, None, None),
        (day("2022-08-31"), dec("443.00"), dec("443.00"), dec("443.00")),
        (day("2022-09-02"), dec("273.51"), dec("273.51"), dec("218.80")),
    ]


def test_weekday_unit_economics(shop):
    assert table(reports.weekday_unit_economics(shop, R)) == [
        ("Wednesday", 3, dec("443.00"), dec("443.00"), dec("443.00")),
        ("Friday   ", 5, dec("317.21"), dec("396.51"), dec("226.58")),
        ("Saturday ", 6, None, None, None),
    ]


def test_running_unit_economics_skips_days_without_new_users(shop):
    assert table(reports.running_unit_economics(shop)) == [
        (day("2022-08-25"), dec("400.00"), dec("400.00"), dec("400.00")),
        (day("2022-08-26"), dec("297.34"), dec("446.01"), dec("297.34")),
        (day("2022-09-02"), dec("397.21"), dec("496.51"), dec("248.25")),
    ]


def test_new_user_revenue_share(shop):
    assert table(reports.new_user_revenue_share(shop)) == [
        (day("2022-08-25"), dec("400.00"), dec("400.00"), dec("100.00"), dec("0.00")),
        (day("2022-08-26"), dec("492.01"), dec("442.01"), dec("89.84"), dec("10.16")),
        (day("2022-08-31"), dec("443.00"), None, None, None),
        (day("2022-09-02"), dec("1094.02"), dec("604.02"), dec("55.21"), dec("44.79")),
    ]


def test_product_revenue_share(shop):
    got = table(product_revenue_share(shop.shop_orders, shop.user_actions, shop.products, R.threshold, R.other_label))
    assert got == [
        ("чай", None, None),
        ("говядина", dec("1320.00"), dec("54.34")),
        ("кофе", dec("900.00"), dec("37.05")),
        ("хлеб", dec("200.00"), dec("8.23")),
        ("ДРУГОЕ", dec("9.03"), dec("0.37")),
    ]


def test_daily_gross_profit(shop):
    got = table(reports.daily_gross_profit(shop, R))
    assert got == [
        tuple([day("2022-08-25")] + [dec(v) for v in (
            "400.00", "120290.00", "59.10", "-119949.10", "400.00", "120290.00", "59.10", "-119949.10",
            "-29987.28", "-29987.28")]),
        tuple([day("2022-08-26")] + [dec(v) for v in (
            "492.01", "120580.00", "44.89", "-120132.88", "892.01", "240870.00", "103.99", "-240081.98",
            "-24416.76", "-26914.72")]),
        tuple([day("2022-08-31")] + [dec(v) for v in (
            "443.00", None, "40.50", None, "1335.01", "240870.00", "144.49", "-240081.98",
            None, "-17983.53")]),
        tuple([day("2022-09-02")] + [dec(v) for v in (
            "1094.02", "151825.00", "145.23", "-150876.21", "2429.03", "392695.00", "289.72", "-390958.19",
            "-13790.99", "-16095.24")]),
    ]


def test_report_types(shop):
    schema = reports.daily_gross_profit(shop, R).schema
    assert [f.dataType.simpleString() for f in schema.fields] == ["date"] + ["decimal(38,2)"] * 10
