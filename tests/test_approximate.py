"""Approximate queries against brute-force exact answers on the test tables."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from ledgerlens import jobs
from ledgerlens.operators import orders as order_ops


@pytest.fixture(scope="module")
def folder(data_root):
    return str(Path(data_root) / "sf0.01")


def test_approx_daily_active_users_within_five_percent(spark, folder):
    exact = {r["date"]: r["unique_users"] for r in jobs.daily_active_users(spark, folder).collect()}
    approx = {r["date"]: r["unique_users_estimate"] for r in jobs.approx_daily_active_users(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_daily_paying_users_within_five_percent(spark, folder):
    exact = {r["date"]: r["paying_users"] for r in jobs.daily_paying_activity(spark, folder).collect()}
    approx = {r["date"]: r["paying_users_estimate"] for r in jobs.approx_daily_paying_users(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_order_value_quantiles_follow_the_rank_rule(spark, folder):
    t = jobs.tables(spark, folder)
    values = (
        order_ops.kept_orders(t.shop_orders, t.user_actions)
        .selectExpr("order_id", "to_date(creation_time) AS date")
        .join(order_ops.order_values(t.shop_orders, t.products), "order_id")
        .where("order_value IS NOT NULL")
    )
    by_day = {}
    for r in values.collect():
        by_day.setdefault(r["date"], []).append(r["order_value"])
    got = {r["date"]: r for r in jobs.order_value_quantiles(spark, folder).collect()}
    assert got.keys() == by_day.keys()
    for d, vals in by_day.items():
        vals.sort()
        n = len(vals)
        assert got[d]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[d][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
