"""Loading with quarantine, publishing with whole replacement, and the consistency checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import checks, publish
from ledgerlens.rules import DEFAULT_RULES as R
from ledgerlens.sources import loaders, store
from ledgerlens.sources.tables import SCHEMAS
from tests.shop_fixture import shop_tables


def test_event_loader_quarantines_nulls_and_keeps_repeats(spark, scratch):
    t0 = dt.datetime(2022, 9, 1, 10, 0)
    raw = [(1, 10, "create_order", t0), (1, 10, "create_order", t0), (2, None, " cancel_order", t0),
           (None, 11, "create_order", t0), (3, 12, "create_order", None)]
    spark.createDataFrame(raw, SCHEMAS["user_actions"]).write.parquet(f"{scratch}/raw")
    result = loaders.load_user_actions(spark, f"{scratch}/raw", f"{scratch}/out")
    assert result.clean.count() == 2
    reasons = sorted(r["reason"] for r in result.quarantine.collect())
    assert reasons == ["null order_id", "null time", "null user_id"]
    # A rerun replaces the visible output whole.
    again = loaders.load_user_actions(spark, f"{scratch}/raw", f"{scratch}/out")
    assert again.clean.count() == 2
    assert store.read_current(spark, f"{scratch}/out/user_actions").count() == 2


def test_keyed_loader_collapses_copies_and_quarantines_conflicts(spark, scratch):
    t0 = dt.datetime(2022, 9, 1, 10, 0)
    raw = [(1, t0, [1, 2]), (1, t0, [1, 2]), (2, t0, [3]), (2, t0, [3, 3]), (3, t0, None), (None, t0, [1])]
    spark.createDataFrame(raw, SCHEMAS["shop_orders"]).write.parquet(f"{scratch}/raw")
    result = loaders.load_shop_orders(spark, f"{scratch}/raw", f"{scratch}/out")
    assert sorted((r["order_id"], r["product_ids"]) for r in result.clean.collect()) == [(1, [1, 2]), (3, None)]
    assert result.quarantine.count() == 3

    products = [(1, " Хлеб", Decimal("1.00")), (1, " Хлеб", Decimal("1.00")), (2, "a", None), (2, "a", Decimal("2.00"))]
    spark.createDataFrame(products, SCHEMAS["products"]).write.parquet(f"{scratch}/raw_products")
    loaded = loaders.load_products(spark, f"{scratch}/raw_products", f"{scratch}/out")
    assert [tuple(r) for r in loaded.clean.collect()] == [(1, " Хлеб", Decimal("1.00"))]


def test_publish_writes_every_report_once(spark, scratch):
    t = shop_tables(spark)
    first = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, t, f"{scratch}/pub", R).collect()}
    second = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, t, f"{scratch}/pub", R).collect()}
    assert first == second
    assert first == {"daily_revenue": 4, "daily_unit_economics": 5, "weekday_unit_economics": 3,
                     "running_unit_economics": 3, "new_user_revenue_share": 4, "product_revenue_share": 5,
                     "daily_gross_profit": 4}
    assert publish.read_published(spark, f"{scratch}/pub", "daily_revenue").count() == 4


def test_consistency_checks_pass_and_fail(spark):
    t = shop_tables(spark)
    rows = checks.run_consistency_checks(spark, t, R).collect()
    assert len(rows) == 5 and all(r["passed"] for r in rows)
    broken = t.__class__(**{**t.__dict__, "tariffs": t.tariffs.limit(0)})
    assert all(r["passed"] for r in checks.consistency_checks(broken, R).collect())


@pytest.mark.parametrize("figure, column, check", [
    ("new_user_share", "revenue", "revenue_r5_equals_r1"),
    ("gross_profit", "revenue", "revenue_r7_equals_r1"),
    ("product_share", "revenue", "products_total_equals_r1"),
    ("cost_parts", "costs", "costs_equal_breakdown"),
    ("tax_by_rate", "tax", "tax_by_rate_sums"),
])
def test_figures_that_disagree_fail_their_check_and_stop_the_run(spark, monkeypatch, figure, column, check):
    t = shop_tables(spark)
    figures = checks.report_figures(t, R)
    figures[figure] = figures[figure].withColumn(column, F.col(column) + F.lit(Decimal("0.01")))
    assert [r["check_name"] for r in checks.compare_figures(figures).collect() if not r["passed"]] == [check]
    monkeypatch.setattr(checks, "report_figures", lambda *_: figures)
    with pytest.raises(checks.ConsistencyError, match=check):
        checks.run_consistency_checks(spark, t, R)


def test_a_date_missing_on_one_side_fails_the_check(spark):
    figures = checks.report_figures(shop_tables(spark), R)
    figures["cost_parts"] = figures["cost_parts"].where(F.col("date") > dt.date(2022, 9, 1))
    assert [r["check_name"] for r in checks.compare_figures(figures).collect() if not r["passed"]] == ["costs_equal_breakdown"]


def test_courier_loader_keeps_repeats_and_quarantines_nulls(spark, scratch):
    t0 = dt.datetime(2022, 9, 1, 10, 0)
    good = [(7, 10, "accept_order", t0), (7, 10, "accept_order", t0), (8, 10, " deliver_order", t0)]
    bad = [(None, 10, "accept_order", t0), (7, None, "accept_order", t0), (7, 11, "deliver_order", None)]
    spark.createDataFrame(good + bad, SCHEMAS["courier_actions"]).write.parquet(f"{scratch}/raw")
    result = loaders.load_courier_actions(spark, f"{scratch}/raw", f"{scratch}/out")
    assert sorted(tuple(r) for r in result.clean.collect()) == sorted(good)
    assert sorted(r["reason"] for r in result.quarantine.collect()) == ["null courier_id", "null order_id", "null time"]
