"""Reports are refreshed together, with a log of what changed, or not at all."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import orders as order_ops
from ledgerlens.plans import checks, publish, refresh
from tests.shop_fixture import rows, shop_tables

T = dt.datetime


def published(spark, output):
    return {name: sorted(map(str, refresh.read_report(spark, output, name).collect())) for name in publish.REPORT_NAMES}


def test_refresh(spark, scratch, monkeypatch):
    """The second delivery brings September and a late cancellation of order 101, the only one of its day."""
    shop, users, couriers = rows()
    first = shop_tables(spark, shop[:5], users[:6], couriers[:9])
    whole = shop_tables(spark, shop, [*users, (1, 101, "cancel_order", T(2022, 9, 3))], couriers)
    output = f"{scratch}/reports"
    assert refresh.read_log(spark, output).count() == 0
    assert refresh.refresh_reports(spark, first, output, 1)
    before = published(spark, output)

    with monkeypatch.context() as patch:
        patch.setattr(checks, "compare_figures", lambda figures: spark.createDataFrame([("made up", False, "")], "check_name string, passed boolean, detail string"))
        with pytest.raises(checks.ConsistencyError):
            refresh.refresh_reports(spark, whole, output, 2)
    assert published(spark, output) == before

    assert refresh.refresh_reports(spark, whole, output, 2)
    assert not refresh.refresh_reports(spark, first, output, 2)
    after = published(spark, output)
    assert after == {name: sorted(map(str, plan().collect())) for name, plan in publish.report_plans(whole).items()}
    log = {(r["delivery"], r["report"]): tuple(r)[2:] for r in refresh.read_log(spark, output).collect()}
    assert len(log) == 14 and all(log[1, name] == (len(before[name]), len(before[name]), 0, 0) for name in before)
    # 25 August goes, 26 August has a new running total, 31 August too, 2 September is new.
    assert log[2, "daily_revenue"] == (3, 1, 1, 2)


def test_changes_count_null_as_equal(spark):
    """Made-up rows: one key is NULL, one value stays NULL, one becomes NULL."""
    old = spark.createDataFrame([(None, 1), (1, None), (2, 2), (3, 3)], "k int, v int")
    new = spark.createDataFrame([(None, 1), (1, None), (2, None), (4, 4)], "k int, v int")
    assert tuple(refresh.count_changes(old, new, "k").first()) == (4, 1, 1, 1)


def test_steps_of_several_reports_are_computed_once(spark, scratch):
    """While reports are written, each is built on kept results; revenue does not read baskets again."""
    t = shop_tables(spark)
    plans = publish.report_plans(t)

    def kept(name):
        return "InMemoryTableScan" in plans[name]()._jdf.queryExecution().executedPlan().toString()

    mine = order_ops.cancelled_order_ids(t.user_actions).persist()
    with publish.shared_steps(t):
        assert all(kept(name) for name in publish.REPORT_NAMES)
        for name in ("daily_revenue", "product_revenue_share"):
            inputs = plans[name]()._jdf.queryExecution().withCachedData().collectLeaves()
            assert not any("product_ids" in inputs.apply(i).output().toString() for i in range(inputs.size()))
    assert mine.storageLevel.useDisk
    mine.unpersist()
    assert not any(kept(name) for name in publish.REPORT_NAMES)
