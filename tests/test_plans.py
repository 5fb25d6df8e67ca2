"""Plan shape: no Python in report plans, pruned scans, windows only over aggregated rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerlens import jobs

REPORTS = ["daily_revenue", "daily_unit_economics", "weekday_unit_economics", "running_unit_economics",
           "new_user_revenue_share", "product_revenue_share", "daily_gross_profit"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(Path(data_root) / "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns_and_push_filters(spark, folder):
    df = jobs.cancelled_orders(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(action,cancel_order)" in text and "IsNotNull(order_id)" in text
    assert "ReadSchema: struct<order_id:bigint,action:string,time:timestamp_ntz>" in text


def test_cancellation_uses_plain_anti_join(spark, folder):
    text = plan_text(jobs.daily_revenue(spark, folder))
    assert "LeftAnti" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize(
    "name", ["daily_order_count", "cancellation_rate_daily", "daily_paying_activity", "repeat_purchase_rate"]
)
def test_counting_orders_reads_no_baskets(spark, folder, name):
    assert "product_ids" not in plan_text(getattr(jobs, name)(spark, folder))


def test_unknown_products_are_counted_before_the_catalogue_is_joined(spark, folder):
    text = plan_text(jobs.unknown_product_items(spark, folder))
    assert text.index("LeftOuter") < text.index("HashAggregate") and "LeftAnti" not in text
