"""The partitions of orders grow in number with the input, not in size."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import orders as order_ops
from ledgerlens.operators import profit, settlement


@pytest.fixture
def many_orders(spark, scratch, monkeypatch):
    """20,000 orders of one or two units, invented for the test, each sent twice."""
    ids = spark.range(20_000).withColumnRenamed("id", "order_id")
    basket = F.when(F.col("order_id") % 2 == 0, F.array(F.lit(1), F.lit(1))).otherwise(F.array(F.lit(1)))
    orders = ids.select("order_id", F.expr("timestamp_ntz'2022-09-01 10:00:00'").alias("creation_time"), basket.cast("array<long>").alias("product_ids"))
    orders.union(orders).write.parquet(f"{scratch}/shop orders")
    monkeypatch.setattr(order_ops, "PARTITION_BYTES", 2_000)
    return spark.read.parquet(f"{scratch}/shop orders")


def test_order_values_use_more_tasks_for_more_input(spark, many_orders):
    products = spark.createDataFrame([(1, 10)], "product_id long, price int")
    values = order_ops.order_values(many_orders, products)
    assert values.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert values.agg(F.count("*"), F.sum("order_value")).first()[:] == (20_000, 300_000)


def test_unit_shares_use_more_tasks_for_more_input(spark, many_orders):
    actions = spark.createDataFrame([], "user_id long, order_id long, action string, time timestamp_ntz")
    # The hint stands for a catalogue too large to broadcast, which takes orders apart.
    priced = spark.createDataFrame([(1,)], "product_id long").hint("merge")
    shares = profit.unit_shares(many_orders, actions, priced)
    assert shares.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert shares.agg(F.sum("units"), F.sum("share"), F.sum("order")).first()[:] == (30_000, 20_000, 20_000)


def test_basket_sums_use_more_tasks_for_more_input(spark, many_orders):
    # The hint stands for a catalogue too large to broadcast, which takes orders apart.
    amounts = spark.createDataFrame([(1, 10)], "product_id long, price int").hint("merge")
    sums = settlement.basket_sums(many_orders.distinct(), amounts)
    assert sums.rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    assert sums.agg(F.count("*"), F.sum("price")).first()[:] == (20_000, 300_000)


def test_orders_meet_cancellations_without_being_dealt_out_again(spark, scratch, many_orders):
    """More shuffle partitions than the input asks for, as in a session with default settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders = session.read.parquet(f"{scratch}/shop orders")
    actions = session.createDataFrame([], "user_id long, order_id long, action string, time timestamp_ntz")
    actions = actions.union(session.sql("select 1L, id, 'cancel_order', timestamp_ntz'2022-09-01 11:00:00' from range(10)"))
    kept = order_ops.kept_orders(orders, actions)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(order_id") == 2
    assert kept.count() == 19_990


NAMES = [
    "order_value_quantiles",
    "unknown_product_items",
    "cohort_daily_revenue",
    "first_day_revenue",
    "new_user_revenue_share",
    "new_users_revenue",
    "user_daily_revenue",
    "order_contribution",
    "customer_scores",
    "user_revenue_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_jobs_over_units_size_their_partitions_by_the_input(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(order_ops, "PARTITION_BYTES", 500)
    plan = getattr(jobs, name)(spark, str(Path(data_root) / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan
