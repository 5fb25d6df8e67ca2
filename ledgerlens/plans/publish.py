"""Publishing the seven finance reports as tables for dashboards.

Each report is written to ``<output>/<report>`` as a new committed version
(see :mod:`ledgerlens.sources.store`), so a rerun, or a rerun after a stop
part-way, leaves each report readable as exactly one complete copy.  Row
counts are read back from what was committed, not from the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.operators import costs as cost_ops
from ledgerlens.operators import orders as order_ops
from ledgerlens.operators import products as product_ops
from ledgerlens.operators import tax as tax_ops
from ledgerlens.operators import users as user_ops
from ledgerlens.plans import reports
from ledgerlens.rules import DEFAULT_RULES, Rules
from ledgerlens.sources import store
from ledgerlens.sources.tables import ShopTables

REPORT_NAMES = (
    "daily_revenue",
    "daily_unit_economics",
    "weekday_unit_economics",
    "running_unit_economics",
    "new_user_revenue_share",
    "product_revenue_share",
    "daily_gross_profit",
)

COUNTS_SCHEMA = StructType([StructField("report", StringType()), StructField("row_count", LongType())])


def report_plans(t: ShopTables, rules: Rules = DEFAULT_RULES) -> dict[str, Callable[[], DataFrame]]:
    """Report name -> builder of its DataFrame."""
    return {
        "daily_revenue": lambda: reports.daily_revenue(t),
        "daily_unit_economics": lambda: reports.daily_unit_economics(t),
        "weekday_unit_economics": lambda: reports.weekday_unit_economics(t, rules),
        "running_unit_economics": lambda: reports.running_unit_economics(t),
        "new_user_revenue_share": lambda: reports.new_user_revenue_share(t),
        "product_revenue_share": lambda: product_ops.product_revenue_share(
            t.shop_orders, t.user_actions, t.products, rules.threshold, rules.other_label
        ),
        "daily_gross_profit": lambda: reports.daily_gross_profit(t, rules),
    }


@contextmanager
def shared_steps(t: ShopTables, rules: Rules = DEFAULT_RULES) -> Iterator[None]:
    """Compute what several reports over ``t`` start from only once while the block runs.

    Spark takes a persisted result wherever a report's plan holds the same step.  Results
    are kept on the executors' disks, so they take no memory from the reports.
    """
    steps = [
        order_ops.cancelled_order_ids(t.user_actions),
        order_ops.kept_orders(t.shop_orders, t.user_actions, ("creation_time",)),
        order_ops.daily_product_units(t.shop_orders, t.user_actions),
        order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products),
        user_ops.paying_pairs(t.shop_orders, t.user_actions),
        user_ops.first_activity(t.user_actions),
        tax_ops.daily_revenue_and_tax(t.shop_orders, t.user_actions, t.products, t.vat_rates, rules.default_vat),
        cost_ops.daily_costs(t.courier_actions, t.user_actions, t.tariffs, rules.delivery_fee, rules.min_deliveries),
    ]
    # What the caller has persisted stays so.
    steps = [step for step in steps if step.storageLevel == StorageLevel.NONE]
    for step in steps:
        step.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for step in reversed(steps):
            step.unpersist()


def publish_reports(spark: SparkSession, t: ShopTables, output: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write every report under ``output`` and return (report, row_count) read back from the written tables."""
    plans = report_plans(t, rules)
    counts = []
    with shared_steps(t, rules):
        for name in REPORT_NAMES:
            table = f"{output.rstrip('/')}/{name}"
            # Adaptive execution coalesces the small day-level outputs into few files.
            store.write_version(plans[name](), table)
            written = store.read_current(spark, table)
            counts.append(written.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_published(spark: SparkSession, output: str, report: str) -> DataFrame | None:
    """The committed copy of one published report."""
    return store.read_current(spark, f"{output.rstrip('/')}/{report}")
