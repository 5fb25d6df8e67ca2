"""Delivery service times from the courier log.

An order's delivery time is the whole seconds from its first acceptance to its
first delivery.  Orders without both events, or whose first delivery precedes
their first acceptance, have no delivery time.  Cancelled orders that were
still delivered keep theirs: the courier did the work.

The per-order step is one hash aggregate on ``order_id`` (copies of an event
collapse in its map-side partial aggregation).  Day-level percentiles use the
exact ``percentile_disc`` aggregate, whose buffer is a map from distinct value
to count: durations are whole seconds, so a day's buffer is bounded by the
longest delivery, not by the day's row count, and it merges partially before
the shuffle even when one day holds a third of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import rounded_ratio
from ledgerlens.operators.orders import ACCEPT, DELIVER


def order_delivery_seconds(courier_actions: DataFrame) -> DataFrame:
    """order_id, date (of delivery), seconds from first acceptance to first delivery."""
    per_order = courier_actions.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == ACCEPT, F.col("time"))).alias("accepted_at"),
        F.min(F.when(F.col("action") == DELIVER, F.col("time"))).alias("delivered_at"),
    )
    return per_order.where(
        F.col("accepted_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & (F.col("delivered_at") >= F.col("accepted_at"))
    ).select(
        "order_id",
        day("delivered_at").alias("date"),
        F.timestamp_diff("SECOND", F.col("accepted_at"), F.col("delivered_at")).alias("seconds"),
    )


def _minutes(seconds) -> F.Column:
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(10,2)")


def delivery_durations(courier_actions: DataFrame) -> DataFrame:
    """date, deliveries, median_minutes, p90_minutes per delivery day.

    Percentiles are nearest-rank (the first duration whose cumulative share
    reaches the level), so each is a real order's duration.
    """
    per_day = order_delivery_seconds(courier_actions).groupBy("date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds)").alias("p90_seconds"),
    )
    return per_day.select(
        "date",
        "deliveries",
        _minutes(F.col("median_seconds")).alias("median_minutes"),
        _minutes(F.col("p90_seconds")).alias("p90_minutes"),
    )


def courier_utilisation(courier_actions: DataFrame) -> DataFrame:
    """date, courier_id, deliveries, active_hours, deliveries_per_hour per courier-day with a delivery.

    ``deliveries`` counts distinct delivered orders, so copies of an event count
    once.  ``active_hours`` spans the courier's first acceptance to last
    delivery that day; it is NULL when no acceptance that day precedes the last
    delivery (an order accepted the evening before), and
    ``deliveries_per_hour`` is NULL when the span is NULL or under a second.
    Both are rounded half up to 0.01 with exact decimal arithmetic, so no
    intermediate rounding can shift the last digit.  The (courier, day)
    aggregate merges map-side, so a hot in-house courier account stays cheap.
    """
    per_day = courier_actions.groupBy(day("time").alias("date"), "courier_id").agg(
        F.countDistinct(F.when(F.col("action") == DELIVER, F.col("order_id"))).alias("deliveries"),
        F.min(F.when(F.col("action") == ACCEPT, F.col("time"))).alias("first_accept"),
        F.max(F.when(F.col("action") == DELIVER, F.col("time"))).alias("last_delivery"),
    )
    seconds = F.when(
        F.col("first_accept") <= F.col("last_delivery"),
        F.timestamp_diff("SECOND", F.col("first_accept"), F.col("last_delivery")),
    )
    hours = rounded_ratio(seconds, F.lit(3600)).cast("decimal(12,2)")
    per_hour = F.when(seconds > 0, rounded_ratio(F.col("deliveries") * F.lit(3600), seconds)).cast("decimal(12,2)")
    return per_day.where(F.col("deliveries") > 0).select(
        "date",
        "courier_id",
        "deliveries",
        hours.alias("active_hours"),
        per_hour.alias("deliveries_per_hour"),
    )
