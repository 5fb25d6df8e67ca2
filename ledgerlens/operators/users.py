"""Users: activity, paying activity, first days and what users spend.

Skew: one corporate account places a few percent of all orders.  Every
aggregate keyed by user is a hash aggregate with a map-side partial step, so
the hot user is combined inside each map task before the shuffle and reaches
its reducer as one row per task, never as one row per event.
Distinct counts per period expand to (period, user) partial aggregates first,
which spreads a hot period over many reducers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day, iso_weekday
from ledgerlens.functions.money import MONEY, rounded_pct
from ledgerlens.operators.orders import (
    cancelled_order_ids,
    kept_orders,
    order_values,
)


def _on_or_after(c: Column, since: dt.date | None) -> Column:
    return F.lit(True) if since is None else c >= F.lit(since)


def active_users(user_actions: DataFrame, key: Column, name: str, since: dt.date | None = None) -> DataFrame:
    """Distinct acting users per period ``key`` (any action, NULL order ids included)."""
    return (
        user_actions.where(_on_or_after(day("time"), since))
        .groupBy(key.alias(name))
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )


def daily_active_users(user_actions: DataFrame) -> DataFrame:
    return active_users(user_actions, day("time"), "date")


def weekday_active_users(user_actions: DataFrame, since: dt.date) -> DataFrame:
    return active_users(user_actions, iso_weekday(day("time")), "weekday_number", since)


def approx_daily_active_users(user_actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day; sketches merge map-side."""
    return user_actions.groupBy(day("time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("unique_users_estimate")
    )


def paying_pairs(shop_orders: DataFrame, user_actions: DataFrame, since: dt.date | None = None) -> DataFrame:
    """date, order_id, user_id: each kept order with every user action naming it.

    Dated by the order's creation date.  A repeated action repeats the pair; an
    order without actions has none.  ``since`` limits creation dates only; the
    cancellation test stays unlimited.
    """
    orders = kept_orders(shop_orders, user_actions, ("creation_time",)).select(
        "order_id", day("creation_time").alias("date")
    )
    actions = user_actions.where(F.col("order_id").isNotNull()).select("order_id", "user_id")
    pairs = orders.join(actions, "order_id")
    return pairs if since is None else pairs.where(F.col("date") >= F.lit(since))


def paying_activity(pairs: DataFrame, key: Column, name: str) -> DataFrame:
    """number_of_orders (pairs) and paying_users (distinct users) per period ``key``."""
    return pairs.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.count_distinct("user_id").alias("paying_users"),
    )


def daily_paying_activity(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    return paying_activity(paying_pairs(shop_orders, user_actions), F.col("date"), "date")


def weekday_paying_activity(shop_orders: DataFrame, user_actions: DataFrame, since: dt.date) -> DataFrame:
    return paying_activity(
        paying_pairs(shop_orders, user_actions, since), iso_weekday("date"), "weekday_number"
    )


def approx_daily_paying_users(shop_orders: DataFrame, user_actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        paying_pairs(shop_orders, user_actions)
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("paying_users_estimate"))
    )


def first_activity(user_actions: DataFrame) -> DataFrame:
    """user_id, first_date: date of each user's earliest action of any kind."""
    return user_actions.groupBy("user_id").agg(day(F.min("time")).alias("first_date"))


def new_users(user_actions: DataFrame) -> DataFrame:
    """date, new_users: users first seen on each date."""
    return (
        first_activity(user_actions)
        .groupBy(F.col("first_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def paid_actions(user_actions: DataFrame) -> DataFrame:
    """User actions whose non-null order_id is never cancelled (shop_orders not consulted)."""
    return user_actions.where(F.col("order_id").isNotNull()).join(
        cancelled_order_ids(user_actions), "order_id", "left_anti"
    )


def first_paid_activity(user_actions: DataFrame) -> DataFrame:
    """user_id, first_paid_date: earliest date of a user's actions on kept orders."""
    return paid_actions(user_actions).groupBy("user_id").agg(
        day(F.min("time")).alias("first_paid_date")
    )


def new_paying_users(user_actions: DataFrame) -> DataFrame:
    return (
        first_paid_activity(user_actions)
        .groupBy(F.col("first_paid_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_paying_users"))
    )


def user_daily_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """user_id, date, revenue_per_day: value of kept orders per user and action date.

    Every action row on a kept, non-empty order contributes the order's value,
    so a repeated action contributes twice.
    """
    return (
        paid_actions(user_actions)
        .select("order_id", "user_id", day("time").alias("date"))
        .join(order_values(shop_orders, products), "order_id")
        .groupBy("user_id", "date")
        .agg(F.sum("order_value").cast(MONEY).alias("revenue_per_day"))
    )


def first_day_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """user_id, date, revenue_per_day on the user's first day of activity."""
    firsts = first_activity(user_actions).withColumnRenamed("first_date", "date")
    return user_daily_revenue(shop_orders, user_actions, products).join(firsts, ["user_id", "date"])


def new_users_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """date, new_users_revenue: first-day spending per date (action dates)."""
    return (
        first_day_revenue(shop_orders, user_actions, products)
        .groupBy("date")
        .agg(F.sum("revenue_per_day").cast(MONEY).alias("new_users_revenue"))
    )


def cohort_daily_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """cohort_date, date, days_since, revenue, paying_users per first-day cohort and activity day."""
    return (
        user_daily_revenue(shop_orders, user_actions, products)
        .join(first_activity(user_actions).withColumnRenamed("first_date", "cohort_date"), "user_id")
        .groupBy("cohort_date", "date")
        .agg(
            F.sum("revenue_per_day").cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("paying_users"),
        )
        .select(
            "cohort_date",
            "date",
            F.datediff("date", "cohort_date").cast("int").alias("days_since"),
            "revenue",
            "paying_users",
        )
    )


def user_revenue_summary(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: first_date, first_paid_date, kept_orders, lifetime_revenue (each order once)."""
    user_orders = (
        user_actions.where(F.col("order_id").isNotNull())
        .select("user_id", "order_id")
        .distinct()
        .join(kept_orders(shop_orders, user_actions, ("creation_time",)).select("order_id"), "order_id")
        .join(order_values(shop_orders, products), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("kept_orders"),
            F.sum("order_value").cast(MONEY).alias("lifetime_revenue"),
        )
    )
    return (
        first_activity(user_actions)
        .join(first_paid_activity(user_actions), "user_id", "left")
        .join(user_orders, "user_id", "left")
        .select(
            "user_id",
            "first_date",
            "first_paid_date",
            F.coalesce("kept_orders", F.lit(0).cast("long")).alias("kept_orders"),
            "lifetime_revenue",
        )
    )


def top_users_by_revenue(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, k: int = 100
) -> DataFrame:
    """rank, user_id, lifetime_revenue of the ``k`` highest-spending users (ties: lower id first).

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition move; the rank window then runs over ``k`` rows.
    """
    top = (
        user_revenue_summary(shop_orders, user_actions, products)
        .where(F.col("lifetime_revenue").isNotNull())
        .select("user_id", "lifetime_revenue")
        .orderBy(F.desc("lifetime_revenue"), F.asc("user_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("lifetime_revenue"), F.asc("user_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "lifetime_revenue"
    )


#: Parts that the orders of one user are dealt out over where they meet the user's first order.
ORDER_PARTS = 16


def user_order_times(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """user_id, order_id, ordered_at: each kept order once per user whose actions name it."""
    owners = user_actions.where(F.col("order_id").isNotNull()).select("user_id", "order_id").distinct()
    orders = kept_orders(shop_orders, user_actions, ("creation_time",)).withColumnRenamed("creation_time", "ordered_at")
    return owners.join(orders, "order_id")


def repeat_purchase_rate(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """cohort_date, users, buyers, repeat_7d, repeat_30d, repeat_7d_share, repeat_30d_share.

    Cohorts are users' first-activity dates.  ``buyers`` have at least one kept
    order; ``repeat_Nd`` counts buyers whose second kept order (by creation
    time; two orders at the first time count as first and second) was created
    at most N days after their first.  Shares are percentages of ``buyers``.

    The second order comes from two hash aggregates around one join, not from a
    per-user window, which would sort a hot account's orders in one task.  The join
    deals each user's orders out over ``ORDER_PARTS`` parts, and both aggregates
    combine rows before they are shuffled.
    """
    uo = user_order_times(shop_orders, user_actions)
    firsts = uo.groupBy("user_id").agg(F.min("ordered_at").alias("first_at"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(ORDER_PARTS - 1))).alias("part")
    seconds = (
        uo.withColumn("part", F.pmod(F.hash("order_id"), F.lit(ORDER_PARTS)))
        .join(firsts.select("user_id", "first_at", parts), ["user_id", "part"])
        .groupBy("user_id", "first_at")
        .agg(
            F.count(F.when(F.col("ordered_at") == F.col("first_at"), 1)).alias("at_first"),
            F.min(F.when(F.col("ordered_at") > F.col("first_at"), F.col("ordered_at"))).alias("next_at"),
        )
        .select(
            "user_id",
            "first_at",
            F.when(F.col("at_first") >= 2, F.col("first_at")).otherwise(F.col("next_at")).alias("second_at"),
        )
    )

    def within(days: int) -> Column:
        return F.col("second_at") <= F.col("first_at") + F.expr(f"INTERVAL {days} DAYS")

    per_user = first_activity(user_actions).join(seconds, "user_id", "left")
    return (
        per_user.groupBy(F.col("first_date").alias("cohort_date"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("first_at").alias("buyers"),
            F.count(F.when(within(7), 1)).alias("repeat_7d"),
            F.count(F.when(within(30), 1)).alias("repeat_30d"),
        )
        .withColumn("repeat_7d_share", rounded_pct("repeat_7d", "buyers"))
        .withColumn("repeat_30d_share", rounded_pct("repeat_30d", "buyers"))
    )


__all__ = [
    "active_users",
    "approx_daily_active_users",
    "approx_daily_paying_users",
    "cohort_daily_revenue",
    "daily_active_users",
    "daily_paying_activity",
    "first_activity",
    "first_day_revenue",
    "first_paid_activity",
    "new_paying_users",
    "new_users",
    "new_users_revenue",
    "paid_actions",
    "paying_activity",
    "paying_pairs",
    "repeat_purchase_rate",
    "top_users_by_revenue",
    "user_daily_revenue",
    "user_order_times",
    "user_revenue_summary",
    "weekday_active_users",
    "weekday_paying_activity",
]
