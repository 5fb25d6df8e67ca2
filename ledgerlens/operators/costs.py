"""Courier and store costs per day.

Cost rules: a fixed daily charge for each day with any courier activity, pay
per delivery, an assembly charge per accepted order that is never cancelled,
and a daily bonus for each courier reaching a delivery count.  Rates other than
the delivery fee come from the ``tariffs`` table by calendar month number (any
year); a month without a row costs nothing for those parts.

Delivery, fixed and bonus figures come from one (date, courier) aggregate of
the courier log, the largest table, so it is scanned and shuffled once for all
three; the hot in-house courier account collapses map-side in that aggregate.
Tariffs hold one row per month number and never grow, so the planner's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``) ships them to
every task; no hint forces it, so an unexpectedly large tariff table falls back
to a sort-merge join instead of an oversized broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY, zero_money
from ledgerlens.operators.orders import ACCEPT, DELIVER, exclude_cancelled


def month_tariffs(tariffs: DataFrame) -> DataFrame:
    """Tariff rows keyed by ``month``, pruned to the rate columns."""
    return tariffs.select("month", "fixed_per_day", "assembly_per_order", "bonus_per_courier")


def with_tariffs(df: DataFrame, tariffs: DataFrame, date_col: str = "date") -> DataFrame:
    """Left-join the tariff row of each date's month number."""
    t = month_tariffs(tariffs)
    return df.join(t, F.month(F.col(date_col)) == t["month"], "left").drop("month")


def courier_day_totals(courier_actions: DataFrame, min_deliveries: int) -> DataFrame:
    """date, courier_id, accepted, delivered, bonus: one row per courier and active day."""
    return (
        courier_actions.groupBy(day("time").alias("date"), "courier_id")
        .agg(
            F.count(F.when(F.col("action") == ACCEPT, 1)).alias("accepted"),
            F.count(F.when(F.col("action") == DELIVER, 1)).alias("delivered"),
        )
        .withColumn("bonus", F.col("delivered") >= F.lit(min_deliveries))
    )


def courier_daily_load(courier_actions: DataFrame, min_deliveries: int) -> DataFrame:
    return courier_day_totals(courier_actions, min_deliveries)


def fixed_costs(courier_actions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """date, fixed_costs for every date with any courier action; NULL for months without a tariff."""
    dates = courier_actions.select(day("time").alias("date")).distinct()
    return with_tariffs(dates, tariffs).select("date", F.col("fixed_per_day").alias("fixed_costs"))


def delivery_costs(courier_actions: DataFrame, delivery_fee: Decimal) -> DataFrame:
    """date, delivery_costs = fee x deliver_order rows (cancelled orders included)."""
    return (
        courier_actions.where(F.col("action") == DELIVER)
        .groupBy(day("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .select("date", (F.col("deliveries") * F.lit(delivery_fee)).cast(MONEY).alias("delivery_costs"))
    )


def kept_acceptances(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """date, accepted: accept_order rows of never-cancelled orders per acceptance date."""
    accepts = courier_actions.where(F.col("action") == ACCEPT).select("order_id", day("time").alias("date"))
    return (
        exclude_cancelled(accepts, user_actions)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("accepted"))
    )


def assembly_costs(courier_actions: DataFrame, user_actions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """date, assembly_costs = kept acceptances x the month's assembly rate."""
    return with_tariffs(kept_acceptances(courier_actions, user_actions), tariffs).select(
        "date", (F.col("accepted") * F.col("assembly_per_order")).cast(MONEY).alias("assembly_costs")
    )


def bonus_courier_days(courier_actions: DataFrame, min_deliveries: int) -> DataFrame:
    """date, courier_id, orders_count for courier-days reaching ``min_deliveries``."""
    return (
        courier_actions.where(F.col("action") == DELIVER)
        .groupBy(day("time").alias("date"), "courier_id")
        .agg(F.count(F.lit(1)).alias("orders_count"))
        .where(F.col("orders_count") >= F.lit(min_deliveries))
    )


def bonus_costs(courier_actions: DataFrame, tariffs: DataFrame, min_deliveries: int) -> DataFrame:
    """date, bonus_costs = qualifying couriers x the month's bonus."""
    per_day = (
        bonus_courier_days(courier_actions, min_deliveries)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("bonus_couriers"))
    )
    return with_tariffs(per_day, tariffs).select(
        "date", (F.col("bonus_couriers") * F.col("bonus_per_courier")).cast(MONEY).alias("bonus_costs")
    )


def courier_bonus_totals(courier_actions: DataFrame, tariffs: DataFrame, min_deliveries: int) -> DataFrame:
    """courier_id, bonus_days, bonus_amount, deliveries_on_bonus_days over the whole log."""
    return (
        with_tariffs(bonus_courier_days(courier_actions, min_deliveries), tariffs)
        .groupBy("courier_id")
        .agg(
            F.count(F.lit(1)).alias("bonus_days"),
            F.sum(F.coalesce("bonus_per_courier", zero_money())).cast(MONEY).alias("bonus_amount"),
            F.sum("orders_count").cast("long").alias("deliveries_on_bonus_days"),
        )
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c).cast(MONEY), zero_money())


def daily_cost_breakdown(
    courier_actions: DataFrame,
    user_actions: DataFrame,
    tariffs: DataFrame,
    delivery_fee: Decimal,
    min_deliveries: int,
) -> DataFrame:
    """date, fixed/delivery/assembly/bonus costs, costs, deliveries, bonus_couriers.

    One row per date with any courier action; missing parts count as zero.
    """
    days = (
        courier_day_totals(courier_actions, min_deliveries)
        .groupBy("date")
        .agg(
            F.sum("delivered").cast("long").alias("deliveries"),
            F.count(F.when(F.col("bonus"), 1)).alias("bonus_couriers"),
        )
    )
    parts = (
        with_tariffs(days.join(kept_acceptances(courier_actions, user_actions), "date", "left"), tariffs)
        .select(
            "date",
            _zero("fixed_per_day").alias("fixed_costs"),
            (F.col("deliveries") * F.lit(delivery_fee)).cast(MONEY).alias("delivery_costs"),
            F.coalesce((F.col("accepted") * F.col("assembly_per_order")).cast(MONEY), zero_money()).alias(
                "assembly_costs"
            ),
            F.coalesce((F.col("bonus_couriers") * F.col("bonus_per_courier")).cast(MONEY), zero_money()).alias(
                "bonus_costs"
            ),
            "deliveries",
            "bonus_couriers",
        )
    )
    costs = (
        F.col("fixed_costs") + F.col("delivery_costs") + F.col("assembly_costs") + F.col("bonus_costs")
    ).cast(MONEY)
    return parts.select(
        "date",
        "fixed_costs",
        "delivery_costs",
        "assembly_costs",
        "bonus_costs",
        costs.alias("costs"),
        "deliveries",
        "bonus_couriers",
    )


def daily_costs(
    courier_actions: DataFrame,
    user_actions: DataFrame,
    tariffs: DataFrame,
    delivery_fee: Decimal,
    min_deliveries: int,
) -> DataFrame:
    """date, costs: fixed + delivery + assembly + bonus on every date with courier activity."""
    return daily_cost_breakdown(courier_actions, user_actions, tariffs, delivery_fee, min_deliveries).select(
        "date", "costs"
    )


def courier_daily_pay(
    courier_actions: DataFrame, tariffs: DataFrame, delivery_fee: Decimal, min_deliveries: int
) -> DataFrame:
    """date, courier_id, deliveries, delivery_pay, bonus, total_pay per courier-day with a delivery.

    Summed over couriers, delivery_pay equals the day's delivery costs and bonus
    its bonus costs, so payroll and the cost reports reconcile.
    """
    days = (
        courier_actions.where(F.col("action") == DELIVER)
        .groupBy(day("time").alias("date"), "courier_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    pay = with_tariffs(days, tariffs).select(
        "date",
        "courier_id",
        "deliveries",
        (F.col("deliveries") * F.lit(delivery_fee)).cast(MONEY).alias("delivery_pay"),
        F.when(
            F.col("deliveries") >= F.lit(min_deliveries),
            F.coalesce(F.col("bonus_per_courier").cast(MONEY), zero_money()),
        )
        .otherwise(zero_money())
        .alias("bonus"),
    )
    return pay.withColumn("total_pay", (F.col("delivery_pay") + F.col("bonus")).cast(MONEY))
