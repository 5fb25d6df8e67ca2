"""Demand on couriers and on stock: orders under way by hour, and units to expect by product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day, iso_weekday
from ledgerlens.operators.orders import ACCEPT, DELIVER, daily_product_units

HOUR_MICROS = 3_600_000_000
#: Days this far off the trend, such as those of an outage, do not shape a forecast.
ODD_DAY = 0.3


def courier_demand_hourly(courier_actions: DataFrame) -> DataFrame:
    """hour, peak_orders, average_orders: orders under way at once in every hour in which there are any.

    An order is under way from its first acceptance until its first delivery.  Every order
    adds one at its start and takes one off at its end.  These changes are added up within
    minutes, within hours and over hours, so no task orders more than one minute's moments
    or one row per minute or hour of the calendar.
    """
    spans = (
        courier_actions.where(F.col("order_id").isNotNull() & F.col("action").isin(ACCEPT, DELIVER))
        .groupBy("order_id")
        .agg(*[F.min(F.when(F.col("action") == a, F.col("time"))).alias(a) for a in (ACCEPT, DELIVER)])
        .where(F.col(DELIVER) > F.col(ACCEPT))
    )
    ends = F.array(F.struct(F.col(ACCEPT).alias("time"), F.lit(1).alias("change")), F.struct(F.col(DELIVER).alias("time"), F.lit(-1).alias("change")))
    moments = spans.select(F.explode(ends).alias("end")).select("end.*").groupBy("time").agg(F.sum("change").alias("change"))
    hour_of, minute_of = (F.date_trunc(unit, "time").cast("timestamp_ntz") for unit in ("hour", "minute"))
    until_next_hour = HOUR_MICROS - F.timestamp_diff("MICROSECOND", F.col("hour"), F.col("time"))
    minutes = (
        moments.select("*", hour_of.alias("hour"), minute_of.alias("minute"))
        .withColumn("level", F.sum("change").over(Window.partitionBy("minute").orderBy("time")))
        .groupBy("hour", "minute")
        .agg(F.sum("change").alias("change"), F.max("level").alias("peak"), F.min("time").alias("first"), F.sum(F.col("change") * until_next_hour).alias("micros"))
    )
    in_hour = Window.partitionBy("hour").orderBy("minute")
    hours = (
        minutes.withColumn("peak", F.col("peak") + F.sum("change").over(in_hour) - F.col("change"))
        .groupBy("hour")
        .agg(F.sum("change").alias("change"), F.max("peak").alias("peak"), F.min("first").alias("first"), F.sum("micros").alias("micros"))
    )
    by_hour = Window.orderBy("hour")
    levels = hours.select("*", F.sum("change").over(by_hour).alias("after"), F.lead("hour").over(by_hour).alias("next")).withColumn(
        "before", F.col("after") - F.col("change")
    )
    # Orders open at the start of the hour count, unless the first change comes at that very moment.
    peak = F.col("before") + F.when(F.col("first") > F.col("hour"), F.greatest("peak", F.lit(0))).otherwise(F.col("peak"))
    busy = levels.select("hour", peak.alias("peak_orders"), (F.col("before") * HOUR_MICROS + F.col("micros")).alias("micros"))
    # Hours without any change lie between others while orders are under way.
    one = F.expr("INTERVAL 1 HOUR")
    quiet = levels.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + one)).select(
        F.explode(F.sequence(F.col("hour") + one, F.col("next") - one, one)).alias("hour"),
        F.col("after").alias("peak_orders"),
        (F.col("after") * HOUR_MICROS).alias("micros"),
    )
    return busy.unionByName(quiet).where("micros > 0").select("hour", "peak_orders", (F.col("micros") / F.lit(float(HOUR_MICROS))).alias("average_orders"))


def _trend(units: Column) -> Column:
    """The straight line through ``units`` by ``day_number``, over all rows of a table of days; NULLs are left out."""
    days = Window.partitionBy()
    number = F.when(units.isNotNull(), F.col("day_number"))
    slope = F.coalesce(F.regr_slope(units, number).over(days), F.lit(0.0))
    return F.avg(units).over(days) + slope * (F.col("day_number") - F.avg(number).over(days))


def expected_days(totals: DataFrame, start: dt.date | None, days: int) -> DataFrame:
    """date, part: the units expected on each day from ``start`` on, as a part of all units in ``totals`` (date, units).

    The day level follows a linear trend times the usual deviation of its weekday.
    """
    first = F.lit(start).cast("date")
    coming = totals.sparkSession.range(days).select(F.date_add(first, F.col("id").cast("int")).alias("date"), F.lit(None).cast("long").alias("units"))
    ratio = F.col("units") / F.when(F.col("trend") > 0, F.col("trend"))
    usual = F.when(F.abs(ratio - 1) < ODD_DAY, F.col("units"))
    return (
        totals.unionByName(coming.where("date is not null"))
        .withColumn("day_number", F.datediff("date", first))
        .withColumn("trend", _trend(F.col("units")))
        .withColumn("usual", usual)
        .withColumn("trend", F.coalesce(_trend(F.col("usual")), "trend"))
        .withColumn("weekday", F.avg(F.when(F.col("usual").isNotNull(), ratio)).over(Window.partitionBy(iso_weekday("date"))))
        .withColumn("all_units", F.sum("units").over(Window.partitionBy()))
        .where(F.col("date") >= first)
        .select("date", (F.greatest("trend", F.lit(0.0)) * F.coalesce("weekday", F.lit(1.0)) / F.col("all_units")).alias("part"))
    )


def product_demand_forecast(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, start: dt.date | None, days: int = 7) -> DataFrame:
    """date, product_id, forecast_units, units of every catalogue product on ``days`` dates from ``start`` on.

    Each product gets its share of past units of the expected day totals.  Only orders and
    cancellations before ``start`` enter the forecast; ``units`` is what was sold since.
    Without any earlier sale the forecast is 0; without ``start`` there are no rows.
    """
    first = F.lit(start).cast("date")
    past = daily_product_units(shop_orders.where(day("creation_time") < first), user_actions.where(day("time") < first))
    sold = daily_product_units(shop_orders.where(day("creation_time").between(first, F.date_add(first, days - 1))), user_actions)
    expected = expected_days(past.groupBy("date").agg(F.sum("units").alias("units")), start, days)
    return (
        products.select("product_id", F.explode(expected.agg(F.collect_list(F.struct("date", "part"))).scalar()).alias("day"))
        .select("day.*", "product_id")
        .join(past.groupBy("product_id").agg(F.sum("units").alias("past_units")), "product_id", "left")
        .join(sold, ["date", "product_id"], "left")
        .select(
            "date",
            "product_id",
            F.coalesce(F.col("past_units") * F.col("part"), F.lit(0.0)).alias("forecast_units"),
            F.coalesce("units", F.lit(0).cast("long")).alias("units"),
        )
    )
