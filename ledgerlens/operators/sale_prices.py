"""Revenue at the prices in force when orders were placed.

Units are counted per day, product and stretch of the day between two catalogue
deliveries, so what meets the price history are days x products rows, however many
orders there are.  Each finds its price by an as-of lookup: the rows of one product
are sorted by time together with its price periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY
from ledgerlens.operators.orders import kept_orders
from ledgerlens.sources.price_history import PriceHistory


def _price_moments(orders: DataFrame, deliveries: tuple[dt.datetime, ...]) -> DataFrame:
    """``orders`` with ``priced_at``: the latest delivery of the creation day up to then, or the start of the day.

    No delivery lies between that moment and the order, so both have the same prices.
    Orders from before the first delivery take its prices.
    """
    spark = orders.sparkSession
    start = F.date_trunc("day", "creation_time").cast("timestamp_ntz")
    by_day: dict[dt.date, list[dt.datetime]] = {}
    for moment in deliveries:
        if moment.time() != dt.time():
            by_day.setdefault(moment.date(), []).append(moment)
    priced_at = start
    if by_day:
        # One row per day with a delivery during the day: a list that the history's manifest holds anyway.
        moments = spark.createDataFrame(list(by_day.items()), "date date, moments array<timestamp_ntz>")
        orders = orders.join(F.broadcast(moments), "date", "left")
        passed = F.filter("moments", lambda m: m <= F.col("creation_time"))
        priced_at = F.coalesce(F.array_max(passed), start)
    return orders.withColumn("priced_at", F.greatest(priced_at, F.lit(deliveries[0]).cast("timestamp_ntz")) if deliveries else priced_at)


def revenue_at_sale_prices(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, history: PriceHistory) -> DataFrame:
    """date, revenue, revenue_at_latest_prices of kept orders by creation date, for dates with at least one unit.

    ``revenue`` uses ``history``, ``revenue_at_latest_prices`` the prices in ``products``.
    Units without a price add nothing; a sum without any price is NULL.
    """
    orders = kept_orders(shop_orders, user_actions).withColumn("date", day("creation_time"))
    units = (
        _price_moments(orders, history.deliveries)
        .select("date", "priced_at", F.explode("product_ids").alias("product_id"))
        .groupBy("date", "priced_at", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    periods = history.periods.select("product_id", F.col("valid_from").alias("priced_at"), F.struct("price", "valid_to").alias("period"))
    # At equal times the period comes first: it holds from then on.
    before = Window.partitionBy("product_id").orderBy("priced_at", F.col("period").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    priced = (
        units.unionByName(periods, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(before))
        .where("units is not null")
        .join(products.select("product_id", F.col("price").alias("latest_price")), "product_id", "left")
    )
    in_force = F.col("period.valid_to").isNull() | (F.col("priced_at") < F.col("period.valid_to"))
    return priced.groupBy("date").agg(
        F.sum(F.when(in_force, F.col("period.price") * F.col("units"))).cast(MONEY).alias("revenue"),
        F.sum(F.col("latest_price") * F.col("units")).cast(MONEY).alias("revenue_at_latest_prices"),
    )
