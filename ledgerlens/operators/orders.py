"""Orders, cancellations, basket units and order values.

A *kept* order is one with no ``cancel_order`` user action at any time; the
cancellation test is never date-limited, so a late cancel removes its order
from every earlier day.  Action values are compared exactly: variants such as
``' cancel_order'`` are not cancellations.

Partitioning: de-duplicating orders, the cancelled-id set and the anti join all
hash-partition on ``order_id``, so the anti join reuses the exchanges of both
sides instead of shuffling again.  Baskets are exploded only after the anti
join, and units are pre-aggregated per (date, product) before prices are
attached, so the catalogue join sees days x products rows, not one row per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY, rounded_pct
from ledgerlens.sources.store import input_bytes

CREATE = "create_order"
CANCEL = "cancel_order"
ACCEPT = "accept_order"
DELIVER = "deliver_order"

#: Order files behind one partition of orders.  Grouping their units takes some hundred times as much memory.
PARTITION_BYTES = 4_000_000


def cancelled_order_ids(user_actions: DataFrame) -> DataFrame:
    """Distinct non-null ``order_id`` having a row with action exactly 'cancel_order'."""
    return (
        user_actions.where((F.col("action") == CANCEL) & F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
    )


def cancelled_orders(user_actions: DataFrame) -> DataFrame:
    """order_id, first_cancel_time, cancel_rows for every cancelled order (shop_orders not consulted)."""
    return (
        user_actions.where((F.col("action") == CANCEL) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("time").alias("first_cancel_time"),
            F.count(F.lit(1)).alias("cancel_rows"),
        )
    )


def by_order(orders: DataFrame) -> DataFrame:
    """``orders`` partitioned by order_id, with more partitions for larger input.

    Baskets are small when shuffled and large when their units are grouped, so the
    memory of a task would otherwise grow with the table.  Where the session's cores
    take less than ``PARTITION_BYTES`` each, adaptive execution chooses the number.
    Otherwise it is no less than the session's shuffle partitions: a join would deal
    fewer ones out again, into few large tasks.
    """
    spark = orders.sparkSession
    parts = -(-input_bytes(orders) // PARTITION_BYTES)
    if parts <= spark.sparkContext.defaultParallelism:
        return orders.repartition("order_id")
    return orders.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "order_id")


def distinct_orders(shop_orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id; re-sent copies are identical, so any copy is the order.

    ``columns`` names the columns wanted beside ``order_id`` (default: all); a job
    that only counts orders thus neither reads nor shuffles baskets.  Copies are
    equal in every column, so a hash ``distinct`` on these collapses them.  Partitioning by ``order_id`` first satisfies that
    aggregate's distribution and the later anti join on ``order_id`` with one
    shuffle, and keeps a hash aggregate (taking the first basket per key would
    need a sort aggregate, as arrays are not hash-aggregation buffers).
    """
    wanted = shop_orders.select("order_id", *columns) if columns else shop_orders
    return by_order(wanted.where(F.col("order_id").isNotNull())).distinct()


def exclude_cancelled(df: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Rows of ``df`` whose order_id is not cancelled (NULL ids are kept by the anti join)."""
    return df.join(cancelled_order_ids(user_actions), "order_id", "left_anti")


def kept_orders(
    shop_orders: DataFrame, user_actions: DataFrame, columns: tuple[str, ...] = ("creation_time", "product_ids")
) -> DataFrame:
    """order_id and ``columns`` of every never-cancelled order, once each."""
    return exclude_cancelled(distinct_orders(shop_orders, *columns), user_actions).select("order_id", *columns)


def explode_units(orders: DataFrame) -> DataFrame:
    """order_id, date, product_id: one row per basket element; empty/NULL baskets give none."""
    return orders.select(
        "order_id",
        day("creation_time").alias("date"),
        F.explode("product_ids").alias("product_id"),
    )


def order_items(shop_orders: DataFrame) -> DataFrame:
    """Units of every distinct order, cancelled ones included."""
    return explode_units(distinct_orders(shop_orders))


def kept_units(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Units of kept orders: order_id, date, product_id (multiset)."""
    return explode_units(kept_orders(shop_orders, user_actions))


def priced_items(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Units of kept orders with catalogue name and price; unknown ids keep NULLs."""
    return kept_units(shop_orders, user_actions).join(
        products.select("product_id", "name", "price"), "product_id", "left"
    ).select("order_id", "date", "product_id", "name", "price")


def daily_product_units(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """date, product_id, units of kept orders: the pre-aggregate all revenue is priced from."""
    return (
        kept_units(shop_orders, user_actions)
        .groupBy("date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def price_units(units: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``price`` to a units pre-aggregate and add ``amount = price * units``."""
    return units.join(products.select("product_id", "price"), "product_id", "left").withColumn(
        "amount", (F.col("price") * F.col("units")).cast(MONEY)
    )


def revenue_by(units: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    """Sum of unit prices by ``keys``; NULL where no unit is priced."""
    return (
        price_units(units, products)
        .groupBy(*keys)
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
    )


def daily_revenue_base(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """date, revenue of kept orders by creation date, for dates with at least one unit."""
    return revenue_by(daily_product_units(shop_orders, user_actions), products, "date")


def order_values(shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """order_id, order_value of every non-empty basket, cancelled orders included.

    Units are counted per (order, product) first, so a bulk basket repeating one
    product is priced once.  NULL value when no element is priced.
    """
    units = (
        order_items(shop_orders)
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return (
        price_units(units, products)
        .groupBy("order_id")
        .agg(F.sum("amount").cast(MONEY).alias("order_value"))
    )


def daily_order_count(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """date, number_of_orders: distinct kept orders per creation date, empty baskets included."""
    return (
        kept_orders(shop_orders, user_actions, ("creation_time",))
        .groupBy(day("creation_time").alias("date"))
        .agg(F.count("order_id").alias("number_of_orders"))
    )


def cancellation_rate_daily(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """date, orders, cancelled, cancel_rate per creation date."""
    flags = cancelled_order_ids(user_actions).withColumn("is_cancelled", F.lit(1))
    per_day = (
        distinct_orders(shop_orders, "creation_time")
        .select("order_id", day("creation_time").alias("date"))
        .join(flags, "order_id", "left")
        .groupBy("date")
        .agg(
            F.count("order_id").alias("orders"),
            F.count("is_cancelled").alias("cancelled"),
        )
    )
    return per_day.withColumn("cancel_rate", rounded_pct("cancelled", "orders"))


def unknown_product_items(shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, units, orders for ids ordered but missing from the catalogue.

    Units are counted before the catalogue is consulted, so the join sees one row
    per product however often it is ordered.
    """
    per_order = order_items(shop_orders).groupBy("product_id", "order_id").agg(F.count(F.lit(1)).alias("units"))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("units").cast("long").alias("units"),
        F.count("order_id").alias("orders"),
    )
    # An anti join would be moved below the counts and meet every unit.
    known = products.select(F.col("product_id").alias("known_id"))
    return per_product.join(known, F.col("product_id") == F.col("known_id"), "left").where("known_id is null").drop("known_id")


def _orphans(actions: DataFrame, order_ids: DataFrame, source: str) -> DataFrame:
    per_order = (
        actions.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    return per_order.join(order_ids, "order_id", "left_anti").select(
        F.lit(source).alias("source"), "order_id", "rows", "first_time", "last_time"
    )


def orphan_actions(shop_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """source, order_id, rows, first_time, last_time of events naming unknown orders.

    Events are aggregated per order before the anti join, so the join sees one
    row per order id rather than one per event.
    """
    ids = shop_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return _orphans(user_actions, ids, "user_actions").unionByName(
        _orphans(courier_actions, ids, "courier_actions")
    )


def late_cancellations(
    shop_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame, products: DataFrame
) -> DataFrame:
    """Orders whose first cancellation falls on a later date than their creation."""
    late = (
        cancelled_orders(user_actions)
        .join(distinct_orders(shop_orders, "creation_time"), "order_id")
        .select(
            "order_id",
            day("creation_time").alias("creation_date"),
            day("first_cancel_time").alias("first_cancel_date"),
            "first_cancel_time",
        )
        .where(F.col("first_cancel_date") > F.col("creation_date"))
    )
    delivered_before = (
        courier_actions.where(F.col("action") == DELIVER)
        .select("order_id", F.col("time").alias("delivery_time"))
        .join(late.select("order_id", "first_cancel_time"), "order_id")
        .where(F.col("delivery_time") < F.col("first_cancel_time"))
        .select("order_id")
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    return (
        late.join(order_values(shop_orders.join(late.select("order_id"), "order_id", "left_semi"), products), "order_id", "left")
        .join(delivered_before, "order_id", "left")
        .select(
            "order_id",
            "creation_date",
            "first_cancel_date",
            F.datediff("first_cancel_date", "creation_date").cast("int").alias("days_late"),
            "order_value",
            F.coalesce("delivered", F.lit(False)).alias("delivered"),
        )
    )


def action_value_profile(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """source, action, rows, canonical: every distinct action value of both event logs."""

    def profile(df: DataFrame, source: str, canonical: tuple[str, str]) -> DataFrame:
        return (
            df.groupBy("action")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(source).alias("source"),
                "action",
                "rows",
                F.coalesce(F.col("action").isin(*canonical), F.lit(False)).alias("canonical"),
            )
        )

    return profile(user_actions, "user_actions", (CREATE, CANCEL)).unionByName(
        profile(courier_actions, "courier_actions", (ACCEPT, DELIVER))
    )


def order_value_quantiles(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """date, orders, p50, p90, p99 of kept order values per creation date.

    ``percentile_approx`` keeps a mergeable quantile sketch per date (rank error
    at most n / accuracy), so no date's values are ever gathered in one place.
    """
    values = (
        kept_orders(shop_orders, user_actions, ("creation_time",))
        .select("order_id", day("creation_time").alias("date"))
        .join(order_values(shop_orders, products), "order_id")
        .where(F.col("order_value").isNotNull())
    )
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("date")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "date",
            "orders",
            F.col("q")[0].cast(MONEY).alias("p50"),
            F.col("q")[1].cast(MONEY).alias("p90"),
            F.col("q")[2].cast(MONEY).alias("p99"),
        )
    )
