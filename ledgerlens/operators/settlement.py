"""Money per order: what it earns, where money and goods disagree, and payments by day.

All three bring orders, cancellations and courier events together on ``order_id``; events
are counted per order first, so a repeated event costs no extra row.  Only orders whose
value matters have their baskets unpacked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY, zero_money
from ledgerlens.operators.costs import month_tariffs
from ledgerlens.operators.orders import ACCEPT, DELIVER, by_order, cancelled_order_ids, cancelled_orders, distinct_orders
from ledgerlens.operators.tax import product_vat


def _or_zero(amount: Column | str) -> Column:
    return F.coalesce((F.col(amount) if isinstance(amount, str) else amount).cast(MONEY), zero_money())


def basket_sums(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    """order_id and, for each amount per product in ``amounts`` (product_id, ...), its sum over the basket's units."""
    names = [c for c in amounts.columns if c != "product_id"]
    units = orders.select("order_id", F.explode("product_ids").alias("product_id")).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("units"))
    # Joined by product, an order's units lie apart: summing them there would hold most orders in every task.
    return by_order(units.join(amounts, "product_id")).groupBy("order_id").agg(*[F.sum(F.col(c) * F.col("units")).cast(MONEY).alias(c) for c in names])


def order_contribution(
    shop_orders: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    products: DataFrame,
    vat_rates: DataFrame,
    tariffs: DataFrame,
    default_vat: int,
    delivery_fee: Decimal,
) -> DataFrame:
    """order_id, creation_date, cancelled, revenue, tax, delivery_costs, assembly_costs, contribution of every order.

    A cancelled order has neither revenue nor tax nor assembly costs, but its deliveries
    were paid.  Fixed costs and bonuses belong to no single order and are left out.
    """
    cancelled = cancelled_order_ids(user_actions).withColumn("cancelled", F.lit(True))
    orders = distinct_orders(shop_orders).join(cancelled, "order_id", "left").withColumn("cancelled", F.coalesce("cancelled", F.lit(False)))
    amounts = product_vat(products, vat_rates, default_vat).select("product_id", F.col("price").alias("revenue"), F.col("goods_tax").alias("tax"))
    couriers = (
        courier_actions.where(F.col("action").isin(ACCEPT, DELIVER) & F.col("order_id").isNotNull())
        .groupBy("order_id", F.month("time").alias("month"))
        .agg(F.count(F.when(F.col("action") == DELIVER, 1)).alias("delivered"), F.count(F.when(F.col("action") == ACCEPT, 1)).alias("accepted"))
        .join(month_tariffs(tariffs), "month", "left")
        .groupBy("order_id")
        .agg(F.sum("delivered").alias("delivered"), F.sum(F.col("accepted") * F.col("assembly_per_order")).alias("assembly"))
    )
    parts = (
        orders.join(basket_sums(orders.where(~F.col("cancelled")), amounts), "order_id", "left")
        .join(couriers, "order_id", "left")
        .select(
            "order_id",
            day("creation_time").alias("creation_date"),
            "cancelled",
            _or_zero("revenue").alias("revenue"),
            _or_zero("tax").alias("tax"),
            _or_zero(F.col("delivered") * F.lit(delivery_fee)).alias("delivery_costs"),
            F.when(F.col("cancelled"), zero_money()).otherwise(_or_zero("assembly")).alias("assembly_costs"),
        )
    )
    earned = F.col("revenue") - F.col("tax") - F.col("delivery_costs") - F.col("assembly_costs")
    return parts.withColumn("contribution", earned.cast(MONEY))


def order_payment_exceptions(
    shop_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame, products: DataFrame, delivery_fee: Decimal
) -> DataFrame:
    """order_id, exception, amount wherever money and goods disagree; an order can have several.

    paid_not_delivered        a kept, non-empty order without a delivery; amount: its value
    delivered_but_cancelled   a cancelled order with a delivery, whichever came first; amount: its value
    delivery_paid_repeatedly  more than one delivery row, of a known order or not; amount: the pay beyond one
    """
    deliveries = (
        courier_actions.where((F.col("action") == DELIVER) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    cancelled = cancelled_order_ids(user_actions).withColumn("cancelled", F.lit(True))
    found = F.when(
        F.col("cancelled").isNull() & F.col("deliveries").isNull() & (F.size("product_ids") > 0), "paid_not_delivered"
    ).when(F.col("cancelled") & F.col("deliveries").isNotNull(), "delivered_but_cancelled")
    open_orders = (
        distinct_orders(shop_orders, "product_ids")
        .join(cancelled, "order_id", "left")
        .join(deliveries, "order_id", "left")
        .select("order_id", "product_ids", found.alias("exception"))
        .where("exception is not null")
    )
    # Empty baskets stay, with a null product and a value of zero.
    values = (
        open_orders.select("order_id", "exception", F.explode_outer("product_ids").alias("product_id"))
        .groupBy("order_id", "exception", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
        .join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("order_id", "exception")
        .agg(_or_zero(F.sum(F.col("price") * F.col("units"))).alias("amount"))
    )
    repeated = deliveries.where("deliveries > 1").select(
        "order_id",
        F.lit("delivery_paid_repeatedly").alias("exception"),
        ((F.col("deliveries") - 1) * F.lit(delivery_fee)).cast(MONEY).alias("amount"),
    )
    return values.unionByName(repeated)


def daily_payments_and_refunds(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """date, payments, refunds, net, balance: what customers paid and got back on each day, and the running balance.

    An order is paid on its creation day and, if cancelled, refunded on the day of its first
    cancellation, so a later cancellation never changes a closed day.  The last balance is
    the revenue of all kept orders.
    """
    first_cancel = cancelled_orders(user_actions).select("order_id", day("first_cancel_time").alias("cancel_date"))
    bookings = F.array(
        F.struct(day("creation_time").alias("date"), F.lit(1).alias("paid"), F.lit(0).alias("refunded")),
        F.struct(F.col("cancel_date").alias("date"), F.lit(0).alias("paid"), F.lit(1).alias("refunded")),
    )
    units = (
        distinct_orders(shop_orders)
        .join(first_cancel, "order_id", "left")
        .select("product_ids", F.explode(bookings).alias("booking"))
        .where("booking.date is not null")
        .select("booking.*", F.explode_outer("product_ids").alias("product_id"))
        .groupBy("date", "product_id")
        .agg(F.sum("paid").alias("paid"), F.sum("refunded").alias("refunded"))
    )
    days = (
        units.join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("date")
        .agg(*[_or_zero(F.sum(F.col("price") * F.col(c))).alias(name) for c, name in (("paid", "payments"), ("refunded", "refunds"))])
        .withColumn("net", (F.col("payments") - F.col("refunds")).cast(MONEY))
    )
    return days.withColumn("balance", F.sum("net").over(Window.orderBy("date")).cast(MONEY)).orderBy("date")
