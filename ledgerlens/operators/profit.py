"""What each product earns after VAT and its part of all courier and store costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY
from ledgerlens.operators.orders import by_order, kept_units


def unit_shares(shop_orders: DataFrame, user_actions: DataFrame, priced: DataFrame) -> DataFrame:
    """date, product_id, units, share, order: each kept order's units per product of ``priced`` (product_id).

    ``share`` is their part of the order's units; ``order`` is 1 in one row per order, else 0.
    """
    basket = Window.partitionBy("order_id")
    units = (
        kept_units(shop_orders, user_actions)
        .groupBy("order_id", "date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
        .join(priced, "product_id", "left_semi")
    )
    # Sorting baskets takes far more memory than their shuffled size tells.
    return by_order(units).select(
        "date",
        "product_id",
        "units",
        (F.col("units") / F.sum("units").over(basket)).alias("share"),
        (F.row_number().over(basket.orderBy("product_id")) == 1).cast("long").alias("order"),
    )


def product_profit(shop_orders: DataFrame, user_actions: DataFrame, product_taxes: DataFrame, daily_costs: DataFrame) -> DataFrame:
    """product_id, units, revenue, tax, costs, profit of every product sold.

    ``product_taxes`` holds price and goods_tax per product, ``daily_costs`` date and costs.
    A day's costs are split evenly over its kept orders, and an order's part evenly over
    its units; units without a known price take no part.  Days without such an order are
    left out.
    """
    taxes = product_taxes.where("price is not null").select("product_id", "price", "goods_tax")
    lines = unit_shares(shop_orders, user_actions, taxes.select("product_id"))
    sold = lines.groupBy("date", "product_id").agg(*[F.sum(c).alias(c) for c in ("units", "share", "order")])
    per_order = (
        sold.groupBy("date")
        .agg(F.sum("order").alias("orders"))
        .join(daily_costs, "date", "left")
        .select("date", (F.coalesce(F.col("costs").cast("double"), F.lit(0.0)) / F.col("orders")).alias("order_costs"))
    )
    products = (
        sold.join(per_order, "date")
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum(F.col("share") * F.col("order_costs")).alias("costs"))
        .join(taxes, "product_id")
        .select(
            "product_id",
            "units",
            (F.col("price") * F.col("units")).cast(MONEY).alias("revenue"),
            (F.col("goods_tax") * F.col("units")).cast(MONEY).alias("tax"),
            "costs",
        )
    )
    return products.withColumn("profit", (F.col("revenue") - F.col("tax")).cast("double") - F.col("costs"))
