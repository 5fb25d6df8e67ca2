"""VAT contained in gross prices.

The rate is chosen by exact product name (reduced-rate table, else the
default).  VAT is extracted from each unit's gross price and rounded per unit
before summing; since every unit of one product carries the same VAT, daily
sums are ``goods_tax * units`` over a (date, product) pre-aggregate, which is
exact and avoids pricing one row per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, vat_in_price
from ledgerlens.functions.names import normal_name
from ledgerlens.operators.orders import daily_product_units, kept_units


def product_vat(products: DataFrame, vat_rates: DataFrame, default_vat: int) -> DataFrame:
    """product_id, name, price, vat_percentage, goods_tax for every catalogue row."""
    rates = vat_rates.select("name", F.col("vat_percentage").alias("listed_rate"))
    return (
        products.select("product_id", "name", "price")
        .join(rates, "name", "left")
        .select(
            "product_id",
            "name",
            "price",
            F.coalesce("listed_rate", F.lit(default_vat)).cast("int").alias("vat_percentage"),
        )
        .withColumn("goods_tax", vat_in_price("price", "vat_percentage"))
    )


def item_vat(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, vat_rates: DataFrame, default_vat: int
) -> DataFrame:
    """Units of kept orders with name, price, vat_percentage and goods_tax (multiset)."""
    return (
        kept_units(shop_orders, user_actions)
        .join(product_vat(products, vat_rates, default_vat), "product_id", "left")
        .select(
            "order_id",
            "date",
            "product_id",
            "name",
            "price",
            F.coalesce("vat_percentage", F.lit(default_vat)).cast("int").alias("vat_percentage"),
            "goods_tax",
        )
    )


def _taxed_units(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, vat_rates: DataFrame, default_vat: int
) -> DataFrame:
    return (
        daily_product_units(shop_orders, user_actions)
        .join(product_vat(products, vat_rates, default_vat), "product_id", "left")
        .select(
            "date",
            F.coalesce("vat_percentage", F.lit(default_vat)).cast("int").alias("vat_percentage"),
            "units",
            (F.col("price") * F.col("units")).cast(MONEY).alias("amount"),
            (F.col("goods_tax") * F.col("units")).cast(MONEY).alias("tax_amount"),
        )
    )


def daily_revenue_and_tax(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, vat_rates: DataFrame, default_vat: int
) -> DataFrame:
    """date, revenue, tax of kept units per creation date."""
    return (
        _taxed_units(shop_orders, user_actions, products, vat_rates, default_vat)
        .groupBy("date")
        .agg(
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.sum("tax_amount").cast(MONEY).alias("tax"),
        )
    )


def daily_tax_by_rate(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, vat_rates: DataFrame, default_vat: int
) -> DataFrame:
    """date, vat_percentage, units, revenue, tax of kept units."""
    return (
        _taxed_units(shop_orders, user_actions, products, vat_rates, default_vat)
        .groupBy("date", "vat_percentage")
        .agg(
            F.sum("units").cast("long").alias("units"),
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.sum("tax_amount").cast(MONEY).alias("tax"),
        )
    )


def vat_name_mismatches(products: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """product_id, name, listed_name, listed_rate for names that miss a listed rate by spelling only."""
    listed = vat_rates.select(
        F.col("name").alias("listed_name"),
        F.col("vat_percentage").alias("listed_rate"),
        normal_name("name").alias("norm"),
    )
    unmatched = (
        products.where(F.col("name").isNotNull())
        .select("product_id", "name")
        .join(vat_rates.select("name"), "name", "left_anti")
        .withColumn("norm", normal_name("name"))
    )
    return (
        unmatched.join(listed, "norm")
        .groupBy("product_id", "name")
        .agg(F.min(F.struct("listed_name", "listed_rate")).alias("m"))
        .select("product_id", "name", "m.listed_name", "m.listed_rate")
    )
