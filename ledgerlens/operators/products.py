"""Product units, product revenue and revenue shares.

Units are counted per product before the catalogue is joined, so the join and
the share computation work on one row per catalogue entry.  The grand total
for shares is a scalar subquery: Spark evaluates it once and substitutes the
value, instead of a single-partition ``OVER ()`` window or a cross join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, rounded_pct
from ledgerlens.operators.orders import daily_product_units


def product_units(shop_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """product_id, units sold in kept orders (catalogue not consulted)."""
    return daily_product_units(shop_orders, user_actions).groupBy("product_id").agg(F.sum("units").alias("units"))


def product_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """product_id, product_name, revenue = price * units for every catalogue row; NULL if unsold."""
    return products.join(product_units(shop_orders, user_actions), "product_id", "left").select(
        "product_id",
        F.col("name").alias("product_name"),
        (F.col("price") * F.col("units")).cast(MONEY).alias("revenue"),
    )


def with_share_of_total(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share``: each row's percent of the column total, rounded to cents."""
    total = df.agg(F.sum(value).cast(MONEY)).scalar()
    return df.withColumn(share, rounded_pct(F.col(value), total))


def fold_long_tail(
    df: DataFrame, label: str, value: str, share: str, threshold: Decimal, other_label: str
) -> DataFrame:
    """Relabel rows whose share is below ``threshold`` and sum value and share per label."""
    relabelled = df.withColumn(
        label, F.when(F.col(share) < F.lit(threshold), F.lit(other_label)).otherwise(F.col(label))
    )
    return relabelled.groupBy(label).agg(
        F.sum(value).cast(MONEY).alias(value),
        F.sum(share).cast(MONEY).alias(share),
    )


def product_revenue_share(
    shop_orders: DataFrame,
    user_actions: DataFrame,
    products: DataFrame,
    threshold: Decimal,
    other_label: str,
) -> DataFrame:
    """product_name, revenue, share_in_revenue with the long tail folded into ``other_label``.

    The threshold tests each catalogue row's rounded share, and the folded row
    sums rounded shares, so shares need not add up to 100.
    """
    shares = with_share_of_total(
        product_revenue(shop_orders, user_actions, products), "revenue", "share_in_revenue"
    )
    return fold_long_tail(
        shares, "product_name", "revenue", "share_in_revenue", threshold, other_label
    ).orderBy(F.desc_nulls_first("revenue"))


def product_revenue_share_recomputed(
    shop_orders: DataFrame,
    user_actions: DataFrame,
    products: DataFrame,
    threshold: Decimal,
    other_label: str,
) -> DataFrame:
    """As product_revenue_share, with shares recomputed from the folded revenue totals."""
    folded = product_revenue_share(shop_orders, user_actions, products, threshold, other_label)
    return with_share_of_total(folded.drop("share_in_revenue"), "revenue", "share_in_revenue").orderBy(
        F.desc_nulls_first("revenue")
    )


def product_daily_revenue(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """date, product_id, units, revenue of kept orders for catalogue products."""
    return (
        daily_product_units(shop_orders, user_actions)
        .join(products.select("product_id", "price"), "product_id")
        .select(
            "date",
            "product_id",
            "units",
            (F.col("price") * F.col("units")).cast(MONEY).alias("revenue"),
        )
    )


def top_products_by_revenue(
    shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """rank, product_name, revenue of the ``k`` names with the highest kept revenue."""
    by_name = (
        product_revenue(shop_orders, user_actions, products)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .orderBy(F.desc("revenue"), F.asc("product_name"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("revenue"), F.asc("product_name"))
    return by_name.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "revenue")
