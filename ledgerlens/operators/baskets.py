"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import rounded_pct
from ledgerlens.operators.orders import kept_orders


def pair_counts(orders: DataFrame) -> DataFrame:
    """a, b, orders: baskets of ``orders`` (product_ids) holding both products, a <= b.

    A repeated product counts once per basket.  The pair of a product with itself counts
    the baskets that hold it.  Each pair leaves a basket once and is counted before the
    shuffle, which deals out pairs, not products, so a product found in most baskets is
    spread over all tasks.
    """
    basket = F.sort_array(F.array_distinct(F.array_compact("product_ids")))
    firsts = orders.select(basket.alias("basket")).select("basket", F.posexplode("basket").alias("at", "a"))
    rest = F.slice("basket", F.col("at") + 1, F.size("basket"))
    return firsts.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """product_id, rank, companion_id, orders_together, share: the ``k`` products most often in one kept basket with each.

    ``share`` is the percentage of the product's kept orders that hold the companion too.
    Only catalogue products count; ties go to the smaller companion_id.
    """
    known = products.select("product_id")
    pairs = (
        pair_counts(kept_orders(shop_orders, user_actions, ("product_ids",)))
        .join(known.toDF("a"), "a")
        .join(known.toDF("b"), "b")
    )
    one, other = (F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba"))
    sides = F.when(F.col("a") == F.col("b"), F.array(one)).otherwise(F.array(one, other))
    # No companion shares more orders than the product has, so its own count comes first.
    own = F.col("companion_id") == F.col("product_id")
    most = Window.partitionBy("product_id").orderBy(F.desc("orders"), F.desc(own), "companion_id")
    ranked = (
        pairs.select("orders", F.explode(sides).alias("side"))
        .select("side.*", "orders")
        .select(
            "*",
            F.row_number().over(most).alias("place"),
            F.first("orders").over(most.rowsBetween(Window.unboundedPreceding, 0)).alias("all_orders"),
        )
        .where(F.col("place") <= k + 1)
    )
    return ranked.where(~own).select(
        "product_id",
        (F.col("place") - 1).cast("int").alias("rank"),
        "companion_id",
        F.col("orders").alias("orders_together"),
        rounded_pct("orders", "all_orders").alias("share"),
    )
