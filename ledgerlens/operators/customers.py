"""Customer scores by recency, frequency and value of their orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY, zero_money
from ledgerlens.operators.orders import order_values
from ledgerlens.operators.users import user_order_times

#: Values are ranked in blocks of this width, so that no task sorts all of them.
BLOCK = 1000
SCORES = 5


def score_cuts(values: DataFrame) -> DataFrame:
    """One row, ``cuts``: for each ``measure`` in ``values`` (measure, value), the least value of scores 2 to 5.

    A value's score is one more than the fifths of all rows that lie below it.  Rows are
    counted per distinct value first; counts are then added up within blocks of values and
    over blocks.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("block", F.floor(F.col("value") / BLOCK))
    over_blocks = Window.partitionBy("measure").orderBy("block")
    blocks = (
        counts.groupBy("measure", "block")
        .agg(F.sum("n").alias("n"))
        .select(
            "measure",
            "block",
            (F.sum("n").over(over_blocks) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy("measure")).alias("total"),
        )
    )
    within = F.sum("n").over(Window.partitionBy("measure", "block").orderBy("value")) - F.col("n")
    lower = counts.join(blocks, ["measure", "block"]).withColumn("lower", F.col("before") + within)
    cuts = [F.min(F.when(F.col("lower") * SCORES >= F.col("total") * k, F.col("value"))) for k in range(1, SCORES)]
    per_measure = lower.groupBy("measure").agg(F.array(*cuts).alias("cuts"))
    return per_measure.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))).alias("cuts"))


def customer_scores(shop_orders: DataFrame, user_actions: DataFrame, products: DataFrame) -> DataFrame:
    """user_id, last_order_date, kept_orders, lifetime_revenue and three scores of every user with a kept order.

    Scores run from 1 to 5 (best), by the share of customers with a strictly lower value,
    so equal customers score alike.
    """
    customers = (
        user_order_times(shop_orders, user_actions)
        .join(order_values(shop_orders, products), "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.max(day("ordered_at")).alias("last_order_date"),
            F.count(F.lit(1)).alias("kept_orders"),
            F.coalesce(F.sum("order_value").cast(MONEY), zero_money()).alias("lifetime_revenue"),
        )
    )
    measures = {"recency": F.unix_date("last_order_date"), "frequency": F.col("kept_orders"), "value": F.col("lifetime_revenue")}
    measures = {name: value.cast(MONEY) for name, value in measures.items()}
    values = customers.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("m"))
    scored = customers.withColumn("cuts", score_cuts(values.select("m.*")).scalar())

    def score(name: str) -> Column:
        cuts = F.filter(F.col("cuts")[name], lambda cut: cut <= measures[name])
        return (F.size(cuts) + 1).cast("int").alias(f"{name}_score")

    return scored.select("user_id", "last_order_date", "kept_orders", "lifetime_revenue", *map(score, measures))
