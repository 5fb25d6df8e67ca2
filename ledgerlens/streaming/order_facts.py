"""One stored row per order, kept current from batches of orders, user events and courier events.

Reports and support read customer, value and status times of an order from here and need
no raw log.  The table is cut into parts by ranges of ``order_id``.  As new orders have new
ids, a batch touches the latest parts and those of a few late events; only these are read
and written again.  A manifest names the folder of every part and is swapped last, so a
stop part-way leaves the previous state, and a batch merged before is passed over.

Events that arrive before their order are kept in its row, which is hidden until the order
is there.  Rows in ranges without any order yet wait together in one part of their own:
mistyped ids lie anywhere, and would else make a folder each.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY
from ledgerlens.operators.orders import ACCEPT, CANCEL, DELIVER, distinct_orders
from ledgerlens.operators.settlement import basket_sums
from ledgerlens.sources import store
from ledgerlens.streaming.merge import read_manifest

#: Order ids that one part of the table covers.
PART_IDS = 5_000_000
#: The part of all rows whose range of ids has no order yet.
WAITING = "waiting"
COLUMNS = (
    "order_id long, creation_time timestamp_ntz, user_id long, units long, order_value decimal(38,2), "
    "cancelled_at timestamp_ntz, accepted_at timestamp_ntz, delivered_at timestamp_ntz"
)
#: What is stored besides: the time of the user event that names the customer.
STORED = f"{COLUMNS}, user_time timestamp_ntz"


def _first(action: str) -> Column:
    return F.min(F.when(F.col("action") == action, F.col("time")))


def _customer() -> list[Column]:
    """The user of the earliest event, the smallest on ties, and that event's time."""
    first = F.min(F.when(F.col("user_time").isNotNull(), F.struct("user_time", "user_id")))
    return [first["user_id"].alias("user_id"), first["user_time"].alias("user_time")]


def order_changes(orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame, products: DataFrame) -> DataFrame:
    """What a batch says about orders: up to one row per order and feed, other feeds' columns NULL."""
    placed = distinct_orders(orders)
    values = basket_sums(placed, products.where("price is not null").select("product_id", F.col("price").alias("order_value")))
    units = F.when(F.col("product_ids").isNull(), 0).otherwise(F.size("product_ids")).cast("long")
    valued = placed.join(values, "order_id", "left").select("order_id", "creation_time", units.alias("units"), "order_value")
    users = (
        user_actions.where("order_id is not null")
        .withColumn("user_time", F.col("time"))
        .groupBy("order_id")
        .agg(*_customer(), _first(CANCEL).alias("cancelled_at"))
    )
    couriers = (
        courier_actions.where(F.col("order_id").isNotNull() & F.col("action").isin(ACCEPT, DELIVER))
        .groupBy("order_id")
        .agg(_first(ACCEPT).alias("accepted_at"), _first(DELIVER).alias("delivered_at"))
    )
    return valued.unionByName(users, allowMissingColumns=True).unionByName(couriers, allowMissingColumns=True)


def _read(spark: SparkSession, target: str, parts: dict[str, str]) -> DataFrame:
    paths = [f"{target.rstrip('/')}/{folder}/part={part}" for part, folder in parts.items()]
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def read_order_facts(spark: SparkSession, target: str) -> DataFrame:
    """The stored table: every order that has arrived, once."""
    facts = _read(spark, target, read_manifest(spark, target).get("parts", {}))
    return facts.where("creation_time is not null").drop("user_time")


def merge_order_facts(
    spark: SparkSession,
    target: str,
    batch_no: int,
    orders: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    products: DataFrame,
    part_ids: int = PART_IDS,
) -> bool:
    """Merge batch ``batch_no`` (1, 2, ...) into the stored orders; False if it is merged already.

    ``part_ids`` counts when the first batch is merged; later batches keep that cut.
    """
    manifest = read_manifest(spark, target)
    if batch_no <= manifest["batch"]:
        return False
    width = manifest.get("part_ids", part_ids)
    part = F.floor(F.col("order_id") / F.lit(width)).cast("long").alias("part")
    version = store.new_version_name(f"b{batch_no:06d}")
    root = target.rstrip("/")

    order_changes(orders, user_actions, courier_actions, products).write.parquet(f"{root}/changes/{version}")
    changes = spark.read.parquet(f"{root}/changes/{version}")
    parts = manifest.get("parts", {})
    # As many numbers as new orders touch parts, and of those stored, as events do.
    placed = {str(r["part"]) for r in changes.where("creation_time is not null").select(part).distinct().collect()}
    opened = sorted(placed | parts.keys() - {WAITING})
    part = F.when(part.cast("string").isin(opened), part.cast("string")).otherwise(WAITING).alias("part")
    touched = {r["part"] for r in changes.select(part).distinct().collect()}
    if placed - parts.keys():
        touched.add(WAITING)
    stored = _read(spark, target, {p: parts[p] for p in sorted(touched & parts.keys())})
    least = ("creation_time", "units", "order_value", "cancelled_at", "accepted_at", "delivered_at")
    merged = (
        stored.unionByName(changes)
        # Neighbouring ids share a task, which then writes to few parts; the sums by order need no further shuffle.
        .repartitionByRange("order_id")
        .groupBy("order_id")
        .agg(*_customer(), *[F.min(c).alias(c) for c in least])
        .withColumn("order_value", F.col("order_value").cast(MONEY))
    )
    merged.select("*", part).write.partitionBy("part").parquet(f"{root}/orders/{version}")
    if WAITING in touched and not store.exists(spark, f"{root}/orders/{version}/part={WAITING}"):
        touched.remove(WAITING)
        parts = {p: folder for p, folder in parts.items() if p != WAITING}
    parts = parts | dict.fromkeys(touched, f"orders/{version}")
    new = {"batch": batch_no, "part_ids": width, "parts": parts}
    store.write_text(spark, f"{root}/{store.POINTER}", json.dumps(new, sort_keys=True))
    return True
