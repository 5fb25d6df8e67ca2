"""Keeping stored tables current by merging batches of new rows.

Each merge target is a folder with a JSON manifest (``_CURRENT``) naming the
committed batch number and the data folders that make up the state:

* append-only logs, one fresh folder per batch (orders seen, cancellations,
  user/order first dates), not cut by date, as order ids drive all lookups;
* the published table itself (daily revenue or per-user first days), and for
  revenue the sums per date that it is made from.

A batch is applied as changes to the stored figures.  New orders add to their
date and newly cancelled ones are taken off theirs; a user's first day is the
earlier of the stored and the new one.  The logs are read to look up order ids,
and a user's history only if the order behind their first paid day is cancelled.

All folders of a batch are written first and the manifest is swapped last, so a
stop part-way leaves the previous state intact; merging a batch whose number is
not above the committed one is a no-op, which makes replays idempotent and
lets a restarted run resume after the last merged batch.

Every batch reads all log folders.  :func:`compact_logs`, to be run from time to
time between merges, rewrites each log as one folder with the same manifest swap;
the replaced folders are left in place for the operator to remove.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY
from ledgerlens.operators.orders import cancelled_order_ids, distinct_orders
from ledgerlens.sources import store

ORDERS_LOG = "order_id long, date date, units long, order_value decimal(38,2)"
CANCELS_LOG = "order_id long"
DAILY = "date date, revenue decimal(38,2)"
DAILY_SUMS = "date date, units long, priced_orders long, revenue decimal(38,2)"
PAIRS_LOG = "user_id long, order_id long, first_date date"
USERS = "user_id long, first_date date, first_paid_date date"


def read_manifest(spark: SparkSession, target: str) -> dict:
    text = store.read_text(spark, f"{target.rstrip('/')}/{store.POINTER}")
    return json.loads(text) if text else {"batch": 0}


def _write(df: DataFrame, target: str, name: str, batch_no: int) -> str:
    folder = f"{name}/{store.new_version_name(f'b{batch_no:06d}')}"
    df.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{folder}")
    return folder


def _read_all(spark: SparkSession, target: str, folders: list[str], schema: str) -> DataFrame:
    """Union of log folders; each is read on its own, as older ones may be cut by date."""
    empty = spark.createDataFrame([], schema)
    frames = [spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{f}") for f in folders]
    return reduce(DataFrame.unionByName, frames, empty)


def _commit(spark: SparkSession, target: str, manifest: dict) -> None:
    store.write_text(spark, f"{target.rstrip('/')}/{store.POINTER}", json.dumps(manifest, sort_keys=True))


def compact_logs(spark: SparkSession, target: str) -> None:
    """Rewrite each log of a merge target as one folder; the stored table stays as it is."""
    m = read_manifest(spark, target)
    for name, schema in {"orders": ORDERS_LOG, "cancels": CANCELS_LOG, "pairs": PAIRS_LOG}.items():
        if len(m.get(name, [])) > 1:
            m[name] = [_write(_read_all(spark, target, m[name], schema), target, name, m["batch"])]
    _commit(spark, target, m)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    m = read_manifest(spark, target)
    if "daily" not in m:
        return spark.createDataFrame([], DAILY)
    return spark.read.schema(DAILY).parquet(f"{target.rstrip('/')}/{m['daily']}")


def _daily_sums(orders: DataFrame) -> DataFrame:
    return orders.groupBy("date").agg(
        F.sum("units").alias("units"),
        F.count("order_value").alias("priced_orders"),
        F.sum("order_value").cast(MONEY).alias("revenue"),
    )


def merge_daily_revenue(
    spark: SparkSession,
    target: str,
    batch_no: int,
    orders: DataFrame,
    user_actions: DataFrame,
    products: DataFrame,
) -> bool:
    """Merge batch ``batch_no`` (1, 2, ...) into the stored daily revenue; False if already merged."""
    m = read_manifest(spark, target)
    if batch_no <= m["batch"]:
        return False
    known_orders = _read_all(spark, target, m.get("orders", []), ORDERS_LOG)
    known_cancels = _read_all(spark, target, m.get("cancels", []), CANCELS_LOG)

    fresh = distinct_orders(orders).join(known_orders.select("order_id"), "order_id", "left_anti")
    units = F.coalesce(F.size("product_ids"), F.lit(0)).cast("long").alias("units")
    new_orders = (
        fresh.select("order_id", day("creation_time").alias("date"), units, F.explode_outer("product_ids").alias("product_id"))
        .join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("order_id", "date", "units")
        .agg(F.sum("price").cast(MONEY).alias("order_value"))
    )
    new_cancels = cancelled_order_ids(user_actions).join(known_cancels, "order_id", "left_anti")

    m2 = dict(m, batch=batch_no)
    m2["orders"] = m.get("orders", []) + [_write(new_orders, target, "orders", batch_no)]
    m2["cancels"] = m.get("cancels", []) + [_write(new_cancels, target, "cancels", batch_no)]
    all_cancels = _read_all(spark, target, m2["cancels"], CANCELS_LOG)
    batch_cancels = _read_all(spark, target, m2["cancels"][-1:], CANCELS_LOG)
    batch_orders = _read_all(spark, target, m2["orders"][-1:], ORDERS_LOG)

    if "sums" in m:
        sums = _read_all(spark, target, [m["sums"]], DAILY_SUMS)
    else:
        sums = _daily_sums(known_orders.join(known_cancels, "order_id", "left_anti"))
    added = _daily_sums(batch_orders.join(all_cancels, "order_id", "left_anti"))
    removed = _daily_sums(known_orders.join(batch_cancels, "order_id", "left_semi")).select(
        "date", *[(-F.col(c)).alias(c) for c in ("units", "priced_orders", "revenue")]
    )
    changed = (
        sums.unionByName(added)
        .unionByName(removed)
        .groupBy("date")
        .agg(*[F.sum(c).alias(c) for c in ("units", "priced_orders", "revenue")])
        .where(F.col("units") > 0)
    )
    m2["sums"] = _write(changed.repartition(1), target, "sums", batch_no)
    # Without any priced order the revenue is unknown, not zero.
    daily = _read_all(spark, target, [m2["sums"]], DAILY_SUMS).select(
        "date", F.when(F.col("priced_orders") > 0, F.col("revenue")).alias("revenue")
    )
    m2["daily"] = _write(daily.repartition(1), target, "daily", batch_no)
    _commit(spark, target, m2)
    return True


def read_user_first_activity(spark: SparkSession, target: str) -> DataFrame:
    m = read_manifest(spark, target)
    if "users" not in m:
        return spark.createDataFrame([], USERS)
    return spark.read.schema(USERS).parquet(f"{target.rstrip('/')}/{m['users']}")


def merge_user_first_activity(spark: SparkSession, target: str, batch_no: int, user_actions: DataFrame) -> bool:
    """Merge batch ``batch_no`` of user events into the stored per-user first days."""
    m = read_manifest(spark, target)
    if batch_no <= m["batch"]:
        return False
    known_cancels = _read_all(spark, target, m.get("cancels", []), CANCELS_LOG)
    pairs = user_actions.groupBy("user_id", "order_id").agg(day(F.min("time")).alias("first_date"))
    new_cancels = cancelled_order_ids(user_actions).join(known_cancels, "order_id", "left_anti")

    m2 = dict(m, batch=batch_no)
    m2["pairs"] = m.get("pairs", []) + [_write(pairs, target, "pairs", batch_no)]
    m2["cancels"] = m.get("cancels", []) + [_write(new_cancels, target, "cancels", batch_no)]
    known_pairs = _read_all(spark, target, m.get("pairs", []), PAIRS_LOG)
    all_cancels = _read_all(spark, target, m2["cancels"], CANCELS_LOG)
    batch_pairs = _read_all(spark, target, m2["pairs"][-1:], PAIRS_LOG)
    batch_cancels = _read_all(spark, target, m2["cancels"][-1:], CANCELS_LOG)

    known_users = read_user_first_activity(spark, target)
    # Users whose first paid day may have rested on an order that is now cancelled.
    reopened = (
        known_pairs.join(batch_cancels, "order_id", "left_semi")
        .select("user_id", F.col("first_date").alias("first_paid_date"))
        .distinct()
        .join(known_users.select("user_id", "first_paid_date"), ["user_id", "first_paid_date"])
        .select("user_id", F.lit(True).alias("reopened"))
    )
    stored = known_users.join(reopened, "user_id", "left").select(
        "user_id", "first_date", F.when(F.col("reopened").isNull(), F.col("first_paid_date")).alias("first_paid_date")
    )
    seen = batch_pairs.select("user_id", "first_date", F.lit(None).cast("date").alias("first_paid_date"))
    paid = (
        known_pairs.join(reopened, "user_id", "left_semi")
        .unionByName(batch_pairs)
        .where(F.col("order_id").isNotNull())
        .join(all_cancels, "order_id", "left_anti")
        .select("user_id", "first_date", F.col("first_date").alias("first_paid_date"))
    )
    users = (
        stored.unionByName(seen)
        .unionByName(paid)
        .groupBy("user_id")
        .agg(F.min("first_date").alias("first_date"), F.min("first_paid_date").alias("first_paid_date"))
    )
    m2["users"] = _write(users, target, "users", batch_no)
    _commit(spark, target, m2)
    return True
