"""Streaming versions of the daily reports.

Each job reads its event tables as file streams (in file order, late rows
included).  Every micro-batch is appended to an event log that keeps the few
columns the reports need, and turned into signed per-day changes ("deltas") by
joining and grouping its events with those logged before: a late cancellation
takes its order off the order's creation day, a late delivery can lift a
courier-day over the bonus threshold, a late earlier action moves a user's first day.

The history is thus kept in files, not in the memory of the executors, and each
micro-batch reads it once per figure.  That suits large, infrequent micro-batches;
for small and frequent ones :mod:`ledgerlens.streaming.state` folds single keys.

The deltas are added to a snapshot table per day (and, for units sold, product).  A
batch id at or below the committed one is skipped, so a micro-batch replayed after a
failure is never counted twice, and the checkpoint makes a restarted query continue
where it stopped.  Prices, VAT rates and tariffs apply when a report is read from
the snapshot, so a changed price restates every day alike.

With ``trigger(availableNow=True)`` a job processes everything present and stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from ledgerlens.functions.dates import day
from ledgerlens.functions.money import MONEY, zero_money
from ledgerlens.operators.costs import with_tariffs
from ledgerlens.operators.orders import ACCEPT, CANCEL, DELIVER, distinct_orders
from ledgerlens.operators.tax import product_vat
from ledgerlens.plans.reports import gross_profit_from
from ledgerlens.rules import DEFAULT_RULES, Rules
from ledgerlens.sources import store
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.merge import read_manifest
from ledgerlens.streaming.state import DELTA_FIELDS, delta_columns

SNAPSHOT_SCHEMA = "date date, product_id long, " + ", ".join(f"{f} long" for f in DELTA_FIELDS)

EVENTS = StructType(
    [
        StructField("kind", StringType()),
        StructField("order_id", LongType()),
        StructField("actor", LongType()),
        StructField("date", DateType()),
        StructField("product_ids", ArrayType(LongType())),
    ]
)
# Kinds of events beside the actions that count by name.
ORDER, USER, OTHER = "order", "user", "other"

#: The deltas that new events make, given the earlier ones.
Figure = Callable[[DataFrame, DataFrame], DataFrame]


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or glob; a single file becomes a glob matching only itself."""
    if store.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


# Events: what the reports need of each input row

def events_of(kind: Column, rows: DataFrame, **values: Column) -> DataFrame:
    """Project rows of one input onto the event log's columns (missing ones NULL)."""
    return rows.select(
        kind.alias("kind"),
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENTS.fields[1:]],
    )


def order_events(orders: DataFrame) -> DataFrame:
    return events_of(
        F.lit(ORDER), orders, order_id=F.col("order_id"), date=day("creation_time"), product_ids=F.col("product_ids")
    )


def cancel_events(user_actions: DataFrame) -> DataFrame:
    """Exact 'cancel_order' actions that name an order."""
    cancels = user_actions.where((F.col("action") == CANCEL) & F.col("order_id").isNotNull())
    return events_of(F.lit(CANCEL), cancels, order_id=F.col("order_id"))


def user_events(user_actions: DataFrame) -> DataFrame:
    return events_of(F.lit(USER), user_actions, actor=F.col("user_id"), date=day("time"))


def courier_events(courier_actions: DataFrame) -> DataFrame:
    """Every courier row; actions other than accepting and delivering only mark their day as active."""
    kind = F.when(F.col("action").isin(ACCEPT, DELIVER), F.col("action")).otherwise(OTHER)
    return events_of(kind, courier_actions, order_id=F.col("order_id"), actor=F.col("courier_id"), date=day("time"))


# Per-day changes that the events of a new micro-batch make, given all earlier events

def _of(events: DataFrame, *kinds: str) -> DataFrame:
    return events.where(F.col("kind").isin(*kinds))


def _cancels(events: DataFrame) -> DataFrame:
    return _of(events, CANCEL).select("order_id").distinct()


def _late_cancels(new: DataFrame, old: DataFrame) -> DataFrame:
    return _cancels(new).join(_cancels(old), "order_id", "left_anti")


def _both(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.withColumn("fresh", F.lit(True)).unionByName(old.withColumn("fresh", F.lit(False)))


def order_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Signed unit changes of kept orders by creation day and product.

    An order counts when it is first seen, unless it is cancelled by then; a later
    cancellation takes its units away again.
    """

    def orders(events: DataFrame) -> DataFrame:
        return distinct_orders(_of(events, ORDER), "date", "product_ids")

    added = (
        orders(new)
        .join(_of(old, ORDER).select("order_id"), "order_id", "left_anti")
        .join(_cancels(new.unionByName(old)), "order_id", "left_anti")
    )
    removed = orders(old).join(_late_cancels(new, old), "order_id", "left_semi")
    signed = added.withColumn("units", F.lit(1)).unionByName(removed.withColumn("units", F.lit(-1)))
    return delta_columns(signed.select("units", "date", F.explode("product_ids").alias("product_id")))


def acceptance_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Signed acceptances of kept orders by acceptance day (every repeated row counts)."""
    added = _of(new, ACCEPT).join(_cancels(new.unionByName(old)), "order_id", "left_anti")
    removed = _of(old, ACCEPT).join(_late_cancels(new, old), "order_id", "left_semi")
    return delta_columns(
        added.select("date", F.lit(1).alias("accepted")).unionByName(removed.select("date", F.lit(-1).alias("accepted")))
    )


def active_day_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Courier rows per day; a day with any is active."""
    return delta_columns(_of(new, ACCEPT, DELIVER, OTHER).select("date", F.lit(1).alias("active")))


def delivery_deltas(new: DataFrame, old: DataFrame, min_deliveries: int) -> DataFrame:
    """Deliveries per day, and one more bonus courier where a courier-day first reaches the minimum."""
    courier_days = (
        _both(_of(new, DELIVER), _of(old, DELIVER))
        .groupBy("actor", "date")
        .agg(F.count_if("fresh").alias("deliveries"), F.count_if(~F.col("fresh")).alias("before"))
        .where(F.col("deliveries") > 0)
    )
    reached = (F.col("before") < min_deliveries) & (F.col("before") + F.col("deliveries") >= min_deliveries)
    return delta_columns(courier_days.withColumn("bonus_couriers", reached.cast("long")))


def active_user_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """One change per (day, user) first seen acting that day."""
    pairs = _both(_of(new, USER), _of(old, USER)).groupBy("date", "actor").agg(F.every("fresh").alias("first_seen"))
    return delta_columns(pairs.where("first_seen").withColumn("users", F.lit(1)))


def new_user_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    """Users by first day; a late row with an earlier day moves its user there."""
    firsts = (
        _both(_of(new, USER), _of(old, USER))
        .groupBy("actor")
        .agg(F.min(F.when(F.col("fresh"), F.col("date"))).alias("now"), F.min(F.when(~F.col("fresh"), F.col("date"))).alias("before"))
        .where(F.col("before").isNull() | (F.col("now") < F.col("before")))
    )
    arrives = F.struct(F.col("now").alias("date"), F.lit(1).alias("new_users"))
    leaves = F.struct(F.col("before").alias("date"), F.lit(-1).alias("new_users"))
    return delta_columns(firsts.select(F.inline(F.array(arrives, leaves))).where(F.col("date").isNotNull()))


# Snapshot sink

def merge_events(spark: SparkSession, events: DataFrame, batch_id: int, table: str, figures: tuple[Figure, ...]) -> None:
    """Log one micro-batch of events and add the changes it makes to the snapshot, once per batch id.

    The manifest that names the log's folders and the snapshot is replaced last, so
    a stop part-way leaves the state of the batch before.
    """
    m = read_manifest(spark, table)
    if batch_id < m["batch"]:
        return
    version = store.new_version_name(f"b{batch_id:012d}")
    events.write.mode("errorifexists").parquet(f"{table}/events/{version}")
    new = spark.read.schema(EVENTS).parquet(f"{table}/events/{version}")
    logged = m.get("events", [])
    old = spark.read.schema(EVENTS).parquet(*[f"{table}/events/{v}" for v in logged]) if logged else new.where(F.lit(False))
    merged = reduce(DataFrame.unionByName, [figure(new, old) for figure in figures])
    if "snapshot" in m:
        merged = merged.unionByName(read_snapshot(spark, table))
    sums = merged.groupBy("date", "product_id").agg(*[F.sum(f).cast("long").alias(f) for f in DELTA_FIELDS])
    sums.write.mode("errorifexists").parquet(f"{table}/snapshot/{version}")
    manifest = {"batch": batch_id + 1, "events": [*logged, version], "snapshot": version}
    store.write_text(spark, f"{table}/{store.POINTER}", json.dumps(manifest))


def run_events(spark: SparkSession, state_dir: str, events: list[DataFrame], *figures: Figure) -> str:
    """Run streams of events over everything available; returns the table that holds their ``figures``."""
    table = f"{state_dir}/table"
    query = (
        reduce(DataFrame.unionByName, events)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(lambda df, batch_id: merge_events(spark, df, batch_id, table, figures))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    version = read_manifest(spark, table).get("snapshot")
    if version is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{table}/snapshot/{version}")


def snapshot(spark: SparkSession, table: str, by: tuple[str, ...] = ("date",)) -> DataFrame:
    """Figures of a snapshot table, per day unless ``by`` says otherwise."""
    return read_snapshot(spark, table).groupBy(*by).agg(*[F.sum(f).cast("long").alias(f) for f in DELTA_FIELDS])


# Report views over the snapshot

def sales_view(spark: SparkSession, table: str, amounts: DataFrame) -> DataFrame:
    """Per sales day, each amount of ``amounts`` (product_id and amounts per unit) summed over the units sold.

    A sum is NULL when no unit sold that day has the amount.
    """
    sold = snapshot(spark, table, by=("date", "product_id")).where(F.col("units") > 0)
    names = [c for c in amounts.columns if c != "product_id"]
    return (
        sold.join(amounts, "product_id", "left")
        .groupBy("date")
        .agg(*[F.sum(F.col("units") * F.col(c)).cast(MONEY).alias(c) for c in names])
    )


def courier_cost_view(snap: DataFrame, tariffs: DataFrame, delivery_fee: Decimal) -> DataFrame:
    """date, deliveries, delivery_costs, bonus_couriers, bonus_costs on days with deliveries."""
    days = snap.where(F.col("deliveries") > 0).select("date", "deliveries", "bonus_couriers")
    return with_tariffs(days, tariffs).select(
        "date",
        "deliveries",
        (F.col("deliveries") * F.lit(delivery_fee)).cast(MONEY).alias("delivery_costs"),
        "bonus_couriers",
        F.coalesce((F.col("bonus_couriers") * F.col("bonus_per_courier")).cast(MONEY), zero_money()).alias(
            "bonus_costs"
        ),
    )


def cost_parts_view(snap: DataFrame, tariffs: DataFrame, delivery_fee: Decimal) -> DataFrame:
    """date, fixed, delivery, assembly and bonus costs and their sum on days with any courier activity; no part is NULL."""

    def amount(value: Column) -> Column:
        return F.coalesce(value.cast(MONEY), zero_money())

    days = with_tariffs(snap.where(F.col("active") > 0), tariffs).select(
        "date",
        amount(F.col("fixed_per_day")).alias("fixed_costs"),
        amount(F.col("deliveries") * F.lit(delivery_fee)).alias("delivery_costs"),
        amount(F.col("accepted") * F.col("assembly_per_order")).alias("assembly_costs"),
        amount(F.col("bonus_couriers") * F.col("bonus_per_courier")).alias("bonus_costs"),
    )
    return days.withColumn("costs", sum((F.col(c) for c in days.columns[2:]), F.col("fixed_costs")).cast(MONEY))


def costs_view(snap: DataFrame, tariffs: DataFrame, delivery_fee: Decimal) -> DataFrame:
    """date, costs on days with any courier activity."""
    return cost_parts_view(snap, tariffs, delivery_fee).select("date", "costs")


# Jobs

def stream_daily_revenue(
    spark: SparkSession,
    orders_path: str,
    user_actions_path: str,
    products: DataFrame,
    state_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """date, revenue of kept orders, kept current from order and user event streams."""
    orders = order_events(read_stream(spark, orders_path, "shop_orders", max_files))
    cancels = cancel_events(read_stream(spark, user_actions_path, "user_actions", max_files))
    table = run_events(spark, state_dir, [orders, cancels], order_deltas)
    return sales_view(spark, table, products.select("product_id", F.col("price").alias("revenue"))).orderBy("date")


def stream_daily_active_users(
    spark: SparkSession, user_actions_path: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """date, unique_users kept current from the user event stream."""
    events = user_events(read_stream(spark, user_actions_path, "user_actions", max_files))
    table = run_events(spark, state_dir, [events], active_user_deltas)
    return (
        snapshot(spark, table)
        .where(F.col("users") > 0)
        .select("date", F.col("users").alias("unique_users"))
        .orderBy("date")
    )


def stream_new_users(spark: SparkSession, user_actions_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """date, new_users kept current from the user event stream; late earlier rows move users."""
    events = user_events(read_stream(spark, user_actions_path, "user_actions", max_files))
    table = run_events(spark, state_dir, [events], new_user_deltas)
    return snapshot(spark, table).where(F.col("new_users") > 0).select("date", "new_users").orderBy("date")


def stream_courier_daily_costs(
    spark: SparkSession,
    courier_actions_path: str,
    tariffs: DataFrame,
    state_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int | None = None,
) -> DataFrame:
    """date, deliveries, delivery_costs, bonus_couriers, bonus_costs from the courier stream."""
    events = courier_events(read_stream(spark, courier_actions_path, "courier_actions", max_files))
    table = run_events(spark, state_dir, [events], partial(delivery_deltas, min_deliveries=rules.min_deliveries))
    return courier_cost_view(snapshot(spark, table), tariffs, rules.delivery_fee).orderBy("date")


def stream_daily_costs(
    spark: SparkSession,
    user_actions_path: str,
    courier_actions_path: str,
    tariffs: DataFrame,
    state_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int | None = None,
) -> DataFrame:
    """date and the four cost parts with their sum, kept current from the courier and user streams.

    A cancellation takes its order's assembly costs off the acceptance day, however late it
    arrives.  Tariffs apply when the result is read.
    """
    cancels = cancel_events(read_stream(spark, user_actions_path, "user_actions", max_files))
    couriers = courier_events(read_stream(spark, courier_actions_path, "courier_actions", max_files))
    deliveries = partial(delivery_deltas, min_deliveries=rules.min_deliveries)
    table = run_events(spark, state_dir, [cancels, couriers], acceptance_deltas, active_day_deltas, deliveries)
    return cost_parts_view(snapshot(spark, table), tariffs, rules.delivery_fee).orderBy("date")


def stream_daily_gross_profit(
    spark: SparkSession,
    orders_path: str,
    user_actions_path: str,
    courier_actions_path: str,
    products: DataFrame,
    vat_rates: DataFrame,
    tariffs: DataFrame,
    state_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int | None = None,
) -> DataFrame:
    """The daily gross profit report, kept current from the three event streams."""
    events = [
        order_events(read_stream(spark, orders_path, "shop_orders", max_files)),
        cancel_events(read_stream(spark, user_actions_path, "user_actions", max_files)),
        courier_events(read_stream(spark, courier_actions_path, "courier_actions", max_files)),
    ]
    deliveries = partial(delivery_deltas, min_deliveries=rules.min_deliveries)
    table = run_events(spark, state_dir, events, order_deltas, acceptance_deltas, active_day_deltas, deliveries)
    amounts = product_vat(products, vat_rates, rules.default_vat).select(
        "product_id", F.col("price").alias("revenue"), F.col("goods_tax").alias("tax")
    )
    sales = sales_view(spark, table, amounts)
    return gross_profit_from(sales, costs_view(snapshot(spark, table), tariffs, rules.delivery_fee))
