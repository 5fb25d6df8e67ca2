"""Distinct active users of any period, from one stored sketch per day.

A day's users are kept as a HyperLogLog sketch of some kilobytes.  Sketches merge without
counting anyone twice, so a week or a month is answered from as many small rows as it has
days, and the event log is scanned once.  The standard error is below one percent.

Each batch of events adds its own sketches in folders by date and leaves all others as
they are; a manifest names the batches merged, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day
from ledgerlens.sources import store

#: Logarithm of the number of sketch registers; 14 gives a standard error of 0.8 percent.
REGISTERS = 14
SKETCHES = "users binary, batch string, date date"


def _manifest(spark: SparkSession, target: str) -> dict[str, str]:
    text = store.read_text(spark, f"{target}/{store.POINTER}")
    return json.loads(text) if text else {}


def add_events(spark: SparkSession, target: str, batch: str, user_actions: DataFrame) -> bool:
    """Summarise the batch named ``batch`` of user events per date; False if it was added before."""
    m = _manifest(spark, target)
    if batch in m:
        return False
    sketches = user_actions.groupBy(day("time").alias("date")).agg(F.hll_sketch_agg("user_id", F.lit(REGISTERS)).alias("users"))
    folder = store.new_version_name("batch=b")
    sketches.write.partitionBy("date").parquet(f"{target}/{folder}")
    store.write_text(spark, f"{target}/{store.POINTER}", json.dumps({**m, batch: folder}))
    return True


def daily_sketches(spark: SparkSession, target: str) -> DataFrame:
    """date, users: one sketch per date with events; only the dates asked for are read."""
    folders = [f"{target}/{folder}" for folder in _manifest(spark, target).values()]
    reader = spark.read.schema(SKETCHES).option("basePath", target)
    found = reader.parquet(*folders) if folders else spark.createDataFrame([], SKETCHES)
    return found.groupBy("date").agg(F.hll_union_agg("users").alias("users"))


def _estimate(sketches: Column | str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("long")


def active_users_between(spark: SparkSession, target: str, first: dt.date, last: dt.date) -> int:
    """About how many users were active from ``first`` to ``last``, both included."""
    within = daily_sketches(spark, target).where(F.col("date").between(first, last))
    return within.agg(_estimate("users").alias("n")).first()["n"]


def rolling_active_users(spark: SparkSession, target: str) -> DataFrame:
    """date, week_users_estimate, month_users_estimate: users active on the 7 and 30 dates that end with each date.

    One row per calendar date from the first to the last with events.
    """
    sketches = daily_sketches(spark, target)
    span = sketches.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    # Every sketch goes to the dates it counts for, 30 at most.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ahead")
    counted = sketches.select("date", "users", ahead).select(F.date_add("date", F.col("ahead")).alias("date"), "ahead", "users")
    return (
        dates.join(counted, "date", "left")
        .groupBy("date")
        .agg(
            _estimate(F.when(F.col("ahead") < 7, F.col("users"))).alias("week_users_estimate"),
            _estimate("users").alias("month_users_estimate"),
        )
        .orderBy("date")
    )
