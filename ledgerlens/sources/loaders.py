"""Loading raw files into clean tables, with a quarantine for rows that break the contract.

Each loader reads with an explicit schema, splits the rows into a clean table
and a quarantine (every quarantined row carries a ``reason``), and commits both
as new versions of ``<output>/<table>`` and ``<output>/<table>_quarantine``
(see :mod:`ledgerlens.sources.store`), so a rerun after a stop replaces the
visible output whole.  Values are never normalised: action strings and product
names are kept byte for byte, because cost and tax rules compare them exactly.

Duplicate handling follows what downstream jobs count: repeated event rows are
all kept (costs count rows), while orders and products collapse identical
copies and quarantine ids whose copies disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import store
from ledgerlens.sources.tables import SCHEMAS


@dataclass(frozen=True)
class LoadResult:
    clean: DataFrame
    quarantine: DataFrame
    clean_path: str
    quarantine_path: str


def _null_reason(required: list[str]) -> Column:
    """'null <col>[, null <col>]' naming every required column that is NULL, else NULL."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in required]
    reason = F.concat_ws(", ", *parts)
    return F.when(reason == "", F.lit(None)).otherwise(reason)


def split_events(raw: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Clean rows (all ``required`` non-null, repeats kept) and quarantined rows with a reason."""
    tagged = raw.withColumn("reason", _null_reason(required))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def split_keyed(raw: DataFrame, key: str, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """One clean row per ``key`` whose copies are identical; conflicting ids and NULLs quarantined.

    Copies are collapsed per (all columns) first, so a hot id repeated many
    times costs one row per map task before the shuffle.
    """
    tagged = raw.withColumn("reason", _null_reason(required))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    variants = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    conflicting = per_key.where(F.col("variants") > 1).select(key)
    clean = variants.join(conflicting, key, "left_anti").drop("copies")
    conflict_rows = valid.join(conflicting, key, "left_semi").withColumn(
        "reason", F.lit(f"conflicting copies of {key}")
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).unionByName(conflict_rows)
    return clean, quarantine


def _commit(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame, output: str) -> LoadResult:
    base = output.rstrip("/")
    clean_path = store.write_version(clean, f"{base}/{name}")
    quarantine_path = store.write_version(quarantine, f"{base}/{name}_quarantine")
    return LoadResult(
        clean=spark.read.schema(SCHEMAS[name]).parquet(clean_path),
        quarantine=spark.read.parquet(quarantine_path),
        clean_path=clean_path,
        quarantine_path=quarantine_path,
    )


def load_user_actions(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.schema(SCHEMAS["user_actions"]).parquet(source)
    clean, quarantine = split_events(raw, ["user_id", "order_id", "time"])
    return _commit(spark, "user_actions", clean, quarantine, output)


def load_courier_actions(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.schema(SCHEMAS["courier_actions"]).parquet(source)
    clean, quarantine = split_events(raw, ["courier_id", "order_id", "time"])
    return _commit(spark, "courier_actions", clean, quarantine, output)


def load_shop_orders(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.schema(SCHEMAS["shop_orders"]).parquet(source)
    clean, quarantine = split_keyed(raw, "order_id", ["order_id", "creation_time"])
    return _commit(spark, "shop_orders", clean, quarantine, output)


def load_products(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.schema(SCHEMAS["products"]).parquet(source)
    clean, quarantine = split_keyed(raw, "product_id", ["product_id"])
    return _commit(spark, "products", clean, quarantine, output)
