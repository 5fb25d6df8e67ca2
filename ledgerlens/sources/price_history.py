"""A stored history of catalogue prices with validity periods.

Every catalogue delivery is compared with the prices in force.  A changed or withdrawn
price ends its period and is added to the closed periods, which are never written again;
a changed or new one starts a period.  Only the prices in force are written anew.

A manifest names the folders that make up the history and is swapped last, so a stop
part-way leaves the history as it was, and merging a delivery again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import store

PERIODS = "product_id long, price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz"


@dataclass(frozen=True)
class PriceHistory:
    """``periods``: product_id, price, valid_from (inclusive), valid_to (exclusive, null while in force).

    ``deliveries`` holds the times of all merged deliveries in order.
    """

    periods: DataFrame
    deliveries: tuple[dt.datetime, ...]


def _manifest(spark: SparkSession, target: str) -> dict:
    text = store.read_text(spark, f"{target}/{store.POINTER}")
    return json.loads(text) if text else {"deliveries": [], "closed": [], "in_force": None}


def _read(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], PERIODS)
    return spark.read.schema(PERIODS).parquet(*[f"{target}/{f}" for f in folders])


def merge_prices(spark: SparkSession, target: str, delivered_at: dt.datetime, catalogue: DataFrame) -> bool:
    """Merge the catalogue (``product_id``, ``price``) delivered at ``delivered_at``; False if that is no news.

    A delivery holds the whole catalogue, one row per product; deliveries come in the order of their times.
    """
    target = target.rstrip("/")
    m = _manifest(spark, target)
    if m["deliveries"] and delivered_at.isoformat() <= m["deliveries"][-1]:
        return False
    now = F.lit(delivered_at).cast("timestamp_ntz")
    held = _read(spark, target, [m["in_force"]] if m["in_force"] else []).select(
        "product_id", F.struct("price", "valid_from").alias("old")
    )
    both = held.join(catalogue.select("product_id", F.struct("price").alias("new")), "product_id", "full")
    unchanged = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.price").eqNullSafe(F.col("new.price"))
    ended = both.where(F.col("old").isNotNull() & ~unchanged).select("product_id", "old.*", now.alias("valid_to"))
    in_force = both.where("new is not null").select(
        "product_id",
        "new.price",
        F.when(unchanged, F.col("old.valid_from")).otherwise(now).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    version = store.new_version_name(f"d{len(m['deliveries']) + 1:06d}")
    ended.write.parquet(f"{target}/closed/{version}")
    in_force.write.parquet(f"{target}/in_force/{version}")
    m = {
        "deliveries": [*m["deliveries"], delivered_at.isoformat()],
        "closed": [*m["closed"], f"closed/{version}"],
        "in_force": f"in_force/{version}",
    }
    store.write_text(spark, f"{target}/{store.POINTER}", json.dumps(m))
    return True


def read_prices(spark: SparkSession, target: str) -> PriceHistory:
    """The whole stored history; empty before the first delivery."""
    target = target.rstrip("/")
    m = _manifest(spark, target)
    folders = [*m["closed"], *([m["in_force"]] if m["in_force"] else [])]
    return PriceHistory(_read(spark, target, folders), tuple(map(dt.datetime.fromisoformat, m["deliveries"])))
