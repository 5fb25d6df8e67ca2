"""Schemas of the shop tables and readers that apply them.

Every table is read with an explicit schema, so a file with a drifted type fails
at read time instead of silently changing report types, and Parquet scans see
only the columns and filters each plan asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHOP_ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("creation_time", TimestampNTZType()),
        StructField("product_ids", ArrayType(LongType())),
    ]
)
USER_ACTIONS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("order_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampNTZType()),
    ]
)
COURIER_ACTIONS = StructType(
    [
        StructField("courier_id", LongType()),
        StructField("order_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampNTZType()),
    ]
)
PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("name", StringType()),
        StructField("price", DecimalType(18, 2)),
    ]
)
VAT_RATES = StructType(
    [
        StructField("name", StringType()),
        StructField("vat_percentage", IntegerType()),
    ]
)
TARIFFS = StructType(
    [
        StructField("month", IntegerType()),
        StructField("fixed_per_day", DecimalType(18, 2)),
        StructField("assembly_per_order", DecimalType(18, 2)),
        StructField("bonus_per_courier", DecimalType(18, 2)),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "user_actions": USER_ACTIONS,
    "courier_actions": COURIER_ACTIONS,
    "products": PRODUCTS,
    "vat_rates": VAT_RATES,
    "tariffs": TARIFFS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class ShopTables:
    """The inputs of the finance reports.

    shop_orders      one row per placed order; re-sent copies share order_id and values
    user_actions     create_order / cancel_order events by users
    products         the catalogue: current price and the name that decides VAT
    courier_actions  accept_order / deliver_order events by couriers
    vat_rates        names taxed at a reduced rate
    tariffs          cost rates by calendar month number
    """

    shop_orders: DataFrame
    user_actions: DataFrame
    products: DataFrame
    courier_actions: DataFrame | None = None
    vat_rates: DataFrame | None = None
    tariffs: DataFrame | None = None


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """Lazily read all six tables from ``folder``."""
    return ShopTables(
        shop_orders=read_table(spark, folder, "shop_orders"),
        user_actions=read_table(spark, folder, "user_actions"),
        products=read_table(spark, folder, "products"),
        courier_actions=read_table(spark, folder, "courier_actions"),
        vat_rates=read_table(spark, folder, "vat_rates"),
        tariffs=read_table(spark, folder, "tariffs"),
    )
