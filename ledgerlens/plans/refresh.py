"""Refreshing all published reports together after each delivery of new rows.

The seven reports of a delivery form one set of tables.  A set is written in full and
checked before a manifest names it, so readers see the old set or the new one, never a
mix, and a run stopped part-way is simply done again.  Every delivery also logs how many
published rows it added, removed and restated.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import checks, publish
from ledgerlens.rules import DEFAULT_RULES, Rules
from ledgerlens.sources import store
from ledgerlens.sources.tables import ShopTables

#: What a row of a report stands for, where it is not a date.
KEYS = {"weekday_unit_economics": "weekday_number", "product_revenue_share": "product_name"}
LOG = "delivery int, report string, row_count long, rows_added long, rows_removed long, rows_restated long"
#: Written reports that the checks compare, by the name of their figures.
CHECKED = {
    "revenue": "daily_revenue",
    "new_user_share": "new_user_revenue_share",
    "gross_profit": "daily_gross_profit",
    "product_share": "product_revenue_share",
}


def _manifest(spark: SparkSession, output: str) -> dict:
    text = store.read_text(spark, f"{output.rstrip('/')}/{store.POINTER}")
    return json.loads(text) if text else {"delivery": 0, "set": None, "logs": []}


def read_report(spark: SparkSession, output: str, report: str) -> DataFrame | None:
    """One report of the published set (None before the first)."""
    current = _manifest(spark, output)["set"]
    return current and spark.read.parquet(f"{output.rstrip('/')}/{current}/{report}")


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """delivery, report, row_count, rows_added, rows_removed, rows_restated of all deliveries."""
    paths = [f"{output.rstrip('/')}/{log}" for log in _manifest(spark, output)["logs"]]
    return spark.read.schema(LOG).parquet(*paths) if paths else spark.createDataFrame([], LOG)


def count_changes(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """row_count, rows_added, rows_removed, rows_restated between two states of a report; NULL equals NULL."""
    before = after.where("false") if before is None else before
    old, new = (df.select(F.col(key).alias(f"{side}_key"), F.struct(*after.columns).alias(side)) for side, df in (("old", before), ("new", after)))
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    is_old, is_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count(F.when(is_new, 1)).alias("row_count"),
        F.count(F.when(is_new & ~is_old, 1)).alias("rows_added"),
        F.count(F.when(is_old & ~is_new, 1)).alias("rows_removed"),
        F.count(F.when(is_old & is_new & ~F.col("old").eqNullSafe(F.col("new")), 1)).alias("rows_restated"),
    )


def refresh_reports(spark: SparkSession, t: ShopTables, output: str, delivery: int, rules: Rules = DEFAULT_RULES) -> bool:
    """Publish the reports over ``t``, all rows up to ``delivery`` (1, 2, ...); False if that is done already.

    Raises ConsistencyError, and leaves the published set as it is, if the new reports disagree.
    """
    manifest = _manifest(spark, output)
    if delivery <= manifest["delivery"]:
        return False
    root, version = output.rstrip("/"), store.new_version_name(f"d{delivery:06d}")
    written = {}
    with publish.shared_steps(t, rules):
        for name, plan in publish.report_plans(t, rules).items():
            plan().write.parquet(f"{root}/{version}/{name}")
            written[name] = spark.read.parquet(f"{root}/{version}/{name}")
        figures = checks.report_figures(t, rules) | {figure: written[name] for figure, name in CHECKED.items()}
        checks.raise_on_failure(checks.compare_figures(figures).collect())

    changes = None
    for name, report in written.items():
        counted = count_changes(read_report(spark, output, name), report, KEYS.get(name, "date"))
        row = counted.select(F.lit(delivery).cast("int").alias("delivery"), F.lit(name).alias("report"), "*")
        changes = row if changes is None else changes.unionByName(row)
    log = f"log/{version}"
    changes.coalesce(1).write.parquet(f"{root}/{log}")
    new = {"delivery": delivery, "set": version, "logs": [*manifest["logs"], log]}
    store.write_text(spark, f"{root}/{store.POINTER}", json.dumps(new))
    return True
