"""Cross-checks that the finance reports agree before they reach dashboards.

Each check is a Spark aggregation over the reports themselves (day- or
product-level rows), producing one row: check_name, passed, detail.
``run_consistency_checks`` evaluates them and fails the run if any does not pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, zero_money
from ledgerlens.operators import costs as cost_ops
from ledgerlens.operators import products as product_ops
from ledgerlens.operators import tax as tax_ops
from ledgerlens.plans import reports
from ledgerlens.rules import DEFAULT_RULES, Rules
from ledgerlens.sources.tables import ShopTables


class ConsistencyError(RuntimeError):
    """Raised when a published report disagrees with another."""


def _mismatch_check(name: str, left: DataFrame, right: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows present on one side only, or differing (NULL-safe) in ``cols``, count as mismatches."""
    lsel = left.select(key, *[F.col(c).alias(f"l_{c}") for c in cols], F.lit(True).alias("l_row"))
    rsel = right.select(key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("r_row"))
    joined = lsel.join(rsel, key, "full")
    same: Column = F.col("l_row").isNotNull() & F.col("r_row").isNotNull()
    for c in cols:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    bad = joined.agg(F.count(F.when(~same, 1)).alias("bad"), F.count(F.lit(1)).alias("rows"))
    return bad.select(
        F.lit(name).alias("check_name"),
        (F.col("bad") == 0).alias("passed"),
        F.format_string("%d of %d keys differ", F.col("bad"), F.col("rows")).alias("detail"),
    )


def _summed_cost_parts(t: ShopTables, rules: Rules) -> DataFrame:
    """date, costs: the four cost queries, each computed on its own, added up."""
    parts = (
        cost_ops.fixed_costs(t.courier_actions, t.tariffs),
        cost_ops.delivery_costs(t.courier_actions, rules.delivery_fee),
        cost_ops.assembly_costs(t.courier_actions, t.user_actions, t.tariffs),
        cost_ops.bonus_costs(t.courier_actions, t.tariffs, rules.min_deliveries),
    )
    amounts = reduce(DataFrame.union, [p.toDF("date", "amount") for p in parts])
    return amounts.groupBy("date").agg(F.coalesce(F.sum("amount").cast(MONEY), zero_money()).alias("costs"))


def report_figures(t: ShopTables, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The figures that the checks compare, by name."""
    by_rate = tax_ops.daily_tax_by_rate(t.shop_orders, t.user_actions, t.products, t.vat_rates, rules.default_vat)
    return {
        "revenue": reports.daily_revenue(t),
        "new_user_share": reports.new_user_revenue_share(t),
        "gross_profit": reports.daily_gross_profit(t, rules),
        "product_share": product_ops.product_revenue_share(
            t.shop_orders, t.user_actions, t.products, rules.threshold, rules.other_label
        ),
        "costs": cost_ops.daily_costs(
            t.courier_actions, t.user_actions, t.tariffs, rules.delivery_fee, rules.min_deliveries
        ),
        "cost_parts": _summed_cost_parts(t, rules),
        "tax": tax_ops.daily_revenue_and_tax(t.shop_orders, t.user_actions, t.products, t.vat_rates, rules.default_vat),
        "tax_by_rate": by_rate.groupBy("date").agg(F.sum("revenue").alias("revenue"), F.sum("tax").alias("tax")),
    }


def compare_figures(f: dict[str, DataFrame]) -> DataFrame:
    """check_name, passed, detail for every comparison between the given figures."""
    last_total = f["revenue"].agg(F.max_by("total_revenue", "date").alias("v"))
    products_total = f["product_share"].agg(F.sum("revenue")).scalar()
    products_check = last_total.select(
        F.lit("products_total_equals_r1").alias("check_name"),
        F.col("v").eqNullSafe(products_total).alias("passed"),
        F.format_string(
            "products %s, daily total %s", products_total.cast("string"), F.col("v").cast("string")
        ).alias("detail"),
    )
    return (
        _mismatch_check("revenue_r5_equals_r1", f["new_user_share"], f["revenue"], "date", ["revenue"])
        .unionByName(_mismatch_check("revenue_r7_equals_r1", f["gross_profit"], f["revenue"], "date", ["revenue"]))
        .unionByName(products_check)
        .unionByName(_mismatch_check("costs_equal_breakdown", f["costs"], f["cost_parts"], "date", ["costs"]))
        .unionByName(_mismatch_check("tax_by_rate_sums", f["tax_by_rate"], f["tax"], "date", ["revenue", "tax"]))
    )


def consistency_checks(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """check_name, passed, detail for every cross-report check."""
    return compare_figures(report_figures(t, rules))


def raise_on_failure(rows: list[Row]) -> None:
    """Raise ConsistencyError naming every check in ``rows`` that did not pass."""
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise ConsistencyError("; ".join(f"{r['check_name']}: {r['detail']}" for r in failed))


def run_consistency_checks(spark: SparkSession, t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Evaluate the checks; raise ConsistencyError if any fails, else return their rows."""
    rows = consistency_checks(t, rules).collect()
    raise_on_failure(rows)
    return spark.createDataFrame(rows, "check_name string, passed boolean, detail string")
