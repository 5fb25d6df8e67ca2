"""The finance reports.

Each report keeps the row set its definition implies, and the reports differ
on purpose: daily revenue, new-user share and gross profit have a row per
*sales* day, unit economics a row per *activity* day, running unit economics a
row per day on which a *new user* appears.  The ``*_calendar`` and ``weekly``
variants give gap-free or calendar-week views for dashboards.

All windows below run over day-level rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day, iso_weekday, month_start, week_start, weekday_label
from ledgerlens.functions.money import MONEY, rounded_pct, rounded_ratio, zero_money
from ledgerlens.operators import costs as cost_ops
from ledgerlens.operators import orders as order_ops
from ledgerlens.operators import tax as tax_ops
from ledgerlens.operators import users as user_ops
from ledgerlens.operators.series import calendar, running_window, with_change, with_running_totals
from ledgerlens.rules import DEFAULT_RULES, Rules
from ledgerlens.sources.tables import ShopTables


def daily_revenue(t: ShopTables) -> DataFrame:
    """date, revenue, total_revenue, revenue_change (vs the previous listed day)."""
    base = order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products)
    out = with_running_totals(base, "date", {"total_revenue": "revenue"})
    out = with_change(out, "date", "revenue", "revenue_change")
    return out.select(
        "date",
        F.col("revenue").cast(MONEY),
        F.col("total_revenue").cast(MONEY),
        F.col("revenue_change").cast(MONEY),
    ).orderBy("date")


def _unit_economics(revenue: DataFrame, users: DataFrame, paying: DataFrame, key: str) -> DataFrame:
    joined = users.join(paying, key, "left").join(revenue, key, "left")
    return joined.select(
        key,
        rounded_ratio("revenue", "unique_users").alias("arpu"),
        rounded_ratio("revenue", "paying_users").alias("arppu"),
        rounded_ratio("revenue", "number_of_orders").alias("aov"),
    )


def daily_unit_economics(t: ShopTables) -> DataFrame:
    """date, arpu, arppu, aov for each day with any user action."""
    revenue = order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products)
    users = user_ops.daily_active_users(t.user_actions)
    paying = user_ops.daily_paying_activity(t.shop_orders, t.user_actions)
    return _unit_economics(revenue, users, paying, "date").orderBy("date")


def _revenue_by_key(t: ShopTables, key: Column, name: str, since=None) -> DataFrame:
    units = order_ops.daily_product_units(t.shop_orders, t.user_actions)
    if since is not None:
        units = units.where(F.col("date") >= F.lit(since))
    units = units.groupBy(key.alias(name), "product_id").agg(F.sum("units").alias("units"))
    return order_ops.revenue_by(units, t.products, name)


def weekday_revenue(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """weekday_number, revenue of kept units created on or after ``since``."""
    return _revenue_by_key(t, iso_weekday("date"), "weekday_number", rules.since)


def weekday_unit_economics(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """weekday, weekday_number, arpu, arppu, aov pooled by ISO weekday from ``since``.

    Users are distinct across all dates of one weekday, so this is not derivable
    from the daily report.  The cancellation test is not date-limited.
    """
    revenue = weekday_revenue(t, rules)
    users = user_ops.weekday_active_users(t.user_actions, rules.since)
    paying = user_ops.weekday_paying_activity(t.shop_orders, t.user_actions, rules.since)
    ratios = _unit_economics(revenue, users, paying, "weekday_number")
    # 2024-01-01 is a Monday: label each ISO weekday number by a date of that weekday.
    label_date = F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday_number") - 1)
    return ratios.select(
        weekday_label(label_date).alias("weekday"), "weekday_number", "arpu", "arppu", "aov"
    ).orderBy("weekday_number")


def weekly_unit_economics(t: ShopTables) -> DataFrame:
    """week_start, arpu, arppu, aov per calendar week (Monday to Sunday)."""
    revenue = _revenue_by_key(t, week_start("date"), "week_start")
    users = user_ops.active_users(t.user_actions, week_start(day("time")), "week_start")
    paying = user_ops.paying_activity(
        user_ops.paying_pairs(t.shop_orders, t.user_actions), week_start("date"), "week_start"
    )
    return _unit_economics(revenue, users, paying, "week_start").orderBy("week_start")


def running_indicators(t: ShopTables) -> DataFrame:
    """Running new users, new payers, kept orders and revenue on the days new users appear.

    Days without a new user are dropped before accumulating, so their figures
    never reach later rows.
    """
    rows = user_ops.new_users(t.user_actions)
    payers = user_ops.new_paying_users(t.user_actions)
    orders = order_ops.daily_order_count(t.shop_orders, t.user_actions)
    revenue = order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products)
    joined = rows.join(payers, "date", "left").join(orders, "date", "left").join(revenue, "date", "left")
    w = running_window("date")
    return joined.select(
        "date",
        F.sum("new_users").over(w).cast("long").alias("running_unique_users"),
        F.sum(F.coalesce("new_paying_users", F.lit(0))).over(w).cast("long").alias("running_paying_users"),
        F.sum(F.coalesce("number_of_orders", F.lit(0))).over(w).cast("long").alias("running_number_of_orders"),
        F.sum("revenue").over(w).cast(MONEY).alias("running_revenue"),
    )


def running_unit_economics(t: ShopTables) -> DataFrame:
    """date, running_arpu, running_arppu, running_aov on new-user days."""
    ind = running_indicators(t)
    return ind.select(
        "date",
        rounded_ratio("running_revenue", "running_unique_users").alias("running_arpu"),
        rounded_ratio("running_revenue", "running_paying_users").alias("running_arppu"),
        rounded_ratio("running_revenue", "running_number_of_orders").alias("running_aov"),
    ).orderBy("date")


def running_unit_economics_calendar(t: ShopTables) -> DataFrame:
    """Cumulative ARPU, ARPPU and AOV on every calendar day, every day's figures counted."""
    bounds = (
        t.user_actions.select(day("time").alias("d"))
        .unionByName(t.shop_orders.select(day("creation_time").alias("d")))
        .agg(F.min("d").alias("start"), F.max("d").alias("end"))
    )
    joined = (
        calendar(bounds)
        .join(user_ops.new_users(t.user_actions), "date", "left")
        .join(user_ops.new_paying_users(t.user_actions), "date", "left")
        .join(order_ops.daily_order_count(t.shop_orders, t.user_actions), "date", "left")
        .join(order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products), "date", "left")
    )
    w = running_window("date")
    cum = joined.select(
        "date",
        F.sum(F.coalesce("new_users", F.lit(0))).over(w).alias("users"),
        F.sum(F.coalesce("new_paying_users", F.lit(0))).over(w).alias("payers"),
        F.sum(F.coalesce("number_of_orders", F.lit(0))).over(w).alias("orders"),
        F.sum(F.coalesce(F.col("revenue"), zero_money())).over(w).cast(MONEY).alias("revenue"),
    )
    return cum.select(
        "date",
        rounded_ratio("revenue", "users").alias("running_arpu"),
        rounded_ratio("revenue", "payers").alias("running_arppu"),
        rounded_ratio("revenue", "orders").alias("running_aov"),
    ).orderBy("date")


def new_user_revenue_share(t: ShopTables) -> DataFrame:
    """date, revenue, new_users_revenue and the new/returning percent split per sales day."""
    revenue = order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products)
    new = user_ops.new_users_revenue(t.shop_orders, t.user_actions, t.products)
    joined = revenue.join(new, "date", "left")
    return joined.select(
        "date",
        F.col("revenue").cast(MONEY),
        F.col("new_users_revenue").cast(MONEY),
        F.when(F.col("new_users_revenue").isNotNull(), rounded_pct("new_users_revenue", "revenue"))
        .cast(MONEY)
        .alias("new_users_revenue_share"),
        F.when(
            F.col("new_users_revenue").isNotNull(),
            rounded_pct(F.col("revenue") - F.col("new_users_revenue"), "revenue"),
        )
        .cast(MONEY)
        .alias("old_users_revenue_share"),
    ).orderBy("date")


def _revenue_and_tax(t: ShopTables, rules: Rules) -> DataFrame:
    return tax_ops.daily_revenue_and_tax(t.shop_orders, t.user_actions, t.products, t.vat_rates, rules.default_vat)


def _costs(t: ShopTables, rules: Rules) -> DataFrame:
    return cost_ops.daily_costs(
        t.courier_actions, t.user_actions, t.tariffs, rules.delivery_fee, rules.min_deliveries
    )


PROFIT_TOTALS = {
    "total_revenue": "revenue",
    "total_costs": "costs",
    "total_tax": "tax",
    "total_gross_profit": "gross_profit",
}

PROFIT_COLUMNS = [
    "date",
    "revenue",
    "costs",
    "tax",
    "gross_profit",
    "total_revenue",
    "total_costs",
    "total_tax",
    "total_gross_profit",
    "gross_profit_ratio",
    "total_gross_profit_ratio",
]


def _profit(joined: DataFrame) -> DataFrame:
    with_profit = joined.withColumn(
        "gross_profit", (F.col("revenue") - F.col("costs") - F.col("tax")).cast(MONEY)
    )
    out = with_running_totals(with_profit, "date", PROFIT_TOTALS)
    out = out.withColumns(
        {
            "gross_profit_ratio": rounded_pct("gross_profit", "revenue"),
            "total_gross_profit_ratio": rounded_pct("total_gross_profit", "total_revenue"),
        }
    )
    return out.select(*[F.col(c).cast(MONEY) if c != "date" else F.col(c) for c in PROFIT_COLUMNS]).orderBy(
        "date"
    )


def gross_profit_from(revenue_and_tax: DataFrame, costs: DataFrame) -> DataFrame:
    """Gross profit report from daily (date, revenue, tax) and (date, costs) tables.

    Sales days only: cost days without sales are dropped and a sales day without
    courier activity has NULL costs, which the running costs and profit skip.
    """
    return _profit(revenue_and_tax.join(costs, "date", "left"))


def daily_gross_profit(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue - costs - VAT per sales day, four running totals, daily and cumulative margin."""
    return gross_profit_from(_revenue_and_tax(t, rules), _costs(t, rules))


def daily_gross_profit_calendar(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gross profit on every calendar day between the first and last sales or cost day."""
    rt = _revenue_and_tax(t, rules)
    costs = _costs(t, rules)
    bounds = (
        rt.select("date")
        .unionByName(costs.select("date"))
        .agg(F.min("date").alias("start"), F.max("date").alias("end"))
    )
    joined = (
        calendar(bounds)
        .join(rt, "date", "left")
        .join(costs, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("revenue"), zero_money()).alias("revenue"),
            F.coalesce(F.col("costs"), zero_money()).alias("costs"),
            F.coalesce(F.col("tax"), zero_money()).alias("tax"),
        )
    )
    return _profit(joined)


def monthly_gross_profit(t: ShopTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """month_start, revenue, costs, tax, gross_profit, gross_profit_ratio; every day counted."""
    rt = _revenue_and_tax(t, rules).select(
        month_start("date").alias("month_start"), "revenue", "tax", F.lit(None).cast(MONEY).alias("costs")
    )
    costs = _costs(t, rules).select(
        month_start("date").alias("month_start"),
        F.lit(None).cast(MONEY).alias("revenue"),
        F.lit(None).cast(MONEY).alias("tax"),
        "costs",
    )
    months = rt.unionByName(costs).groupBy("month_start").agg(
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("costs"), zero_money()).cast(MONEY).alias("costs"),
        F.coalesce(F.sum("tax"), zero_money()).cast(MONEY).alias("tax"),
    )
    return months.select(
        "month_start",
        "revenue",
        "costs",
        "tax",
        (F.col("revenue") - F.col("costs") - F.col("tax")).cast(MONEY).alias("gross_profit"),
    ).withColumn("gross_profit_ratio", rounded_pct("gross_profit", "revenue")).orderBy("month_start")


def daily_revenue_calendar(t: ShopTables) -> DataFrame:
    """Kept revenue on every calendar day of the order period (0.00 without sales), running total, change."""
    bounds = t.shop_orders.agg(
        day(F.min("creation_time")).alias("start"), day(F.max("creation_time")).alias("end")
    )
    base = order_ops.daily_revenue_base(t.shop_orders, t.user_actions, t.products)
    filled = calendar(bounds).join(base, "date", "left").select(
        "date", F.coalesce(F.col("revenue"), zero_money()).cast(MONEY).alias("revenue")
    )
    out = with_running_totals(filled, "date", {"total_revenue": "revenue"})
    out = with_change(out, "date", "revenue", "revenue_change")
    return out.select(
        "date", "revenue", F.col("total_revenue").cast(MONEY), F.col("revenue_change").cast(MONEY)
    ).orderBy("date")
