"""Runnable jobs: each takes a session and a folder of ``<table>.parquet`` files.

These are the entry points a scheduler calls; each reads the tables it needs
and returns the (lazy) result of one report or operator with the default
business rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import active_periods, baskets, customers, demand, profit, settlement
from ledgerlens.operators import costs as cost_ops
from ledgerlens.operators import orders as order_ops
from ledgerlens.operators import products as product_ops
from ledgerlens.operators import service as service_ops
from ledgerlens.operators import tax as tax_ops
from ledgerlens.operators import users as user_ops
from ledgerlens.plans import checks, publish, reports
from ledgerlens.rules import DEFAULT_RULES as R
from ledgerlens.session import work_root
from ledgerlens.sources import loaders, store
from ledgerlens.sources.tables import ShopTables, read_shop_tables, read_table, table_path
from ledgerlens.streaming import streams


def tables(spark: SparkSession, folder: str) -> ShopTables:
    return read_shop_tables(spark, folder)


# Reports

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue(tables(spark, folder))


def daily_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_unit_economics(tables(spark, folder))


def weekday_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_unit_economics(tables(spark, folder), R)


def running_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_unit_economics(tables(spark, folder))


def new_user_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_user_revenue_share(tables(spark, folder))


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.product_revenue_share(t.shop_orders, t.user_actions, t.products, R.threshold, R.other_label)


def daily_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_gross_profit(tables(spark, folder), R)


def weekly_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_unit_economics(tables(spark, folder))


def running_unit_economics_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_unit_economics_calendar(tables(spark, folder))


def daily_gross_profit_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_gross_profit_calendar(tables(spark, folder), R)


def monthly_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_gross_profit(tables(spark, folder), R)


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_calendar(tables(spark, folder))


def product_revenue_share_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.product_revenue_share_recomputed(
        t.shop_orders, t.user_actions, t.products, R.threshold, R.other_label
    )


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_revenue(tables(spark, folder), R)


def running_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_indicators(tables(spark, folder))


# Orders

def cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_ops.cancelled_orders(read_table(spark, folder, "user_actions"))


def kept_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.kept_orders(t.shop_orders, t.user_actions)


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    return order_ops.order_items(read_table(spark, folder, "shop_orders"))


def priced_items(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.priced_items(t.shop_orders, t.user_actions, t.products)


def order_values(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.order_values(t.shop_orders, t.products)


def daily_order_count(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.daily_order_count(t.shop_orders, t.user_actions)


def cancellation_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.cancellation_rate_daily(t.shop_orders, t.user_actions)


def unknown_product_items(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.unknown_product_items(t.shop_orders, t.products)


def orphan_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.orphan_actions(t.shop_orders, t.user_actions, t.courier_actions)


def late_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.late_cancellations(t.shop_orders, t.user_actions, t.courier_actions, t.products)


def action_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.action_value_profile(t.user_actions, t.courier_actions)


# Users

def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.daily_active_users(read_table(spark, folder, "user_actions"))


def weekday_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.weekday_active_users(read_table(spark, folder, "user_actions"), R.since)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.approx_daily_active_users(read_table(spark, folder, "user_actions"))


def daily_paying_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.daily_paying_activity(t.shop_orders, t.user_actions)


def weekday_paying_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.weekday_paying_activity(t.shop_orders, t.user_actions, R.since)


def approx_daily_paying_users(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.approx_daily_paying_users(t.shop_orders, t.user_actions)


def first_activity(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.first_activity(read_table(spark, folder, "user_actions"))


def new_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.new_users(read_table(spark, folder, "user_actions"))


def first_paid_activity(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.first_paid_activity(read_table(spark, folder, "user_actions"))


def new_paying_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_ops.new_paying_users(read_table(spark, folder, "user_actions"))


def user_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.user_daily_revenue(t.shop_orders, t.user_actions, t.products)


def first_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.first_day_revenue(t.shop_orders, t.user_actions, t.products)


def new_users_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.new_users_revenue(t.shop_orders, t.user_actions, t.products)


def cohort_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.cohort_daily_revenue(t.shop_orders, t.user_actions, t.products)


def user_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.user_revenue_summary(t.shop_orders, t.user_actions, t.products)


def top_users_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return user_ops.top_users_by_revenue(t.shop_orders, t.user_actions, t.products)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return order_ops.order_value_quantiles(t.shop_orders, t.user_actions, t.products)


# Products

def product_units(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.product_units(t.shop_orders, t.user_actions)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.product_revenue(t.shop_orders, t.user_actions, t.products)


def product_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.product_daily_revenue(t.shop_orders, t.user_actions, t.products)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return product_ops.top_products_by_revenue(t.shop_orders, t.user_actions, t.products)


# Tax

def item_vat(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return tax_ops.item_vat(t.shop_orders, t.user_actions, t.products, t.vat_rates, R.default_vat)


def daily_revenue_and_tax(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return tax_ops.daily_revenue_and_tax(t.shop_orders, t.user_actions, t.products, t.vat_rates, R.default_vat)


def daily_tax_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return tax_ops.daily_tax_by_rate(t.shop_orders, t.user_actions, t.products, t.vat_rates, R.default_vat)


def vat_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return tax_ops.vat_name_mismatches(t.products, t.vat_rates)


# Costs

def fixed_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.fixed_costs(t.courier_actions, t.tariffs)


def delivery_costs(spark: SparkSession, folder: str) -> DataFrame:
    return cost_ops.delivery_costs(read_table(spark, folder, "courier_actions"), R.delivery_fee)


def assembly_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.assembly_costs(t.courier_actions, t.user_actions, t.tariffs)


def bonus_courier_days(spark: SparkSession, folder: str) -> DataFrame:
    return cost_ops.bonus_courier_days(read_table(spark, folder, "courier_actions"), R.min_deliveries)


def bonus_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.bonus_costs(t.courier_actions, t.tariffs, R.min_deliveries)


def daily_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.daily_costs(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee, R.min_deliveries)


def daily_cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.daily_cost_breakdown(
        t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee, R.min_deliveries
    ).orderBy("date")


def courier_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    return cost_ops.courier_daily_load(read_table(spark, folder, "courier_actions"), R.min_deliveries)


def courier_bonus_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.courier_bonus_totals(t.courier_actions, t.tariffs, R.min_deliveries)


# Checks, publishing and loading

def _state_folder(spark: SparkSession, purpose: str, folder: str) -> str:
    """Per-input folder for job output under the session's shared work folder."""
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{purpose}/{digest}"


def reports_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return checks.run_consistency_checks(spark, tables(spark, folder), R)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_reports(spark, tables(spark, folder), _state_folder(spark, "published", folder), R)


def load_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_user_actions(
        spark, table_path(folder, "user_actions"), _state_folder(spark, "loaded", folder)
    ).clean


def load_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_shop_orders(
        spark, table_path(folder, "shop_orders"), _state_folder(spark, "loaded", folder)
    ).clean


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_products(spark, table_path(folder, "products"), _state_folder(spark, "loaded", folder)).clean


def load_courier_actions(spark: SparkSession, folder: str) -> DataFrame:
    return loaders.load_courier_actions(
        spark, table_path(folder, "courier_actions"), _state_folder(spark, "loaded", folder)
    ).clean


# Streams: each keeps its state (checkpoint and snapshot) under the shared work folder,
# so running the job again continues from where the previous run stopped.  The layout
# tag changes whenever the streaming plans change shape, as old checkpoints cannot resume them.
STREAM_LAYOUT = "streams-v4"
# Files of each table per micro-batch: a first run works through a long history in steps.
MAX_FILES = 1000


def _stream_folder(spark: SparkSession, purpose: str, folder: str, *names: str) -> str:
    """The state folder of a stream over the tables ``names``.

    Files added to a table's folder continue the stream.  A table that is a single
    file can only change by being replaced, which starts a fresh state.
    """
    files = [p for p in (table_path(folder, n) for n in names) if store.is_file(spark, p)]
    state = _state_folder(spark, f"{STREAM_LAYOUT}/{purpose}", folder)
    return f"{state}-{store.files_digest(spark, *files)}" if files else state


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_daily_revenue(
        spark,
        table_path(folder, "shop_orders"),
        table_path(folder, "user_actions"),
        read_table(spark, folder, "products"),
        _stream_folder(spark, "daily_revenue", folder, "shop_orders", "user_actions"),
        MAX_FILES,
    )


def stream_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_daily_active_users(
        spark, table_path(folder, "user_actions"), _stream_folder(spark, "daily_active_users", folder, "user_actions"), MAX_FILES
    )


def stream_new_users(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_new_users(
        spark, table_path(folder, "user_actions"), _stream_folder(spark, "new_users", folder, "user_actions"), MAX_FILES
    )


def stream_courier_daily_costs(spark: SparkSession, folder: str) -> DataFrame:
    return streams.stream_courier_daily_costs(
        spark,
        table_path(folder, "courier_actions"),
        read_table(spark, folder, "tariffs"),
        _stream_folder(spark, "courier_daily_costs", folder, "courier_actions"),
        R,
        MAX_FILES,
    )


def stream_daily_costs(spark: SparkSession, folder: str) -> DataFrame:
    """All four cost parts per day, kept current from the courier and user event streams."""
    return streams.stream_daily_costs(
        spark,
        table_path(folder, "user_actions"),
        table_path(folder, "courier_actions"),
        read_table(spark, folder, "tariffs"),
        _stream_folder(spark, "daily_costs", folder, "user_actions", "courier_actions"),
        R,
        MAX_FILES,
    )


def stream_daily_gross_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return streams.stream_daily_gross_profit(
        spark,
        table_path(folder, "shop_orders"),
        table_path(folder, "user_actions"),
        table_path(folder, "courier_actions"),
        t.products,
        t.vat_rates,
        t.tariffs,
        _stream_folder(spark, "daily_gross_profit", folder, "shop_orders", "user_actions", "courier_actions"),
        R,
        MAX_FILES,
    )


def courier_daily_pay(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return cost_ops.courier_daily_pay(t.courier_actions, t.tariffs, R.delivery_fee, R.min_deliveries)


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery day, median and 90th percentile minutes from acceptance to delivery."""
    return service_ops.delivery_durations(tables(spark, folder).courier_actions)


def courier_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and day, distinct deliveries, active hours and deliveries per hour."""
    return service_ops.courier_utilisation(tables(spark, folder).courier_actions)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-activity cohort, buyers with a second kept order within 7 and 30 days."""
    t = tables(spark, folder)
    return user_ops.repeat_purchase_rate(t.shop_orders, t.user_actions)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten others most often in the same basket."""
    t = tables(spark, folder)
    return baskets.products_bought_together(t.shop_orders, t.user_actions, t.products)


def order_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """What every order earns after VAT, delivery and assembly."""
    t = tables(spark, folder)
    return settlement.order_contribution(
        t.shop_orders, t.user_actions, t.courier_actions, t.products, t.vat_rates, t.tariffs, R.default_vat, R.delivery_fee
    )


def order_payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders where money and goods disagree, with the amount at stake."""
    t = tables(spark, folder)
    return settlement.order_payment_exceptions(t.shop_orders, t.user_actions, t.courier_actions, t.products, R.delivery_fee)


def daily_payments_and_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Customer payments and refunds on the day each one happens."""
    t = tables(spark, folder)
    return settlement.daily_payments_and_refunds(t.shop_orders, t.user_actions, t.products)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active users of the last 7 and 30 days on every day, from one stored sketch per day."""
    actions = read_table(spark, folder, "user_actions")
    state = f"{work_root(spark)}/user_sketches/{store.files_digest(spark, table_path(folder, 'user_actions'))}"
    active_periods.add_events(spark, state, "all", actions)
    return active_periods.rolling_active_users(spark, state)


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every paying customer by how recently, how often and for how much they ordered."""
    t = tables(spark, folder)
    return customers.customer_scores(t.shop_orders, t.user_actions, t.products)


def courier_demand_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders out with couriers at the same time in each hour."""
    return demand.courier_demand_hourly(read_table(spark, folder, "courier_actions"))


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earns after VAT and its part of all costs."""
    t = tables(spark, folder)
    taxes = tax_ops.product_vat(t.products, t.vat_rates, R.default_vat)
    costs = cost_ops.daily_costs(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee, R.min_deliveries)
    return profit.product_profit(t.shop_orders, t.user_actions, taxes, costs)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast units of every product on the last seven days of orders, beside what was sold."""
    t = tables(spark, folder)
    last = t.shop_orders.agg(F.max("creation_time")).first()[0]
    start = last and last.date() - dt.timedelta(days=6)
    return demand.product_demand_forecast(t.shop_orders, t.user_actions, t.products, start)
