"""Streaming reports equal their batch reports for any file split, with restarts in between."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import costs as cost_ops
from ledgerlens.operators import users as user_ops
from ledgerlens.plans import reports
from ledgerlens.rules import DEFAULT_RULES as R
from ledgerlens.streaming import streams
from ledgerlens.streaming.state import make_state_function
from tests.shop_fixture import rows, shop_tables

ARROW = {
    "shop_orders": pa.schema([("order_id", pa.int64()), ("creation_time", pa.timestamp("us")),
                              ("product_ids", pa.list_(pa.int64()))]),
    "user_actions": pa.schema([("user_id", pa.int64()), ("order_id", pa.int64()), ("action", pa.string()),
                               ("time", pa.timestamp("us"))]),
    "courier_actions": pa.schema([("courier_id", pa.int64()), ("order_id", pa.int64()), ("action", pa.string()),
                                  ("time", pa.timestamp("us"))]),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Tiny inputs: two state-store partitions keep each micro-batch cheap."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def late_rows():
    """Fixture rows plus rows that arrive late: a re-sent order copy, a cancellation after
    delivery, a user's earlier action, a repeated delivery and an unknown action value."""
    shop, users, couriers = rows()
    late_users = [
        (5, 110, "cancel_order", dt.datetime(2022, 9, 3, 9, 0)),
        (5, None, "create_order", dt.datetime(2022, 8, 30, 9, 0)),
        (2, 102, " cancel_order", dt.datetime(2022, 8, 27, 9, 0)),
    ]
    late_couriers = [couriers[-1], (7, 999, "deliver_order", dt.datetime(2022, 9, 2, 20, 0))]
    return shop + [shop[0]], users + late_users, couriers + late_couriers


def write_chunks(folder, name, data, parts):
    os.makedirs(folder, exist_ok=True)
    size = (len(data) + parts - 1) // parts
    for i in range(parts):
        chunk = data[i * size:(i + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in ARROW[name]]
        table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(ARROW[name], cols)}, schema=ARROW[name])
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_streams_match_batch_after_restart(spark, scratch):
    shop, users, couriers = late_rows()
    t = shop_tables(spark, shop, users, couriers)
    first = f"{scratch}/first"
    write_chunks(f"{first}/shop_orders", "shop_orders", shop[:6], 2)
    write_chunks(f"{first}/user_actions", "user_actions", users[:8], 2)
    write_chunks(f"{first}/courier_actions", "courier_actions", couriers[:9], 2)
    state = f"{scratch}/state"

    def run():
        return streams.stream_daily_gross_profit(
            spark, f"{first}/shop_orders", f"{first}/user_actions", f"{first}/courier_actions",
            t.products, t.vat_rates, t.tariffs, f"{state}/gp", R, max_files=1,
        )

    run().collect()
    # The remaining rows arrive as new files after the first run stopped.
    for name, data, done in (("shop_orders", shop, 6), ("user_actions", users, 8), ("courier_actions", couriers, 9)):
        rest = data[done:]
        half = len(rest) // 2
        for i, chunk in enumerate((rest[:half], rest[half:])):
            write_chunks(f"{first}/{name}/late{i}", name, chunk, 1)
            os.replace(f"{first}/{name}/late{i}/part-000.parquet", f"{first}/{name}/part-late{i}.parquet")
    assert bag(run()) == bag(reports.daily_gross_profit(t, R))
    # Running again without new input changes nothing.
    assert bag(run()) == bag(reports.daily_gross_profit(t, R))


def test_revenue_users_and_courier_streams(spark, scratch):
    shop, users, couriers = late_rows()
    t = shop_tables(spark, shop, users, couriers)
    write_chunks(f"{scratch}/o", "shop_orders", shop, 3)
    write_chunks(f"{scratch}/u", "user_actions", users, 4)
    write_chunks(f"{scratch}/c", "courier_actions", couriers, 3)

    revenue = streams.stream_daily_revenue(spark, f"{scratch}/o", f"{scratch}/u", t.products, f"{scratch}/s1", 1)
    assert bag(revenue) == bag(reports.daily_revenue(t).select("date", "revenue"))

    active = streams.stream_daily_active_users(spark, f"{scratch}/u", f"{scratch}/s2", 1)
    assert bag(active) == bag(user_ops.daily_active_users(t.user_actions))

    new = streams.stream_new_users(spark, f"{scratch}/u", f"{scratch}/s3", 1)
    assert bag(new) == bag(user_ops.new_users(t.user_actions))

    courier = streams.stream_courier_daily_costs(spark, f"{scratch}/c", t.tariffs, f"{scratch}/s4", R, 1)
    expected = cost_ops.daily_cost_breakdown(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee,
                                             R.min_deliveries)
    assert bag(courier) == bag(expected.where("deliveries > 0").select(
        "date", "deliveries", "delivery_costs", "bonus_couriers", "bonus_costs"))


def test_a_changed_price_restates_cancelled_and_kept_orders_alike(spark, scratch):
    shop, users, couriers = rows()
    late = [(5, 110, "cancel_order", dt.datetime(2022, 9, 3, 9, 0))]
    t = shop_tables(spark, shop, users + late, couriers)
    write_chunks(f"{scratch}/o", "shop_orders", shop, 1)
    write_chunks(f"{scratch}/u", "user_actions", users, 1)
    streams.stream_daily_revenue(spark, f"{scratch}/o", f"{scratch}/u", t.products, f"{scratch}/s").collect()
    write_chunks(f"{scratch}/late", "user_actions", late, 1)
    os.replace(f"{scratch}/late/part-000.parquet", f"{scratch}/u/part-late.parquet")
    dearer = t.products.withColumn("price", (F.col("price") * 2).cast("decimal(18,2)"))
    revenue = streams.stream_daily_revenue(spark, f"{scratch}/o", f"{scratch}/u", dearer, f"{scratch}/s")
    expected = reports.daily_revenue(t.__class__(**{**t.__dict__, "products": dearer}))
    assert bag(revenue) == bag(expected.select("date", "revenue"))


class _HeldState:
    """Stand-in for Spark's group state, holding one tuple in memory."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def _fold_once(fold, key, *frames, state):
    out = list(fold(key, iter(frames), state))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


def test_fold_counts_a_key_across_many_batches():
    fold = make_state_function(min_deliveries=5)
    d = dt.date(2022, 9, 1)
    key = ("courier_day", 7, d)
    state = _HeldState()
    batch = lambda n: pd.DataFrame({"kind": ["courier_day"] * n, "k1": [7] * n, "k2": [d] * n, "date": [None] * n})
    first = _fold_once(fold, key, batch(2), batch(0), batch(4), state=state)
    assert first[["deliveries", "bonus_couriers"]].values.tolist() == [[6, 1]]
    second = _fold_once(fold, key, batch(3), state=state)
    assert second[["deliveries", "bonus_couriers"]].values.tolist() == [[3, 0]]
    assert state.get == (None, 9)


def test_fold_moves_a_user_to_an_earlier_day_across_batches():
    fold = make_state_function(min_deliveries=5)
    d1, d2, d3 = dt.date(2022, 9, 1), dt.date(2022, 9, 2), dt.date(2022, 9, 3)
    key = ("user", 42, None)
    state = _HeldState()
    batch = lambda *days: pd.DataFrame({"kind": ["user"] * len(days), "k1": [42] * len(days), "k2": [None] * len(days), "date": list(days)})
    first = _fold_once(fold, key, batch(d3, None), batch(d2), state=state)
    assert first[["date", "new_users"]].values.tolist() == [[d2, 1]]
    later = _fold_once(fold, key, batch(d3), batch(d1), state=state)
    assert later[["date", "new_users"]].values.tolist() == [[d2, -1], [d1, 1]]
    assert _fold_once(fold, key, batch(d2), state=state).empty
    assert state.get == (d1, None)


def test_cost_parts_match_batch_after_restart(spark, scratch):
    """The second run continues with files that hold late cancellations, an early day and an unknown month."""
    _, users, couriers = late_rows()
    couriers = [*couriers, (9, 104, "accept_order", dt.datetime(2022, 10, 1, 8, 0)), (9, 1, "other", dt.datetime(2022, 8, 1))]
    t = shop_tables(spark, None, users, couriers)
    folders = {"user_actions": (users, 8), "courier_actions": (couriers, 9)}

    def run():
        return streams.stream_daily_costs(spark, *[f"{scratch}/{n}" for n in folders], t.tariffs, f"{scratch}/state", R, 1)

    for name, (data, cut) in folders.items():
        write_chunks(f"{scratch}/{name}", name, data[:cut], 2)
    run()
    for name, (data, cut) in folders.items():
        write_chunks(f"{scratch}/more", name, data[cut:], 1)
        os.rename(f"{scratch}/more/part-000.parquet", f"{scratch}/{name}/part-100.parquet")
    expected = cost_ops.daily_cost_breakdown(t.courier_actions, t.user_actions, t.tariffs, R.delivery_fee, R.min_deliveries)
    got = run()
    assert got.columns == ["date", "fixed_costs", "delivery_costs", "assembly_costs", "bonus_costs", "costs"]
    assert bag(got) == bag(expected.select(got.columns))
    assert bag(run()) == bag(got)


def _run(spark, folder, name):
    shop, users, couriers = rows()
    t = shop_tables(spark)
    paths = {}
    for table, data in (("shop_orders", shop), ("user_actions", users), ("courier_actions", couriers)):
        paths[table] = f"{folder}/{table}"
        write_chunks(paths[table], table, data, 1)
    static = {"products": t.products, "vat_rates": t.vat_rates, "tariffs": t.tariffs}
    return getattr(streams, name)(spark, *[paths[p] for p in STREAMED[name][0]], *[static[s] for s in STREAMED[name][1]], f"{folder}/state")


STREAMED = {
    "stream_daily_gross_profit": (["shop_orders", "user_actions", "courier_actions"], ["products", "vat_rates", "tariffs"]),
    "stream_daily_revenue": (["shop_orders", "user_actions"], ["products"]),
    "stream_courier_daily_costs": (["courier_actions"], ["tariffs"]),
    "stream_new_users": (["user_actions"], []),
    "stream_daily_costs": (["user_actions", "courier_actions"], ["tariffs"]),
}


@pytest.mark.parametrize("name", STREAMED)
def test_history_is_kept_in_files_not_in_executor_memory(spark, scratch, name):
    assert _run(spark, scratch, name).count() > 0
    assert os.path.isdir(f"{scratch}/state/checkpoint/commits")
    assert not os.path.exists(f"{scratch}/state/checkpoint/state")
