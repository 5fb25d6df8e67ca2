"""Delivery durations against a brute-force computation over built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators.service import courier_utilisation, delivery_durations
from ledgerlens.sources.tables import SCHEMAS


def brute_force(rows):
    firsts = {}
    for _, order_id, action, time in rows:
        slot = firsts.setdefault(order_id, {})
        if action not in slot or time < slot[action]:
            slot[action] = time
    by_day = {}
    for slot in firsts.values():
        a, d = slot.get("accept_order"), slot.get("deliver_order")
        if a is None or d is None or d < a:
            continue
        by_day.setdefault(d.date(), []).append(int((d - a).total_seconds()))

    def rank(values, p):
        values = sorted(values)
        return values[max(math.ceil(p * len(values)) - 1, 0)]

    def minutes(seconds):
        return (Decimal(seconds) / Decimal(60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    return {
        (day, len(v), minutes(rank(v, 0.5)), minutes(rank(v, 0.9)))
        for day, v in by_day.items()
    }


def test_delivery_durations_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2022, 9, 1, 8, 0)
    rows = []
    for order_id in range(1, 400):
        courier = rnd.randint(1, 12)
        accepted = base + dt.timedelta(hours=rnd.randint(0, 72), microseconds=rnd.randint(0, 999_999))
        delivered = accepted + dt.timedelta(seconds=rnd.randint(300, 5400), microseconds=rnd.randint(0, 999_999))
        rows.append((courier, order_id, "accept_order", accepted))
        if order_id % 9:
            rows.append((courier, order_id, "deliver_order", delivered))
    rows += [
        rows[0],  # a repeated event row
        (3, 900, "deliver_order", base),  # a delivery with no acceptance
        (3, 901, "accept_order", base + dt.timedelta(hours=2)),  # delivered before it was accepted
        (3, 901, "deliver_order", base + dt.timedelta(hours=1)),
        (4, 902, "accept_order", base + dt.timedelta(minutes=30, microseconds=900_000)),  # sub-second times
        (4, 902, "deliver_order", base + dt.timedelta(minutes=31, microseconds=100_000)),
        (4, 902, "deliver_order", base + dt.timedelta(minutes=50)),  # a second delivery: the first counts
        (5, 903, "accept_order", base + dt.timedelta(days=1, hours=23, minutes=50)),  # crosses midnight
        (5, 903, "deliver_order", base + dt.timedelta(days=2, minutes=5)),
    ]
    df = delivery_durations(spark.createDataFrame(rows, SCHEMAS["courier_actions"]))
    assert df.columns == ["date", "deliveries", "median_minutes", "p90_minutes"]
    assert {tuple(r) for r in df.collect()} == brute_force(rows)


def utilisation_brute_force(rows):
    days = {}
    for courier, order_id, action, time in rows:
        slot = days.setdefault((time.date(), courier), {"orders": set(), "accepts": [], "deliveries": []})
        if action == "deliver_order":
            slot["orders"].add(order_id)
            slot["deliveries"].append(time)
        elif action == "accept_order":
            slot["accepts"].append(time)

    def hundredths(n, d):
        return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    out = set()
    for (day, courier), slot in days.items():
        if not slot["orders"]:
            continue
        first, last = min(slot["accepts"], default=None), max(slot["deliveries"])
        seconds = int((last - first).total_seconds()) if first is not None and first <= last else None
        hours = None if seconds is None else hundredths(seconds, 3600)
        per_hour = hundredths(len(slot["orders"]) * 3600, seconds) if seconds else None
        out.add((day, courier, len(slot["orders"]), hours, per_hour))
    return out


def test_courier_utilisation_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2022, 9, 1, 8, 0)
    rows = []
    for order_id in range(1, 300):
        courier = rnd.randint(1, 6)
        accepted = base + dt.timedelta(days=rnd.randint(0, 3), minutes=rnd.randint(0, 600), microseconds=rnd.randint(0, 999_999))
        rows.append((courier, order_id, "accept_order", accepted))
        if order_id % 7:
            rows.append((courier, order_id, "deliver_order", accepted + dt.timedelta(seconds=rnd.randint(600, 4000))))
    rows += [
        rows[1],  # a copied delivery row counts once
        (20, 500, "accept_order", dt.datetime(2022, 9, 1, 23, 50)),  # accepted the evening before
        (20, 500, "deliver_order", dt.datetime(2022, 9, 2, 0, 20)),
        (21, 501, "accept_order", dt.datetime(2022, 9, 1, 9, 0, 0, 100)),  # a span under one second
        (21, 501, "deliver_order", dt.datetime(2022, 9, 1, 9, 0, 0, 900)),
        (22, 502, "accept_order", dt.datetime(2022, 9, 1, 9, 0, 0)),  # 18 s: 0.005 h rounds half up
        (22, 502, "deliver_order", dt.datetime(2022, 9, 1, 9, 0, 18)),
        (23, 503, "accept_order", dt.datetime(2022, 9, 1, 9, 0)),  # accepts only: no row
    ]
    df = courier_utilisation(spark.createDataFrame(rows, SCHEMAS["courier_actions"]))
    got = {tuple(r) for r in df.collect()}
    assert got == utilisation_brute_force(rows)
    assert (dt.date(2022, 9, 1), 22, 1, Decimal("0.01"), Decimal("200.00")) in got
    assert (dt.date(2022, 9, 2), 20, 1, None, None) in got
