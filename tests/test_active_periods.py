"""Rolling active users against exact counts over made-up events."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from ledgerlens.operators import active_periods
from ledgerlens.sources.tables import SCHEMAS

T = dt.datetime


def test_estimates_are_close_and_follow_late_rows(spark, scratch):
    rnd = random.Random(2)
    rows = [(rnd.randrange(6000), None, "create_order", T(2022, 8, 1) + dt.timedelta(days=rnd.choice([*range(12), *range(25, 45)]))) for _ in range(20_000)]
    late = [(7000 + i, None, "x", T(2022, 8, 5)) for i in range(500)]
    assert active_periods.rolling_active_users(spark, scratch).count() == 0
    assert active_periods.add_events(spark, scratch, "first", spark.createDataFrame(rows, SCHEMAS["user_actions"]))
    files = {f for f, *_ in os.walk(scratch)}
    assert active_periods.add_events(spark, scratch, "late", spark.createDataFrame(late, SCHEMAS["user_actions"]))
    assert {f.rpartition("/")[2] for f, *_ in os.walk(scratch) if f not in files and "date=" in f} == {"date=2022-08-05"}
    assert not active_periods.add_events(spark, scratch, "late", spark.createDataFrame(rows, SCHEMAS["user_actions"]))

    def exact(first, last):
        return len({u for u, _, _, t in rows + late if first <= t.date() <= last})

    got = active_periods.rolling_active_users(spark, scratch).collect()
    assert [r["date"] for r in got] == [dt.date(2022, 8, 1) + dt.timedelta(days=i) for i in range(45)]
    for date, week, month in got:
        assert week == pytest.approx(exact(date - dt.timedelta(days=6), date), rel=0.05)
        assert month == pytest.approx(exact(date - dt.timedelta(days=29), date), rel=0.05)
    assert any(r["week_users_estimate"] == 0 for r in got)
    period = dt.date(2022, 8, 3), dt.date(2022, 8, 20)
    assert active_periods.active_users_between(spark, scratch, *period) == pytest.approx(exact(*period), rel=0.05)
