"""Keyed event state for streams of small, frequent micro-batches.

Two per-day figures need per-key memory beyond de-duplication:

    courier_day  (courier_id, date)  deliveries so far; one more bonus courier when
                                      the count first reaches the daily minimum
    user         (user_id, -)         the user's first day; a late row with an earlier
                                      time moves the user from one day to another

Both are folded by one ``applyInPandasWithState`` operator whose per-key state
lives in Spark's state store (checkpointed with the query).  For every key the
operator emits only the change it makes to per-day figures, as delta rows.
Each key costs a call of Python; :mod:`ledgerlens.streaming.streams` finds the same
changes for all keys of a large micro-batch at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

EVENT_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("k1", LongType()),
        StructField("k2", DateType()),
        StructField("date", DateType()),
    ]
)

STATE_SCHEMA = StructType([StructField("date", DateType()), StructField("count", LongType())])

DELTA_FIELDS = [
    "units",
    "accepted",
    "deliveries",
    "bonus_couriers",
    "active",
    "users",
    "new_users",
]
DELTA_SCHEMA = StructType([StructField("date", DateType())] + [StructField(f, LongType()) for f in DELTA_FIELDS])


def event_columns(df: DataFrame) -> DataFrame:
    """Project a tagged event frame onto the fold's input schema (missing columns NULL)."""
    cols = []
    for field in EVENT_SCHEMA.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def delta_columns(df: DataFrame) -> DataFrame:
    """Project a frame of changes onto date, product_id (NULL unless given) and the figures (missing ones 0)."""
    product = F.col("product_id") if "product_id" in df.columns else F.lit(None)
    cols = [F.col("date").cast(DateType()).alias("date"), product.cast(LongType()).alias("product_id")]
    for f in DELTA_FIELDS:
        c = F.coalesce(F.col(f), F.lit(0)) if f in df.columns else F.lit(0)
        cols.append(c.cast(LongType()).alias(f))
    return df.select(*cols)


def make_state_function(min_deliveries: int):
    """The per-key fold; a closure so Spark ships it to executors by value."""
    delta_fields = tuple(DELTA_FIELDS)

    def fold(key, batches, state):
        import pandas as pd

        kind = key[0]
        # Read the key's rows one Arrow batch at a time: the fold needs only a
        # row count and an earliest date, so a hot key never sits in memory whole.
        rows = 0
        batch_minima = []
        for pdf in batches:
            rows += len(pdf)
            if kind == "user":
                dated = pdf["date"].dropna()
                if len(dated):
                    batch_minima.append(dated.min())
        first, count = state.get if state.exists else (None, None)
        deltas = []

        def add(date, **values):
            row = dict.fromkeys(delta_fields, 0)
            row["date"] = date
            row.update(values)
            deltas.append(row)

        if kind == "courier_day":
            prev = count or 0
            now = prev + rows
            add(key[2], deliveries=now - prev, bonus_couriers=1 if prev < min_deliveries <= now else 0)
            state.update((None, now))
        elif kind == "user" and batch_minima:
            # rows without a date say nothing about the first day and are skipped
            earliest = min(batch_minima)
            if first is None:
                add(earliest, new_users=1)
                first = earliest
            elif earliest < first:
                add(first, new_users=-1)
                add(earliest, new_users=1)
                first = earliest
            state.update((first, None))

        if deltas:
            yield pd.DataFrame(deltas, columns=["date", *delta_fields])

    return fold


def fold_events(events: DataFrame, min_deliveries: int = 5) -> DataFrame:
    """Stream of per-day deltas from a stream of tagged courier-day or user events."""
    return events.groupBy("kind", "k1", "k2").applyInPandasWithState(
        make_state_function(min_deliveries),
        outputStructType=DELTA_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
