"""Day-level series helpers: running totals, change on the previous row, calendars.

These run after aggregation to one row per period, so their un-partitioned
windows see at most a few hundred rows per year of data; no window here ever
runs over event-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, rounded_pct


def running_window(order_by: str) -> Window:
    return Window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(df: DataFrame, order_by: str, values: dict[str, str]) -> DataFrame:
    """Add running sums (NULLs skipped, NULL until the first value): {output: input}.

    Dates are unique keys here, so a ROWS frame equals the SQL default RANGE frame.
    """
    w = running_window(order_by)
    return df.withColumns({out: F.sum(src).over(w) for out, src in values.items()})


def with_change(df: DataFrame, order_by: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = percent change of ``value`` on the previous row; NULL on the first row."""
    prev = F.lag(value, 1).over(Window.orderBy(order_by))
    return df.withColumn(out, rounded_pct(F.col(value) - prev, prev))


def calendar(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` of a one-row bounds frame (empty if the bounds are NULL)."""
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end))).alias(name)
    )


def money_cols(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: F.col(n).cast(MONEY) for n in names})
