"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored


class Groups:
    """Linked items within one task; keeps only links that join groups not yet joined."""

    def __init__(self, n: int):
        self.of, self.links = np.arange(n), []

    def link(self, item: int, near: np.ndarray) -> None:
        for group, at in zip(*np.unique(self.of[near], return_index=True), strict=True):
            if group != self.of[item]:
                self.links.append((item, int(near[at])))
                self.of[self.of == group] = self.of[item]


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each vertex's larger neighbours to the smallest vertex near it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("v"), F.least("a", "m").alias("m"))
    return both.join(least, F.col("a") == F.col("v")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each vertex and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "v")
    moved = down.join(least, F.col("a") == F.col("v")).where("b <> m").select("b", "m")
    return moved.union(least).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``member, root`` for each vertex of ``links`` (two long columns) that is not the smallest of its component.

    Alternating star contractions move no list of neighbours as a whole, so a hub
    costs no more than its links.  Each round is stored, which keeps plans short
    and lets a lost executor resume from the last round.  Links with a null or
    between a vertex and itself are ignored.
    """
    now = stored(links.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before or not state[0]:
            return now.toDF("member", "root")
        before, now = state, stored(_small_star(_large_star(now)))
