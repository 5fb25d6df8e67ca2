"""Evaluate web captures against block lists as they stood at fetch time.

A list is a log of dated entries: a host or domain is added to a category or
removed from it.  Entries become validity intervals, and each capture is joined
as of its fetch time, so a page fetched before its host was listed, or after it
was taken off, is not blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31 00:00:00"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL without user, port and final dot; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and each domain above it: a.b.org gives a.b.org, b.org, org."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, category, valid_from, valid_to`` from dated ``domain, category, action, listed_at``.

    An ``add`` holds until the next entry of its domain and category.  Of entries at
    the same moment a ``remove`` wins; other actions and rows with nulls are ignored.
    """
    known = entries.where(F.col("action").isin("add", "remove")).select(
        F.lower("domain").alias("domain"), "category", "listed_at", (F.col("action") == "remove").alias("removed")
    ).dropna()
    moments = known.groupBy("domain", "category", "listed_at").agg(F.max("removed").alias("removed"))
    following = F.lead("listed_at").over(Window.partitionBy("domain", "category").orderBy("listed_at"))
    return (
        moments.withColumn("valid_to", F.coalesce(following, F.lit(OPEN_END).cast("timestamp")))
        .where(~F.col("removed"))
        .select("domain", "category", F.col("listed_at").alias("valid_from"), "valid_to")
    )


def match_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture (``url``, ``fetched_at``) with the list categories active when it was fetched.

    Returns ``row`` (the capture as a struct), ``host``, ``categories`` (sorted,
    empty when none) and ``blocked``.  A capture without a host or time is never
    blocked.  Intervals are gathered once per distinct host, so a host with many
    captures costs one match and a join that can be split.
    """
    located = captures.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    hosts = located.select("host").where(F.col("host").isNotNull()).distinct()
    listed = (
        hosts.select("host", F.explode(parent_domains(F.col("host"))).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.collect_set(F.struct("category", "valid_from", "valid_to")).alias("intervals"))
        .withColumnRenamed("host", "listed_host")
    )
    active = F.filter("intervals", lambda x: (x["valid_from"] <= F.col("at")) & (F.col("at") < x["valid_to"]))
    categories = F.array_sort(F.array_distinct(F.transform(active, lambda x: x["category"])))
    return (
        located.join(listed, F.col("host") == F.col("listed_host"), "left")
        .select("row", "host", F.coalesce(categories, F.array().cast("array<string>")).alias("categories"))
        .withColumn("blocked", F.size("categories") > 0)
    )
