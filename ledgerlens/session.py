"""Spark session defaults for the finance jobs, and the shared work folder.

Adaptive execution re-plans each join from runtime sizes: a shuffled side that
turns out small becomes a broadcast (a size-checked broadcast, with the
sort-merge join as the fallback), skewed partitions of a hot key are split,
and small shuffle partitions are coalesced.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens") -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode session
    without the setting gets a fresh temporary folder, which is then recorded as
    its checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return context._jsc.sc().getCheckpointDir().get().rstrip("/")
