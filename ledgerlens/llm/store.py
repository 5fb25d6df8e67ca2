"""Keep an intermediate result in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import work_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    What follows then starts from files that every executor sees: a lost executor
    costs no recomputation, and steps that read the result twice compute it once.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
