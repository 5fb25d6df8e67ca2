"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written before the
next one starts, so a run that is interrupted loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import drop_common_lines
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.set_join import group_similar
from ledgerlens.llm.store import stored


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The input rows in ``row`` with the column ``text`` as their new text, whatever their other columns are called."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.schema["row"].dataType.names])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, as they are."""
    return score_quality(docs).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return _with_text(drop_common_lines(docs), "kept_text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (80 percent of five-word shingles); rows without id stay."""
    groups = group_similar(docs.select("doc_id", "text"), width=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that stand in an earlier one."""
    kept = remove_repeats(docs, length=50, carry=tuple(docs.columns))
    # A cut may leave half a character, which becomes a replacement mark.
    return _with_text(kept.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))), "kept_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
