"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_what_stays(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "packing":
            docs = docs.cache()
            assert docs.columns == columns
            assert 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() <= before
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0


def test_changed_text_beside_columns_of_any_name(spark):
    """Made-up rows whose extra columns share names with those that the stages work with."""
    line = "a line of more than forty characters that five texts share"
    rows = [(i, f"{line}\nown {i}", 0, "x", "y") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, new_text string, kept_text string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.cut_repeats):
        got = stage(spark, docs, "").orderBy("doc_id").collect()
        assert [(r["new_text"], r["kept_text"]) for r in got] == [("x", "y")] * 5
        assert all(r["n_chars"] == len(r["text"]) for r in got) and min(r["n_chars"] for r in got) <= 6
        assert stage(spark, docs.where("false"), "").count() == 0
