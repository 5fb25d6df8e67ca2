"""Runnable jobs over a folder of ``<table>.parquet`` files, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import caps, codes, language, line_dedup, packing, page_text, piece_encoding, quality, repeats, scoring, set_join


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def _part(parts: int) -> Column:
    """The part, from 0, that a document belongs to when documents are split for learning and testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in mixed training sequences: one row per piece with a checksum of its ids."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "source")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the lines dropped because many documents share them, and a digest of what stays."""
    kept = line_dedup.drop_common_lines(_table(spark, folder, "documents", "doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", digest(F.col("kept_text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its quality measures, posterior quality and whether it is kept."""
    scored = quality.score_quality(_table(spark, folder, "documents", "doc_id", "text"), carry=("doc_id",))
    return scored.select("row.doc_id", *[c for c in scored.columns if c != "row"])


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes cut because an earlier document holds the same 50 bytes, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents", "doc_id", "text"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the group of documents that share 85 percent of their four-word shingles."""
    return set_join.group_similar(_table(spark, folder, "documents", "doc_id", "text"), width=4, percent=85)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its links to vectors of the same label at cosine 0.93 or more, and its group."""
    return caps.link_near_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding", "label"), least_cosine=0.93)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a network that has not seen a third of them."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    languages, network = language.learn_languages(docs.where(_part(3) != 1))
    predicted = language.predict_language(docs.select("doc_id", "text"), languages, network)
    return predicted.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model that has not seen a tenth of them."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    scored = scoring.score_texts(docs, scoring.learn_pairs(docs.where(_part(10) != 0)))
    return scored.select("doc_id", (_part(10) == 0).alias("held_out"), *scored.columns[1:])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids: per chunk their number, a checksum, and one of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode_texts(_table(spark, folder, "documents", "doc_id", "text"), model)
    decoded = piece_encoding.decode_texts(encoded.withColumn("ids_crc32", F.crc32("ids")), model)
    return decoded.select("doc_id", "chunk", "n_tokens", "ids_crc32", F.octet_length("decoded").alias("n_bytes"), F.crc32("decoded").alias("text_crc32"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four code bytes, with what coding it loses, alone and summed over its label."""
    coded, books = codes.compress_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    return codes.with_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(books.digest_text()), 256).alias("codebooks_sha256")
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without the site around it."""
    return page_text.extract_articles(_table(spark, folder, "pages", "page_id", "url", "html"))
