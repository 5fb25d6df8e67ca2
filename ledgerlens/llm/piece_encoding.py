"""Encode texts of any length as SentencePiece ids, and decode them.

A giant text is cut into chunks that different tasks handle.  Each chunk yields a
matrix of best scores between the ways to enter and to leave it; these combine,
in any grouping, to the best way through the whole text, and each chunk is then
encoded on its own between the two places where that way crosses its borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import slices
from ledgerlens.llm.segmentation import (
    boundary_states,
    encode_bytes,
    read_vocabulary,
    transfer_matrix,
)

CHUNK_BYTES = 1 << 16
#: Text encoded at a time; words that repeat in it are solved once.
BATCH_BYTES = 1 << 20

ENCODED = "doc_id long, row_id long, chunk long, n_tokens long, ids binary"


def encode_texts(docs: DataFrame, model_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Likeliest pieces of every text: ``doc_id, row_id, chunk, n_tokens, ids`` (unsigned 16-bit, little-endian).

    ``docs`` has ``doc_id`` and ``text``.  Texts longer than ``chunk_bytes`` give a row per
    chunk, numbered from 0, all others one row; ``row_id`` tells rows with the same id
    apart.  Every byte is encoded, by byte pieces where the vocabulary has nothing
    better, so decoding restores the text.  A null or empty text gives one row without
    ids, repeated rows are encoded each, and an empty table gives no rows.
    """
    model = Path(model_file).read_bytes()
    longest = read_vocabulary(model).longest
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_id"), F.coalesce("text", F.lit("")).alias("text"))
    giant = F.octet_length("text") > chunk_bytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(model)
        for batch in batches:
            for first, last, data, at in slices(batch.column("text"), BATCH_BYTES):
                ids, ends = encode_bytes(vocabulary, data, at)
                packed = ids.astype("<u2").tobytes()
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("row_id"), part.column("chunk"), pa.array(np.diff(ends)),
                        pa.array([packed[2 * a : 2 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "row_id", "chunk", "n_tokens", "ids"],
                )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(model)
        for batch in batches:
            found = [
                transfer_matrix(vocabulary, np.frombuffer(x, np.uint8), min(chunk_bytes, n)).tobytes()
                for x, n in zip(batch.column("bytes").to_pylist(), batch.column("left").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("chunk"), pa.array(found, pa.binary())], names=["row_id", "chunk", "matrix"])

    def cross(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        states = boundary_states([np.frombuffer(x, np.int64).reshape(longest, longest) for x in table["matrix"].to_pylist()])
        enter, leave = zip(*states, strict=True)
        return pa.table({"of_row": table["row_id"], "of_chunk": table["chunk"], "enter": pa.array(enter, pa.int64()), "leave": pa.array(leave, pa.int64())})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(model)
        for batch in batches:
            found = []
            for x, left, enter, leave in zip(*(batch.column(c).to_pylist() for c in ("bytes", "left", "enter", "leave")), strict=True):
                own = np.frombuffer(x, np.uint8)[enter : min(chunk_bytes, left) + leave]
                found.append(encode_bytes(vocabulary, own, np.array([0, len(own)]))[0].astype("<u2").tobytes())
            counts = pa.array([len(x) // 2 for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "row_id", "chunk")), counts, pa.array(found, pa.binary())], names=["doc_id", "row_id", "chunk", "n_tokens", "ids"])

    short = rows.where(~giant).withColumn("chunk", F.lit(0).cast("long")).mapInArrow(encode, ENCODED)
    size = F.octet_length("text")
    chunks = (
        rows.where(giant)
        .select("doc_id", "row_id", F.col("text").cast("binary").alias("whole"), size.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / chunk_bytes))).alias("chunk"))
        .select("doc_id", "row_id", "chunk", F.substring("whole", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes + longest - 1)).alias("bytes"), (F.col("size") - F.col("chunk") * chunk_bytes).alias("left"))
    )
    states = (
        chunks.dropDuplicates(["row_id", "chunk"]).mapInArrow(measure, "row_id long, chunk long, matrix binary")
        .groupBy("row_id").applyInArrow(cross, "of_row long, of_chunk long, enter long, leave long")
    )
    placed = chunks.join(states, (F.col("row_id") == F.col("of_row")) & (F.col("chunk") == F.col("of_chunk")))
    return short.union(placed.mapInArrow(encode_chunks, ENCODED))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for as ``decoded`` instead of ``ids``.

    The chunks of a text, in order, join to the whole text.
    """
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.array(read_vocabulary(model).pieces, object)
        for batch in batches:
            texts = [b"".join(pieces[np.frombuffer(x, "<u2")]) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.binary())], names=[*names, "decoded"])

    names = [c for c in encoded.columns if c != "ids"]
    schema = encoded.drop("ids").schema.add("decoded", "binary")
    return encoded.mapInArrow(decode, schema)
