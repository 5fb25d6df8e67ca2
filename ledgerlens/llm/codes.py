"""Compress vectors to short codes with product quantisation in whole numbers.

Components are rounded down to steps of 1/1024, so sums, means and distances are exact
and every machine finds the same codes.  Each vector is cut into equal parts; a part's
code is the number of the nearest entry in that part's codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.nearest import NearestEntries
from ledgerlens.llm.store import stored

#: Steps per unit; a power of two, so scaling loses nothing.
STEPS = 1024
#: Components from here on count as not finite: squared distances would not fit 64 bits.
LARGEST = 65536.0
#: Vectors coded at a time.
BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part: whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def digest_text(self) -> str:
        """All entries' components as decimal numbers, by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))

    def nearest(self) -> list[NearestEntries]:
        return [NearestEntries(part) for part in self.entries]


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` can be coded: not null or empty, all components finite and below ``LARGEST``."""
    return vectors.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """A row of whole numbers per vector, closed with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * STEPS).astype(np.int64)
    rows = flat.reshape(len(column), -1)
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _first_entries(vectors: DataFrame, parts: int, size: int) -> tuple[int, Codebooks]:
    """Length of the vectors, and the parts of the ``size`` smallest ids as entries."""
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).collect()
    if not first:
        return 0, Codebooks(np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]["embedding"])
    rows = pa.array([r["embedding"] for r in first if len(r["embedding"]) == length], pa.list_(pa.float64()))
    width = -(-length // parts)
    return length, Codebooks(whole_numbers(rows, parts * width).reshape(-1, parts, width).transpose(1, 0, 2).copy())


def _better_entries(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, total, count = books.nearest(), np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = whole_numbers(batch.column(0)[at : at + BLOCK], parts * width).reshape(-1, parts, width)
                for p in range(parts):
                    entry = nearest[p].search(rows[:, p])[0] + p * size
                    np.add.at(total, entry, rows[:, p])
                    count += np.bincount(entry, minlength=len(count))
        used = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * width, total[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), sums], names=["entry", "n", "sums"])

    summed = vectors.select("embedding").mapInArrow(add_up, "entry long, n long, sums array<long>")
    # One row per entry, however many vectors there are.
    rows = summed.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect()
    entries = books.entries.reshape(parts * size, width).copy()
    for entry, n, *sums in rows:
        entries[entry] = [s // n for s in sums]
    return Codebooks(entries.reshape(parts, size, width))


def compress_vectors(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """``vec_id, label, code, error`` for the rows of ``vectors`` (``vec_id, embedding, label``), and the codebooks.

    ``code`` holds a byte per part (``size`` is 256 at most) and ``error`` is the squared distance between the vector and its
    entries, in steps.  The codebooks start with the ``size`` smallest ids and are fitted in
    ``rounds`` rounds over all vectors.  Of entries equally near the first counts.

    Left out are vectors that are null, empty, hold a component that is null, not finite or
    65536 or more, or differ in length from the one with the smallest id.  A length that
    ``parts`` does not divide is closed with zeros.  Repeated rows are coded each; null ids
    come last.  An empty table gives no rows and empty codebooks.
    """
    if not 1 <= size <= 256:
        raise ValueError("size must be from 1 to 256, as a code is a byte")
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = sound_vectors(named)
    length, books = _first_entries(sound, parts, size)
    sound = sound.where(F.size("embedding") == length)
    for _ in range(rounds if length else 0):
        books = _better_entries(sound, books)
    width = books.entries.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = books.nearest()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                rows = whole_numbers(some.column("embedding"), parts * width).reshape(-1, parts, width)
                found = [nearest[p].search(rows[:, p]) for p in range(parts)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found))],
                    names=["vec_id", "label", "code", "error"],
                )

    label = dict(vectors.dtypes)["label"]
    return sound.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the ``error`` of all rows of the same label; null labels count as one."""
    coded = stored(coded)
    total = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(total, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
