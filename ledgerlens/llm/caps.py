"""Link near-duplicate embeddings with spherical-cap filters.

Filter directions form a product code: each half of a direction is one of some hundred
or thousand random unit vectors, so their number squared is that of the directions.  It
grows with the table, which keeps the vectors per direction alike at every size.  A fixed
random rotation first spreads every vector's length evenly over both halves.

Around each vector a cap is drawn just wide enough to hold a number of directions;
sorting the two halves' products lists them without trying all directions.  Near vectors
share directions almost surely (of pairs at the least cosine 0.93 in 64 dimensions, 99
percent or more do), and all vectors of a direction are compared.  Equal vectors are
compared once and counted as often as they occur.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import Groups, components
from ledgerlens.llm.store import stored

#: Directions for every distinct vector.
PER_VECTOR = 5
#: Unit vectors per half at least, and the number from which caps widen.
LEAST_CODEWORDS, MANY_CODEWORDS = 128, 512
#: Directions within a cap, and how many more it needs when the codewords double.
EXCEEDING, WIDER = 24, 8
#: Vectors of one direction that are compared at a time.
BLOCK = 1000


@functools.lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of length ``size``, the same in every task."""
    return np.linalg.qr(np.random.default_rng([size, 1]).normal(size=(size, size)))[0]


@functools.lru_cache(maxsize=4)
def codebook(size: int, codewords: int) -> np.ndarray:
    """Random vectors of length ``size`` and norm one, the same in every task."""
    words = np.random.default_rng(size).normal(size=(codewords, size))
    return words / np.linalg.norm(words, axis=1, keepdims=True)


def code_size(vectors: int) -> tuple[int, int]:
    """Unit vectors per half and directions within a cap for a table of so many distinct vectors."""
    codewords = max(LEAST_CODEWORDS, 1 << math.ceil(math.log2(max(1, PER_VECTOR * vectors)) / 2))
    return codewords, EXCEEDING + WIDER * max(0, (codewords // MANY_CODEWORDS).bit_length() - 1)


def caps_of(vector: np.ndarray, codewords: int, exceeding: int) -> np.ndarray:
    """Sorted numbers of the ``exceeding`` directions nearest to ``vector`` (two numbers or more)."""
    vector, half = rotation(len(vector)) @ vector, len(vector) // 2
    left, right = codebook(half, codewords) @ vector[:half], codebook(len(vector) - half, codewords) @ vector[half:]
    # The best sums use only the best products of either half.
    i, j = (np.argpartition(-x, exceeding)[:exceeding] for x in (left, right))
    best = np.argpartition(-(left[i][:, None] + right[j]).ravel(), exceeding)[:exceeding]
    return np.sort(i[best // exceeding] * codewords + j[best % exceeding])


def link_near_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least_cosine``.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that vector.  Vectors that are null, zero, have a
    component that is null or not finite, or have no label or id link with nothing;
    so do vectors of different lengths.  Of several rows with one id the smallest is
    compared and all get its result.  Every linked pair is counted once, in the first
    direction that both share.  An empty table gives no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for vec_id, copies, label, values in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "copies", "label", "embedding")), strict=True):
                vector = np.array(values, float)
                unit = vector / (np.abs(vector).max() or 1.0)
                unit = unit / (np.linalg.norm(unit) or 1.0)
                if not unit.any():
                    continue
                caps = caps_of(unit, *code) if len(unit) > 1 else np.zeros(1, np.int64)
                packed = unit.tobytes(), caps.tobytes()
                rows += [(vec_id, copies, label, len(unit), cap, *packed) for cap in caps.tolist()]
            names = ["vec_id", "copies", "label", "size", "cap", "vector", "caps"]
            for at in range(0, len(rows), 5000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at : at + 5000], strict=True)], names=names)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cap, own, other = (k.as_py() for k in key[2:])
        ids = table["vec_id"].to_numpy()
        units = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1)
        near = units @ units.T >= least_cosine
        np.fill_diagonal(near, False)
        if own != other:
            block = table["block"].to_numpy()
            near &= block[:, None] != block
        linked = near.any(axis=1)
        ids, near, copies = ids[linked], near[linked][:, linked], table["copies"].to_numpy()[linked]
        caps = [x[x < cap] for x, y in zip((np.frombuffer(c, np.int64) for c in table["caps"].to_pylist()), linked, strict=True) if y]
        # Pairs that share an earlier direction are counted there.
        known, column = np.unique(np.concatenate([np.zeros(0, np.int64), *caps]), return_inverse=True)
        held = np.zeros((len(ids), len(known)), np.float32)
        held[np.repeat(np.arange(len(ids)), [len(c) for c in caps]), column] = 1
        counts = (near & (held @ held.T == 0)) @ copies
        groups = Groups(len(ids))
        for i in range(1, len(ids)):
            groups.link(i, np.flatnonzero(near[i, :i]))
        links = np.array(groups.links, np.int64).reshape(-1, 2)
        return pa.table({"a": np.r_[ids, ids[links[:, 0]]], "b": np.r_[ids, ids[links[:, 1]]], "n": np.r_[counts, np.zeros(len(links), np.int64)]})

    sound = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where("vec_id is not null and label is not null and size(embedding) > 0")
        .where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("v"))
        .select("vec_id", "v.*", F.xxhash64("v").alias("hash"), F.xxhash64("v", F.lit(1)).alias("check"))
    )
    sound = stored(sound)
    same = ["hash", "check"]
    distinct = stored(
        sound.groupBy(*same)
        .agg(F.count("*").alias("copies"), F.min(F.struct("vec_id", "label", "embedding")).alias("v"))
        .select(*same, "copies", "v.*")
    )
    code = code_size(distinct.count())
    held = stored(distinct.drop(*same).mapInArrow(decode, "vec_id long, copies long, label string, size long, cap long, vector binary, caps binary"))
    key = ["label", "size", "cap"]
    blocks = held.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    met = (
        held.join(blocks, key)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*key, F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "block", "vec_id", "copies", "vector", "caps")
    )
    found = stored(met.groupBy(*key, "one", "two").applyInArrow(compare, "a long, b long, n long"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    roots = components(found.where("a <> b").select("a", "b"))
    # Zero vectors point nowhere: they are no copies of each other.
    others = F.when(F.exists("embedding", lambda x: x != 0), F.col("copies") - 1)
    results = (
        distinct.select(*same, "vec_id", others.alias("others"))
        .where("others is not null")
        .join(counts, F.col("vec_id") == F.col("a"), "left")
        .join(roots, F.col("vec_id") == F.col("member"), "left")
        .select(*same, (F.col("others") + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "vec_id").alias("root"))
        .where("n_links > 0")
    )
    linked = sound.select(F.col("vec_id").alias("linked_id"), *same).join(results, same).drop(*same)
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(linked, F.col("vec_id") == F.col("linked_id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
