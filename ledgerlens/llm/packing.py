"""Pack tokenised documents into training sequences with a controlled mixture of sources.

Documents wait in one queue per source.  Deficit round-robin fills every
sequence: each source earns its share of the sequence's tokens, is served when it
has earned a piece worth cutting, and carries what it is owed to the next
sequence.  Groups are packed in parallel: each takes its due stretch of every
source's queue, and a document that lies across the end of a stretch is cut there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.tokens import word_encoder

SEQUENCE = 4096
#: Tokens that one group holds on average, and the least that a source is served at a time.
GROUP_TOKENS = 1_000_000
PIECE = 256

ENCODED = "part long, place long, doc_id long, source string, n_tokens long, ids binary"
DEALT = "group long, place long, source string, doc_id long, start long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id, source, n_tokens`` and packed ``ids`` of every text, each closed by ``end_id``.

    ``place`` counts the tokens of the same source before it in its ``part`` of the table.
    """
    definition = Path(tokenizer_file).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        part, waiting = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = encoder.encode(batch.column("text"), end_id)
            counts, places = [len(x) // encoder.dtype.itemsize for x in ids], []
            for source, n in zip(batch.column("source").to_pylist(), counts, strict=True):
                places.append(waiting.get(source or "", 0))
                waiting[source or ""] = places[-1] + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int64()), pa.array(places, pa.int64()), batch.column("doc_id"), batch.column("source"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                names=["part", "place", "doc_id", "source", "n_tokens", "ids"],
            )

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), "text")
    return rows.mapInArrow(encode, ENCODED)


def stretches(tokens: dict[str, int], mixture: dict[str, float], groups: int) -> dict[str, np.ndarray]:
    """Per source the places in its queue where each group's stretch begins, and the end.

    Sources are used up at the rates of ``mixture``; when one runs dry, the others fill its place.
    """
    names = list(tokens)
    size = np.array([tokens[s] for s in names], float)
    share = np.array([mixture.get(s, 0.0) for s in names])
    taken = [np.zeros(len(names))]
    while (left := size - taken[-1]).any():
        rate = share * (left > 0)
        rate = rate if rate.any() else left
        used = rate > 0
        step = (left[used] / rate[used]).min()
        # What is left of less than a token is rounding.
        taken.append(np.where(left - rate * step < 0.5, size, taken[-1] + rate * step))
    points = np.array(taken)
    at = np.linspace(0, size.sum(), groups + 1)
    return {s: np.rint(np.interp(at, points.sum(axis=1), points[:, i])).astype(np.int64) for i, s in enumerate(names)}


def _fill(queues: dict[str, list[tuple[int, int]]], share: dict[str, float], owed: dict[str, float]) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin: yields (sequence, offset, document, start, length).

    ``queues`` holds (document, tokens) per source.  The last tokens fill sequences
    whose lengths are powers of two, so that none needs padding.
    """
    left = {s: sum(n for _, n in q) for s, q in queues.items()}
    at = dict.fromkeys(queues, (0, 0))
    total, sequence = sum(left.values()), 0
    while total:
        room = size = SEQUENCE if total >= SEQUENCE else 1 << (total.bit_length() - 1)
        for s in queues:
            owed[s] += share[s] * size
        while room:
            waiting = [s for s in queues if left[s]]
            s = max(waiting, key=owed.__getitem__)
            quota = min(room, left[s], max(PIECE, int(owed[s])))
            owed[s] -= quota
            left[s] -= quota
            while quota:
                i, start = at[s]
                doc, n = queues[s][i]
                length = min(quota, n - start)
                yield sequence, size - room, doc, start, length
                at[s] = (i, start + length) if start + length < n else (i + 1, 0)
                quota -= length
                room -= length
                total -= length
        sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, mixture: dict[str, float] | None = None
) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens; one row per piece.

    ``docs`` has ``doc_id``, ``text`` and optionally ``source``; a null source is a
    source of its own.  ``mixture`` names the share of tokens of each source and
    defaults to the sources' shares of all tokens; once a source runs dry, the others fill its place, as every token is packed exactly once.
    Returns the piece's ids as unsigned 32-bit integers with its document and
    place.  A null or empty text is its end token alone; repeated rows are packed
    each; an empty table gives no rows.
    """
    encoded = stored(encode_documents(docs, tokenizer_file, end_id))
    width = word_encoder(Path(tokenizer_file).read_text()).dtype.str
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_TOKENS))
    counts = encoded.groupBy("part", F.coalesce("source", F.lit("")).alias("name")).agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    tokens: dict[str, int] = {}
    before = {}
    for r in counts:
        before[r["part"], r["name"]] = tokens.get(r["name"], 0)
        tokens[r["name"]] = before[r["part"], r["name"]] + r["n"]
    borders = stretches(tokens, tokens if mixture is None else mixture, groups)
    item = np.dtype(width).itemsize

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document under its group, cut where a group's stretch ends."""
        for batch in batches:
            rows = []
            for part, place, doc, source, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = source or ""
                first, ends = before[part, name] + place, borders[name]
                group, start = int(np.searchsorted(ends, first, "right")) - 1, 0
                while start < n:
                    stop = min(n, int(ends[group + 1]) - first)
                    if stop > start:
                        rows.append((group, first + start, name, doc, start, n, ids[start * item : stop * item]))
                        start = stop
                    group += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = [c.split()[0] for c in DEALT.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in DEALT.split(", ")]

    def pack(key: tuple, documents: pa.Table) -> pa.Table:
        documents = documents.sort_by([("source", "ascending"), ("place", "ascending")])
        doc_ids, starts, lengths, ids = (documents[c].to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
        queues: dict[str, list[tuple[int, int]]] = {}
        for i, source in enumerate(documents["source"].to_pylist()):
            queues.setdefault(source, []).append((i, len(ids[i]) // item))
        held = {s: sum(n for _, n in q) for s, q in queues.items()}
        share = {s: n / sum(held.values()) for s, n in held.items()}
        tokens = [np.frombuffer(x, width) for x in ids]
        first = key[0].as_py() << 32
        pieces = [
            (doc_ids[d], starts[d] + start, n, lengths[d], first + sequence, offset, tokens[d][start : start + n].astype("<u4").tobytes())
            for sequence, offset, d, start, n in _fill(queues, share, dict.fromkeys(queues, 0.0))
        ]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        columns = list(zip(*pieces, strict=True)) or [[]] * 7
        return pa.table([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], names=[*names, "ids"])

    return encoded.mapInArrow(deal, DEALT).groupBy("group").applyInArrow(pack, PACKED)
