"""Predict the language of whole texts with a recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_network import PIECE, Weights, pooled_probabilities, train
from ledgerlens.llm.hashing import slices

#: The bound of the training sample: documents per language, and pieces of each.
SAMPLE_DOCS = 500
SAMPLE_PIECES = 8
UNKNOWN = "und"


def cut_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes as columns of PIECE bytes, closed with blanks; the real bytes in each, and its row."""
    n = -(-np.diff(at) // PIECE)
    row = np.repeat(np.arange(len(n)), n)
    start = at[row] + PIECE * (np.arange(n.sum()) - np.repeat(np.r_[0, np.cumsum(n)[:-1]], n))
    size = np.minimum(PIECE, at[row + 1] - start)
    place = np.arange(PIECE)[:, None]
    return np.where(place < size, data[np.minimum(start + place, max(0, len(data) - 1))], 32), size, row


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], Weights | None]:
    """Languages in order and a network trained on ``labelled`` (``doc_id, text, lang``).

    Learns from about ``sample_docs`` documents of each language, chosen by a hash of
    their ids, and from ``SAMPLE_PIECES`` evenly spread pieces of each.  Rows with a null or
    empty text or a null language are left out; without any there is no network.
    """
    known = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return [], None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)),
        lambda i: F.substring(F.col("text"), F.floor(i * F.length("text") / SAMPLE_PIECES).cast("int") + 1, F.lit(PIECE)),
    )
    rows = known.where(drawn).select("doc_id", "lang", spread.alias("pieces")).orderBy("doc_id", "lang").collect()
    languages = sorted({r["lang"] for r in rows})
    texts = [(p.encode()[:PIECE].ljust(PIECE), languages.index(r["lang"])) for r in rows for p in r["pieces"]]
    pieces = np.frombuffer(b"".join(t for t, _ in texts), np.uint8).reshape(-1, PIECE).T
    labels = np.array([label for _, label in texts])
    # Each language counts alike, however many documents it has.
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), np.bincount(labels).max()) for i in range(len(languages))])
    return languages, train(pieces[:, even], labels[even], len(languages))


def predict_language(docs: DataFrame, languages: list[str], weights: Weights | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id, text``).

    Every byte of the whole text gets a probability per language; ``score`` is the
    mean of the likeliest language's.  A null text, one without a letter, and any text
    when there is no network give ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mean = np.zeros((len(batch), max(1, len(languages))))
            for first, last, data, at in slices(batch.column("text")):
                pieces, size, row = cut_pieces(data, at)
                if len(row) and weights is not None:
                    total = pooled_probabilities(weights, pieces, size)
                    for i in range(len(languages)):
                        mean[first:last, i] = np.bincount(row, total[i], last - first) / np.maximum(1, np.diff(at))
            best = mean.argmax(axis=1)
            some = mean.max(axis=1) > 0
            names = [languages[i] if x else UNKNOWN for i, x in zip(best.tolist(), some.tolist(), strict=True)]
            score = np.minimum(1.0, mean.max(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lettered.alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
