"""Score texts with a language model of word pairs learned from a corpus.

The model counts words exactly and word pairs in a log-frequency Bloom filter.  Both are
dealt out by hash to as many parts as the corpus needs, kept as a table.  A text's words
and pairs are sent to the parts that may hold them, so no worker needs the whole model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.count_filter import STEPS, build_filter, probe_filter
from ledgerlens.llm.hashing import from_six_bytes, mix, six_bytes, slices, word_hashes
from ledgerlens.llm.store import stored

#: Closes every text; also what the first word follows.
END = np.uint64(1)
#: Text behind one group of documents or one part of a model, and behind one round of counting.
GROUP_BYTES = 4_000_000
COUNT_BYTES = 16_000_000
#: Weights of the word-pair part that a text is tried with.
PAIR_WEIGHTS = (0.01, 0.3, 0.7, 0.95)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and where each begins (one more: the end)."""
    words, sizes = [], []
    for _, _, data, at in slices(texts):
        found, ends = word_hashes(data, at)
        words.append(np.insert(found, ends[1:], END))
        sizes.append(np.diff(ends) + 1)
    at = np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else np.zeros(1, np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *words]), at


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A code for each token with the one before it."""
    return mix(np.r_[END, tokens[:-1]][: len(tokens)] * np.uint64(3) + tokens)


def by_bucket(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Positions of ``codes`` in order of their buckets, where a new bucket begins among them, and the buckets."""
    bucket = (codes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order])) + 1
    return order, bounds, bucket[order][np.r_[0, bounds]].tolist()


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts byte by byte, all lowest bytes first, which compresses well as most counts are small."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


@dataclass(frozen=True)
class PairModel:
    """A stored model: its ``parts`` (part, words, counts, pairs), how many there are, and the tokens and distinct words learned."""

    parts: DataFrame
    n_parts: int
    tokens: int
    distinct: int


def _parts_for(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-size // GROUP_BYTES))


def _summed(codes: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order, with their counts added up."""
    found, place = np.unique(from_six_bytes(b"".join(codes)), return_inverse=True)
    return found, np.bincount(place, np.concatenate([np.zeros(0), *map(unpack_counts, counts)]), len(found)).astype(np.int64)


def learn_pairs(texts: DataFrame) -> PairModel:
    """Count the words and word pairs of all ``texts`` (``text``; null is empty) and store the model."""
    parts = _parts_for(texts)
    kinds = ("words", "word_counts", "pairs", "pair_counts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Array] = []

        def counted() -> pa.RecordBatch:
            tokens, _ = tokens_of(pa.concat_arrays(waiting))
            waiting.clear()
            rows: dict[int, list[bytes]] = {}
            for kind, keys in enumerate((tokens, pairs_of(tokens))):
                codes, n = np.unique(keys, return_counts=True)
                order, bounds, found = by_bucket(codes, parts)
                for part, i in zip(found, np.split(order, bounds), strict=True):
                    rows.setdefault(part, [b""] * 4)[2 * kind : 2 * kind + 2] = six_bytes(codes[i]), pack_counts(n[i])
            columns = [pa.array(list(rows)), *(pa.array(c, pa.binary()) for c in zip(*rows.values(), strict=True))]
            return pa.RecordBatch.from_arrays(columns, names=["part", *kinds])

        for batch in batches:
            for first in range(0, len(batch), 1000):
                waiting.append(batch.column("text").slice(first, 1000))
                if sum(x.nbytes for x in waiting) > COUNT_BYTES:
                    yield counted()
        if waiting:
            yield counted()

    def build(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        words, counts = _summed(rows["words"], rows["word_counts"])
        pairs = build_filter(*_summed(rows["pairs"], rows["pair_counts"]))
        sums = {"tokens": [int(counts.sum())], "distinct": [len(words)]}
        return pa.table({"part": [key[0].as_py()], "words": [six_bytes(words << np.uint64(16))], "counts": [pack_counts(counts)], "pairs": [pairs]} | sums)

    counted = texts.select("text").mapInArrow(count, "part long, words binary, word_counts binary, pairs binary, pair_counts binary")
    model = stored(counted.groupBy("part").applyInArrow(build, "part long, words binary, counts binary, pairs binary, tokens long, distinct long"))
    tokens, distinct = model.agg(F.sum("tokens"), F.sum("distinct")).first()
    return PairModel(model.drop("tokens", "distinct"), parts, tokens or 0, distinct or 0)


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) with ``model``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are
    words without white space, A-Z lower-cased, and one end per text; ``base_score`` sums
    log10 of their smoothed frequencies.  ``score`` is log10 of the text's probability
    when each token is drawn, with a weight unknown but equal throughout the text, from
    the words seen after the one before it or else by frequency.  A null or empty text
    is its end alone; repeated rows are scored each.  An empty table gives no rows, and
    a model of no texts knows no token.
    """
    groups, parts = _parts_for(docs), model.n_parts
    total, distinct = model.tokens, model.distinct
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def codes_of(documents: pa.Table) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The group's tokens, where each text begins, and its distinct words and pairs with their places."""
        tokens, at = tokens_of(documents["text"].combine_chunks())
        return tokens, at, [np.unique(keys, return_inverse=True) for keys in (tokens, pairs_of(tokens))]

    def ask(key: tuple, documents: pa.Table) -> pa.Table:
        asked: dict[int, list[bytes]] = {}
        for kind, (codes, _) in enumerate(codes_of(documents)[2]):
            order, bounds, found = by_bucket(codes, parts)
            for part, i in zip(found, np.split(order, bounds), strict=True):
                asked.setdefault(part, [b"", b""])[kind] = six_bytes(codes[i])
        words, pairs = zip(*asked.values(), strict=True)
        return pa.table({"part": list(asked), "group": [key[0].as_py()] * len(asked), "words": pa.array(words, pa.binary()), "pairs": pa.array(pairs, pa.binary())})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        """For each group the counts of its words and the steps of its pairs, in the order asked for."""
        part = held.to_pylist()[0] if len(held) else {"words": b"", "counts": b"", "pairs": bytes(8)}
        words = np.r_[from_six_bytes(part["words"]), np.uint64(2**64 - 1)]
        counts = np.r_[unpack_counts(part["counts"]), 0]

        def for_each(asked_for: list[bytes], look_up: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
            """Look up every distinct code once, and hand the results out to the groups."""
            codes, place = np.unique(from_six_bytes(b"".join(asked_for)), return_inverse=True)
            return np.split(look_up(codes)[place], np.cumsum([len(x) // 6 for x in asked_for])[:-1])

        def count(codes: np.ndarray) -> np.ndarray:
            at = np.searchsorted(words, codes)
            return np.where(words[at] == codes, counts[at], 0)

        known = [pack_counts(x) for x in for_each(asked["words"].to_pylist(), count)] if len(asked) else []
        steps = [x.tobytes() for x in for_each(asked["pairs"].to_pylist(), lambda codes: probe_filter(part["pairs"], codes))] if len(asked) else []
        return asked.select(["group", "part"]).append_column("counts", pa.array(known, pa.binary())).append_column("steps", pa.array(steps, pa.binary()))

    def score(documents: pa.Table, answered: pa.Table) -> pa.Table:
        _, at, ((words, word_at), (pairs, pair_at)) = codes_of(documents)
        answered = answered.sort_by("part")
        counts, steps = np.zeros(len(words), np.int64), np.zeros(len(pairs), np.uint8)
        counts[by_bucket(words, parts)[0]] = np.concatenate([unpack_counts(x) for x in answered["counts"].to_pylist()])
        steps[by_bucket(pairs, parts)[0]] = np.frombuffer(b"".join(answered["steps"].to_pylist()), np.uint8)
        seen, paired = counts[word_at], STEPS[steps][pair_at]
        base = np.log10((seen + 0.1) / (total + 0.1 * (distinct + 1)))
        # Texts follow one another's ends, and the last token is an end.  A false match may not exceed the word before it.
        before = np.roll(seen, 1)
        together = np.minimum(paired, before) / np.maximum(before, 1)
        single = 10.0**base
        tried = np.stack([np.add.reduceat(np.log10((1 - w) * single + w * together), at[:-1]) for w in PAIR_WEIGHTS])
        best = tried.max(axis=0)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": np.diff(at),
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), at[:-1]),
                "train_tokens": np.full(len(at) - 1, total),
                "base_score": np.add.reduceat(base, at[:-1]),
                "score": best + np.log10((10.0 ** (tried - best)).mean(axis=0)),
            }
        )

    asked = grouped.groupBy("group").applyInArrow(ask, "part long, group long, words binary, pairs binary")
    answered = asked.groupBy("part").cogroup(model.parts.groupBy("part")).applyInArrow(answer, "group long, part long, counts binary, steps binary")
    return grouped.groupBy("group").cogroup(answered.groupBy("group")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
