"""Group the spelling variants of a corpus' words around their most frequent form.

The words' prefixes are the nodes of a trie, their suffixes those of a reversed one.
Splitting a word in two gives a pair of nodes; so does leaving out one letter between
them.  Two words are one edit apart exactly if they meet in such a pair: both without
a letter (one is replaced), or one whole and the other without a letter (it is
inserted).  A node's number is a 64-bit hash of its path, so tasks number nodes alike
without meeting.  As a pair fixes all letters but one, no more words meet in it than
there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import running_hash, span_hash, spread
from ledgerlens.llm.store import stored
from ledgerlens.llm.text import lower_ascii

#: Latin letters with their accents; every one is a single byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
WORD, BREAK = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
#: Characters of a text that are searched at a time.
STRETCH = 1 << 20
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Node pairs that a task makes at a time.
HELD_PAIRS = 500_000

#: How a word meets others in a node pair.
WHOLE, SKIPPED, SKIPPED_FIRST = 0, 1, 2


def words_of(text: str) -> Iterator[list[str]]:
    """The words of ``text``, a stretch at a time; no word is cut."""
    at = 0
    while at < len(text):
        gap = BREAK.search(text, at + STRETCH)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, min_letters: int) -> DataFrame:
    """``word, n`` for the words of the column ``text`` with ``min_letters`` or more, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def release() -> pa.RecordBatch:
            long = [(w, n) for w, n in held.items() if len(w) >= min_letters]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or ""):
                    held.update(words)
                    if len(held) > HELD_WORDS:
                        yield release()
        yield release()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def node_pairs(words: DataFrame) -> DataFrame:
    """``prefix, suffix, how, rank`` for every split and every left-out letter of ``words`` (``rank, word``)."""

    def pairs(rank: np.ndarray, words: list[bytes]) -> pa.RecordBatch:
        data, size = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
        total, begin = running_hash(data), np.r_[0, np.cumsum(size)[:-1]]
        at, of = spread(begin, size + 1), np.repeat(np.arange(len(size)), size + 1)
        skip, skips = spread(begin, size), np.repeat(np.arange(len(size)), size)
        # Of equal letters in a row only the first counts as inserted, so words meet that way once.
        first = (skip == begin[skips]) | (data[skip] != data[skip - 1])
        prefix = np.r_[span_hash(total, begin[of], at), span_hash(total, begin[skips], skip)]
        end = begin + size
        suffix = np.r_[span_hash(total, at, end[of]), span_hash(total, skip + 1, end[skips])]
        how = np.r_[np.full(len(at), WHOLE), np.where(first, SKIPPED_FIRST, SKIPPED)].astype(np.int8)
        return pa.RecordBatch.from_arrays([prefix.view(np.int64), suffix.view(np.int64), how, np.r_[rank[of], rank[skips]]], names=["prefix", "suffix", "how", "rank"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, words = batch.column("rank").to_numpy(), [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            group = np.cumsum([2 * len(w) + 1 for w in words]) // HELD_PAIRS
            for g in np.unique(group):
                first, last = np.searchsorted(group, [g, g + 1])
                yield pairs(rank[first:last], words[first:last])

    return words.select("rank", "word").mapInArrow(split, "prefix long, suffix long, how byte, rank long")


def meetings(pairs: DataFrame) -> DataFrame:
    """``rank, n_near, best`` per word and node pair in which it meets others: how many, and the lowest rank of these."""

    def settle(prefix: np.ndarray, suffix: np.ndarray, how: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
        """Rows are whole groups, sorted by rank within each."""
        start = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])])
        group = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(rank)]))
        none = np.iinfo(np.int64).max

        def lowest(rows: np.ndarray) -> np.ndarray:
            return np.minimum.reduceat(np.where(rows, rank, none), start)

        skipped, inserted, whole = how != WHOLE, how == SKIPPED_FIRST, how == WHOLE
        best = lowest(skipped)
        second = lowest(skipped & (rank != best[group]))
        replaced = np.where(rank == best[group], second[group], best[group])
        longer, shorter = lowest(inserted)[group], lowest(whole)[group]
        n_skipped, n_inserted = (np.add.reduceat(x.astype(np.int64), start)[group] for x in (skipped, inserted))
        near = np.where(whole, n_inserted, n_skipped - 1 + (inserted & (shorter < none)))
        nearest = np.where(whole, longer, np.minimum(replaced, np.where(inserted, shorter, none)))
        met = near > 0
        return pa.RecordBatch.from_arrays([rank[met], near[met], nearest[met]], names=["rank", "n_near", "best"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, t) for t in (np.int64, np.int64, np.int8, np.int64)]
        for batch in batches:
            rows = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns, strict=True)]
            # The last group may go on in the next batch.
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1]) if len(rows[0]) else np.zeros(0, bool)
            rest = [r[last] for r in rows]
            if not last.all():
                yield settle(*[r[~last] for r in rows])
        if len(rest[0]):
            yield settle(*rest)

    dealt = pairs.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix")
    return dealt.mapInArrow(meet, "rank long, n_near long, best long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``rank, root`` for ``forms`` (``rank, form``): where following forms ends.

    Every round doubles the steps followed, and a form is at least twice as frequent as
    its variant, so a handful of rounds do for any corpus.
    """
    now = stored(forms.select("rank", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        now = stored(now.select("rank", "root").join(ahead, "root", "left").select("rank", F.coalesce("further", "root").alias("root"), "further"))
        if now.where("further is not null").isEmpty():
            return now.select("rank", "root")


def group_spellings(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of the column ``text`` of ``docs``.

    Words are runs of Latin letters, A-Z lower-cased, with ``min_letters`` or more that
    occur ``min_count`` times or more (``n``).  Near words differ by one inserted, deleted
    or replaced letter; ``n_near`` counts them.  ``form`` is the most frequent near word, the
    first in code-point order among equals, if it occurs at least ``times`` as often as the
    word, else null; ``form_n`` is its count.  ``root`` is where following forms ends, the word
    itself if it has none.

    Null and empty texts hold no words, repeated rows count again, other columns are not
    read, and an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that following forms ends")
    frequent = count_words(docs, min_letters).where(F.col("n") >= min_count)
    # Ranks follow frequency, then code points: the best of some words has the lowest rank.
    words = stored(frequent.orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()))
    near = meetings(node_pairs(words)).groupBy("rank").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    other = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    enough = F.col("form_n") >= times * F.col("n")
    found = stored(
        words.join(near, "rank", "left")
        .join(other, "best", "left")
        .select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[F.when(enough, F.col(c)).alias(c) for c in ("best", "form", "form_n")])
    )
    roots = last_forms(found.where("best is not null").select("rank", F.col("best").alias("form")))
    named = roots.join(words.select(F.col("rank").alias("root"), F.col("word").alias("name")), "root").select("rank", "name")
    return found.join(named, "rank", "left").select("word", "form", F.coalesce("name", "word").alias("root"), "n", "n_near", "form_n")
