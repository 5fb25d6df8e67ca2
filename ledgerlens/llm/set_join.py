"""Group documents whose sets of word shingles are similar, exactly.

Candidates.  The shingles of a set fall into as many parts, by hash, as the set
has elements, give or take a factor of two.  Two similar sets differ in fewer
shingles than there are parts, so they agree in some part, shingle for shingle.
Each set is listed under its largest parts; a passage that many documents share
rarely fills such a part, and so brings no long lists.

Answers.  All sets listed together with the same first set meet in one group,
where each is kept as its difference to one reference set.  Index lists name the
sets that differ in a shingle, in order of size, so a set starts every list at the first
position that is large enough for it.  What it shares with all others is derived from
the answers of the most similar set before it: only the lists of the shingles in which
the two differ are read.  Large groups are compared in pairs of blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import Groups, components
from ledgerlens.llm.hashing import mix, slices, spread, word_hashes
from ledgerlens.llm.store import stored

#: Bytes of sets that a task sends at a time.
SENT_BYTES = 1 << 24
#: Sets of fewer shingles use every shingle as a part of its own.
SMALL = 32
#: Members of a group that are compared at a time.
BLOCK = 1000
#: Sets that a task remembers to list repeated ones once.
REMEMBERED = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of ``width`` words; of all its words if there are fewer."""
    for first, last, data, at in slices(texts):
        words, ends = word_hashes(data, at)
        for i in range(last - first):
            own = words[ends[i] : ends[i + 1]]
            n = min(width, len(own))
            if not n:
                yield own
                continue
            runs = mix(own[: len(own) - n + 1] + np.uint64(n))
            for k in range(1, n):
                runs = mix(runs * np.uint64(3) + own[k : len(own) - n + 1 + k])
            yield np.unique(runs)


def set_digest(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles + np.uint64(1))).view(np.int64))


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's largest parts: any set at least ``percent`` similar has one in common.

    Similar sets differ in at most ``apart`` shingles, so one more part than that is
    listed, in an order that all sets share.  The number of parts is the power of two
    up to the set's size; a set that may have a similar one below that power is listed
    for the smaller number too.  (That a set fills fewer parts than it must list is
    less likely than two equal hashes.)  None is listed for sets so small that only
    equal ones are similar.
    """
    n = len(shingles)
    apart = (100 - percent) * n // percent
    if not apart:
        return np.zeros(0, np.uint64)
    level = n.bit_length() - 1
    found = []
    for bits in [level] if percent * n >= 100 << level else [level, level - 1]:
        if 1 << bits < SMALL:
            listed = mix(shingles + np.uint64(bits))[: apart + 1]
        else:
            part = shingles >> np.uint64(64 - bits)
            start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            size = np.diff(np.r_[start, n])
            code = mix(np.add.reduceat(mix(shingles), start) + np.uint64(bits))
            listed = code[np.lexsort((code, -size))[: apart + 1]]
        found.append(listed)
    return np.concatenate(found)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each of 16 shares of a set; similar sets agree in most."""
    least = np.full(16, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (shingles & np.uint64(15)).astype(np.int64), shingles)
    return least


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between positions of ``sets`` that connect all sets at least ``percent`` similar."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    reference = sets[order[len(order) // 2]]
    apart = [np.setxor1d(sets[i], reference, assume_unique=True) for i in order]
    far = np.array([len(x) for x in apart])
    # Index lists of the differences: one run of keys per shingle, positions in order of size.
    n, ends = len(sets), np.r_[0, np.cumsum(far)]
    item = np.unique(np.concatenate(apart), return_inverse=True)[1].astype(np.int64)
    index = np.sort(item * n + np.repeat(np.arange(n), far))
    sketch = np.array([_sketch(sets[i]) for i in order])
    shared, answered = np.zeros((n, n), np.int32), np.zeros(n, bool)
    groups = Groups(n)

    def count(items: np.ndarray, least: int) -> np.ndarray:
        """How many of ``items`` each set differs in; positions before ``least`` are skipped."""
        first, last = np.searchsorted(index, items * n + least), np.searchsorted(index, items * n + n)
        return np.bincount(index[spread(first, last - first)] % n, minlength=n).astype(np.int32)

    for i in range(1, n):
        least = int(np.searchsorted(size, -(-percent * size[i] // 100)))
        if least >= i or (groups.of[least:i] == groups.of[i]).all():
            continue
        own = item[ends[i] : ends[i + 1]]
        like = int(((sketch[:i] == sketch[i]).sum(1) * answered[:i]).argmax())
        known = item[ends[like] : ends[like + 1]]
        new, gone = np.setdiff1d(own, known, assume_unique=True), np.setdiff1d(known, own, assume_unique=True)
        # Sizes only grow, so the answers of the set before reach back far enough.
        if answered[like] and len(new) + len(gone) < len(own):
            shared[i] = shared[like] + count(new, least) - count(gone, least)
        else:
            shared[i] = count(own, least)
        answered[i] = True
        both = (size[least:i] + size[i] - (far[least:i] + far[i] - 2 * shared[i, least:i])) // 2
        groups.link(i, least + np.flatnonzero(100 * both >= percent * (size[least:i] + size[i] - both)))
    return [(int(order[i]), int(order[j])) for i, j in groups.links]


def _described(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` per row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_digest(s)) for s in shingle_sets(batch.column("text"), width)]
            sizes, digests = (pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, digests], names=["doc_id", "n_shingles", "digest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest long"
    )


def _listed_together(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """``first, digest``: each set with the first set of every signature list of two or more."""

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            codes, digests = [], []
            for s in shingle_sets(batch.column("text"), width):
                digest = set_digest(s)
                if len(s) and digest not in seen:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(digest)
                    codes.append(signatures(s, percent))
                    digests.append(np.full(len(codes[-1]), digest))
            if codes:
                code, digest = np.concatenate(codes), np.concatenate(digests)
                bucket = (code % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = np.split(order, cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(bucket[p[0]]) for p in parts], pa.int64()), *(pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (code, digest))],
                    names=["bucket", "codes", "digests"],
                )

    def meet(table: pa.Table) -> pa.Table:
        code, digest = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("digests", np.int64)))
        order = np.lexsort((digest, code))
        code, digest = code[order], digest[order]
        new = np.r_[True, code[1:] != code[:-1]]
        first = digest[np.flatnonzero(new)][np.cumsum(new) - 1]
        several = np.isin(code, code[first != digest])
        pairs = np.unique(np.stack([first[several], digest[several]], 1), axis=0) if several.any() else np.zeros((0, 2), np.int64)
        return pa.table({"first": pairs[:, 0], "digest": pairs[:, 1]})

    lists = docs.select("text").mapInArrow(publish, "bucket long, codes binary, digests binary")
    return lists.groupBy("bucket").applyInArrow(meet, "first long, digest long").distinct()


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of ``width``-word shingles have at least
    ``percent`` percent of their union in common; ``component_id`` is the smallest id
    that links lead to.  Words are runs without white space, A-Z lower-cased; a text
    of fewer words is one shingle.  A null or blank text has an empty set and links
    with nothing, and so does a row without id, whose component is null.  Equal sets
    are compared once.  Repeated rows share a component; an empty table gives no rows.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    described = stored(_described(docs, width))
    classes = stored(
        described.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc"))
    )
    buckets = max(64, classes.count() // 1000)
    together = stored(_listed_together(known, width, percent, buckets))
    # A group of many sets is dealt out as pairs of blocks.
    blocks = together.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).withColumnRenamed("first", "group")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    places = (
        together.join(blocks, F.col("first") == F.col("group"))
        .select("group", "digest", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("digest")
        .agg(F.collect_list(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))).alias("meetings"))
    )
    wanted = places.join(classes, "digest").select(F.col("doc").alias("doc_id"), "meetings")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.large_binary())
            meetings = batch.column("meetings")
            row = pa.array(np.repeat(np.arange(len(batch)), meetings.value_lengths().to_numpy(zero_copy_only=False)))
            size = np.cumsum(pa.compute.binary_length(sets).to_numpy()[row.to_numpy()] + 1)
            ends = np.r_[np.flatnonzero(np.diff(size // SENT_BYTES)) + 1, len(row)]
            for at, end in itertools.pairwise([0, *ends.tolist()]):
                part = row.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [meetings.flatten().slice(at, end - at), batch.column("doc_id").take(part), sets.take(part).cast(pa.binary())],
                    names=["meeting", "doc", "shingles"],
                )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc"].to_pylist()
        links = similar_links([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)
        return pa.table({c: pa.array([ids[x[i]] for x in links], pa.int64()) for i, c in enumerate(("a", "b"))})

    met = known.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
    links = (
        met.mapInArrow(send, "meeting long, doc long, shingles binary")
        .groupBy("meeting")
        .applyInArrow(compare, "a long, b long")
    )
    roots = components(links)
    grouped = classes.join(roots, F.col("doc") == F.col("member"), "left").select(
        F.col("digest").alias("class"), F.coalesce("root", "doc").alias("class_root")
    )
    return described.join(grouped, (F.col("digest") == F.col("class")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_root", "doc_id")).alias("component_id")
    )
