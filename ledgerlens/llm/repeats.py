"""Remove passages that already stand in an earlier document, byte for byte.

Every string of the least length contains a 16-byte anchor, chosen by hash, that is
the same wherever the string occurs.  Documents are held in groups; groups first
tell each other which anchors they hold, and then send the text around shared
anchors only.  Texts around one anchor meet in one index, which finds the strings
they have in common (:mod:`ledgerlens.llm.prefix_index`) and the first document of
each.  A passage that occurs many times in a group is sent once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import (
    from_six_bytes,
    mix,
    running_hash,
    six_bytes,
    slices,
    span_hash,
    spread,
    text_bytes,
)
from ledgerlens.llm.prefix_index import smallest_owner

ANCHOR = 16
#: Text that one group of documents holds on average.
GROUP_BYTES = 4_000_000
#: Closes each passage in an index; no UTF-8 text holds this byte.
CLOSE = 0xFF
#: Places of strings that a task looks up at a time.
LOOKUP = 1 << 20


def anchored_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: its code, the hash of all their text, first start, number of starts, row.

    Starts count from the first byte of the first text.  Strings of ``length`` bytes
    never cross texts.  The anchor is the leftmost of the smallest hashes inside.
    """
    span = length - ANCHOR + 1
    offset, found = 0, []
    for first, _, data, at in slices(texts):
        n = len(data) - length + 1
        if n > 0:
            total = running_hash(data)
            here = np.arange(len(data) - ANCHOR + 1)
            # The low six bits hold how far behind the start the anchor lies.
            least = (span_hash(total, here, here + ANCHOR) >> np.uint64(6)) << np.uint64(6)
            width = 1
            while width < span:
                step = min(width, span - width)
                least = np.minimum(least[:-step], least[step:] + np.uint64(step))
                width += step
            anchor = np.arange(n) + (least & np.uint64(63)).astype(np.int64)
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
            valid = np.arange(n) + length <= at[1:][row]
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (valid[1:] != valid[:-1])]
            start = np.flatnonzero(new)
            count = np.diff(np.r_[start, n])
            keep = valid[start]
            start, count = start[keep], count[keep]
            found.append((mix(least[start] >> np.uint64(6)), span_hash(total, start, start + count + length - 1), start + offset, count, row[start] + first))
        offset += len(data)
    empty = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (empty.view(np.uint64),) * 2 + (empty,) * 3


def _packed(table: dict[str, np.ndarray], bucket: np.ndarray) -> dict[str, list]:
    """One row per bucket, each column packed as bytes."""
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    return {"bucket": [int(bucket[p[0]]) for p in parts], **{c: [x[p].tobytes() for p in parts] for c, x in table.items()}}


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def remove_repeats(docs: DataFrame, length: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every byte of a string of ``length`` bytes that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id, kept`` (the bytes
    that stay, in order), ``n_bytes``, ``n_removed`` and ``n_spans``.  Strings are judged
    on the input; overlapping ones all count.  A null text counts as empty.  Rows with
    the same id do not shorten each other, and a row without id stays whole and
    shortens none.  An empty table gives no rows.  ``length`` is 32 to 79.  The columns
    named by ``carry`` come along in the struct ``row``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    buckets = 2 * groups
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("row"))
    grouped = rows.withColumn("row_id", F.xxhash64("doc_id", "text")).withColumn("group", F.pmod("row_id", F.lit(groups)))
    # The same order in every step, so that a place in the group's text means the same.
    order = [("row_id", "ascending"), ("doc_id", "ascending")]

    def runs_of(documents: pa.Table) -> tuple[np.ndarray, ...]:
        documents = documents.sort_by(order)
        code, whole, start, count, row = anchored_runs(documents["text"].combine_chunks(), length)
        ids = documents["doc_id"]
        known = ids.is_valid().to_numpy()[row]
        return tuple(x[known] for x in (code, whole, start, count, ids.fill_null(0).to_numpy()[row]))

    def announce(key: tuple, documents: pa.Table) -> pa.Table:
        """The group's anchors, each with a mark if several of its documents hold it."""
        code, *_, doc = runs_of(documents)
        by_code = np.lexsort((doc, code))
        code, doc = code[by_code], doc[by_code]
        first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]]) if len(code) else np.zeros(0, int)
        several = doc[first] != doc[np.r_[first[1:], len(doc)] - 1] if len(code) else np.zeros(0, bool)
        sent = _packed({"codes": code[first].astype("<u8"), "several": several}, (code[first] % np.uint64(buckets)).astype(np.int64))
        codes = [six_bytes(np.frombuffer(x, np.uint64)) for x in sent["codes"]]
        columns = [sent["bucket"], [key[0].as_py()] * len(codes)], [codes, sent["several"]]
        arrays = [pa.array(c, t) for cs, t in zip(columns, (pa.int64(), pa.binary()), strict=True) for c in cs]
        return pa.table(dict(zip(("bucket", "group", "codes", "several"), arrays, strict=True)))

    def answer(announced: pa.Table) -> pa.Table:
        """To each group a mark per announced anchor: whether several documents hold it."""
        codes = [from_six_bytes(x) for x in announced["codes"].to_pylist()]
        _, place, n = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        shared = (n > 1)[place] | np.frombuffer(b"".join(announced["several"].to_pylist()), bool)
        ends = np.cumsum([len(c) for c in codes])
        held = [c[m] for c, m in zip(codes, np.split(shared, ends[:-1]), strict=True)]
        return pa.table({"group": announced["group"], "codes": pa.array([x.tobytes() for x in held], pa.binary())})

    def send(key: tuple, documents: pa.Table, shared: pa.Table) -> pa.Table:
        """Text around shared anchors; of equal passages only the first document's."""
        code, whole, start, count, doc = runs_of(documents)
        wanted = np.isin(code >> np.uint64(16), np.concatenate([np.zeros(0, np.uint64), *_unpacked(shared["codes"], np.uint64)]))
        code, whole, start, count, doc = (x[wanted] for x in (code, whole, start, count, doc))
        by_whole = np.lexsort((doc, whole))
        new = np.r_[True, whole[by_whole][1:] != whole[by_whole][:-1]][: len(whole)]
        leader = np.empty_like(doc)
        leader[by_whole] = doc[by_whole][np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
        first = doc == leader
        columns = {"whole": whole, "start": start.astype(np.uint32), "count": count.astype(np.uint8), "doc": doc}
        sent = _packed({c: x[first] for c, x in columns.items()}, (code[first] % np.uint64(buckets)).astype(np.int64))
        data, _ = text_bytes(documents.sort_by(order)["text"].combine_chunks())
        passages = [
            data[spread(np.frombuffer(s, np.uint32).astype(np.int64), np.frombuffer(c, np.uint8).astype(np.int64) + length - 1)].tobytes()
            for s, c in zip(sent["start"], sent["count"], strict=True)
        ]
        # Later copies within the group are settled; their places travel along without text.
        group = key[0].as_py()
        settled = [[group % buckets], [b""], [columns["start"][~first].tobytes()], [columns["count"][~first].tobytes()], [b""], [b""]]
        kinds = [pa.int64(), *[pa.binary()] * 5]
        values = [*sent.values(), passages]
        table = {c: pa.array([*v, *s], t) for c, v, s, t in zip((*sent, "passages"), values, settled, kinds, strict=True)}
        return pa.table({**table, "group": pa.array([group] * (len(passages) + 1), pa.int64())})

    def judge(sent: pa.Table) -> pa.Table:
        """Places of strings that start in an earlier document."""
        sent = sent.sort_by("group")
        starts, counts = _unpacked(sent["start"], np.uint32), _unpacked(sent["count"], np.uint8)
        docs_of, wholes = _unpacked(sent["doc"], np.int64), _unpacked(sent["whole"], np.uint64)
        whole, doc = np.concatenate(wholes), np.concatenate(docs_of)
        count = np.concatenate([c for c, d in zip(counts, docs_of, strict=True) if len(d)] or [np.zeros(0, np.uint8)]).astype(np.int64)
        data = np.frombuffer(b"".join(sent["passages"].to_pylist()), np.uint8)
        # Equal passages enter the index once, in the name of the first document.
        by_whole = np.lexsort((doc, whole))
        new = np.r_[True, whole[by_whole][1:] != whole[by_whole][:-1]][: len(whole)]
        entry = by_whole[new]
        entry_of = np.empty(len(whole), np.int64)
        entry_of[by_whole] = np.cumsum(new) - 1
        size = count + length - 1
        begin = np.r_[0, np.cumsum(size)][:-1]
        closed = np.r_[0, np.cumsum(size[entry] + 1)]
        text = np.full(closed[-1], CLOSE, np.uint8)
        text[spread(closed[:-1], size[entry])] = data[spread(begin[entry], size[entry])]
        owner = np.full(len(text), np.iinfo(np.int64).max)
        owner[spread(closed[:-1], count[entry])] = np.repeat(doc[entry], count[entry])
        earliest = smallest_owner(text, owner, length) if len(text) else owner
        out, at = [], 0
        for start, n, own in zip(starts, counts, docs_of, strict=True):
            if len(own):
                n = n.astype(np.int64)
                places = spread(closed[entry_of[at : at + len(own)]], n)
                repeated = earliest[places] < np.repeat(own, n)
                out.append((spread(start.astype(np.int64), n)[repeated], None))
                at += len(own)
            else:
                out.append((start, n))
        joined = [_runs(p) if n is None else (p, n.astype(np.int64)) for p, n in out]
        return pa.table(
            {"group": sent["group"], "start": pa.array([s.astype(np.uint32).tobytes() for s, _ in joined], pa.binary()), "count": pa.array([n.astype(np.uint32).tobytes() for _, n in joined], pa.binary())}
        )

    def cut(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        documents = documents.sort_by(order)
        data, at = text_bytes(documents["text"].combine_chunks())
        change = np.zeros(len(data) + 1, np.int32)
        for start, count in zip(_unpacked(repeated["start"], np.uint32), _unpacked(repeated["count"], np.uint32), strict=True):
            start, count = start.astype(np.int64), count.astype(np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + count + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone & ~np.r_[False, gone[:-1]]
        opens[at[:-1][at[:-1] < len(data)]] |= gone[at[:-1][at[:-1] < len(data)]]
        removed, spans = (np.r_[0, np.cumsum(x)][at] for x in (gone, opens))
        stays = data[~gone].tobytes()
        kept_at = at - removed
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "row": documents["row"],
                "kept": pa.array([stays[a:b] for a, b in zip(kept_at[:-1].tolist(), kept_at[1:].tolist(), strict=True)], pa.binary()),
                "n_bytes": np.diff(at),
                "n_removed": np.diff(removed),
                "n_spans": np.diff(spans),
            }
        )

    shared = (
        grouped.groupBy("group").applyInArrow(announce, "bucket long, group long, codes binary, several binary")
        .groupBy("bucket").applyInArrow(answer, "group long, codes binary")
    )
    sent = "bucket long, whole binary, start binary, count binary, doc binary, passages binary, group long"
    repeated = (
        grouped.groupBy("group").cogroup(shared.groupBy("group")).applyInArrow(send, sent)
        .groupBy("bucket").applyInArrow(judge, "group long, start binary, count binary")
    )
    schema = grouped.select("doc_id", "row").schema
    for name, kind in (("kept", "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        schema = schema.add(name, kind)
    whole = grouped.groupBy("group").cogroup(repeated.groupBy("group")).applyInArrow(cut, schema)
    return whole.withColumn("row", F.struct(*(F.col("row")[c].alias(c) for c in carry))) if carry else whole.drop("row")


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First numbers and lengths of the runs of consecutive numbers in ``places``, in the order given."""
    if not len(places):
        return places, places
    first = np.flatnonzero(np.r_[True, np.diff(places) != 1])
    return places[first], np.diff(np.r_[first, len(places)])
