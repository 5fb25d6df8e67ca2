"""Operators on whole texts, against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import count_filter, line_dedup, packing, piece_encoding, quality, repeats, scoring, set_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = "[\x20\x09-\x0d]+"


def words(text: str | None) -> list[str]:
    return [w for w in re.split(SPACE, (text or "").translate(LOWER)) if w]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented word salad with copies, near copies, shared lines, nulls, ties and odd characters."""
    rng = np.random.default_rng(3)
    lexicon = ["".join(rng.choice(list("abcdeéß日"), rng.integers(2, 7))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choice(lexicon, rng.integers(20, 150))) for _ in range(40)]
    shared = "This line stands in a great many of these made-up texts, word for word"
    for i in range(0, 20, 2):
        texts.append(f"{texts[i]}\n  {shared.upper() if i % 4 else shared}\t\n{texts[i + 1]}")
    near = texts[3].split()
    for i in range(6):
        changed = list(near)
        changed[5 * i % len(near)] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0].title(), None, "", " \n ", "one", "one", "one two three", "x" * 3000, "ab " * 900, "\0 null byte \0", "Ünï code 🎈 ▁"]
    return [*enumerate(texts), (None, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, n_words int").repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("group_bytes", [2_000, 4_000_000])
def test_repeats(docs, rows, nothing, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    first: dict[bytes, int] = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    expected = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if doc is not None and first[data[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        expected[doc, len(data)] = (sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(data, gone) if not g))
    got = repeats.remove_repeats(docs, carry=("n_words",)).collect()
    assert len(got) == len(rows) and {r["row"]["n_words"] for r in got} == set(range(len(rows)))
    assert {(r["doc_id"], r["n_bytes"]): (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 1000), (5, 80, 3)])
def test_similar_groups(docs, rows, nothing, monkeypatch, width, percent, block):
    monkeypatch.setattr(set_join, "BLOCK", block)
    sets = {}
    for doc, text in rows:
        w = words(text)
        n = min(width, len(w))
        sets[doc] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
    root = {d: d for d in sets}
    for a, b in itertools.combinations([d for d in sets if d is not None and sets[d]], 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    got = set_join.group_similar(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    assert {r["doc_id"]: r["n_shingles"] for r in got if r["doc_id"] is not None} == {d: len(s) for d, s in sets.items() if d is not None}
    assert set_join.group_similar(nothing).count() == 0


def test_common_lines(docs, rows, nothing):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc)
    expected = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc is None or len(holders.get(key(x), ())) < 5 or doc == max(holders[key(x)])]
        expected[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    got = line_dedup.drop_common_lines(docs).collect()
    assert len(got) == len(rows) and any(r["n_dropped"] for r in got)
    assert {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"] or "") for r in got if r["row"]["doc_id"] is not None} == {d: e for d, e in expected.items() if d is not None}
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_packing_holds_every_token_once(docs, rows, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    got = packing.pack_documents(docs, file).collect()
    ids: dict = {}
    for r in sorted(got, key=lambda r: r["start"]):
        if r["doc_id"] is not None:
            assert r["start"] == len(ids.setdefault(r["doc_id"], []))
            ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t in rows if d is not None}
    sequences: dict = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n == 4096 or n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(nothing, file).count() == 0


def test_packing_keeps_the_mixture(spark, monkeypatch):
    """Made-up texts of three sources, one of them a single long text: every full sequence holds all three."""
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)
    texts = [(0, "the " * 40_000, "a"), *((i, "of " * (50 + i), "bc"[i % 3 == 0]) for i in range(1, 400))]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = {i: s for i, _, s in texts}
    held: dict = {}
    for r in packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(3), file).collect():
        sequence = held.setdefault(r["sequence_id"], dict.fromkeys("abc", 0))
        sequence[source[r["doc_id"]]] += r["length"]
    total = {s: sum(x[s] for x in held.values()) for s in "abc"}
    full = [x for x in held.values() if sum(x.values()) == 4096]
    assert len(full) > 20
    assert all(abs(x[s] / 4096 - total[s] / sum(total.values())) < 0.13 for x in full for s in "abc")


def test_stretches_follow_the_mixture():
    found = packing.stretches({"a": 1000, "b": 3000, "c": 500}, {"a": 0.5, "b": 0.5}, 9)
    assert {s: x.tolist() for s, x in found.items()} == {
        "a": [0, 250, 500, 750, *[1000] * 6], "b": [0, 250, 500, 750, 1000, 1500, 2000, 2500, 3000, 3000], "c": [*[0] * 9, 500]
    }


@pytest.mark.parametrize("chunk", [100, 1 << 16])
def test_pieces_decode_to_the_text(docs, rows, nothing, chunk):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode_texts(docs, file, chunk)
    got: dict = {}
    for r in sorted(piece_encoding.decode_texts(encoded, file).collect(), key=lambda r: r["chunk"]):
        got[r["doc_id"], r["row_id"]] = got.get((r["doc_id"], r["row_id"]), b"") + bytes(r["decoded"])
    assert sorted((str(d), t) for (d, _), t in got.items()) == sorted((str(d), (t or "").encode()) for d, t in rows)
    assert piece_encoding.encode_texts(nothing, file).count() == 0


@pytest.mark.parametrize("group_bytes", [2_000, 4_000_000])
def test_scores(docs, rows, nothing, monkeypatch, group_bytes):
    monkeypatch.setattr(scoring, "GROUP_BYTES", group_bytes)
    counts: dict = {}
    pairs: dict = {}
    for doc, text in rows:
        if doc is not None and doc % 4:
            for w in [*words(text), None]:
                counts[w] = counts.get(w, 0) + 1
            for pair in itertools.pairwise([None, *words(text), None]):
                pairs[pair] = pairs.get(pair, 0) + 1
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in scoring.score_texts(docs, scoring.learn_pairs(docs.where("doc_id % 4 <> 0"))).collect()}
    expected = []
    for doc, text in rows:
        if doc is not None:
            seen = [counts.get(w, 0) for w in [*words(text), None]]
            base = sum(np.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in seen)
            r = got[doc]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(seen), sum(c > 0 for c in seen), total)
            assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
            single = [(c + 0.1) / (total + 0.1 * (len(counts) + 1)) for c in seen]
            after = [rounded_down(pairs.get(p, 0)) / max(counts.get(p[0], 0), 1) for p in itertools.pairwise([None, *words(text), None])]
            tried = np.array([sum(np.log10((1 - w) * s + w * a) for s, a in zip(single, after, strict=True)) for w in scoring.PAIR_WEIGHTS])
            expected.append(tried.max() + np.log10(np.mean(10.0 ** (tried - tried.max()))))
            assert r["score"] >= expected[-1] - 1e-6
    # The filter never counts too low, and seldom too high.
    assert sum(r["score"] for doc, r in got.items() if doc is not None) == pytest.approx(sum(expected), rel=0.005)
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert scoring.score_texts(nothing, scoring.learn_pairs(docs)).count() == 0
    unknown = scoring.score_texts(docs, scoring.learn_pairs(nothing)).collect()
    assert len(unknown) == len(rows) and all((r["n_known"], r["train_tokens"]) == (0, 0) for r in unknown)


def test_count_filter():
    """Made-up keys and counts; absent keys are rarely found, and held ones never counted too low."""
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 48, 40_000, np.uint64))
    counts = np.maximum(1, rng.pareto(0.8, len(keys)).astype(np.int64))
    half = len(keys) // 2
    data = count_filter.build_filter(keys[:half], counts[:half])
    found = count_filter.STEPS[count_filter.probe_filter(data, keys)]
    exact = np.array([rounded_down(int(c)) for c in counts[:half]])
    assert (found[:half] >= exact).all() and (found[:half] == exact).mean() > 0.998
    assert (found[half:] > 0).mean() < 0.002
    assert count_filter.probe_filter(count_filter.build_filter(keys[:0], counts[:0]), keys).max() == 0


def rounded_down(count: int) -> int:
    """The largest of 0, 1, 2, 3, 4, 6, 8, 12, ... up to ``count``."""
    power = 1 << max(count.bit_length() - 1, 0)
    return 0 if not count else power + power // 2 if power > 1 and count >= power + power // 2 else power


def test_quality_measures(docs, rows, nothing):
    got = quality.score_quality(docs, carry=("doc_id", "n_words")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        text = texts[r["row"]["doc_id"]] if r["row"]["doc_id"] is not None else None
        if text is None:
            continue
        w = [x for x in re.split(SPACE, text) if x]
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w)) and not (r["base_failed"] and r["kept"])
    assert quality.score_quality(nothing).count() == 0


def test_digest_is_of_the_kept_text(spark):
    from ledgerlens.llm.jobs import digest

    row = spark.createDataFrame([("é",), (None,)], "t string").select(digest("t").alias("d")).collect()
    assert [r["d"] for r in row] == [hashlib.sha256(x).hexdigest() for x in ("é".encode(), b"")]
