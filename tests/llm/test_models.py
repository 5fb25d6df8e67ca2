"""Parts that need no table: index search, votes, networks, embeddings, URL lists."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import caps, language, quality, segmentation, url_lists
from ledgerlens.llm.components import components
from ledgerlens.llm.prefix_index import places_by, smallest_owner


@pytest.mark.parametrize(("n", "letters", "length"), [(300, 2, 5), (2000, 3, 9), (1500, 1, 50), (1, 2, 5)])
def test_smallest_owner(n, letters, length):
    rng = np.random.default_rng(n)
    text, owner = rng.integers(97, 97 + letters, n).astype(np.uint8), rng.integers(0, 1000, n)
    data, best = text.tobytes(), {}
    for i in range(n - length + 1):
        best[data[i : i + length]] = min(best.get(data[i : i + length], 1000), int(owner[i]))
    owner[max(0, n - length + 1) :] = 10**6
    found = smallest_owner(text, owner, length)
    assert all(found[i] == best[data[i : i + length]] for i in range(n - length + 1))


def test_smallest_owner_tells_zero_bytes_from_the_end():
    text = np.array([255, 0, 0, 0, 0, 0, 0, 0, 0, 97, 255, 0, 0, 255], np.uint8)
    data = text.tobytes()
    for length in range(1, 12):
        found = smallest_owner(text, np.arange(len(text)), length)
        assert all(found[i] == data.find(data[i : i + length]) for i in range(len(text) - length + 1))


@pytest.mark.parametrize("bits", [40, 60])
def test_places_are_sorted_along_with_numbers_that_leave_room(bits):
    key = np.random.default_rng(bits).integers(0, 50, 3000).astype(np.uint64) << np.uint64(bits - 6)
    places = places_by(key, bits)
    assert sorted(places.tolist()) == list(range(3000)) and (np.diff(key[places].astype(np.int64)) >= 0).all()
    if bits == 40:
        assert places.tolist() == np.argsort(key, kind="stable").tolist()


def test_transfer_matrices_find_the_best_path():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = segmentation.read_vocabulary(file.read())
    for text in ("the cat sat on the mat " * 9, "thethethe" * 40, "日本ß" * 30):
        data = np.frombuffer(text.encode(), np.uint8)
        whole, _ = segmentation.encode_bytes(vocabulary, data, np.array([0, len(data)]))
        for size in (40, 97):
            cuts = range(0, len(data), size)
            states = segmentation.boundary_states(
                [segmentation.transfer_matrix(vocabulary, data[c : c + size + vocabulary.longest - 1], min(size, len(data) - c)) for c in cuts]
            )
            parts = [data[c + i : min(c + size, len(data)) + j] for c, (i, j) in zip(cuts, states, strict=True)]
            ids = np.concatenate([segmentation.encode_bytes(vocabulary, p, np.array([0, len(p)]))[0] for p in parts])
            assert segmentation.decode_ids(vocabulary, ids) == text.encode()
            assert vocabulary.score[ids].sum() == vocabulary.score[whole].sum()


def test_components(spark):
    links = [(1, 2), (3, 2), (5, 4), (7, 7), (None, 3), (9, 8), (8, 10), (10, 11), (11, 12), (12, 5)]
    roots = {r["member"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {2: 1, 3: 1, **dict.fromkeys((5, 8, 9, 10, 11, 12), 4)}


def roots_of(near: np.ndarray) -> list[int]:
    """Smallest index reachable from each by ``near``."""
    root = np.arange(len(near))
    while (better := np.where(near, root, len(near)).min(1)).tolist() != root.tolist():
        root = better
    return root.tolist()


def test_near_vectors(spark, monkeypatch):
    """Made-up clusters with copies; every row is compared with all others by brute force."""
    monkeypatch.setattr(caps, "BLOCK", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(0, 0.12, 16) * (i % 4)).tolist() for i in range(60)]
    labels = [i % 6 // 2 for i in range(60)]
    odd = [None, [], [0.0] * 16, [0.0] * 16, [float("nan")] * 16, [None, *vectors[0][1:]], [1.0]]
    rows = [*zip(range(60), vectors, labels, strict=True), *((60 + i, v, 0) for i, v in enumerate(odd)), (90, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in caps.link_near_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    assert [got[i]["n_links"] for i in range(60)] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(60)] == roots_of(near)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert len(got) == len(rows) and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (*range(60, 67), 90))
    assert caps.link_near_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.97, 0.99])
@pytest.mark.parametrize("vectors", [1000, 50_000, 5_000_000])
def test_near_vectors_share_directions(share, vectors):
    """Pairs at the least cosine, with ``share`` of the squared length in one half, as principal components have it."""
    rng, code = np.random.default_rng(1), caps.code_size(vectors)
    scale = np.sqrt(np.repeat([share, 1 - share], 32) / 32)
    met = []
    for _ in range(100):
        one, other = rng.normal(size=(2, 64)) * scale
        one /= np.linalg.norm(one)
        other -= (other @ one) * one
        near = 0.93 * one + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other)
        met.append(len(np.intersect1d(caps.caps_of(one, *code), caps.caps_of(near, *code))) > 0)
    assert np.mean(met) >= 0.95


def test_language_of_held_out_texts(spark):
    """Made-up languages that differ in their syllables."""
    rng = np.random.default_rng(4)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ço", "ão", "nh"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[x], 3)) for _ in range(30)), x) for i, x in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, network = language.learn_languages(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(500, None), (501, ""), (502, "12 !?")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.predict_language(docs.select("doc_id", "text").union(odd), languages, network).collect()}
    assert np.mean([got[i]["lang_pred"] == x for i, _, x in rows[120:]]) > 0.95
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (500, 501, 502))
    assert language.learn_languages(docs.where("false")) == ([], None)


def test_lists_apply_as_of_the_fetch(spark):
    entries = [("Bad.org", "spam", "add", "2024-02-01"), ("bad.org", "spam", "remove", "2024-03-01"), ("b.bad.org", "adult", "add", "2024-01-01"), (None, "spam", "add", "2024-01-01")]
    captures = [(1, "http://a.bad.org/x", "2024-01-31"), (2, "http://a.BAD.org", "2024-02-01"), (3, "https://u@b.bad.org:8/", "2024-02-02"), (4, "http://bad.org", "2024-03-01"), (5, None, "2024-02-02"), (6, "bad.org", "2024-02-02"), (7, "http://bad.org", None)]
    listed = spark.createDataFrame(entries, "domain string, category string, action string, listed_at string").withColumn("listed_at", F.to_timestamp("listed_at"))
    fetched = spark.createDataFrame(captures, "host int, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r["row"]["host"]: r["categories"] for r in url_lists.match_lists(fetched, listed).collect()}
    assert got == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: [], 5: [], 6: [], 7: []}


@pytest.mark.parametrize(("clean", "alarms"), [(0.85, 0.3), (0.85, 0.0), (0.35, 0.0)])
def test_fitted_votes_tell_reliable_rules(clean, alarms):
    """Made-up votes: each rule finds its own defect, but the first of six votes bad at random on a share ``alarms`` of all texts."""
    counts: dict = {}
    for defect in range(6 if alarms else 7):
        n = 10_000 * (clean if not defect else (1 - clean) / (5 if alarms else 6))
        for first, share in ((-1, alarms), (1, 1 - alarms)):
            votes = [first, *[1] * 5]
            if defect:
                votes[-defect] = -1
            counts[tuple(votes)] = counts.get(tuple(votes), 0) + round(n * share)
    fitted = dict(zip(itertools.product((-1, 0, 1), repeat=6), quality.fit_votes(list(counts.items()), 6), strict=True))
    assert fitted[(1,) * 6] > 0.8
    assert (fitted[-1, 1, 1, 1, 1, 1] > 0.8) == (alarms > 0)
    assert fitted[1, -1, 1, 1, 1, 1] < 0.1 and fitted[-1, -1, 1, 1, 1, 1] < 0.1
