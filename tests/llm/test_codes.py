"""Vector codes against a brute-force version over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import codes
from ledgerlens.llm.nearest import NearestEntries


@pytest.mark.parametrize(("n", "width", "most"), [(256, 16, 900), (300, 2, 5), (40, 3, 10**8), (5, 1, 3), (1, 4, 9)])
def test_nearest_entry_is_exact(n, width, most):
    """Few distinct values give many ties and equal points; the lowest number wins."""
    rng = np.random.default_rng(n)
    points, queries = rng.integers(-most, most, (n, width)), rng.integers(-most, most, (700, width))
    gaps = ((queries[:, None] - points) ** 2).sum(2)
    which, best = NearestEntries(points).search(np.concatenate([queries, points]))
    assert which[:700].tolist() == gaps.argmin(1).tolist() and best[:700].tolist() == gaps.min(1).tolist()
    assert not best[700:].any()


def brute_force(rows: list[tuple], parts: int, size: int, rounds: int) -> tuple[dict, list]:
    vectors = np.floor(np.array([v for _, v, _ in rows]) * 1024).astype(int).reshape(len(rows), parts, -1)
    books = [vectors[:size, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        gaps = [((vectors[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        if turn < rounds:
            for p in range(parts):
                for entry in set(gaps[p].argmin(1).tolist()):
                    books[p][entry] = vectors[gaps[p].argmin(1) == entry, p].sum(0) // (gaps[p].argmin(1) == entry).sum()
    found = zip(*(g.argmin(1).tolist() for g in gaps), strict=True), sum(g.min(1) for g in gaps).tolist()
    return {r[0]: (bytes(c), e) for r, c, e in zip(rows, *found, strict=True)}, [b.tolist() for b in books]


@pytest.mark.parametrize(("parts", "size", "rounds"), [(4, 16, 4), (2, 256, 1)])
def test_codes_equal_brute_force(spark, parts, size, rounds):
    rng = np.random.default_rng(1)
    rows = [(i, (np.round(rng.normal(size=8), 1 + i % 2)).tolist(), [None, "a", "b"][i % 3]) for i in range(120)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 8, [inf, *[0.0] * 7], [None, *[0.0] * 7], [1.0] * 4, [1e9] * 8]
    table = [*rows, *((1000 + i, v, "a") for i, v in enumerate(odd))]
    vectors = spark.createDataFrame([(*r, "x") for r in table], "vec_id long, embedding array<double>, label string, code string").repartition(3)
    coded, books = codes.compress_vectors(vectors, parts, size, rounds)
    got = codes.with_label_error(coded).collect()
    expected, entries = brute_force(rows, parts, size, rounds)
    assert len(got) == len(rows) and books.entries.tolist() == entries
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in got} == expected
    for label in (None, "a", "b"):
        total = sum(expected[i][1] for i, _, x in rows if x == label)
        assert {r["label_error"] for r in got if r["label"] == label} == {total}


def test_uneven_repeated_and_missing_vectors(spark):
    """A length that the parts do not divide, repeated rows, a null id, and an empty table."""
    rows = [(1, [0.5, 0.25, 0.0], 1), (1, [0.5, 0.25, 0.0], 1), (None, [1.0, 1.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, books = codes.compress_vectors(vectors, parts=2)
    assert sorted(bytes(r["code"]) for r in coded.collect()) == [b"\0\0", b"\0\0", b"\2\2"]
    assert books.entries[1].tolist() == [[0, 0], [0, 0], [1024, 0]]
    coded, books = codes.compress_vectors(vectors.where("false"))
    assert codes.with_label_error(coded).count() == 0 and books.digest_text() == ""
