"""Spelling variants against a brute-force version over small made-up words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import spelling


def expected(texts: list[str | None]) -> dict[str, tuple]:
    """Form, root, count, near words and the form's count by trying all edits of every word."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower: Counter = Counter()
    for word, n in counts.items():
        lower["".join(c.lower() if c < "\x7f" else c for c in word)] += n
    known = {w: n for w, n in lower.items() if len(w) >= 5 and n >= 3}
    letters = {c for w in known for c in w}
    found = {}
    for w, n in known.items():
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k :] for k in (0, 1) for c in letters for i in range(len(w) + 1 - k)}
        near = (edits & known.keys()) - {w}
        best = min(near, key=lambda x: (-known[x], x), default=None)
        found[w] = (best if best and known[best] >= 2 * n else None, n, len(near))
    result = {}
    for w, (form, n, near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        result[w] = (form, root, n, near, known.get(form))
    return result


def made_up_texts() -> list[str | None]:
    """Invented words of few letters, so that many are one edit apart, with ties, runs and odd rows."""
    rng = np.random.default_rng(5)
    stems = ["".join(rng.choice(list("aabÉé"), rng.integers(4, 8))) for _ in range(150)]
    texts: list[str | None] = [" ".join(rng.choice(stems, 200, p=(w := 1 / np.arange(1, 151)) / w.sum())) for _ in range(12)]
    return [*texts, *["x" * 3000 + " " + "x" * 3001 + " aaaaa aaaaaa AAAAA"] * 4, None, "", "12 ×÷ _", texts[0], "house-houses house1houses houses housse " * 3]


def test_no_word_is_cut(monkeypatch):
    monkeypatch.setattr(spelling, "STRETCH", 7)
    for text in ("", "a", " one twothree, fourfivesixseven  eight ", "x" * 50):
        assert [w for words in spelling.words_of(text) for w in words] == re.findall("[a-z]+", text)


@pytest.mark.parametrize("held", [500_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "HELD_PAIRS", held)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i, "w") for i, t in enumerate(texts)], "text string, n long, word string").repartition(4)
    got = spelling.group_spellings(docs).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == expected(texts)
    assert len(got) == len({r["word"] for r in got}) and any(r["root"] != (r["form"] or r["word"]) for r in got)


def test_nothing_to_group(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_spellings(empty).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([(None,), ("ab cd",)], "text string")).count() == 0
    with pytest.raises(ValueError, match="times"):
        spelling.group_spellings(empty, times=1)
