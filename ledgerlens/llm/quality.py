"""Judge text quality by weak supervision.

Rules vote good or bad or abstain.  Expectation-maximisation over the counts of
vote patterns (at most 3 to the number of rules) estimates how reliable each
rule is; a document is kept when the posterior probability of good quality is
at least one half.  All per-document work is column expressions.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.text import split_words, strip_spaces

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PCT = 50

#: How often a rule votes bad: on texts without its defect, with it, and with several defects.
#: The first and last are where the fit starts, and count as much as ``PSEUDO`` texts.
FALSE_ALARMS, FOUND, SEVERAL = 0.01, 0.95, 0.5
PSEUDO = 10

#: Per rule: the measure, the value up to which it votes good, and the value from which it votes bad.
RULES = {
    "symbols": ("symbol_share", 0.02, 0.08),
    "capitals": ("capital_share", 0.15, 0.40),
    "repeats": ("repeat_share", 0.10, 0.35),
    "lines": ("dup_line_share", 0.05, 0.40),
    "marks": ("mark_share", 0.02, 0.12),
    "long_words": ("word_length", 9.0, 14.0),
}


def measure_text(docs: DataFrame, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """``row`` (the columns ``carry`` as a struct) and counts over its whole ``text``; null text has no words.

    n_words; word_chars, characters in words; n_symbols; n_lines, lines with a
    word; n_dup_lines, of those the ones equal to an earlier line; n_capitals (A-Z);
    n_marks (! and ?); n_repeat_words, words inside a window of three words that
    occurs again in the text.
    """
    blank = F.coalesce(F.col("text"), F.lit(""))

    def count_of(pattern: str) -> Column:
        return F.regexp_count(blank, F.lit(pattern)).cast("long")

    lines = F.filter(F.split(blank, "\n"), lambda x: strip_spaces(x) != "")
    words = docs.select(
        F.struct(*carry).alias("row"),
        split_words(F.col("text")).alias("words"),
        (F.length(blank) - F.regexp_count(blank, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        count_of(SYMBOLS).alias("n_symbols"),
        count_of("[A-Z]").alias("n_capitals"),
        count_of("[!?]").alias("n_marks"),
        lines.alias("lines"),
    )
    counts = ["row", "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_lines", "n_dup_lines"]
    windows = words.select(
        *counts[:1],
        F.size("words").cast("long").alias("n_words"),
        *counts[2:6],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > 3,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        ).alias("windows"),
    )
    # Equal windows become neighbours when sorted; most texts have none and skip the sort.
    ordered = windows.select(
        *counts,
        F.when(
            F.size("windows") > F.size(F.array_distinct("windows")),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("ordered"),
    )

    def occurs_again(x: Column, j: Column) -> Column:
        same = [F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False)) for k in (j - 1, j + 1)]
        return same[0] | same[1]

    starts = ordered.select(
        *counts,
        F.sort_array(F.transform(F.filter("ordered", occurs_again), lambda x: x["i"])).alias("starts"),
    )
    covered = F.transform("starts", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return starts.select(*counts, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _votes() -> dict[str, Column]:
    """Per rule 1 for good, -1 for bad, 0 where it abstains."""
    share = {
        "symbol_share": F.col("n_symbols") / F.col("word_chars"),
        "capital_share": F.col("n_capitals") / F.col("word_chars"),
        "repeat_share": F.col("n_repeat_words") / F.col("n_words"),
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "mark_share": F.col("n_marks") / F.col("n_words"),
        "word_length": F.col("word_chars") / F.col("n_words"),
    }
    return {
        rule: F.when(F.col("n_words") == 0, 0).when(share[m] >= bad, -1).when(share[m] <= good, 1).otherwise(0)
        for rule, (m, good, bad) in RULES.items()
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 200) -> np.ndarray:
    """The probability of good quality for every pattern of votes, in the order of ``itertools.product``.

    ``patterns`` holds the vote patterns that occur, with their counts.  A text is
    good, or has the one defect that a certain rule looks for, or is bad in several
    ways.  Expectation-maximisation estimates how common each kind is and how often
    each rule votes bad without cause.  A rule that also votes bad on texts with other
    defects, whatever they are, is found unreliable, and good votes outweigh it; one
    that keeps to its own texts is believed.  An abstention says nothing.
    """
    votes = np.array([v for v, _ in patterns], int).reshape(-1, n_rules)
    counts = np.array([n for _, n in patterns], float)
    # Kinds of text: good, one per rule, several defects.
    kinds = n_rules + 2
    without_cause = np.vstack([np.ones(n_rules, bool), ~np.eye(n_rules, dtype=bool), np.zeros(n_rules, bool)])
    share = np.r_[0.9, np.full(kinds - 1, 0.1 / (kinds - 1))]
    bad_rate = np.where(without_cause, FALSE_ALARMS, FOUND)
    bad_rate[-1] = SEVERAL

    def kind_of(votes: np.ndarray) -> np.ndarray:
        odds = np.log(share) + (votes < 0) @ np.log(bad_rate).T + (votes > 0) @ np.log(1 - bad_rate).T
        likely = np.exp(odds - odds.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    for _ in range(rounds):
        held = kind_of(votes) * counts[:, None]
        bad, cast = held.T @ (votes < 0), held.T @ (votes != 0)
        share = (held.sum(axis=0) + 1) / (counts.sum() + kinds)
        alarms = ((bad * without_cause).sum(axis=0) + PSEUDO * FALSE_ALARMS) / ((cast * without_cause).sum(axis=0) + PSEUDO)
        bad_rate = np.where(without_cause, alarms, FOUND)
        bad_rate[-1] = (bad[-1] + PSEUDO * SEVERAL) / (cast[-1] + PSEUDO)
    return kind_of(np.array(list(itertools.product((-1, 0, 1), repeat=n_rules))))[:, 0]


def score_quality(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_pct: int = MAX_REPEAT_PCT, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """The counts of :func:`measure_text` with ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeat_pct`` percent repeated words; these are never kept.  ``quality`` is
    the posterior probability.  ``row`` holds the columns named by ``carry``.  Every
    input row gives one row; an empty table gives none.  The measures are stored
    once, as both the fit and the scores need them.
    """
    measured = stored(measure_text(docs, carry))
    names = [f"v{i}" for i in range(len(RULES))]
    counted = measured.select(*_votes().values()).toDF(*names).groupBy(*names).count().collect()
    quality = fit_votes([(tuple(r[:-1]), r[-1]) for r in counted], len(RULES))
    pattern = F.lit(0)
    for vote in _votes().values():
        pattern = 3 * pattern + vote + 1
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("quality", F.get(F.lit(quality.tolist()), pattern)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
