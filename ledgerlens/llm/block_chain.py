"""Tell article blocks from others with a linear-chain conditional random field.

A block's score is the sum of its features' weights; neighbouring blocks add a weight for
each pair of labels.  Training raises the probability of the labelled pages' labels, by
gradients from forward and backward sums; the likeliest labels of a page come from Viterbi.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.page_blocks import Block, leaf_blocks

#: Steps of the fit, their size, and the pull of weights towards zero.
STEPS, STEP_SIZE, DECAY = 150, 0.1, 2e-4


def looks(block: Block) -> Iterable[str]:
    """Features of a block's text: length in powers of two, share of links, last character, and signs of a legal line."""
    words = block.text.count(" ") + 1
    yield f"words {min(7, words.bit_length())}"
    yield f"links {4 * block.linked // max(1, len(block.text))}"
    if block.text[-1] in ".!?…":
        yield "sentence"
    if "©" in block.text:
        yield "copyright"


@dataclass(frozen=True)
class BlockLabels:
    """``weights`` by feature, in favour of the article; ``after``: weights of a label (column) after another (row)."""

    weights: dict[str, float]
    after: tuple[tuple[float, float], tuple[float, float]]

    def known(self) -> frozenset[str]:
        return frozenset(self.weights)

    def article(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (stay_out, enter), (leave, stay_in) = self.after
        weight, by_marks, back = self.weights.get, {}, []
        out, inside = 0.0, 0.0
        for i, block in enumerate(blocks):
            if block.marks not in by_marks:
                by_marks[block.marks] = sum(weight(m, 0.0) for m in sorted(block.marks))
            score = by_marks[block.marks] + sum(weight(f, 0.0) for f in looks(block))
            if i:
                from_in = (inside + leave > out + stay_out, inside + stay_in >= out + enter)
                out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
                back.append(from_in)
            inside += score
        labels = [inside > out]
        for from_in in reversed(back):
            labels.append(from_in[labels[-1]])
        return labels[::-1][: len(blocks)]



def learn_labels(pages: list[tuple[str, list[bool]]]) -> BlockLabels:
    """Fit the chain to ``pages``: the html of each, and whether each of its leaf blocks belongs to the article."""
    rows = [[{*b.marks, *looks(b)} for b in leaf_blocks(page)] for page, _ in pages]
    names = {f: i for i, f in enumerate(sorted({f for page in rows for block in page for f in block}))}
    size = np.array([len(page) for page in rows])
    if any(len(page) != len(labels) for page, (_, labels) in zip(rows, pages, strict=True)):
        raise ValueError("every leaf block of a page needs a label")
    real = np.arange(size.max()) < size[:, None]
    features = np.zeros((size.sum(), len(names)), np.float32)
    for i, block in enumerate(b for page in rows for b in page):
        features[i, [names[f] for f in block]] = 1
    truth = np.zeros(real.shape, int)
    truth[real] = [x for _, labels in pages for x in labels]
    both = real[:, 1:]
    seen = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    value = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        after = value[-4:].reshape(2, 2)
        score = np.zeros((*real.shape, 2))
        score[real, 1] = features @ value[:-4].astype(np.float32)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, real.shape[1]):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + after[0], ahead[:, t - 1, 1:] + after[1])
        for t in range(real.shape[1] - 2, -1, -1):
            follow = behind[:, t + 1] + score[:, t + 1]
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(after[:, 0] + follow[:, :1], after[:, 1] + follow[:, 1:]), 0)
        whole = np.logaddexp(*(ahead + behind)[:, 0].T)[:, None]
        likely = np.exp((ahead + behind)[:, :, 1] - whole)
        pair = ahead[:, :-1, :, None] + after + (score + behind)[:, 1:, None, :]
        pairs = np.exp(pair[both] - np.broadcast_to(whole, both.shape)[both][:, None, None]).sum(0)
        slope = np.r_[(truth - likely)[real].astype(np.float32) @ features, (seen - pairs).ravel()] / len(features) - DECAY * value
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        value += STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return BlockLabels({f: float(value[i]) for f, i in names.items()}, tuple(map(tuple, value[-4:].reshape(2, 2).tolist())))
