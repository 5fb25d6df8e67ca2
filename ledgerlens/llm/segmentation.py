"""Cut texts into the likeliest pieces of a vocabulary, in numpy.

The likeliest cut is a longest path over byte positions.  Where no piece holds two
neighbouring bytes side by side, every path passes between them, so a text falls
apart into short stretches; equal ones are solved once, all of them in step.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import sentencepiece

from ledgerlens.llm.hashing import running_hash, span_hash, spread

#: A score in thousandths of a natural logarithm; whole numbers add up alike in any order.
SCALE = 1000
#: Score of a byte that no piece covers.
BYTE_SCORE = -30 * SCALE
WORST = -(1 << 60)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores, and a hash table of all their beginnings."""

    pieces: list[bytes]
    score: np.ndarray
    longest: int
    joined: np.ndarray
    keys: np.ndarray
    entry: np.ndarray

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Per hash the piece's id, -1 for the beginning of longer pieces only, -2 for neither."""
        mask = np.uint64(len(self.keys) - 1)
        found, left = np.full(len(codes), -2), np.arange(len(codes))
        slot = codes & mask
        while len(left):
            key = self.keys[slot[left]]
            hit = key == codes[left]
            found[left[hit]] = self.entry[slot[left[hit]]]
            left = left[~hit & (key != 0)]
            slot[left] = (slot[left] + np.uint64(1)) & mask
        return found


@functools.lru_cache(maxsize=2)
def read_vocabulary(model: bytes) -> Vocabulary:
    """Pieces of a SentencePiece model with byte pieces.

    The model lists pieces from the most to the least frequent; by Zipf's law a piece's
    log-probability falls with the logarithm of its rank.
    """
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = source.get_piece_size()
    pieces, score = [b""] * n, np.full(n, WORST)
    for i in range(n):
        if source.is_byte(i):
            pieces[i], score[i] = bytes([int(source.id_to_piece(i)[3:5], 16)]), BYTE_SCORE
        elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
            pieces[i], score[i] = source.id_to_piece(i).replace("▁", " ").encode(), -round(SCALE * np.log(i + 10))
    best: dict[bytes, int] = {}
    for i in np.argsort(-score, kind="stable").tolist():
        best.setdefault(pieces[i], i)
    best.pop(b"", None)
    beginnings = {p[:k]: -1 for p in best for k in range(1, len(p))} | best
    data = np.frombuffer(b"".join(beginnings), np.uint8)
    end = np.cumsum([len(b) for b in beginnings])
    codes = span_hash(running_hash(data), np.r_[0, end[:-1]], end)
    keys, entry = np.zeros(1 << (4 * len(codes)).bit_length(), np.uint64), np.zeros(1 << (4 * len(codes)).bit_length(), np.int64)
    for code, i in zip(codes.tolist(), beginnings.values(), strict=True):
        slot = code & (len(keys) - 1)
        while keys[slot]:
            slot = (slot + 1) & (len(keys) - 1)
        keys[slot], entry[slot] = code, i
    joined = np.zeros((256, 256), bool)
    for p in best:
        joined[list(p[:-1]), list(p[1:])] = True
    return Vocabulary(pieces, score, max(map(len, best)), joined, keys, entry)


def best_paths(vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best score from ``start[k]`` to each place up to ``end[k]``, and the last piece on the way there.

    The stretches must not overlap and are solved in step: first all edges from their
    first bytes, then from their second ones, and so on.  Place ``p`` is at ``p + k``.
    """
    owner = np.repeat(np.arange(len(start)), end - start)
    place = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(end - start)[:-1]], end - start)
    at, total = start[owner] + place, running_hash(data)
    edges, size = [], 1
    while len(at):
        piece = vocabulary.find(span_hash(total, at, at + size))
        whole = piece >= 0
        edges.append((place[whole], np.full(whole.sum(), size), at[whole] + owner[whole], piece[whole]))
        size += 1
        go_on = (piece > -2) & (at + size <= end[owner])
        at, owner, place = at[go_on], owner[go_on], place[go_on]
    score, last = np.full(len(data) + len(start) + 1, WORST), np.full(len(data) + len(start) + 1, -1)
    score[start + np.arange(len(start))] = 0
    if edges:
        place, length, at, piece = map(np.concatenate, zip(*edges, strict=True))
        # Already in order of length; small integers sort fastest.
        order = np.argsort(place.astype(np.min_scalar_type(int(place.max()))), kind="stable")
        length, at, piece = length[order], at[order], piece[order]
        cuts = np.flatnonzero((np.diff(place[order]) != 0) | (np.diff(length) != 0)) + 1
        gain = vocabulary.score[piece]
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
            to, reached = at[a:b] + length[a], score[at[a:b]] + gain[a:b]
            better = reached > score[to]
            score[to[better]], last[to[better]] = reached[better], piece[a:b][better]
    return score, last


def trace_back(vocabulary: Vocabulary, last: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each stretch's best path, one after the other, and how many each has."""
    sizes = np.array([len(p) for p in vocabulary.pieces])
    shift = np.arange(len(start))
    now, left, found = end + shift, np.flatnonzero(end > start), []
    while len(left):
        piece = last[now[left]]
        found.append((left, piece))
        now[left] -= sizes[piece]
        left = left[now[left] > start[left] + shift[left]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(len(start), np.int64)
    owner, step = np.concatenate([x for x, _ in found]), np.repeat(np.arange(len(found)), [len(x) for x, _ in found])
    return np.concatenate([x for _, x in found])[np.lexsort((-step, owner))], np.bincount(owner, minlength=len(start))


def encode_bytes(vocabulary: Vocabulary, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts (``at``: their starts and the end) and where each text's begin and end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    free = np.r_[True, ~vocabulary.joined[data[:-1], data[1:]]]
    free[at[at < len(data)]] = True
    start = np.flatnonzero(free)
    end = np.r_[start[1:], len(data)]
    _, first, which = np.unique(span_hash(running_hash(data), start, end), return_index=True, return_inverse=True)
    size = (end - start)[first]
    stop = np.cumsum(size)
    distinct = data[spread(start[first], size)]
    _, last = best_paths(vocabulary, distinct, stop - size, stop)
    ids, count = trace_back(vocabulary, last, stop - size, stop)
    n = count[which]
    ends = np.r_[0, np.cumsum(n)]
    return ids[spread(np.r_[0, np.cumsum(count)][which], n)], ends[np.searchsorted(start, at)]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist()))


def transfer_matrix(vocabulary: Vocabulary, data: np.ndarray, size: int) -> np.ndarray:
    """Best scores of a chunk by how far the piece before reaches into it and its last piece beyond it.

    ``data`` holds the chunk's ``size`` bytes and those after it that a piece may reach.
    """
    n = vocabulary.longest
    matrix = np.full((n, n), WORST)
    free = np.flatnonzero(~vocabulary.joined[data[: size - 1], data[1:size]]) + 1
    # Between the first and the last place that every path passes, all entries are alike.
    head, tail = (int(free[0]), int(free[-1])) if len(free) else (len(data), 0)
    beyond = np.arange(min(n, len(data) - size + 1))
    enter = np.full(n, WORST)
    for i in range(min(n, head + 1, size + 1)):
        score, _ = best_paths(vocabulary, data[:head], np.array([i]), np.array([head]))
        if len(free):
            enter[i] = score[head]
        else:
            matrix[i, beyond] = np.where(size + beyond >= i, score[size + beyond], WORST)
    if len(free):
        between, _ = encode_bytes(vocabulary, data[head:tail], np.array([0, tail - head]))
        leave, _ = best_paths(vocabulary, data[tail:], np.array([0]), np.array([len(data) - tail]))
        matrix[:, beyond] = np.maximum(enter[:, None] + vocabulary.score[between].sum() + leave[size - tail + beyond], WORST)
    return matrix


def boundary_states(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """Where the best path enters each chunk and how far it reaches beyond it, from the matrices in order."""
    reach = [np.where(np.arange(len(matrices[0])) == 0, 0, WORST)]
    for m in matrices:
        reach.append(np.maximum((reach[-1][:, None] + m).max(axis=0), WORST))
    state, states = 0, []
    for before, m in zip(reach[-2::-1], reversed(matrices), strict=True):
        enter = int((before + m[:, state]).argmax())
        states.append((enter, state))
        state = enter
    return states[::-1]
