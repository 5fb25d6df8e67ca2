"""Find strings that occur again, with a Burrows-Wheeler transform in numpy.

Starting from the intervals of all strings of eight bytes, each round prepends every
byte to the strings found so far (backward extension) and so meets the places where
sorted neighbours part after 8, 9, 10, ... common bytes.  The search stops at the wanted
length; neighbours that it has not parted by then have that many bytes in common.
"""

from __future__ import annotations

import numpy as np


def leading_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``text`` on as one number, with zeros behind the end; one entry more for the end."""
    n = len(text)
    key = np.zeros(n + 8, np.uint64)
    key[:n] = text
    for width in (1, 2, 4):
        key[:n] = (key[:n] << np.uint64(8 * width)) | key[width : n + width]
    return key[: n + 1]


def places_by(key: np.ndarray, bits: int) -> np.ndarray:
    """Places of ``key`` (uint64 below ``2**bits``) in ascending order; sorts the places along with the numbers if they fit."""
    room = len(key).bit_length()
    if bits + room > 64:
        return np.argsort(key)
    both = np.sort((key << np.uint64(room)) | np.arange(len(key), dtype=np.uint64))
    return (both & np.uint64((1 << room) - 1)).astype(np.int64)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (uint8) in order of at least their first ``depth`` bytes.

    The empty suffix comes first; ``text`` must not end with a zero byte.
    """
    n = len(text)
    length = (64 - n.bit_length()) // 8
    key = leading_bytes(text)[:n] >> np.uint64(64 - 8 * length)
    order = places_by(key, 8 * length)
    key = key[order]
    at = np.arange(n)
    new = np.r_[True, key[1:] != key[:-1]]
    rank = np.zeros(n + max(depth, 8), np.uint32)
    rank[order] = np.maximum.accumulate(np.where(new, at, 0)) + 1
    items = order
    while length < max(depth, 8):
        # Sort suffixes that are still equal by what follows the equal part.
        tied = ~(new & np.r_[new[1:], True])
        at, items, group = at[tied], items[tied], np.cumsum(new[tied])
        if not len(at):
            break
        bits = n.bit_length()
        key = (group.astype(np.uint64) << np.uint64(bits)) | rank[items + length]
        by_key = places_by(key, int(group[-1]).bit_length() + bits)
        items, key = items[by_key], key[by_key]
        order[at] = items
        new = np.r_[True, key[1:] != key[:-1]]
        rank[items] = np.maximum.accumulate(np.where(new, at, 0)) + 1
        length *= 2
    return np.r_[n, order]


def parted_neighbours(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order`` whether the suffix there differs from the one before within ``length`` bytes."""
    n = len(order)
    before = np.where(order > 0, text[order - 1].astype(np.int16), -1).astype(np.int16)
    same = np.argsort(before, kind="stable").astype(np.int32)
    # Prepending its preceding byte moves suffix number i to number moved[i].
    moved, following, previous = np.empty(n, np.int32), np.full(n, n, np.int32), np.full(n, -1, np.int32)
    moved[same] = np.arange(n, dtype=np.int32)
    before = before[same]
    alike = before[1:] == before[:-1]
    following[same[:-1]] = np.where(alike, same[1:], n)
    previous[same[1:]] = np.where(alike, same[:-1], -1)

    # The search starts from a table of the intervals of all strings of up to eight bytes.
    known = min(8, length)
    leading = leading_bytes(text)[order]

    def parted_within(depth: int) -> np.ndarray:
        key = leading >> np.uint64(64 - 8 * depth)
        # The end of the text differs from every byte, also from a zero.
        ends = order + depth > n - 1
        return np.r_[True, (key[1:] != key[:-1]) | ends[1:] | ends[:-1], True]

    parted = parted_within(known)
    bounds = np.flatnonzero(parted).astype(np.int32)
    fresh = ~parted_within(known - 1)[bounds[1:]]
    low, high = bounds[:-1][fresh], bounds[1:][fresh]
    single = np.zeros(0, np.int32)
    for _ in range(length - known):
        # A string found in one place is extended by one byte only.
        one = high - low == 1
        single = moved[np.r_[single, low[one]]]
        low, high = low[~one], high[~one]
        size = high - low
        inside = np.arange(size.sum(), dtype=np.int32) + np.repeat((low - np.r_[0, np.cumsum(size)[:-1]]).astype(np.int32), size)
        first = inside[previous[inside] < np.repeat(low, size)]
        last = inside[following[inside] >= np.repeat(high, size)]
        low, high = np.sort(moved[first]), np.sort(moved[last]) + 1
        fresh = ~parted[high]
        low, high, single = low[fresh], high[fresh], single[~parted[single + 1]]
        if not len(low) and not len(single):
            break
        parted[high] = True
        parted[single + 1] = True
    return parted[:n]


def smallest_owner(text: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Per position of ``text`` the smallest ``owner`` of any position where the same ``length`` bytes start.

    ``text`` must not end with a zero byte; positions in its last ``length - 1`` bytes
    get no meaningful value.
    """
    order = sorted_suffixes(text, length)
    start = np.flatnonzero(parted_neighbours(text, order, length))
    owner = np.r_[owner, np.iinfo(owner.dtype).max]
    least = np.minimum.reduceat(owner[order], start)
    found = np.empty_like(owner)
    found[order] = np.repeat(least, np.diff(np.r_[start, len(order)]))
    return found[:-1]
