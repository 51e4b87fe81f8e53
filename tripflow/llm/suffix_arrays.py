"""Suffix arrays by two-stage sorting, to the depth that repeated passages need.

Only suffixes smaller than their successors are sorted by comparing bytes. Every other suffix
follows from the order of its successor, by one scan over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def words_of(data: np.ndarray, depth: int) -> np.ndarray:
    """For every position, the ``depth`` bytes from there as big-endian numbers of eight bytes.

    Past the end all bytes are 0; bytes beyond ``depth`` in the last number are 0 too.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(n + depth, np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + depth] << np.uint64(56 - 8 * k)
    columns = [eight[k : k + n] for k in range(0, depth, 8)]
    if depth % 8:
        columns[-1] = columns[-1] & ~np.uint64((1 << (64 - 8 * (depth % 8))) - 1)
    return np.stack(columns)


def suffix_array(data: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """Start positions of all suffixes in the order of their first ``depth`` bytes at least."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    words = words_of(data, depth) if words is None else words
    step = np.append(np.sign(np.diff(data.astype(np.int16))), -1)
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rises = step[turn] > 0
    small = np.flatnonzero(rises)
    small = small[np.lexsort(words[::-1, small])]
    firsts = np.searchsorted(data[small], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for first in range(256):
        found = []
        reached = np.concatenate(waiting[first]) if waiting[first] else small[:0]
        while len(reached):
            found.append(reached)
            before = reached[reached > 0] - 1
            reached = before[~rises[before] & (data[before] == first)]
        found.append(small[firsts[first] : firsts[first + 1]])
        bucket = np.concatenate(found)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~rises[before] & (data[before] > first)]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(data[before])) + 1
            for part in np.split(before, cuts):
                waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def repeated_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and for each the number of its distinct ``length``-byte string."""
    words = words_of(data, length)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data, length, words)
    order = order[wanted[order]]
    differs = (words[:, order[1:]] != words[:, order[:-1]]).any(axis=0)
    return order, np.concatenate([[0], np.cumsum(differs)]) if len(order) else order
