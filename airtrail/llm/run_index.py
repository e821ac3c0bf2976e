"""Run-length index of a text: repeated substrings from the runs of its Burrows-Wheeler transform.

The transform of a repetitive text has few runs of equal letters. Common-prefix lengths are
compared only at the ends of runs and sampled there; the length at any other position is that
of the last sample before it, less the distance, so one pass over the text yields each
position's longest match elsewhere.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling on the ties that are left."""
    n = len(text)
    head = packed(text)[:n].byteswap()  # eight letters, the first one weighing most
    order = np.argsort(head, kind="stable")
    ahead = head[order]
    new = np.ones(n, bool)
    new[1:] = ahead[1:] != ahead[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n, np.int64)
    rank[order] = first
    slots, depth = _ties(np.arange(n), new), 8
    while len(slots):
        at = order[slots]
        follow = np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)] + 1, 0)
        own = rank[at]
        by = np.argsort(own * (n + 1) + follow, kind="stable")
        at, own, follow = at[by], own[by], follow[by]
        order[slots] = at
        new = np.ones(len(slots), bool)
        new[1:] = (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        slots, depth = _ties(slots, new), depth * 2
    return order


def _ties(slots: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Slots whose suffix is still equal to a neighbour's."""
    last = np.append(new[1:], True)
    return slots[~(new & last)]


def packed(text: np.ndarray) -> np.ndarray:
    """The eight letters from each position on, as one little-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, compared eight letters at a time."""
    out = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    while len(live):
        x, y = a[live] + out[live], b[live] + out[live]
        inside = np.maximum(x, y) < n
        differ = np.where(inside, words[np.minimum(x, n)] ^ words[np.minimum(y, n)], np.uint64(1))
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        out[live] += np.where(inside, equal, 0)
        live = live[differ == 0]
    return np.minimum(out, n - np.maximum(a, b))


def longest_matches(text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string from there that also starts elsewhere."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    order = suffix_array(text)
    before = np.where(order > 0, text[order - 1].astype(np.int64), -1)  # the transform
    ends = np.flatnonzero(before[1:] != before[:-1])
    ends = np.union1d(ends, np.flatnonzero(order == 0)[:1] - 1)
    ends = ends[(ends >= 0) & (ends < n - 1)]
    above, below = order[ends], order[ends + 1]
    shared = common_prefixes(packed(text), above, below, n)
    best = np.zeros(n, np.int64)
    for samples in (above, below):
        reach = np.zeros(n, np.int64)
        np.maximum.at(reach, samples, samples + shared)
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(n))
    return best
