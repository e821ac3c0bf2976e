"""Word-shingle sets of documents as sorted 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airtrail.llm.bytehash import (LOWER, NOT_SPACE, Block, mix, powers, prefix_hashes, span_hashes,
                                   word_spans)

STEP = 0xC2B2AE3D27D4EB4F


class ShingleSets(NamedTuple):
    """Sorted distinct shingle hashes of a block's documents; document i has values[offsets[i]:offsets[i+1]]."""
    values: np.ndarray
    offsets: np.ndarray


def shingle_sets(block: Block, width: int = 5) -> ShingleSets:
    """Distinct shingles of width words, ASCII letters lower-cased.

    A document of fewer words, but not none, has its whole word sequence as one shingle;
    one without words has an empty set.
    """
    starts, ends, first_word = word_spans(block, NOT_SPACE)
    words = span_hashes(prefix_hashes(block.data, LOWER), starts, ends)
    counts = np.diff(first_word)
    short = np.flatnonzero((counts > 0) & (counts < width))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for j, weight in enumerate(powers(STEP, width)):
        rolled += words[j:j + len(rolled)] * weight
    rolled = mix(rolled)
    whole = {}
    for i in short:
        own = words[first_word[i]:first_word[i + 1]]
        with np.errstate(over="ignore"):
            whole[i] = mix(np.array([(own * powers(STEP, len(own))).sum() + np.uint64(len(own))], np.uint64))
    parts, sizes = [], np.zeros(block.rows, np.int64)
    for i in range(block.rows):
        if counts[i] >= width:
            own = np.unique(rolled[first_word[i]:first_word[i + 1] - width + 1])
        elif counts[i]:
            own = whole[i]
        else:
            continue
        sizes[i] = len(own)
        parts.append(own)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return ShingleSets(values, np.concatenate([[0], np.cumsum(sizes)]))


def set_digests(sets: ShingleSets) -> np.ndarray:
    """One order-free 64-bit digest per non-empty set, 0 for empty ones."""
    out = np.zeros(len(sets.offsets) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(sets.offsets))
    if len(filled):
        sums = np.add.reduceat(mix(sets.values + np.uint64(STEP)), sets.offsets[filled])
        out[filled] = mix(sums + np.diff(sets.offsets)[filled].astype(np.uint64))
    return out


def min_hashes(sets: ShingleSets, permutations: np.ndarray) -> np.ndarray:
    """16-bit minimum-hash signatures, one row per document with a non-empty set (in order)."""
    filled = np.flatnonzero(np.diff(sets.offsets))
    out = np.empty((len(filled), len(permutations)), np.uint16)
    if len(filled):
        base = (sets.values >> np.uint64(32)).astype(np.uint32)
        shift = sets.values.astype(np.uint32) | np.uint32(1)
        for k, p in enumerate(permutations):
            lows = np.minimum.reduceat((base ^ p) * np.uint32(0x9E3779B1) + shift * p, sets.offsets[filled])
            out[:, k] = (lows * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out
