"""Suffix sorting by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def _joined(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """Order-preserving single numbers for pairs, and a bound above them."""
    width = int(low.max(initial=0)) + 1
    bound = (int(high.max(initial=0)) + 1) * width
    if bound >= 1 << 62:
        values, high = np.unique(high, return_inverse=True)
        bound = len(values) * width
    return high.astype(np.int64) * width + low, bound


def suffix_order(symbols: np.ndarray, reach: int, covered: int = 1) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``reach`` bytes.

    ``symbols`` are positive integers that stand for ``covered`` bytes each. The
    suffixes at two of every three positions are named by their triples; while
    names repeat and are too short to decide, the string of names is sorted in the
    same way. The remaining suffixes are one symbol before a sorted one, and both
    lists merge by comparing symbols and ranks.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    ones, twos = np.arange(1, size, 3), np.arange(2, size, 3)
    sampled = np.concatenate([ones, twos])
    triples = _joined(_joined(text[sampled], text[sampled + 1])[0], text[sampled + 2])[0]
    values, names = np.unique(triples, return_inverse=True)
    if len(values) < len(sampled) and 3 * covered < reach:
        # The name string of the first third must end below all others.
        order = suffix_order(np.concatenate([names[: len(ones)] + 2, [1], names[len(ones) :] + 2]), reach, 3 * covered)
        order = order[order != len(ones)]
        order -= order > len(ones)
    else:
        order = np.argsort(names, kind="stable")
    rank = np.zeros(size + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    first, second = sampled[order[order < len(ones)]], sampled[order[order >= len(ones)]]
    rest = np.arange(0, size, 3)
    count = len(rest)
    near = _joined(np.concatenate([text[rest], text[first]]), np.concatenate([rank[rest + 1], rank[first + 1]]))[0]
    mine = np.argsort(near[:count], kind="stable")
    rest, own = rest[mine], near[:count][mine]
    pairs = _joined(np.concatenate([text[rest], text[second]]), np.concatenate([text[rest + 1], text[second + 1]]))[0]
    far = _joined(pairs, np.concatenate([rank[rest + 2], rank[second + 2]]))[0]
    # Suffixes that agree in ``reach`` bytes may stand in any order, hence the running maxima.
    before = np.searchsorted(np.maximum.accumulate(near[count:]), own) + np.searchsorted(np.maximum.accumulate(far[count:]), far[:count])
    place = np.arange(count) + np.maximum.accumulate(before)
    merged = np.empty(count + len(sampled), np.int64)
    taken = np.zeros(len(merged), bool)
    taken[place] = True
    merged[place], merged[~taken] = rest, sampled[order]
    return merged


def same_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Class of each listed suffix: neighbours in ``order`` that agree in their
    first ``length`` bytes share one. Every suffix must be that long."""
    new = np.ones(len(order), bool)
    same = np.ones(max(0, len(order) - 1), bool)
    width = min(8, length)
    kind = np.dtype(f"S{width}") if width < 8 else np.dtype(np.uint64)
    words = np.ndarray((len(text) - width + 1,), kind, np.ascontiguousarray(text).data, 0, (1,))
    for offset in [*range(0, length - width, width), length - width]:
        part = words[order + offset]
        same &= part[1:] == part[:-1]
    new[1:] = ~same
    return np.cumsum(new) - 1
