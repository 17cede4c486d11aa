"""Suffix arrays by induced sorting, in array operations.

Suffixes are classified as smaller or larger than the one after them. The
substrings between leftmost smaller suffixes are sorted and named, the string
of names is sorted recursively, and all other suffixes are induced from it in
two linear scans. A scan takes a stretch of the array at a time, as long as
nothing that it places falls into the stretch itself.
"""

from __future__ import annotations

import numpy as np


def _groups(sorted_values: np.ndarray) -> np.ndarray:
    """Rank of each value within its run of equals."""
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return np.arange(len(sorted_values)) - np.repeat(starts, np.diff(np.append(starts, len(sorted_values))))


def _induce(view: np.ndarray, s: np.ndarray, taken: np.ndarray, free: np.ndarray) -> None:
    """One scan over ``view`` (the array, or its reverse): the suffix before
    each entry, if ``taken``, goes to the next ``free`` place of its symbol."""
    at, size = 0, 4096
    while at < len(view):
        block = view[at : at + size]
        who = np.flatnonzero(block > 0)
        before = block[who] - 1
        chosen = taken[before]
        who, before = who[chosen], before[chosen]
        end = at + len(block)
        if len(who):
            symbol = s[before]
            order = np.argsort(symbol, kind="stable")
            who, before, symbol = who[order], before[order], symbol[order]
            place = free[symbol] + _groups(symbol)
            hit = place.min()
            if hit < end:  # what lies from there on is not final yet
                end = int(hit)
                early = who < end - at
                before, symbol, place = before[early], symbol[early], place[early]
            view[place] = before
            free[symbol] = place + 1  # the last place of each symbol stays
        size = min(2 * (end - at) + 64, 1 << 17)
        at = end


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``s`` holds integers from 0;
    its last one is 0 and occurs nowhere else."""
    n = len(s)
    s = s.astype(np.uint16 if s.max() < 1 << 16 else np.int32)  # short symbols sort fastest
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    run_end = change[np.searchsorted(change, np.arange(n))]  # last position of the run of equal symbols
    smaller = np.append(s[run_end[:-1]] < s[run_end[:-1] + 1], True)
    leftmost = smaller & ~np.append(True, smaller[:-1])
    lms = np.flatnonzero(leftmost)
    ends = np.cumsum(np.bincount(s))
    starts = ends - np.bincount(s)

    def induced(ordered: np.ndarray) -> np.ndarray:
        """All suffixes, from the leftmost smaller ones in the given order."""
        array = np.full(n, -1, np.int32)
        by_symbol = ordered[np.argsort(s[ordered], kind="stable")][::-1]
        array[ends[s[by_symbol]] - 1 - _groups(s[by_symbol])] = by_symbol
        _induce(array, s, ~smaller, starts.copy())
        placed = array >= 0
        placed[placed] = smaller[array[placed]]
        array[placed] = -1
        _induce(array[::-1], s, smaller, n - ends)
        array[0] = n - 1
        return array

    by_substring = induced(lms)
    by_substring = by_substring[leftmost[by_substring]]
    length = np.zeros(n, np.int64)
    length[lms] = np.append(np.diff(lms) + 1, 1)
    a, b = by_substring[:-1], by_substring[1:]
    same = length[a] == length[b]
    active, offset = np.flatnonzero(same), 0
    while len(active):
        equal = s[a[active] + offset] == s[b[active] + offset]
        same[active[~equal]] = False
        offset += 1
        active = active[equal]
        active = active[length[a[active]] > offset]
    names = np.zeros(n, np.int64)
    names[by_substring] = np.cumsum(np.append(False, ~same))
    reduced = names[lms]
    if same.any():
        return induced(lms[suffix_array(reduced)])
    return induced(by_substring)


def common_prefixes(data: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For each suffix of the bytes ``data``, in text order, the length of the
    prefix that it shares with the suffix before it in ``array``, counted in
    steps of eight bytes and up to ``most``."""
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)])
    eights = np.ndarray(len(data) + most + 1, "<u8", padded, strides=(1,))
    before = np.full(len(data) + 1, -1, np.int64)
    before[array[1:]] = array[:-1]
    before = before[: len(data)]
    shared = np.zeros(len(data), np.int64)
    active = np.flatnonzero((before >= 0) & (before < len(data)))
    for offset in range(0, most, 8):
        step = min(8, most - offset)
        differ = eights[active + offset] ^ eights[before[active] + offset]
        active = active[differ << np.uint64(8 * (8 - step)) == 0]
        shared[active] = offset + step
    return shared
