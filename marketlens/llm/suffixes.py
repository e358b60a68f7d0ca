"""Suffix arrays by two-stage sorting, up to a depth that the caller needs.

Only suffixes smaller than their successor are sorted directly. All others
follow from them in one scan over the buckets of first bytes: when a suffix is
final, the one that starts a byte earlier takes the next free place of its own
bucket. The scan handles all ready suffixes of a bucket at once.
"""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, starts: np.ndarray, offset: int) -> np.ndarray:
    """The 8 bytes from ``starts + offset`` as numbers that sort like the bytes."""
    return np.ndarray(len(text) - 7, ">u8", text, 0, (1,))[starts + offset].astype(np.uint64)


def _sorted_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` or more bytes from each; 8 bytes a round, only where ties remain."""
    if not len(starts):
        return starts
    key = words_at(text, starts, 0)
    turn = np.argsort(key, kind="stable")
    order, key = starts[turn], key[turn]
    group = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
    spots = np.arange(len(order))
    for offset in range(8, depth, 8):
        same = group[1:] == group[:-1]
        tied = np.zeros(len(group), bool)
        tied[1:] = same
        tied[:-1] |= same
        spots, group = spots[tied], group[tied]
        if not len(spots):
            break
        key = words_at(text, order[spots], offset)
        turn = np.lexsort((key, group))
        order[spots], key = order[spots][turn], key[turn]
        group = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (key[1:] != key[:-1]))))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a byte array ordered by at least their first ``depth`` bytes; ties in any order.

    ``text`` must end with at least ``depth + 8`` zero bytes, which only pad it.
    """
    n = len(text) - depth - 8
    if n <= 0:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if the first different byte after it is larger.
    change = np.flatnonzero(text[1:n + 1] != text[:n])
    following = np.searchsorted(change, np.arange(n))
    rising = np.zeros(n, bool)
    has = following < len(change)
    rising[has] = text[change[following[has]] + 1] > text[change[following[has]]]
    sizes = np.bincount(text[:n], minlength=256)
    ends = sizes.cumsum()
    head = ends - sizes
    direct = _sorted_directly(text, np.flatnonzero(rising), depth)
    first_direct = ends - np.bincount(text[direct], minlength=256)
    out = np.empty(n, np.int64)
    at = np.searchsorted(text[direct], np.arange(257))
    for byte in np.flatnonzero(sizes):
        out[first_direct[byte]:ends[byte]] = direct[at[byte]:at[byte + 1]]

    def induce(ready: np.ndarray) -> None:
        before = ready[ready > 0] - 1
        before = before[~rising[before]]
        first = text[before]
        turn = np.argsort(first, kind="stable")
        before, first = before[turn], first[turn]
        cuts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1], [True]))) if len(first) else [0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            byte = first[a]
            out[head[byte]:head[byte] + b - a] = before[a:b]
            head[byte] += b - a

    # The last suffix is followed by padding, which is smaller than all suffixes.
    induce(np.array([n]))
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < head[byte]:
            ready = out[done:head[byte]].copy()
            done = int(head[byte])
            induce(ready)
        induce(out[first_direct[byte]:ends[byte]].copy())
    return out


def common_with_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix shares its first ``depth`` bytes with the one before it in ``order``."""
    same = np.ones(len(order), bool)
    same[:1] = False
    left = np.flatnonzero(same)
    for offset in [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]:
        equal = words_at(text, order[left], offset) == words_at(text, order[left - 1], offset)
        same[left[~equal]] = False
        left = left[equal]
    return same
