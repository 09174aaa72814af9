"""Suffix arrays of many short byte strings at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Bytes that the first sort compares.
_WORD = 8


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(_WORD - 1, np.uint8)]).astype(np.uint64)
    words = padded[: len(data)].copy()
    for k in range(1, _WORD):
        words <<= np.uint64(8)
        words |= padded[k : k + len(data)]
    return words


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of their suffixes.

    Larsson-Sadakane refinement: suffixes sorted by their first bytes form
    groups, and each round sorts the groups that are left by the group of the
    suffix as many bytes further on, which doubles the sorted length.
    """
    n = len(data)
    words = _words(data)
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate(([True], words[order[1:]] != words[order[:-1]])) if n else np.zeros(0, bool)
    group = np.empty(n + 1, np.int64)
    group[n] = -1  # what lies past the end comes first
    group[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    done = _WORD
    # places in the order whose group has more than one suffix
    open_ = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(open_):
        members = order[open_]
        own, further = group[members], group[np.minimum(members + done, n)]
        turn = np.argsort(own * (n + 1) + further + 1, kind="stable")
        members, own, further = members[turn], own[turn], further[turn]
        order[open_] = members
        fresh = np.concatenate(([True], (own[1:] != own[:-1]) | (further[1:] != further[:-1])))
        group[members] = np.maximum.accumulate(np.where(fresh, open_, 0))
        open_ = open_[~(fresh & np.append(fresh[1:], True))]
        done *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, that the suffix at each place of ``order`` shares with the one before it.

    Kasai's walk in text order: one byte further on, a suffix shares at most
    one byte less with its neighbour, so only what lies beyond is compared.
    The strings that begin at ``starts`` are walked side by side; a comparison
    goes on into the string that follows.
    """
    n = len(data)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    words = np.append(_words(data), np.uint64(0))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    lengths = np.diff(starts, append=n)
    turn = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[turn], lengths[turn]
    known = np.zeros(len(starts), np.int64)
    for step in range(int(lengths[0])):
        lanes = np.searchsorted(-lengths, -step, side="left")  # strings longer than the step
        at = starts[:lanes] + step
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(known[:lanes] - 1, 0))
        left = np.flatnonzero((other >= 0) & (length < depth))
        while len(left):
            a, b = at[left] + length[left], other[left] + length[left]
            apart = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            whole = (apart == 0) & (a < n) & (b < n)
            # equal leading bytes of the first word that differs
            rest = left[~whole]
            length[rest] += _equal_bytes(apart[~whole])
            left = left[whole]
            length[left] += _WORD
            left = left[length[left] < depth]
        known[:lanes] = length
        shared[rank[at]] = np.minimum(length, depth)
    return shared


def _equal_bytes(apart: np.ndarray) -> np.ndarray:
    """How many leading bytes of an eight-byte word are equal, given the bits that differ."""
    count = np.zeros(len(apart), np.int64)
    for k in range(1, _WORD):
        count += apart < np.uint64(1 << (64 - 8 * k))
    return count
