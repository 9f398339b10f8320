"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

The scans of induced sorting are done a bucket at a time: all suffixes of a
bucket pass their predecessors on to later buckets together.
"""

from __future__ import annotations

import numpy as np


#: Strings of names up to this length are sorted by doubling; a further level
#: of induced sorting costs more than it saves there.
FEW = 1 << 17


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a short string of names: twice the length is settled in each step."""
    rank = names.astype(np.int64) + 1
    k = 1
    while True:
        key = rank * (len(names) + 2) + np.append(rank[k:], np.zeros(min(k, len(rank)), np.int64))
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(True, np.diff(key[order]) != 0))
        if rank[order[-1]] == len(names):
            return order
        k *= 2


def _types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last symbol is the smallest of all."""
    step = np.sign(np.diff(s.astype(np.int64)))
    index = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(index[::-1])[::-1]
    return np.append(np.append(step, -1)[following] > 0, True)


def _pass_on(s, small, sa, free, found, want_small, bucket, down):
    """Put the predecessors of ``found`` into their buckets; return how many joined ``bucket`` itself."""
    before = found[found > 0] - 1
    before = before[small[before] == want_small]
    if not len(before):
        return 0
    symbol = s[before]
    order = np.argsort(symbol, kind="stable")
    symbol, before = symbol[order], before[order]
    opens = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1]))
    sizes = np.diff(np.append(opens, len(symbol)))
    rank = np.arange(len(symbol)) - np.repeat(opens, sizes)
    heads = symbol[opens]
    if down:
        sa[np.repeat(free[heads], sizes) - rank] = before
        free[heads] -= sizes
    else:
        sa[np.repeat(free[heads], sizes) + rank] = before
        free[heads] += sizes
    own = np.flatnonzero(heads == bucket)
    return int(sizes[own[0]]) if len(own) else 0


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the sorted leftmost-smaller ones in ``seeds``."""
    size = np.bincount(s)
    ends = np.cumsum(size)
    starts = ends - size
    sa = np.full(len(s), -1, np.int64)
    seed_symbol = s[seeds]
    cuts = np.searchsorted(seed_symbol, np.arange(len(size) + 1))
    present = np.flatnonzero(size)
    free = starts.copy()
    for c in present:
        done = starts[c]
        while done < free[c]:
            found = sa[done : free[c]]
            done = free[c]
            _pass_on(s, small, sa, free, found, False, c, False)
        if cuts[c + 1] > cuts[c]:
            _pass_on(s, small, sa, free, seeds[cuts[c] : cuts[c + 1]], False, c, False)
    larger_end = free
    free = ends - 1
    for c in present[::-1]:
        done = ends[c] - 1
        while done > free[c]:
            found = sa[free[c] + 1 : done + 1][::-1]
            done = free[c]
            _pass_on(s, small, sa, free, found, True, c, True)
        if larger_end[c] > starts[c]:
            _pass_on(s, small, sa, free, sa[starts[c] : larger_end[c]][::-1], True, c, True)
    sa[0] = len(s) - 1
    return sa


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` in order; ``s`` ends in its only, smallest 0."""
    small = _types(s)
    is_left = np.append(False, small[1:] & ~small[:-1])
    left = np.flatnonzero(is_left)
    if len(left) < 2:
        return _induce(s, small, left)
    order = left[np.argsort(s[left], kind="stable")]
    sa = _induce(s, small, order)
    order = sa[is_left[sa]]
    names = _name(s, left, order)
    if names.max() + 1 < len(left):
        if len(names) <= FEW:
            return _induce(s, small, left[_order_names(names)])
        # Equal substrings are left: sort the string of their names, two digits each.
        base = int(np.ceil(np.sqrt(names.max() + 2)))
        digits = np.empty(2 * len(names) + 1, np.uint16 if base < 65_000 else np.int64)
        digits[0:-1:2], digits[1::2], digits[-1] = names // base + 1, names % base + 1, 0
        deeper = suffix_array(digits)
        deeper = deeper[(deeper % 2 == 0) & (deeper < 2 * len(names))]
        order = left[deeper // 2]
    return _induce(s, small, order)


def _name(s: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Names of the substrings between neighbouring leftmost-smaller places, equal for equal ones."""
    place = np.empty(len(s), np.int64)
    place[left] = np.arange(len(left))
    length = np.append(np.diff(left), 0) + 1
    a, b = order[:-1], order[1:]
    n = length[place[b]]
    same = length[place[a]] == n
    open_ = np.flatnonzero(same)
    k = 0
    while len(open_):
        equal = s[a[open_] + k] == s[b[open_] + k]
        same[open_[~equal]] = False
        k += 1
        open_ = open_[equal & (n[open_] > k)]
    names = np.empty(len(left), np.int64)
    names[place[order]] = np.append(0, np.cumsum(~same))
    return names


def common_prefixes(s: np.ndarray, sa: np.ndarray, closed: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the suffix just before its own in order, and the length they share.

    Only where the symbols in front differ is a length compared; the next
    positions share one symbol less each. A comparison also begins anew after
    each symbol ``closed``, and stops at ``most`` symbols.
    """
    before = np.empty(len(s), np.int64)
    before[sa[0]] = -1
    before[sa[1:]] = sa[:-1]
    index = np.arange(len(s))
    front = np.append(closed, s[:-1])
    fresh = (front == closed) | (before <= 0) | (front != front[np.maximum(before, 0)])
    padded = np.concatenate((s.astype(np.uint64), np.zeros(most + 4, np.uint64)))
    four = padded[:-3] | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(32) | padded[3:] << np.uint64(48)
    shared = np.zeros(len(s), np.int64)
    open_ = np.flatnonzero(fresh & (before >= 0))
    k = 0
    while len(open_) and k < most:
        a, b = index[open_] + k, before[open_] + k
        differ = four[a] ^ four[b] if max(a.max(), b.max()) < len(four) else four[np.minimum(a, len(four) - 1)] ^ four[np.minimum(b, len(four) - 1)]
        low = (differ & np.uint64(0xFFFF) == 0).astype(np.int64)
        two = low * (differ & np.uint64(0xFFFFFFFF) == 0)
        three = two * (differ & np.uint64(0xFFFFFFFFFFFF) == 0)
        same = differ == 0
        shared[open_] += low + two + three + same
        open_ = open_[same]
        k += 4
    origin = np.maximum.accumulate(np.where(fresh, index, 0))
    return before, np.maximum(shared[origin] - (index - origin), 0)
