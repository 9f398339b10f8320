"""Re-Pair grammar compression of id sequences.

The most frequent pairs of neighbouring symbols are replaced by new symbols,
again and again, until no pair is frequent enough. A grammar is the rules, the
number of ids that each rule expands to, and the remaining sequence; with the
lengths any stretch of ids can be decoded without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair needs this many places to be worth a rule.
LEAST = 16
_SLOTS = 1 << 20


@dataclass
class Grammar:
    """``first_rule`` is the symbol of rule 0; smaller symbols are ids."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _sizes(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol expands to."""
    return np.concatenate((lengths, [1]))[np.where(symbols < first_rule, len(lengths), symbols - first_rule)]


def _frequent_pairs(s: np.ndarray, least: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of frequent pairs, the slot of each place, and the pair that each slot stands for.

    A slot stands for one of the pairs that hash to it, most likely a frequent
    one; the others get their turn in a later round, under another hash.
    """
    pairs = (s[:-1] << 32) | s[1:]
    slots = (pairs * np.int64(0x1E3779B97F4A7C15 + 2 * turn)) >> 40 & (_SLOTS - 1)
    stands_for = np.zeros(_SLOTS, np.int64)
    stands_for[slots] = pairs
    places = np.flatnonzero(stands_for[slots] == pairs)
    slots = slots[places]
    kept = np.bincount(slots, minlength=_SLOTS)[slots] >= least
    return places[kept], slots[kept], stands_for


def compress(ids: np.ndarray, first_rule: int, least: int = LEAST) -> Grammar:
    """Grammar of ``ids``, all of which are below ``first_rule``.

    Every round replaces all pairs that stand in ``least`` places or more;
    where they overlap, every other one of a run of neighbouring places is
    taken. It ends when a round would shorten the sequence by less than 4 %.
    """
    s = ids.astype(np.int64)
    left, right, known = [], [], np.zeros(0, np.int64)
    turn = 0
    while len(s) > least:
        places, slots, stands_for = _frequent_pairs(s, least, turn)
        turn += 1
        index = np.arange(len(places))
        opens = np.concatenate(([True], np.diff(places) != 1))[: len(places)]
        taken = (index - np.maximum.accumulate(np.where(opens, index, 0))) % 2 == 0
        places, slots = places[taken], slots[taken]
        used = np.bincount(slots, minlength=_SLOTS) >= least // 2
        kept = used[slots]
        places, slots = places[kept], slots[kept]
        if len(places) < max(least, len(s) // 25):
            break
        symbol = np.cumsum(used) - 1 + first_rule + len(known)
        rules = stands_for[used]
        left.append(rules >> 32)
        right.append(rules & 0xFFFFFFFF)
        known = np.concatenate((known, _sizes(left[-1], first_rule, known) + _sizes(right[-1], first_rule, known)))
        s[places] = symbol[slots]
        keep = np.ones(len(s), bool)
        keep[places + 1] = False
        s = s[keep]
    none = [np.zeros(0, np.int64)]
    return Grammar(first_rule, np.concatenate(left or none), np.concatenate(right or none), known, s)


def _expand(g: Grammar, s: np.ndarray) -> np.ndarray:
    while len(s) and (is_rule := s >= g.first_rule).any():
        rule = s[is_rule] - g.first_rule
        size = 1 + is_rule
        at = (np.cumsum(size) - size)[is_rule]
        s = np.repeat(s, size)
        s[at], s[at + 1] = g.left[rule], g.right[rule]
    return s


def decode(g: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``; only the symbols that cover them are expanded."""
    size = _sizes(g.sequence, g.first_rule, g.lengths)
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    end = total if end is None else min(end, total)
    if end <= start:
        return np.zeros(0, np.int64)
    first, last = np.searchsorted(ends, [start, end - 1], side="right")
    ids = _expand(g, g.sequence[first : last + 1])
    skipped = start - int(ends[first] - size[first])
    return ids[skipped : skipped + end - start]
