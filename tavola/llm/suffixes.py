"""Find strings of a given length that occur more than once, from a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

#: Symbols of the text that fit into one sort key: 9 bits each, as bytes go from 1 to 256.
_PACKED = 7


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of ``text`` (0 ends a string) sorted by ``length`` symbols at least, by prefix doubling."""
    padded = np.concatenate((text, np.zeros(_PACKED, np.int64)))
    key = sum(padded[i:i + len(text)] << 9 * (_PACKED - 1 - i) for i in range(_PACKED))
    done = _PACKED
    while True:
        order = np.argsort(key, kind="stable")
        if done >= length:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0))) + 1
        later = np.zeros(len(text), np.int64)
        later[:-done] = rank[done:]
        key, done = rank * (len(text) + 2) + later, 2 * done


def repeats(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its group: equal if ``length`` symbols are.

    Starting with the interval of all suffixes, strings are extended to the left by one
    symbol at a time, all strings of one length together.  The end of an interval that no
    shorter string has ended before is a place where the common prefix is one symbol
    shorter than the string.  Other intervals tell nothing new and are dropped.  When all
    strings of ``length`` are done, suffixes without such a place between them agree.
    """
    order = suffix_order(text, length + 1)
    before = text[order - 1]
    step = np.empty(len(text), np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(len(text))
    ended = np.zeros(len(text) + 1, bool)
    ended[[0, len(text)]] = True
    first, stop = np.array([0]), np.array([len(text)])
    for _ in range(length):
        size = stop - first
        owner = np.repeat(np.arange(len(first)), size)
        rows = np.arange(len(owner)) + np.repeat(first - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        inside = before[rows] > 0
        rows, owner = rows[inside], owner[inside]
        if not len(rows):
            break
        to = step[rows]
        by = np.argsort(to)
        to, owner, symbol = to[by], owner[by], before[rows][by]
        new = np.concatenate(([True], (np.diff(to) != 1) | (np.diff(owner) != 0) | (np.diff(symbol) != 0)))
        first, stop = to[new], np.concatenate((to[np.flatnonzero(new)[1:] - 1], to[-1:])) + 1
        fresh = ~ended[stop]
        first, stop = first[fresh], stop[fresh]
        ended[stop] = True
    return order, np.cumsum(ended[:-1])
