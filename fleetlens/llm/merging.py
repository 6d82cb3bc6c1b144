"""Byte-pair merges for many words at once, in flat numpy arrays.

The symbols of all words lie one after another in one array. Each round finds
every word's best-ranked pair with a segmented minimum, merges it wherever it
stands in the word, and compacts the arrays; words without a known pair leave.
The result equals merging one pair at a time, best rank first and leftmost on
ties: of several places in a word, those behind a place whose merge opens an
equal or better pair wait for a later round.
"""

from __future__ import annotations

import numpy as np

NONE = np.int32(2**31 - 1)
EMPTY = np.int64(-1)
CACHED = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """(left symbol, right symbol) -> rank and merged symbol, as an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(left) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, EMPTY)
        self.rank = np.full(1 << bits, NONE, np.int32)
        self.merged = np.zeros(1 << bits, np.int32)
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        slots = self._slots(keys)
        todo = np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == EMPTY]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            at = slots[placed]
            self.keys[at], self.rank[at], self.merged[at] = keys[placed], rank[placed], merged[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * MIX) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair; slots of unknown pairs have the rank NONE."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        there = self.keys[slots]
        todo = np.flatnonzero((there != keys) & (there != EMPTY))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            there = self.keys[slots[todo]]
            todo = todo[(there != keys[todo]) & (there != EMPTY)]
        return slots


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word to the end. ``lengths`` are the symbols per word, none 0.

    Returns the remaining symbols of all words in order, and their number per
    word. Words go in runs whose arrays fit the processor's cache.
    """
    ends = np.cumsum(lengths)
    parts, at = [], 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + CACHED, side="right")))
        parts.append(_merge_run(symbols[before : ends[stop - 1]], lengths[at:stop], table))
        at = stop
    if not parts:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _merge_run(symbols: np.ndarray, lengths: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    out_symbols, out_words = [], []
    total = len(lengths)
    ids = np.arange(total)
    word = np.repeat(np.arange(total), lengths)
    symbols = symbols.astype(np.int32)
    rank = np.full(len(symbols), NONE, np.int32)
    inner = np.flatnonzero(word[:-1] == word[1:])
    rank[inner] = table.rank[table.find(symbols[inner], symbols[inner + 1])]
    while len(ids):
        starts = np.cumsum(lengths) - lengths
        best = np.minimum.reduceat(rank, starts)
        over = best == NONE
        if over.any():
            gone = over[word]
            out_symbols.append(symbols[gone])
            out_words.append(ids[word[gone]])
            symbols, rank = symbols[~gone], rank[~gone]
            ids, lengths, best = ids[~over], lengths[~over], best[~over]
            word = np.repeat(np.arange(len(ids)), lengths)
            if not len(ids):
                break
        at = _apart(np.flatnonzero(rank == best[word]))
        into = table.merged[table.find(symbols[at], symbols[at + 1])]
        several = np.bincount(word[at], minlength=len(ids))[word[at]] > 1
        if several.any():
            ready = ~several
            ready[several] = _undisturbed(symbols, word, at[several], into[several], best, table)
            at, into = at[ready], into[ready]
        symbols[at] = into
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        lengths = lengths - np.bincount(word[at], minlength=len(ids))
        symbols, rank, word = symbols[stays], rank[stays], word[stays]
        now = at - np.arange(len(at))
        changed = np.concatenate([now, now[now > 0] - 1])
        rank[changed] = NONE
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = table.rank[table.find(symbols[changed], symbols[changed + 1])]
    words = np.concatenate(out_words)
    order = np.argsort(words, kind="stable")
    return np.concatenate(out_symbols)[order], np.bincount(words, minlength=total)


def _apart(at: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, every other one from the left."""
    index = np.arange(len(at))
    begins = np.concatenate([[True], np.diff(at) != 1])
    return at[(index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0]


def _undisturbed(
    symbols: np.ndarray, word: np.ndarray, at: np.ndarray, into: np.ndarray, best: np.ndarray, table: PairTable
) -> np.ndarray:
    """Which merges come before any pair that an earlier merge in the same word opens."""
    owner = word[at]
    left = symbols[np.maximum(at - 1, 0)]
    follows = np.concatenate([[False], np.diff(at) == 2])
    left[follows] = into[np.flatnonzero(follows) - 1]
    has_left = (at > 0) & (word[np.maximum(at - 1, 0)] == owner)
    after = np.minimum(at + 2, len(symbols) - 1)
    has_right = (at + 2 < len(symbols)) & (word[after] == owner)
    opens = has_left & (table.rank[table.find(left, into)] <= best[owner])
    opens |= has_right & (table.rank[table.find(into, symbols[after])] <= best[owner])
    earlier = np.cumsum(opens) - opens
    first = np.concatenate([[True], np.diff(owner) != 0])
    return earlier == np.repeat(earlier[first], np.diff(np.append(np.flatnonzero(first), len(at))))
