"""A full-text index over a sequence of words: FM-index with a wavelet matrix and sampled suffix positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length each round.

    Only suffixes that still tie are compared again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    key = symbols[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    width = 1
    while True:
        edge = np.concatenate([new, [True]])
        tied = np.flatnonzero(~(edge[:-1] & edge[1:]))
        if not len(tied):
            return order
        own = order[tied]
        after = own + width
        next_rank = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        block = rank[own]
        by = np.lexsort((next_rank, block))
        own, next_rank, block = own[by], next_rank[by], block[by]
        order[tied] = own
        fresh = np.concatenate([[True], (next_rank[1:] != next_rank[:-1]) | (block[1:] != block[:-1])])
        new[tied] = fresh
        rank[own] = tied[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        width *= 2


class WaveletMatrix:
    """Ranks in a sequence of small integers: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.bits = max(1, int(top).bit_length())
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(one.sum()))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``position``."""
        begin = np.zeros_like(position)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            position = np.where(up, zeros + ones[position], position - ones[position])
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
        return position - begin


class WordIndex:
    """Finds all places of phrases in a sequence of symbols from 1 upwards; 0 stands for a break no phrase spans."""

    def __init__(self, symbols: np.ndarray, top: int):
        text = np.concatenate([symbols + 1, [0]]).astype(np.int64)  # 0 only at the end, so that every step back is unique
        top += 1
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.tree = WaveletMatrix(self.last, top)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.sampled = np.where(suffixes % SAMPLE_EVERY == 0, suffixes, -1)

    def count(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index rows ``[low, high)`` that begin with each phrase, by searching backwards from its last word.

        ``phrases`` has a row per phrase; shorter ones are filled up with -1 at the front.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = live[(phrases[live, k] >= 0) & (low[live] < high[live])]
            symbol = phrases[live, k] + 1
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: steps back word by word until a sampled position is met."""
        found = np.full(len(rows), -1, np.int64)
        open_, at, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            known = self.sampled[at]
            done = known >= 0
            found[open_[done]] = known[done] + steps
            open_, at = open_[~done], at[~done]
            symbol = self.last[at]
            at = self.first[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return found
