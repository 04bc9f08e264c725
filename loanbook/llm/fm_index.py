"""An FM-index over a sequence of small integers, searched many patterns at a time."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by prefix doubling. Every separator
    counts as a symbol of its own, so no comparison runs past one."""
    rank = text.astype(np.int64)
    breaks = np.flatnonzero(text == SEPARATOR)
    rank[text != SEPARATOR] += len(breaks)
    rank[breaks] = np.arange(len(breaks))
    width = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-width or None] = rank[width:] + 1
        key = rank * (len(text) + int(text.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        if rank[order[-1]] == len(text) - 1 or width >= len(text):
            return order
        width *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FMIndex:
    """Finds where patterns occur in ``text``, whose symbols are 1 and up; 0 separates."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        order = suffix_order(text)
        self.before = text[order - 1]  # the symbol that precedes each suffix
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.ranks = WaveletMatrix(self.before)
        self.sampled = (order % sample_every == 0) | (self.before == SEPARATOR)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``patterns``, read backwards."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (low < high))
            symbol = patterns[live, lengths[live] - 1 - step]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.smaller[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.before[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps
