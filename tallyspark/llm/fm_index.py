"""An FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many text positions, the index keeps where a suffix starts.
SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order; each round doubles the symbols that count."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, size = len(text), 1
    order = np.argsort(rank, kind="stable")
    while n:
        key = rank * (n + 1)
        key[:-size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        np.cumsum(key[order[1:]] != key[order[:-1]], out=new[1:])
        rank[order] = new
        if new[-1] == n - 1 or size >= n:
            break
        size *= 2
    return order


class WaveletTree:
    """How often a symbol occurs before a place, by one bit of the symbol for each level."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(highest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            start, place = (np.where(high, zeros + ones[x], x - ones[x]) for x in (start, place))
        return place - start


class FMIndex:
    """Index of `text` (symbols from 0 to `highest`)."""

    def __init__(self, text: np.ndarray, highest: int):
        text = np.concatenate([text + 1, [0]])  # 0 ends the text
        order = suffix_array(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 2))])
        self.tree = WaveletTree(self.last, highest + 1)
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, start) of each occurrence; the phrases stand at the right of their rows."""
        live = np.arange(len(phrases))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last))
        found = []
        for step in range(phrases.shape[1] + 1):
            done = lengths[live] == step
            found.append((live[done], low[done], high[done]))
            live, low, high = live[~done], low[~done], high[~done]
            if not len(live):
                break
            symbol = phrases[live, phrases.shape[1] - 1 - step] + 1
            low, high = (self.smaller[symbol] + self.tree.rank(symbol, x) for x in (low, high))
            some = low < high
            live, low, high = live[some], low[some], high[some]
        phrase, low, high = (np.concatenate(x) for x in zip(*found))
        n = high - low
        rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(phrase, n), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the next one that was kept."""
        place, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            kept = self.sampled[rows]
            place[open_[kept]] = self.samples[self.sample_number[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return place
