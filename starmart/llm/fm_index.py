"""A compressed full-text index over words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np

_U = np.uint64


class WaveletMatrix:
    """Counts of a symbol before a place, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bit = (symbols >> level) & 1 == 1
            packed = np.packbits(bit, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, _U)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((level, words, before, len(symbols) - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place lands among equal symbols; differences between places are counts."""
        for level, words, before, zeros in self.levels:
            word = place >> 6
            below = (_U(1) << (place & 63).astype(_U)) - _U(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            place = np.where((symbol >> level) & 1 == 1, zeros + ones, place - ones)
        return place

    def read(self, place: np.ndarray) -> np.ndarray:
        """The symbols at these places."""
        symbol = np.zeros(len(place), np.int64)
        for level, words, before, zeros in self.levels:
            word, at = place >> 6, (place & 63).astype(_U)
            one = (words[word] >> at) & _U(1) == 1
            ones = before[word] + np.bitwise_count(words[word] & ((_U(1) << at) - _U(1)))
            symbol |= one.astype(np.int64) << level
            place = np.where(one, zeros + ones, place - ones)
        return symbol


class PassageIndex:
    """Index of passages that answers which passages hold each run of ``window`` words.

    Suffixes are sorted by a little more than ``window`` words, which is as far
    as any search goes.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray, window: int):
        self.window, self.lengths = window, lengths
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        place = np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)
        text = np.zeros(len(words) + len(lengths), np.int64)  # 0 ends each passage
        text[place] = np.unique(words, return_inverse=True)[1] + 1
        self.text = text

        def later(rank: np.ndarray, by: int) -> np.ndarray:
            out = np.zeros_like(rank)
            out[:max(0, len(rank) - by)] = rank[by:]
            return out

        rank, depth = text, 1
        while depth * 2 <= window:
            rank = np.unique(rank * (int(rank.max()) + 1) + later(rank, depth), return_inverse=True)[1]
            depth *= 2
        order = np.argsort(rank * (int(rank.max()) + 1) + later(rank, depth), kind="stable")
        head, tail = rank[order], later(rank, window - depth)[order]
        new = np.ones(len(text), bool)
        new[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
        #: suffixes with the same first words stand together: their group, its start and its first owner
        self.group, self.first = np.cumsum(new) - 1, np.flatnonzero(new)
        self.least = np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], self.first)
        last = text[order - 1]
        self.matrix = WaveletMatrix(last)
        symbols = np.arange(int(text.max()) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text))[:-1]])
        self.shift = smaller - self.matrix.descend(symbols, np.zeros(len(symbols), np.int64))

    def least_owners(self) -> np.ndarray:
        """For every run of ``window`` words of every passage, the least owner of a passage that holds it.

        All passages are read backwards together.  Each word moves a passage's
        interval of matching suffixes; once the match is as long as the window,
        the interval is widened again to all suffixes that share the window.
        An interval is given by its start, since the passage itself matches.
        """
        runs = np.maximum(self.lengths - self.window + 1, 0)
        out, base = np.empty(int(runs.sum()), np.int64), np.cumsum(runs) - runs
        order = np.argsort(-self.lengths, kind="stable")
        longest, low = self.lengths[order], np.zeros(len(order), np.int64)
        for step in range(int(longest[0]) if len(longest) else 0):
            live = order[:np.searchsorted(-longest, -step, "left")]
            place = self.lengths[live] - 1 - step
            symbol = self.text[self.starts[live] + place]
            at = self.shift[symbol] + self.matrix.descend(symbol, low[:len(live)])
            if step + 1 >= self.window:
                group = self.group[at]
                out[base[live] + place] = self.least[group]
                at = self.first[group]
            low[:len(live)] = at
        return out
