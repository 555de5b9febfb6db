"""A compressed full-text index over words that finds every place of many phrases at once.

The words of a shard are kept as their Burrows-Wheeler transform in a wavelet
matrix.  Phrases are searched backwards, all together, each step narrowing an
interval of suffixes.  Only every eighth text position is stored; any other one
is reached by a few steps back to a stored one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starmart.llm.fm_index import WaveletMatrix

_SAMPLE = 8
#: Places that are looked up at a time.
_TOGETHER = 1 << 20


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; ``text`` has numbers above 0 and a single 0 at its end.

    The first words are compared at once, then only what is still equal, twice
    as deep each time.
    """
    n, bits = len(text), int(text.max()).bit_length() or 1
    depth = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key <<= bits
        key[:max(0, n - k)] |= text[k:]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first
    equal = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(equal):
        at = order[equal]
        key = first[equal] * n + rank[np.minimum(at + depth, n - 1)]
        by = np.argsort(key)
        order[equal], key = at[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first[equal] = np.maximum.accumulate(np.where(new, equal, 0))
        rank[order[equal]] = first[equal]
        equal = equal[~new | ~np.append(new[1:], True)]
        depth *= 2
    return order


class PhraseIndex:
    """Every place of a phrase among the given words."""

    def __init__(self, words: np.ndarray):
        self.known, symbols = np.unique(words, return_inverse=True)
        text = np.append(symbols + 1, 0)
        order = sorted_suffixes(text)
        self.matrix = WaveletMatrix(text[order - 1])
        every = np.arange(len(self.known) + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(every)))[:-1]])
        self.shift = smaller - self.matrix.descend(every, np.zeros(len(every), np.int64))
        stored = order % _SAMPLE == 0
        self.stored, self.samples = WaveletMatrix(stored.astype(np.int64)), order[stored] // _SAMPLE
        self.size = len(text)

    def intervals(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the phrases ``words[start:start + length]``, where their suffixes begin and end in order."""
        place = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        known = self.known[place] == words
        missing = np.concatenate([[0], np.cumsum(~known)])
        low = np.zeros(len(starts), np.int64)
        high = np.where(missing[starts + lengths] == missing[starts], self.size, 0)
        live = np.flatnonzero(high)
        for step in range(int(lengths.max(initial=0))):
            live = live[(lengths[live] > step) & (low[live] < high[live])]
            symbol = place[starts[live] + lengths[live] - 1 - step] + 1
            low[live] = self.shift[symbol] + self.matrix.descend(symbol, low[live])
            high[live] = self.shift[symbol] + self.matrix.descend(symbol, high[live])
        return low, np.maximum(low, high)

    def located(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes given by their rank."""
        found, todo, rows = np.empty(len(rows), np.int64), np.arange(len(rows)), rows.copy()
        for step in range(_SAMPLE):
            (_, _, _, zeros), = self.stored.levels
            at = self.stored.descend(np.ones(len(rows), np.int64), rows) - zeros
            here = self.stored.descend(np.ones(len(rows), np.int64), rows + 1) - zeros > at
            found[todo[here]] = self.samples[at[here]] * _SAMPLE + step
            todo, rows = todo[~here], rows[~here]
            symbol = self.matrix.read(rows)
            rows = self.shift[symbol] + self.matrix.descend(symbol, rows)
        return found

    def places(self, words: np.ndarray, starts: np.ndarray,
               lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase numbers, text positions) of all occurrences, a bounded number at a time."""
        low, high = self.intervals(words, starts, lengths)
        held = np.flatnonzero(high > low)
        count = np.cumsum(high[held] - low[held])
        for begin in range(0, int(count[-1]) if len(count) else 0, _TOGETHER):
            number = np.arange(begin, min(begin + _TOGETHER, int(count[-1])))
            which = np.searchsorted(count, number, "right")
            yield held[which], self.located(high[held[which]] - (count[which] - number))
