"""Words and n-grams of texts as 64-bit digests, computed in bulk with numpy.

Words are runs of bytes other than separators, by default blank and the
controls 0x09-0x0D.  The same word has the same digest in every process, so
digests can be joined and counted by Spark instead of the words themselves.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: All ASCII characters but letters and digits.
NOT_ALPHANUMERIC = bytes(i for i in range(128) if not chr(i).isalnum())
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit digest."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


@lru_cache
def _byte_codes(separators: bytes) -> tuple[np.ndarray, re.Pattern]:
    """A code for every byte, 0 for separators, and a pattern that finds one of these."""
    codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    codes[list(separators)] = 0
    return codes, re.compile(b"[" + re.escape(separators) + b"]")


_POWERS = {"n": 0}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse (modulo 2**64)."""
    if _POWERS["n"] < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=_U)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
        _POWERS["n"] = n
    return _POWERS["up"], _POWERS["down"]


def word_digests(data: bytes, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Digest and byte offset of every word of ``data``.

    Works through blocks cut at separators, so memory does not follow the
    length of the text.
    """
    table, separator = _byte_codes(separators)
    digests, offsets, pos = [], [], 0
    while pos < len(data):
        end = min(len(data), pos + _BLOCK)
        if end < len(data):
            cut = separator.search(data, end)
            end = cut.start() if cut else len(data)
        codes = table[np.frombuffer(data, np.uint8, end - pos, pos)]
        word = codes != 0
        first = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if word[0]:
            first = np.concatenate([[0], first])
        if len(first):
            up, down = _powers(max(len(codes), _BLOCK))
            codes *= up[:len(codes)]
            digests.append(mix(np.add.reduceat(codes, first) * down[first]))
            offsets.append(first + pos)
        pos = end
    if not digests:
        return np.empty(0, _U), np.empty(0, np.int64)
    return np.concatenate(digests), np.concatenate(offsets)


def words_of(texts: list[bytes], separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Word digests of all texts in one array, and where each text's words begin.

    Text i has the digests ``[bounds[i]:bounds[i + 1]]``.
    """
    digests, offsets = word_digests(b"\n".join(texts), separators)
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
    return digests, np.concatenate([[0], np.searchsorted(offsets, ends)]).astype(np.int64)


def run_digests(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Digest of each run ``words[start:start + length]``, of any length, in its order."""
    up, down = _powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(words * up[:len(words)])])
    return mix((sums[starts + lengths] - sums[starts]) * down[starts] + lengths.astype(_U))


def gram_digests(words: np.ndarray, n: int) -> np.ndarray:
    """Digest of every run of n consecutive words."""
    if len(words) < n:
        return np.empty(0, _U)
    out = np.zeros(len(words) - n + 1, _U)
    for k in range(n):
        out = out * _U(_BASE) + words[k:len(words) - n + 1 + k]
    return mix(out)
