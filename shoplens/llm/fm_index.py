"""An FM-index over a sequence of word numbers, built and searched with NumPy.

The index holds the Burrows-Wheeler transform of the sequence in a wavelet matrix,
which answers "how often does word c occur before place i", and every
``sample``-th suffix position. Searches run for many phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; a suffix sorts before its extensions.

    Ranks by the first 2^k words give ranks by the first 2^(k+1). Only suffixes that
    still tie are sorted again, so copies cost extra rounds for themselves alone.
    """
    n = len(seq)
    order = np.argsort(seq, kind="stable")
    first = np.flatnonzero(np.diff(seq[order], prepend=-1))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(first, append=n))
    step = 1
    while step < n:
        sorted_rank = rank[order]
        tied = np.zeros(n, bool)
        same = sorted_rank[1:] == sorted_rank[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            break
        at = order[places]
        after = at + step
        nxt = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.lexsort((nxt, sorted_rank[places]))
        order[places] = at[by]
        major, minor = sorted_rank[places], nxt[by]  # ties lie side by side, so the first key keeps its places
        new = np.ones(len(places), bool)
        new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
        starts = np.flatnonzero(new)
        rank[order[places]] = np.repeat(places[starts], np.diff(starts, append=len(places)))
        step *= 2
    return order


class WaveletMatrix:
    """Rank and access over numbers below 2^levels, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels, self.zeros, self.words, self.counts = levels, [], [], []
        for level in range(levels - 1, -1, -1):
            bits = (values >> level) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            ones = np.bitwise_count(packed).astype(np.int64)
            self.words.append(packed)
            self.counts.append(np.cumsum(ones) - ones)
            self.zeros.append(int(len(values) - bits.sum()))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def _ones(self, level: int, i: np.ndarray) -> np.ndarray:
        word, mask = i >> 6, (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[level][word] + np.bitwise_count(self.words[level][word] & mask).astype(np.int64)

    def rank(self, value: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs in the first ``i`` entries."""
        start = np.zeros_like(i)
        for level in range(self.levels):
            one = (value >> (self.levels - 1 - level)) & 1 == 1
            a, b = self._ones(level, start), self._ones(level, i)
            start = np.where(one, self.zeros[level] + a, start - a)
            i = np.where(one, self.zeros[level] + b, i - b)
        return i - start

    def access(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        value = np.zeros_like(i)
        for level in range(self.levels):
            bit = (self.words[level][i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1)
            ones = self._ones(level, i)
            value = value * 2 + bit.astype(np.int64)
            i = np.where(bit == 1, self.zeros[level] + ones, i - ones)
        return value


class FMIndex:
    """Counts and locates phrases in ``seq``, whose numbers lie between 0 and ``top``."""

    def __init__(self, seq: np.ndarray, top: int, sample: int = 8):
        text = np.append(seq.astype(np.int64) + 1, 0)  # 0 ends the sequence and sorts first
        order = suffix_order(text)
        last = text[order - 1]
        self.wavelet = WaveletMatrix(last, int(top + 1).bit_length())
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 2))])
        self.sampled = order % sample == 0
        self.rank_sampled = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases``, the range of suffixes that begin with it, by backward search.

        Shorter phrases are padded on the left with -1.
        """
        word = phrases[:, -1].astype(np.int64) + 1
        lo, hi = self.below[word], self.below[word + 1]
        alive = np.flatnonzero(lo < hi)
        for k in range(phrases.shape[1] - 2, -1, -1):
            alive = alive[phrases[alive, k] >= 0]
            if not len(alive):
                break
            word = phrases[alive, k].astype(np.int64) + 1
            lo[alive] = self.below[word] + self.wavelet.rank(word, lo[alive])
            hi[alive] = self.below[word] + self.wavelet.rank(word, hi[alive])
            alive = alive[lo[alive] < hi[alive]]
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes ``rows``: walk back to the nearest sampled one."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = rows[open_]
            done = self.sampled[here]
            found[open_[done]] = self.positions[self.rank_sampled[here[done]]] + steps
            open_, here = open_[~done], here[~done]
            word = self.wavelet.access(here)
            rows[open_] = self.below[word] + self.wavelet.rank(word, here)
            steps += 1
        return found
