"""A compressed full-text index over word sequences, searched backwards for many queries at once."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WaveletMatrix:
    """A sequence of small numbers in one bit per level, with counts for every 64 bits."""

    def __init__(self, values: np.ndarray, largest: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(values) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, ones[:-1].astype(np.int32), int((~bits).sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where prefixes of length ``at`` end once the sequence is sorted by symbol."""
        for shift, words, ones, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            set_bits = ones[word] + np.bitwise_count(words[word] & below)
            at = np.where(symbols >> shift & 1, zeros + set_bits, at - set_bits)
        return at


class FMIndex:
    """Texts of one shard, indexed so that a pattern's occurrences form one interval.

    Symbols are ``step``-word sequences and a symbol is followed by the one ``step`` words
    later, so a pattern of ``steps * step`` words takes ``steps`` backward steps.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, owners: np.ndarray,
                 step: int, steps: int) -> None:
        """``symbols``: a hash per position; ``ends``: where each position's text ends."""
        self.step, self.steps = step, steps
        self.alphabet, own = np.unique(symbols, return_inverse=True)
        own = own + 1  # 0: past the end of a text
        n, position = len(own), np.arange(len(own))

        def later(ranks: np.ndarray, by: int) -> np.ndarray:
            to = position + by * step
            return np.where(to < ends, ranks[np.minimum(to, n - 1)], 0)

        ranks, depth = own, 1
        while depth < steps:
            more = min(depth, steps - depth)
            # the sequence that starts `more` symbols later overlaps this one and completes it
            _, ranks = np.unique(ranks * np.int64(n + 2) + later(ranks, more),
                                 return_inverse=True)
            ranks, depth = ranks + 1, depth + more
        order = np.argsort(ranks, kind="stable")
        previous = position - step
        first = np.concatenate([[0], np.cumsum(np.diff(ends) != 0)]) if n else position
        same = (previous >= 0) & (first[np.maximum(previous, 0)] == first)
        before = np.where(same, own[np.maximum(previous, 0)], 0)
        self.before = WaveletMatrix(before[order], len(self.alphabet))
        counts = np.bincount(own, minlength=len(self.alphabet) + 1)
        self.block = np.cumsum(counts) - counts
        every = np.arange(len(self.alphabet) + 1)
        # positions at the end of a text are no symbol's successor; they lead their block
        last = np.bincount(own[position + step >= ends], minlength=len(every))
        self.shift = self.block + last - self.before.follow(every, np.zeros(len(every), np.int64))
        ordered = ranks[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        self.smallest_owner = np.repeat(np.minimum.reduceat(owners[order], starts),
                                        np.diff(np.append(starts, n)))

    def first_owner(self, patterns: np.ndarray) -> np.ndarray:
        """The smallest owner of a text with each pattern, or -1; one row of symbols a pattern."""
        ids = np.searchsorted(self.alphabet, patterns)
        known = self.alphabet[np.minimum(ids, len(self.alphabet) - 1)] == patterns
        alive = np.flatnonzero(known.all(axis=1))
        ids = ids[alive] + 1
        lo = self.block[ids[:, -1]]
        hi = np.append(self.block, len(self.smallest_owner))[ids[:, -1] + 1]
        for k in reversed(range(self.steps - 1)):
            symbol = ids[:, k]
            lo = self.before.follow(symbol, lo) + self.shift[symbol]
            hi = self.before.follow(symbol, hi) + self.shift[symbol]
            some = lo < hi
            alive, ids, lo, hi = alive[some], ids[some], lo[some], hi[some]
        found = np.full(len(patterns), -1, np.int64)
        found[alive] = self.smallest_owner[lo]
        return found
