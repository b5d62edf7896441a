"""Finds stretches of a text that repeat a sequence of words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that holds
the period at least twice and that no neighbouring word extends. All runs of all texts in a slice
are found together:

1. Prefix doubling ranks the blocks of 1, 2, 4, ... words and so sorts the suffixes of each text.
   Equal blocks form one interval of that order.
2. Every run holds a block of about a third to two thirds of its period that occurs again one
   period later. A wavelet tree over the suffix order finds the occurrences in that neighbouring
   window: their number, the first and the last.
3. One occurrence gives one candidate period. Several form a progression whose difference is the
   block's own period; the candidates then follow from the two short-period stretches around the
   block and around its occurrence.
4. Candidates are extended to both sides by comparing ranked blocks. The smallest period of a
   stretch stays.

Words are compared by 64-bit hashes. Null and empty texts have no words and no runs. Other columns
are ignored, and ids may repeat. A task holds one slice of texts at a time: some 100 bytes a word
and level, so a single text of many million words needs a few GB.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import Texts, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in the shortest blocks that are looked up.
SHORTEST_BLOCK = 4
#: Windows of half a block each that cover the periods which belong to a block's length.
WINDOWS, SHORTEST_WINDOWS = 3, 5
RUNS = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"


class RangeSuccessor:
    """Counts and selects values inside intervals of a sequence, for many queries at once."""

    def __init__(self, values: np.ndarray, largest: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (values >> shift & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bits)])
            self.levels.append((shift, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of ``[lo, hi)`` are smaller than ``limit``."""
        count = np.zeros(len(lo), np.int64)
        for shift, ones, zeros in self.levels:
            up = (limit >> shift & 1).astype(bool)
            ones_lo, ones_hi = ones[lo], ones[hi]
            count += np.where(up, (hi - lo) - (ones_hi - ones_lo), 0)
            lo = np.where(up, zeros + ones_lo, lo - ones_lo)
            hi = np.where(up, zeros + ones_hi, hi - ones_hi)
        return count

    def select(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value of ``[lo, hi)`` that has ``k`` smaller ones before it."""
        value = np.zeros(len(lo), np.int64)
        for shift, ones, zeros in self.levels:
            ones_lo, ones_hi = ones[lo], ones[hi]
            n_zeros = (hi - lo) - (ones_hi - ones_lo)
            up = k >= n_zeros
            value |= up.astype(np.int64) << shift
            k = np.where(up, k - n_zeros, k)
            lo = np.where(up, zeros + ones_lo, lo - ones_lo)
            hi = np.where(up, zeros + ones_hi, hi - ones_hi)
        return value


class RepeatedBlocks:
    """Suffixes of several texts in order, with the blocks of 2**k words that occur again.

    ``ranks[k][i]`` is equal for two positions of one text if their next 2**k words are. Blocks
    that reach past their text's end equal no other.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        n = self.n = len(words)
        counts = np.diff(first)
        ends = np.repeat(first[1:], counts)
        kinds, own = np.unique(words, return_inverse=True)
        keys = np.repeat(np.arange(len(counts)), counts) * np.int64(len(kinds) + 1) + own
        self.ranks: list[np.ndarray] = []
        #: Per level: positions whose block occurs again, and their interval in the suffix order.
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.order = np.zeros(n, np.int64)
        active, slots, rank, size = np.arange(n), np.arange(n), np.zeros(n, np.int64), 1
        while len(active):
            sort = np.argsort(keys, kind="stable")
            active, keys = active[sort], keys[sort]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            starts = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            rank = rank.copy()
            rank[active] = slots[starts][group]
            self.order[slots] = active
            sizes = np.diff(np.append(starts, len(active)))[group]
            again = sizes > 1
            active, slots, sizes = active[again], slots[again], sizes[again]
            self.ranks.append(rank)
            lo = rank[active]
            self.blocks.append((active, lo, lo + sizes))
            later = active + size
            following = np.where(later < ends[active], rank[np.minimum(later, n - 1)] + 1, 0)
            keys = lo * np.int64(n + 1) + following
            size *= 2

    def shared(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them) are equal, for ``a < b``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            size, rank = 1 << k, self.ranks[k]
            x, y = (a - length - size, b - length - size) if backwards else (a + length, b + length)
            inside = (x >= 0) & (y < self.n)
            same = inside & (rank[np.maximum(x, 0) % self.n] == rank[np.maximum(y, 0) % self.n])
            length += np.where(same, size, 0)
        return length

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` that keeps the period."""
        return (at - self.shared(at, at + period, backwards=True),
                at + period + self.shared(at, at + period))


def _candidates(found: RepeatedBlocks) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that hold, for every run, its period at a position inside it."""
    level = SHORTEST_BLOCK.bit_length() - 1
    if len(found.blocks) <= level or not len(found.blocks[level][0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # only suffixes whose first words occur again can answer
    again = np.zeros(found.n, bool)
    again[found.blocks[level][0]] = True
    member = again[found.order]
    place = np.concatenate([[0], np.cumsum(member)])
    tree = RangeSuccessor(found.order[member], found.n)
    positions, periods = [], []
    for k in range(level, len(found.blocks)):
        block, (at, lo, hi) = 1 << k, found.blocks[k]
        half = block // 2
        on_grid = at % half == 0
        at, lo, hi = at[on_grid], place[lo[on_grid]], place[hi[on_grid]]
        shortest = k == level
        for window in range(SHORTEST_WINDOWS if shortest else WINDOWS):
            start = at + (1 if shortest else block + half - 1) + window * half
            before = tree.below(lo, hi, np.minimum(start, found.n))
            count = tree.below(lo, hi, np.minimum(start + half, found.n)) - before
            some = count > 0
            here, count, before = at[some], count[some], before[some]
            low, high = lo[some], hi[some]
            there = tree.select(low, high, before)
            positions.append(here)
            periods.append(there - here)
            several = count > 1
            here, there, count = here[several], there[several], count[several]
            last = tree.select(low[several], high[several], before[several] + count - 1)
            step = (last - there) // np.maximum(count - 1, 1)
            start_a, end_a = found.stretch(here, step)
            start_b, end_b = found.stretch(there, step)
            positions += [here, here, here]
            periods += [step, start_b - start_a, end_b - end_a]
            # where the two stretches touch, each occurrence can belong to a run of its own
            touch = np.flatnonzero((start_a != start_b) & (end_a >= start_b))
            times = count[touch]
            pick = np.repeat(touch, times)
            nth = np.arange(len(pick)) - np.repeat(np.cumsum(times) - times, times)
            period = there[pick] - here[pick] + nth * step[pick]
            fits = period <= np.minimum(start_b - start_a, end_b - end_a)[pick]
            positions.append(here[pick][fits])
            periods.append(period[fits])
    return np.concatenate(positions), np.concatenate(periods)


def find_runs(words: np.ndarray, first: np.ndarray, least: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs of ``least`` words or more, by start and period.

    ``first`` holds the position of each text's first word and, last, the number of words.
    """
    found = RepeatedBlocks(words, first)
    at, period = _candidates(found)
    good = (period > 0) & (at + period < found.n)
    pairs = np.unique(at[good] * np.int64(found.n + 1) + period[good])
    at, period = pairs // (found.n + 1), pairs % (found.n + 1)
    start, end = found.stretch(at, period)
    good = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[good], end[good], period[good]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # a stretch that keeps a period keeps its multiples too
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = Texts.of(part.column("text")).words()
                start, end, period = find_runs(words, first, least)
                covered = np.zeros(len(words) + 1, np.int64)
                np.add.at(covered, start + period, 1)
                np.add.at(covered, end, -1)
                kept = np.cumsum(covered[:-1]) == 0
                texts = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    own = (text or "").encode().split()
                    keep = kept[first[i]:first[i + 1]]
                    if not keep.all():
                        own = [own[j] for j in np.flatnonzero(keep)]
                    texts.append(b" ".join(own).decode())
                owner = np.searchsorted(first, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)],
                    ["start", "length", "period"])
                offsets = np.searchsorted(start, first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(offsets), runs),
                     pa.array(texts, pa.string())], ["id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least: int = 12) -> DataFrame:
    """Per document its number of words, its runs, and its text with each run cut to one period.

    ``runs`` holds start (word number from 0), length and period of every run of at least
    ``least`` words, by start and period; ``least`` must be 12 or more. ``collapsed`` holds the
    words that no run contains after its first period, joined by one space.
    """
    if least < 3 * SHORTEST_BLOCK:
        raise ValueError(f"runs shorter than {3 * SHORTEST_BLOCK} words can't be searched")
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(
        _collapse(least), f"id BIGINT, n_words BIGINT, runs {RUNS}, collapsed STRING"
    ).withColumnRenamed("id", id_column)
