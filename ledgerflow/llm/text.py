"""Vectorised views of text columns inside Arrow tasks.

Words are runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``). All
functions work on the UTF-8 bytes of a few documents at a time, so their memory
follows the slice, not the partition. Missing texts count as empty.

Hashes are 64 bits wide: equal inputs always agree, and two different ones agree
with a chance of 2**-64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import fresh_work_dir

# Executors need no installed copy of the library: functions travel with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared work folder and read back from there."""
    path = fresh_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slot_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the sequence ``values[start:end]`` for every span, in one pass."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(inverse, len(values) + 1)[starts])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about ``max_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Texts:
    """Bytes of several texts: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        return cls(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0])

    def lowered(self) -> Texts:
        """A-Z as a-z; other letters stay."""
        return Texts(LOWER[self.data], self.bounds)

    def runs(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs between breaking bytes, and each text's first run."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.bounds), np.int64)
        out = breaks[self.data]
        before = np.empty(len(out), bool)
        before[0], before[1:] = True, out[:-1]
        before[self.bounds[:-1][self.bounds[:-1] < len(out)]] = True
        after = np.empty(len(out), bool)
        after[-1], after[:-1] = True, out[1:]
        after[self.bounds[1:][self.bounds[1:] > 0] - 1] = True
        starts = np.flatnonzero(before & ~out)
        return starts, np.flatnonzero(after & ~out) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every word, and the position of each text's first word."""
        starts, ends, first = self.runs(SPACE)
        return span_hashes(BYTE_VALUES[self.data], starts, ends), first


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows and each text's first one; none spans two texts."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    starts = np.repeat(first[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return span_hashes(words, starts, starts + size), offsets


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return values.astype(np.uint64, copy=False).view(np.int64)
