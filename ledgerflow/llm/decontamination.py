"""Finds passages of benchmark items in training documents, also edited ones.

Three-word sequences of the items that chance hardly produces serve as seeds. How likely chance
is follows from how often the words occur in the whole corpus, not from how often the sequence
does, so an item that leaked into very many documents keeps its seeds. Each item keeps its
least likely sequences in any case. Where a document has a seed, the item is aligned with the
text around it (Smith-Waterman over words). The share of the best possible score decides, or a
score that a long verbatim passage has, whatever the item's length. In both cases the words that
agree must be so rare together that chance would hardly write them once in the whole corpus; so
everyday phrases that a short item shares with ordinary sentences are no leak.

Items travel to the documents in blocks of bounded size; each block reads the corpus once.
Case and punctuation don't count. Null texts match nothing, and neither do items with fewer
than three words. A repeated item is reported for each of its rows. Ids are whole numbers;
columns other than the named ones are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import LOWER, SPACE, Texts, slices, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED_WORDS = 3
#: Seeds that chance makes more often than this per word of text are left out.
CHANCE = 1e-8
#: Chance writes a leak's words less than so many times in the whole corpus. In a small corpus,
#: that also makes a seed.
FEW = 0.01
#: Sequences that each item keeps as seeds, however likely they are.
LEAST_SEEDS = 4
#: Text of the items that one pass over the corpus takes.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's best possible alignment score from which a document counts.
LEAST_SCORE = 0.5
#: Words of a verbatim passage whose score counts in an item of any length.
LONG_PASSAGE = 30

PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _plain(column: pa.Array) -> Texts:
    texts = Texts.of(column)
    return Texts(PLAIN[texts.data], texts.bounds)


@dataclass
class Items:
    """Benchmark items as word hashes, with their seeds by hash."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    #: How unlikely each word is, and how unlikely a leak's words must be together.
    rarity: np.ndarray | None = None
    least_rarity: float = 0.0

    def choose_seeds(self, known: np.ndarray, counts: np.ndarray, total: int) -> None:
        """``known``: sorted word hashes of the items with their counts in the corpus."""
        share = (counts[np.searchsorted(known, self.words)] + 1) / (total + 1)
        self.rarity, self.least_rarity = -np.log(share), float(np.log((total + 1) / FEW))
        starts = self.first[self.seed_item] + self.seed_at
        chance = np.prod([share[starts + k] for k in range(SEED_WORDS)], axis=0)
        order = np.lexsort((chance, self.seed_item))
        counts = np.bincount(self.seed_item, minlength=len(self.ids))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = order[(rank < LEAST_SEEDS) | (chance[order] <= max(CHANCE, FEW / (total + 1)))]
        chosen = chosen[np.argsort(self.seeds[chosen], kind="stable")]
        self.seeds, self.seed_item, self.seed_at = (
            self.seeds[chosen], self.seed_item[chosen], self.seed_at[chosen])


def read_items(table: pa.Table) -> Items:
    column = table.column("text").combine_chunks()
    words, first = _plain(column).words()
    seeds, offsets = windows(words, first, SEED_WORDS)
    item = np.repeat(np.arange(len(first) - 1), np.diff(offsets))
    return Items(table.column("id").to_numpy(), words, first, seeds, item,
                 np.arange(len(seeds)) - offsets[item])


def by_chance(items: Items, item: int, passage: np.ndarray) -> bool:
    """Whether ordinary text could well have the words that the passage shares with the item."""
    own = slice(items.first[item], items.first[item + 1])
    words, at = np.unique(items.words[own], return_index=True)
    return items.rarity[own][at[np.isin(words, passage)]].sum() < items.least_rarity


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment: share of the item's own score, and its words in the text.

    One row per word of the item; a row's gaps in the text are settled by a running maximum.
    """
    width = len(text)
    steps = np.arange(width + 1) * -GAP
    above, best, where = np.zeros(width + 1, np.int64), 0, (0, 0)
    starts = np.arange(width + 1)
    for word in item:
        straight = above[:-1] + np.where(text == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row, origin = np.zeros(width + 1, np.int64), np.arange(width + 1)
        use = straight >= down
        reached = np.where(use, straight, down)
        positive = reached > 0
        row[1:][positive] = reached[positive]
        origin[1:][positive] = np.where(use, starts[:-1], starts[1:])[positive]
        level = row + steps
        leader = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == leader, np.arange(width + 1), 0))
        row, starts = leader - steps, origin[source]
        top = int(row.argmax())
        if row[top] > best:
            best, where = int(row[top]), (int(starts[top]), top)
        above = row
    return best / (MATCH * max(len(item), 1)), *where


def _seed_hits(items: Items, texts: Texts) -> tuple[np.ndarray, ...]:
    """Every meeting of a seed with the texts: text, item, and where the item would begin."""
    words, first = texts.words()
    grams, offsets = windows(words, first, SEED_WORDS)
    lo = np.searchsorted(items.seeds, grams, "left")
    hit = np.flatnonzero(items.seeds[np.minimum(lo, len(items.seeds) - 1)] == grams)
    lo = lo[hit]
    count = np.searchsorted(items.seeds, grams[hit], "right") - lo
    entry = np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())
    hit = np.repeat(hit, count)
    text = np.searchsorted(offsets, hit, "right") - 1
    begin = hit - offsets[text] - items.seed_at[entry]
    return words, first, text, items.seed_item[entry], begin


def leaks(items: Items, texts: Texts, least: float) -> list[tuple[int, int, float, int, int]]:
    """Text, item, score and word range of the best alignment that counts."""
    if not len(items.seeds):
        return []
    words, first, text, item, begin = _seed_hits(items, texts)
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    size = np.diff(items.first)[item]
    # hits of one item that are near each other share an alignment
    apart = np.ones(len(text), bool)
    apart[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
                 | (begin[1:] - begin[:-1] > size[1:] // 2))
    groups = np.flatnonzero(apart)
    found: dict[tuple[int, int], tuple] = {}
    for lo, hi in zip(groups, np.append(groups[1:], len(text))):
        t, i, slack = int(text[lo]), int(item[lo]), int(size[lo]) // 2
        start = max(0, int(begin[lo]) - slack)
        end = int(begin[hi - 1]) + int(size[lo]) + slack
        near = words[first[t] + start:min(first[t] + end, first[t + 1])]
        score, a, b = alignment(items.words[items.first[i]:items.first[i + 1]], near)
        long = round(score * MATCH * int(size[lo])) >= MATCH * LONG_PASSAGE
        if ((score >= least or long) and score > found.get((t, i), (0.0,))[0]
                and not by_chance(items, i, near[a:b])):
            found[t, i] = (score, start + a, start + b)
    return [(t, i, *rest) for (t, i), rest in found.items()]


def _word_counts(known: np.ndarray):
    """Occurrences of known words, and under null those of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, _ = _plain(part.column("text")).words()
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                counts += np.bincount(at[known[at] == words], minlength=len(known))
                total += len(words)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*some.tolist(), None], pa.int64()),
             pa.array([*counts[some].tolist(), total], pa.int64())], ["word", "times"])
    return run


def _leaks_of(items, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw = Texts.of(part.column("text"))
                texts = Texts(PLAIN[raw.data], raw.bounds)
                found = leaks(items.value, texts, least)
                if not found:
                    continue
                text, item, score, a, b = zip(*found)
                starts, ends, first = texts.runs(SPACE)
                spans = [(starts[first[t] + x], ends[first[t] + y - 1])
                         for t, x, y in zip(text, a, b)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)),
                     pa.array(items.value.ids[list(item)]), pa.array(score),
                     pa.array([raw.data[x:y].tobytes().decode(errors="replace")
                               for x, y in spans])],
                    ["id", "item_id", "score", "passage"])
    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``id_column, item_id, score, passage`` for every document and item in it."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text"))
    items = benchmark.where(F.col(item_text_column).isNotNull()).select(
        F.col(item_column).cast("bigint").alias("id"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        taken = read_items(rows.toArrow())
        if not len(taken.seeds):
            continue
        known = np.unique(taken.words)
        counted = (texts.mapInArrow(_word_counts(known), "word BIGINT, times BIGINT")
                   .groupBy("word").agg(F.sum("times").alias("times")).toArrow())
        word, times = (counted.column(c).to_pylist() for c in ("word", "times"))
        counts = np.zeros(len(known), np.int64)
        for at, n in zip(word, times):
            if at is not None:
                counts[at] = n
        taken.choose_seeds(known, counts, sum(n for at, n in zip(word, times) if at is None))
        parts.append(texts.mapInArrow(
            _leaks_of(spark.sparkContext.broadcast(taken), least_score),
            "id BIGINT, item_id BIGINT, score DOUBLE, passage STRING"))
    if not parts:
        parts = [spark.createDataFrame([], "id BIGINT, item_id BIGINT, score DOUBLE,"
                                           " passage STRING")]
    return reduce(DataFrame.union, parts).withColumnRenamed("id", id_column)
