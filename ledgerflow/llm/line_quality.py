"""Document quality from a conditional random field over lines.

Every line with a word is labelled good or bad. Its evidence is what the line and its two
neighbours look like (shares of character classes and of repeated words, length, whether it
repeats an earlier line), and neighbouring labels prefer to agree as far as the training texts do. A document's
score is the share of its text in good lines, each line counting with its marginal probability
and its length, calibrated on the labelled documents.

Labels belong to documents; in training each line takes its document's label. Null, empty and
wordless texts have no line and score as text without any good part. Ids may repeat and other
columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labelled import calibrated, labelled_sample
from ledgerflow.llm.text import BYTE_VALUES, SPACE, Texts, mix, slices, span_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents per class that a model is fitted on, at most about.
FIT_DOCUMENTS = 1_000
STEPS = 150
LEARNING_RATE = 0.05
RIDGE = 1e-3

#: Character classes whose share of a line is a feature.
CLASSES = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "symbol": [ord(c) for c in "#*$%&<>=+@^~\\/_{}[]"],
    "bar": [ord("|")],
    "exclamation": [ord("!")],
    "stop": [ord(c) for c in ".,;:?-'\"()"],
    "space": [0x20, *range(0x09, 0x0E)],
}
#: Edges between the levels of a share, and of a line's bytes.
SHARE_EDGES = np.array([0.0, 0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.5])
LENGTH_EDGES = np.array([5, 10, 20, 40, 80, 160, 400, 1500])
LEVELS = 1 + len(SHARE_EDGES)
FEATURES = len(CLASSES) + 3
#: The line before, the line itself and the line after; a missing neighbour is level 0 of all.
PLACES = 3


@dataclass
class Lines:
    """Feature levels and bytes of all lines, and each text's first line."""

    levels: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Lines:
        texts = Texts.of(column)
        starts, ends, first = texts.runs(np.arange(256) == 10)
        letters = np.concatenate([[0], np.cumsum(~SPACE[texts.data])])
        worded = letters[ends] > letters[starts]
        first = np.concatenate([[0], np.cumsum(worded)])[first]
        starts, ends = starts[worded], ends[worded]
        sizes = ends - starts
        levels = np.zeros((len(starts), FEATURES), np.int64)
        for k, members in enumerate(CLASSES.values()):
            is_member = np.zeros(256, bool)
            is_member[members] = True
            total = np.concatenate([[0], np.cumsum(is_member[texts.data], dtype=np.int32)])
            levels[:, k] = np.searchsorted(SHARE_EDGES, (total[ends] - total[starts]) / sizes)
        begin, end, _ = texts.runs(SPACE)
        words = span_hashes(BYTE_VALUES[texts.data], begin, end)
        again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[:len(words) + 1]
        lo, hi = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
        levels[:, -3] = np.searchsorted(SHARE_EDGES, (again[hi] - again[lo]) / (hi - lo))
        levels[:, -2] = np.searchsorted(LENGTH_EDGES, sizes)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        same = mix(span_hashes(BYTE_VALUES[texts.data], starts, ends) + text.astype(np.uint64))
        levels[:, -1] = 1
        levels[np.unique(same, return_index=True)[1], -1] = 0
        return cls(levels + LEVELS * np.arange(FEATURES), sizes, first)

    @classmethod
    def of_many(cls, texts: list[str], at_once: int = 100) -> Lines:
        """Lines of very many texts, a few texts at a time to save memory."""
        parts = [cls.of(pa.array(texts[i:i + at_once], pa.string()))
                 for i in range(0, len(texts), at_once)]
        counts = np.concatenate([np.diff(p.first) for p in parts])
        return cls(np.concatenate([p.levels for p in parts]),
                   np.concatenate([p.sizes for p in parts]),
                   np.concatenate([[0], np.cumsum(counts)]))

    def entries(self) -> np.ndarray:
        """For every line, the numbers of the weights that apply to it."""
        size = FEATURES * LEVELS
        before = np.full_like(self.levels, PLACES * size)
        after = before.copy()
        before[1:], after[:-1] = self.levels[:-1], self.levels[1:] + 2 * size
        begin = self.first[:-1][np.diff(self.first) > 0]
        end = self.first[1:][np.diff(self.first) > 0] - 1
        before[begin], after[end] = PLACES * size, PLACES * size
        return np.hstack([before, self.levels + size, after])


def marginals(evidence: np.ndarray, first: np.ndarray, links: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected counts of label pairs.

    ``evidence``: log-odds of good per line; ``links[a, b]``: weight of label b after a. The
    forward and backward passes walk all texts side by side, one line at a time.
    """
    n = len(evidence)
    own = np.exp(np.stack([-evidence, evidence], axis=1) / 2 - np.abs(evidence)[:, None] / 2)
    follow = np.exp(links - links.max())
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, (counts[0] if len(counts) else 0) + 1),
                             "right")
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    for t, k in enumerate(active):
        at = start[:k] + t
        step = own[at] if t == 0 else own[at] * (forward[at - 1] @ follow)
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = start[:active[t + 1]] + t
        step = (own[at + 1] * backward[at + 1]) @ follow.T
        backward[at] = step / step.sum(axis=1, keepdims=True)
    good = forward * backward
    good /= good.sum(axis=1, keepdims=True)
    inner = np.ones(n, bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] * follow * (own[at] * backward[at])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return good[:, 1], pair.sum(axis=0)


@dataclass
class LineQualityModel:
    """Weights per feature level and place, label links and the calibration of the good share."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, lines: Lines) -> np.ndarray:
        """Log-odds of the share of text in good lines."""
        good, _ = marginals(self.weights[lines.entries()].sum(axis=1), lines.first, self.links)
        some = np.flatnonzero(np.diff(lines.first) > 0)
        share = np.zeros(len(lines.first) - 1)
        if len(some):
            begin = lines.first[some]
            share[some] = (np.add.reduceat(good * lines.sizes, begin)
                           / np.add.reduceat(lines.sizes, begin))
        share = share.clip(0.01, 0.99)
        return np.log(share / (1 - share))

    def scores(self, column: pa.Array) -> np.ndarray:
        margins = self.margins(Lines.of(column))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_line_quality(texts: list[str], labels: np.ndarray) -> LineQualityModel:
    """Learns from whole texts labelled 1 (good) or 0.

    Without examples of both, every document gets the share of good ones, or 0.5 without any.
    """
    if len(set(labels.tolist())) < 2:
        odds = ((labels == 1).sum() + 1) / ((labels == 0).sum() + 1)
        return LineQualityModel(np.zeros(PLACES * FEATURES * LEVELS + 1), np.zeros((2, 2)), 0.0,
                                float(np.log(odds)))
    lines = Lines.of_many(texts)
    entries, counts = lines.entries(), np.diff(lines.first)
    target = np.repeat(labels, counts)
    # each class weighs the same, and so does each document's text within its class
    share = np.array([(labels == 0).sum(), (labels == 1).sum()]) / len(labels)
    inner = np.ones(len(target), bool)
    inner[lines.first[:-1][counts > 0]] = False
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (target[inner], target[inner]), 1)
    size = PLACES * FEATURES * LEVELS + 1
    weights, links = np.zeros(size), np.zeros((2, 2))
    moments = [np.zeros(size + 4), np.zeros(size + 4)]
    for step in range(1, STEPS + 1):
        good, expected = marginals(weights[entries].sum(axis=1), lines.first, links)
        miss = (target - good) / share[target] / 2
        slope = np.concatenate([
            np.bincount(entries.ravel(), np.repeat(miss, entries.shape[1]), size),
            (pairs - expected).ravel()]) / len(target)
        slope -= RIDGE * np.concatenate([weights, links.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = LEARNING_RATE * (moments[0] / (1 - 0.9 ** step)
                                / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8))
        weights, links = weights + move[:size], links + move[size:].reshape(2, 2)
    model = LineQualityModel(weights, links)
    model.slope, model.offset = calibrated(model.margins(lines), labels)
    return model


def line_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality",
                       per_class: int = FIT_DOCUMENTS, id_column: str = "doc_id",
                       text_column: str = "text") -> LineQualityModel:
    """A model fitted on a bounded sample of the labelled documents."""
    return fit_line_quality(*labelled_sample(documents, labels, label, per_class, id_column,
                                             text_column))


def score_quality(documents: DataFrame, model: LineQualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column, score`` per document; 0 to 1, higher is better."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(shared.value.scores(part.column("text")))],
                    ["id", "score"])

    return (documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text"))
            .mapInArrow(run, "id BIGINT, score DOUBLE").withColumnRenamed("id", id_column))
