"""Toxicity scores from a support vector machine over gapped character subsequences.

Two words are alike when they share subsequences of four or five letters, also with one
letter skipped or put in between, so misspelt and padded insults stay close to the plain ones. Punctuation inside
a word is skipped and digits read as the letters they stand for. The kernel is approximated
from landmark words (Nyström), which makes the decision a sum over subsequences: scoring reads
one table entry per text position and pattern.

Labels belong to whole documents. Training starts from the words that set toxic documents apart
and alternates: fit the machine, then pick the most toxic words of every toxic document again.
A document scores as its most toxic word does; letters with blanks between them also count as
one word. Letters of all scripts count as they are, small and capital ones as the same. Insults
with one letter more or less are made up in training. Null, empty and wordless texts get the score of
a document without any suspicious word. Ids may repeat and other columns are ignored.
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
from ledgerflow.llm.text import SPACE, Texts, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents per class that a model is fitted on, at most about.
FIT_DOCUMENTS = 600
LANDMARKS = 256
HARD_NEGATIVES = 6_000
ROUNDS = 3
#: A toxic document's words from this share of its highest score on are examples of insults.
NEAR_BEST = 0.6
#: Weight of a subsequence that skips a letter.
GAP = 0.5

#: Letters with blanks between them that count as a word.
LEAST_SPELT = 3

#: Spellings with one letter more, and with one less, that stand beside each insult in training.
MISSPELT = 3
#: Misspelt insults in the calibration, for each toxic document.
MISSPELT_SHARE = 0.2

SKIPPED = 0xFFFF
TABLE_BITS = 21
TABLE_SIZE = 1 << TABLE_BITS


def _letter_numbers() -> np.ndarray:
    """Code point below 65536 -> letter number: 0 white space, 1-26 a-z, 27 other digits, else itself."""
    numbers = np.full(1 << 16, SKIPPED, np.uint16)
    for point in range(128, 1 << 16):
        char = chr(point)
        if char.isalpha():
            # the small letter stands for both
            numbers[point] = ord(char.lower()[0]) & 0xFFFF
        elif char.isspace():
            numbers[point] = 0
    numbers[np.flatnonzero(SPACE)] = 0
    numbers[97:123] = numbers[65:91] = np.arange(1, 27)
    numbers[48:58] = 27
    for digit, letter in zip("013457", "oieast"):
        numbers[ord(digit)] = ord(letter) - 96
    return numbers


LETTERS = _letter_numbers()


def letters(column: pa.Array) -> Texts:
    """Texts as letter numbers with white space around each text."""
    texts = ["\n" + t + "\n" if t else "\n\n" for t in column.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = LETTERS[points & 0xFFFF]
    keep = codes != SKIPPED
    return Texts(codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds])


def subsequences(codes: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """For each pattern, the subsequence that starts at every position, and its weight.

    Subsequences are numbered by a hash of their letters. White space may only be their first or
    last letter; 0 stands for no subsequence.
    """
    c = np.concatenate([codes, np.zeros(4, codes.dtype)]).astype(np.uint32)
    a, b, d, e, f = (c[k:len(codes) + k] for k in range(5))
    one, two, three = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
    last = np.uint32(32 - TABLE_BITS)

    def number(start: np.ndarray, *rest: np.ndarray) -> np.ndarray:
        for letter in rest:
            start = (start ^ start >> np.uint32(15)) * two + letter
        return (start ^ start >> np.uint32(13)) * three >> last | np.uint32(1)

    head = (a + np.uint32(1)) * one
    inner = (b > 0) & (d > 0)
    within = inner & (e > 0)
    return [(number(head, b, d, e) * inner, 1.0),
            (number(head, b, d, e, f) * within, 1.0),
            (number(head, d, e, f) * within, GAP),
            (number(head, b, e, f) * within, GAP),
            (number(head, b, d, f) * within, GAP)]


def misspelt(words: list[np.ndarray], others: np.ndarray, clean: set[bytes],
             random: np.random.Generator) -> list[np.ndarray]:
    """Each word with a random letter put inside, and without an inner one, some times each.

    Spellings that are ordinary words are left out.
    """
    out = []
    for word in words:
        if len(word) > 4:
            for at in random.integers(1, len(word), MISSPELT):
                out.append(np.insert(word, at, random.choice(others)))
            for at in random.integers(1, len(word) - 1, MISSPELT):
                out.append(np.delete(word, at))
    return [word for word in out if word.tobytes() not in clean]


BREAKS = np.arange(1 << 16) == 0


def spelt_as_texts(words: list[np.ndarray]) -> Texts:
    """One text of the given words."""
    gap = np.zeros(1, np.uint16)
    codes = np.concatenate([gap, *(part for word in words for part in (word, gap))])
    return Texts(codes.astype(np.uint16), np.array([0, len(codes)]))


def _lengths(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The norm of a word in the kernel's space, taking its subsequences as different."""
    size = (ends - starts).astype(np.float64)
    return np.sqrt(np.maximum(size - 1, 1) + (1 + 3 * GAP ** 2) * np.maximum(size - 2, 0))


def word_scores(texts: Texts, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decision value of every word, and each text's first word."""
    starts, ends, first = texts.runs(BREAKS)
    if not len(starts):
        return np.zeros(0), first
    value = np.zeros(len(texts.data), np.float32)
    for sequence, weight in subsequences(texts.data):
        value += np.float32(weight) * table[sequence]
    total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
    return (total[ends] - total[starts - 1]) / _lengths(starts, ends), first


def spelt_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Every run of one-letter words joined into one word, and the text that it stands in."""
    starts, ends, first = texts.runs(BREAKS)
    single = np.flatnonzero(ends - starts == 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[single]
    begins = np.ones(len(single), bool)
    begins[1:] = (np.diff(single) > 1) | (np.diff(text) > 0)
    run = np.cumsum(begins) - 1
    long = np.bincount(run, minlength=1)[run] >= LEAST_SPELT
    begins &= long
    codes = np.insert(texts.data[starts[single[long]]], np.flatnonzero(begins[long]), 0)
    codes = np.append(codes, np.uint16(0))
    return Texts(codes, np.array([0, len(codes)])), text[begins]


@dataclass
class ToxicityModel:
    """Weights per subsequence, and the calibration of a document's highest word score."""

    table: np.ndarray
    slope: float
    offset: float
    lowest: float

    def scores(self, column: pa.Array) -> np.ndarray:
        texts = letters(column)
        words, first = word_scores(texts, self.table)
        margins = most_per_text(words, first, self.lowest)
        spelt, text = spelt_words(texts)
        np.maximum.at(margins, text, word_scores(spelt, self.table)[0])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def most_per_text(values: np.ndarray, first: np.ndarray, lowest: float) -> np.ndarray:
    out = np.full(len(first) - 1, lowest)
    some = np.flatnonzero(np.diff(first) > 0)
    if len(some):
        out[some] = np.maximum(np.maximum.reduceat(values, first[some]), lowest)
    return out


class _Words:
    """The distinct words of the training texts with their subsequences."""

    def __init__(self, texts: Texts) -> None:
        starts, ends, first = texts.runs(BREAKS)
        raw = texts.data.tobytes()
        numbers: dict[bytes, int] = {}
        self.seen = np.fromiter((numbers.setdefault(raw[2 * a:2 * b], len(numbers))
                                 for a, b in zip(starts, ends)), np.int64, len(starts))
        self.first = first
        gap = b"\0\0"
        spelt = np.frombuffer(gap + gap.join(numbers) + gap, np.uint16)
        self.texts = Texts(spelt, np.array([0, len(spelt)]))
        self.starts, self.ends, _ = self.texts.runs(BREAKS)
        self.norms = _lengths(self.starts, self.ends)
        word = np.searchsorted(self.starts - 1, np.arange(len(spelt)), "right") - 1
        parts = []
        for sequence, weight in subsequences(spelt):
            at = np.flatnonzero(sequence)
            parts.append((word[at].astype(np.int32), sequence[at],
                          np.full(len(at), weight, np.float32)))
        owner, sequence, weight = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(owner, kind="stable")
        self.sequence, self.weight = sequence[order], weight[order]
        self.begin = np.searchsorted(owner[order], np.arange(len(numbers) + 1))

    def __len__(self) -> int:
        return len(self.norms)

    def entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, subsequence and normalised weight of the given words."""
        counts = self.begin[words + 1] - self.begin[words]
        ends = np.cumsum(counts)
        at = np.repeat(self.begin[words] - ends + counts, counts) + np.arange(counts.sum())
        row = np.repeat(np.arange(len(words)), counts)
        return row, self.sequence[at], self.weight[at] / self.norms[words][row]

    def spelling(self, word: int) -> np.ndarray:
        return self.texts.data[self.starts[word]:self.ends[word]]

    def profile(self, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subsequences of some words, and their weight in each of them."""
        row, sequence, weight = self.entries(landmarks)
        used, column = np.unique(sequence, return_inverse=True)
        dense = np.zeros((len(used), len(landmarks)))
        np.add.at(dense, (column, row), weight)
        return used, dense

    def kernel(self, words: np.ndarray, profile: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        used, dense = profile
        out = np.zeros((len(words), dense.shape[1]))
        for start in range(0, len(words), 500):
            row, sequence, weight = self.entries(words[start:start + 500])
            at = np.minimum(np.searchsorted(used, sequence), len(used) - 1)
            hit = used[at] == sequence
            np.add.at(out, start + row[hit], dense[at[hit]] * weight[hit, None])
        return out


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        wrong = y * (x @ weights) < 1
        scaled = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(scaled.T @ x[wrong] + np.eye(x.shape[1]), scaled.T @ y[wrong])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _boundary(margins: np.ndarray, labels: np.ndarray, least: float) -> float:
    """The margin from which a document is toxic: ``least``, or more if that errs less.

    Tolerance for misspelt insults must not make an ordinary word toxic that comes close to one.
    """
    known = np.unique(margins[margins > least])
    choices = np.concatenate([[least], (known[1:] + known[:-1]) / 2])
    clean, toxic = (np.sort(margins[labels == label]) for label in (0, 1))
    errors = (1 - np.searchsorted(clean, choices) / len(clean)
              + np.searchsorted(toxic, choices) / len(toxic))
    return float(choices[errors.argmin()])


def fit_toxicity(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Learns from whole texts labelled 1 (toxic) or 0.

    Without examples of both, every document gets the share of toxic ones, or 0.25 without any.
    """
    if len(set(labels.tolist())) < 2:
        odds = ((labels == 1).sum() + 0.5) / ((labels == 0).sum() + 1.5)
        return ToxicityModel(np.zeros(TABLE_SIZE, np.float32), 0.0, float(np.log(odds)), 0.0)
    coded = letters(pa.array(texts, pa.string()))
    words = _Words(coded)
    text = np.repeat(np.arange(len(labels)), np.diff(words.first))
    toxic = labels[text] == 1
    clean = np.unique(words.seen[~toxic])

    # how many documents of each class have a subsequence
    pairs = np.unique(np.stack([text, words.seen]), axis=1)
    seen_in = [np.zeros(TABLE_SIZE), np.zeros(TABLE_SIZE)]
    for label in (0, 1):
        counts = np.bincount(pairs[1][labels[pairs[0]] == label], minlength=len(words))
        np.add.at(seen_in[label], words.sequence,
                  np.repeat(counts, np.diff(words.begin)).astype(float))
    ratio = (labels == 0).sum() / (labels == 1).sum()
    table = np.log((seen_in[1] * ratio + 2) / (seen_in[0] + 2)).clip(0).astype(np.float32)
    random = np.random.default_rng(seed)
    ordinary = {words.spelling(w).tobytes() for w in clean}
    used_letters = np.unique(coded.data[coded.data > 0])
    bias = 0.0
    for _ in range(ROUNDS):
        scores, _ = word_scores(words.texts, table)
        found = scores[words.seen]
        best = most_per_text(found, words.first, -np.inf)
        picked = np.flatnonzero(toxic & (found >= np.where(best > 0, NEAR_BEST, 1)[text]
                                         * best[text]))
        positive, times = np.unique(words.seen[picked], return_counts=True)
        innocent = ~np.isin(positive, clean)
        if innocent.any():
            positive, times = positive[innocent], times[innocent]
        hard = clean[np.argsort(-scores[clean], kind="stable")[:HARD_NEGATIVES // 2]]
        negative = np.union1d(hard, random.choice(clean, min(len(clean), HARD_NEGATIVES // 2),
                                                  replace=False))
        landmarks = np.concatenate([positive[np.argsort(-times, kind="stable")[:LANDMARKS // 2]],
                                    hard[:LANDMARKS // 2]])
        profile = words.profile(landmarks)
        values, vectors = np.linalg.eigh(words.kernel(landmarks, profile))
        strong = values > 1e-3 * values[-1]
        to_space = vectors[:, strong] / np.sqrt(values[strong])
        wrong = spelt_as_texts(misspelt([words.spelling(w) for w in positive],
                                         used_letters, ordinary, random))
        varied = _Words(wrong)
        both = np.concatenate([positive, negative])
        x = np.concatenate([words.kernel(both, profile),
                            varied.kernel(np.arange(len(varied)), profile)])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative)), np.ones(len(varied))])
        cost = np.concatenate([times * len(negative) / times.sum(), np.ones(len(negative)),
                               np.full(len(varied), len(negative) / max(len(varied), 1))])
        weights = _support_vector_machine(x @ to_space, y, cost)
        row, sequence, weight = words.entries(landmarks)
        exact = np.zeros(TABLE_SIZE)
        np.add.at(exact, sequence, weight * (to_space @ weights[:-1])[row])
        table, bias = exact.astype(np.float32), weights[-1]
    scores, _ = word_scores(words.texts, table)
    lowest = float(np.median(scores[clean]))
    margins = most_per_text(scores[words.seen], words.first, lowest)
    # misspelt insults count in the calibration as the plain ones in toxic documents do
    wrong, _ = word_scores(varied.texts, table)
    count = min(len(wrong), int((labels == 1).sum() * MISSPELT_SHARE))
    wrong = random.choice(wrong, count, replace=False)
    slope, offset = calibrated(np.concatenate([margins, wrong]) + bias,
                               np.concatenate([labels, np.ones(len(wrong), labels.dtype)]))
    offset = -slope * _boundary(margins + bias, labels, -offset / slope)
    return ToxicityModel(table, slope, offset + slope * bias, lowest)


def toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_class: int = FIT_DOCUMENTS, id_column: str = "doc_id",
                   text_column: str = "text") -> ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents."""
    return fit_toxicity(*labelled_sample(documents, labels, label, per_class, id_column,
                                         text_column))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``id_column, score`` per document; 0 to 1, higher is more toxic."""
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


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float,
                  text_column: str = "text") -> DataFrame:
    """The documents that score below ``least``, with all their columns, in one pass."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = documents.columns
    numbered = documents.toDF(*(f"c{i}" for i in range(len(columns))))
    text = f"c{columns.index(text_column)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(shared.value.scores(part.column(text)) < least))

    return numbered.mapInArrow(run, numbered.schema).toDF(*columns)
