"""Runs equal those that a search over all periods finds."""

import random

import numpy as np
from invented import documents, no_documents, texts

from ledgerflow.llm.periodic_runs import collapse_runs, find_runs

__all__ = ["documents", "no_documents", "texts"]


def all_runs(words, least=12):
    """Every maximal stretch of every period, shortest periods first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def looping_texts(rng):
    """Short made-up texts over few words, many of them with nested or touching runs."""
    few = [rng.randint(0, rng.randint(1, 3)) for _ in range(rng.choice([0, 1, 13, 40, 90]))]
    unit = [0, 1, 2][:rng.randint(1, 3)] * rng.randint(1, 9) + [0] * rng.randint(0, 1)
    nested = [2] * rng.randint(0, 1) + unit * rng.randint(2, 5) + unit[:rng.randint(0, 4)]
    short, long = [0], [0, 1]
    for _ in range(rng.randint(2, 6)):
        short, long = long, long + short
    return [few, nested, long]


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(300):
        several = looping_texts(rng)
        first = np.concatenate([[0], np.cumsum([len(t) for t in several])])
        start, end, period = find_runs(np.array(sum(several, []), np.uint64), first, 12)
        expected = [(f + s, p, n) for f, t in zip(first, several) for s, p, n in all_runs(t)]
        assert list(zip(start, period, end - start)) == expected


def test_documents_keep_one_period_of_each_run(documents, texts):
    rows = collapse_runs(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = all_runs(words[:2_000])
        assert r.n_words == len(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        gone = {i for s, p, n in runs for i in range(s + p, s + n)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        assert r.collapsed == b" ".join(kept).decode()


def test_no_documents(no_documents):
    assert collapse_runs(no_documents).count() == 0
