"""The similarity join and passage removal against brute force."""

import re
from itertools import combinations
from uuid import uuid4

import numpy as np
import pytest
from invented import documents, invented_words, no_documents, texts

from ledgerflow.llm import jaccard_join, substring_dedup
from ledgerflow.llm.jaccard_join import similar_groups
from ledgerflow.llm.prefix_tree import PrefixTree, in_common_order
from ledgerflow.llm.substring_dedup import remove_repeated_passages

__all__ = ["documents", "no_documents", "texts"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def groups_by_pairs(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = WORD.findall((text or "").translate(LOWER))
        sets[i] = ({tuple(w[k:k + words]) for k in range(len(w) - words + 1)}
                   if len(w) >= words else {tuple(w)} if w else set())
    leader = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    low = min(leader[a], leader[b])
                    changed |= leader[a] != low or leader[b] != low
                    leader[a] = leader[b] = low
    return {i: (len(sets[i]), leader[i]) for i in sets}


@pytest.mark.parametrize("words, percent, part_elements",
                         [(4, 85, 1_000_000), (5, 80, 1_000_000), (4, 98, 600)])
def test_similar_groups_match_all_pairs(documents, texts, words, percent, part_elements):
    found = similar_groups(documents, words=words, percent=percent, part_elements=part_elements)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == groups_by_pairs(texts, words, percent)


@pytest.mark.parametrize("pairs", [[(i, (i + 1) % 200) for i in range(200)],
                                   list(combinations(range(20), 2))])
def test_no_task_receives_a_whole_block(spark, tmp_path, monkeypatch, pairs):
    """Documents chained by shared paragraphs, in one block but hardly any of them similar."""
    texts = {i: " ".join(invented_words(a, 40) + invented_words(b, 40))
             for i, (a, b) in enumerate(pairs)}
    texts[len(pairs)] = texts[0] + " more"
    visit = jaccard_join._visit_parts

    def watched(percent):
        run = visit(percent)

        def noting(table):
            (tmp_path / uuid4().hex).write_text(str(table.num_rows))
            return run(table)
        return noting

    monkeypatch.setattr(jaccard_join, "_visit_parts", watched)
    found = similar_groups(spark.createDataFrame(list(texts.items()), "doc_id INT, text STRING"),
                           part_elements=1_000)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == groups_by_pairs(texts, 5, 80)
    received = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert received and max(received) < len(texts) / 2


def test_similar_groups_of_nothing(no_documents):
    assert similar_groups(no_documents).count() == 0


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 35))).astype(np.int64)
            for _ in range(150)]
    paths, sizes = in_common_order(sets), [len(s) for s in sets]
    tree = PrefixTree(paths, sizes, 60)
    gone = {3, 50, 51}
    for i in gone:
        tree.remove(i)
    for i, own in enumerate(sets):
        expected = {j for j, other in enumerate(sets) if j not in gone and
                    100 * len(np.intersect1d(own, other)) >= 60 * len(np.union1d(own, other))}
        assert set(tree.similar(paths[i], sizes[i]).tolist()) == expected


def passages_by_windows(texts: dict, span: int) -> dict:
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    first: dict = {}
    for i, w in words.items():
        for k in range(len(w) - span + 1):
            first.setdefault(tuple(w[k:k + span]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - span + 1):
            if first[tuple(w[k:k + span])] < i:
                gone.update(range(k, k + span))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("span, shard_words", [(50, 1_000_000), (50, 800), (20, 1_000_000)])
def test_repeated_passages_match_all_windows(documents, texts, span, shard_words):
    found = remove_repeated_passages(documents, span=span, shard_words=shard_words)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == passages_by_windows(texts, span)


def test_repetitive_texts_fill_no_task(spark, tmp_path, monkeypatch):
    """Long texts of one word or one phrase have a single anchor, yet many tasks share them."""
    phrase, long_word = invented_words(8, 7), "x" * 40
    texts = {1: "again " * 9_000, 2: "again " * 12_000 + "end", 3: " ".join(phrase * 1_500),
             4: " ".join(["start"] + phrase * 1_000), 5: f"{long_word}a again " * 3_000,
             6: f"{long_word}b again " * 3_000, 7: f"\n{long_word}a \t again " * 2_000}
    search = substring_dedup._search_shard

    def watched(span):
        run = search(span)

        def noting(table):
            words = sum(len(passage.split()) for passage in table.column("passage").to_pylist())
            (tmp_path / uuid4().hex).write_text(str(words))
            return run(table)
        return noting

    monkeypatch.setattr(substring_dedup, "_search_shard", watched)
    found = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id INT, text STRING"),
                                     shard_words=20_000)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == passages_by_windows(texts, 50)
    received = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert sum(received) > 40_000 and max(received) < 20_000


def test_repeated_passages_of_nothing(no_documents):
    assert remove_repeated_passages(no_documents).count() == 0
