"""The columns of the text jobs against plain Python over the same tables, and empty tables."""

import json
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from struct import pack
from zlib import crc32

import pytest
from invented import texts
from test_duplicates import passages_by_windows
from tokenizers import Tokenizer

from ledgerflow.llm import queries

__all__ = ["texts"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
JOBS = [queries.benchmark_leaks, queries.packed_sequences, queries.licence_notices,
        queries.similar_documents, queries.document_shards, queries.document_quality,
        queries.document_toxicity, queries.pseudonymised_documents, queries.unique_passages,
        queries.rule_verdicts, queries.archived_pages, queries.whitened_embeddings]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """The made-up documents and labels as tables: odd ids count as good and clean."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = {"documents": [(i, t, "en", "s", 1) for i, t in texts.items()],
            "labels": [(i, i % 2, 1 - i % 2) for i in texts]}
    for name, found in rows.items():
        spark.createDataFrame(found, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_pieces_hold_every_id_once(spark, folder, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}")
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
           for i, t in texts.items()}
    pieces, ends = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.length == len(own) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == crc32(pack(f"<{len(own)}I", *own))
        pieces[r.doc_id].append((r.start, r.start + r.length))
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    for lined, whole in ((pieces, ids), (ends, None)):
        for key, spans in lined.items():
            spans.sort()
            assert [0, *(b for _, b in spans)][:-1] == [a for a, _ in spans]
            assert spans[-1][1] == len(whole[key]) if whole else spans[-1][1] <= 2048
    assert pieces.keys() == ids.keys()


def test_shards_number_their_rows(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    slots = defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, crc32(text), "key")
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        slots[r.shard].add(r.slot)
    assert len(rows) == len(texts) == sum(map(len, slots.values()))
    assert all(held == set(range(len(held))) for held in slots.values())


@pytest.mark.parametrize("job, least", [(queries.document_quality, 0.3),
                                        (queries.document_toxicity, 0.5)])
def test_verdicts_follow_scores(spark, folder, texts, job, least):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


def test_kept_words_have_their_digest(spark, folder, texts):
    found = {r[0]: tuple(r[1:]) for r in queries.unique_passages(spark, folder).collect()}
    assert found == {i: (n, gone, sha256(kept.encode()).hexdigest())
                     for i, (n, gone, kept) in passages_by_windows(texts, 50).items()}


def test_fixed_limits_use_plain_counts(spark, folder, texts):
    rows = queries.rule_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        fives = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(fives)
        repeated = {k + j for k, five in enumerate(fives) if times[five] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), r.doc_id
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert r.base_failed == failed and not (failed and r.kept)


def test_runs_have_their_digests(spark):
    # Made up: "a b c" runs from word 1 to 14, "x" from word 15 to 28.
    text = " ".join(["s", *"abc" * 4, "a", "b", *"x" * 14, "e"])
    found = queries.run_digests(spark.createDataFrame([(1, text), (2, None)],
                                                      "doc_id BIGINT, text STRING")).collect()
    digests = [sha256(x.encode()).hexdigest() for x in ("1,14,3\n15,14,1\n", "s a b c x e", "")]
    assert {tuple(r) for r in found} == {
        (1, 2, 1, 14, 3, 4666, digests[0], digests[1]),
        (2, 0, None, None, None, None, digests[2], digests[2])}


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {job.__name__: job(spark, str(tmp_path)).count() for job in JOBS}
    assert not any(counts.values()), json.dumps(counts)
