"""Packing keeps every token in its place; shards follow their weights."""

import os
from array import array
from collections import Counter, defaultdict

from tokenizers import Tokenizer
from invented import documents, no_documents, texts

from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.sharding import assign_shards, even_topology, numbered, shard_of

__all__ = ["documents", "no_documents", "texts"]


def test_packing_round_trip(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # made-up texts that spell out a special token
    marked = {900: "one <|endoftext|>two", 901: "<|endoftext|><|endoftext|>  \n", 902: "<|endof text|>"}
    texts = texts | marked
    documents = documents.select("doc_id", "text").union(
        spark.createDataFrame(list(marked.items()), "doc_id BIGINT, text STRING"))
    rows = pack_documents(documents, path, length=256, windows=3).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, array("I", bytes(r.ids)).tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 > 0
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        whole = [x for _, ids, _ in sorted(pieces[i]) for x in ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for *_, total in pieces[i]} == {len(whole)}
    used = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        used += end
    assert used > 0.95 * 256 * len(sequences)


def test_packing_nothing(no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(no_documents, path).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(3_000).withColumnRenamed("id", "doc_id")
    placed = ids.select(*[shard_of(ids.doc_id, even_topology(n)).alias(f"n{n}")
                          for n in range(1, 41)]).collect()
    for n in range(1, 40):
        assert all(r[n] in (r[n - 1], n) for r in placed)
        assert {r[n] for r in placed} == set(range(n + 1))
    sizes = Counter(r[23] for r in placed)
    assert max(sizes.values()) < 1.5 * min(sizes.values())


def test_changed_weight_moves_rows_only_into_its_region(spark):
    heavier = even_topology(16)
    heavier["region-1"]["rack-2"][9] = 3.0
    ids = spark.range(5_000).withColumnRenamed("id", "doc_id")
    placed = assign_shards(ids, even_topology(16), grown=heavier).collect()
    moved = [r for r in placed if r.shard != r.grown_shard]
    assert moved and all(8 <= r.grown_shard < 16 for r in moved)
    assert sum(r.grown_shard == 9 for r in moved) > len(moved) / 2


def test_slots_have_no_gaps(documents):
    placed = numbered(assign_shards(documents.drop("shard"), even_topology(3)), "shard", "doc_id")
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == documents.count()
