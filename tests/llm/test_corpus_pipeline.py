"""Each stage of the corpus pipeline decides as planted documents need, and keeps the rest."""

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(rng, count):
    return " ".join("".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 9)))
                    for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean, toxic, copied, leaked, and with a phone number; null and empty."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(rng, 60) for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] += " what a grubwort! " + prose(rng, 5)
    item = prose(rng, 20)
    texts |= {400: texts[1], 401: texts[1] + " end", 402: f"{prose(rng, 30)} {item}", 403: None,
              404: "", 405: f"call +1 (826) 555-4081 {prose(rng, 40)}"}
    frames = {
        "documents": ([(i, t, "en", "s", 1) for i, t in texts.items()], SCHEMA),
        "labels": ([(i, 1, int(i in toxic)) for i in range(300)],
                   "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": ([(1, item)], "item_id BIGINT, text STRING")}
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, toxic


def test_every_stage_decides_right(spark, tables):
    folder, texts, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, set(texts)
    gone = {"toxicity": toxic, "near copies": {400, 401}, "benchmark decontamination": {402}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        left -= gone.get(name, set())
        found = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns and found.keys() == left, name
    changed = {i for i, t in found.items() if t != texts[i]}
    assert changed == {405} and "555-4081" not in found[405]
    packed = corpus_pipeline.run(spark, folder).collect()
    lengths = defaultdict(int)
    for r in packed:
        lengths[r.doc_id] += r.length
    assert lengths.keys() == left
    assert all(r.doc_tokens == lengths[r.doc_id] for r in packed)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id BIGINT, quality INT, toxic INT"),
                         ("benchmark", "item_id BIGINT, text STRING")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
