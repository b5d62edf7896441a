"""Removal of long passages that an earlier document already has.

A passage counts from ``span`` consecutive words on. Documents are not compared with the
whole corpus; their windows go to shards by content:

1. Every window of ``span`` words is filed under its smallest ten-word sequence, its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs.
   Windows with one anchor make a stretch; long stretches are cut.
2. Only stretches whose anchor occurs in two different texts travel to a shard, by anchor.
   Exact copies are settled by the text's hash alone.
3. Each shard builds an FM-index of its stretches and searches every window in it. A window
   that occurs in a smaller document is covered.
4. An anchor with very many words is dealt over several shards, so no shard grows with one
   repetitive text or one common passage. What each of them holds first is then compared
   across these shards by the window's hash.

Null texts have no words. Windows are judged on the input, not on what is left, and each
covered word goes. Ids are whole numbers and don't repeat; columns other than the two named
ones are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.fm_index import FMIndex
from ledgerflow.llm.text import (BYTE_VALUES, SPACE, Texts, signed, slices, slot_count,
                                 span_hashes, staged, windows)
from ledgerflow.operators.joins import dimension

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_WORDS = 10
#: Backward steps of a search; the span is cut into so many symbols.
STEPS = 5
#: Words that a shard takes in all, about; one anchor fills a quarter of them at most.
SHARD_WORDS = 1_000_000
#: Bytes that stand for a longer word when it travels: the hexadecimal digits of its hash.
DIGITS = 16
HEXADECIMAL = np.frombuffer(b"0123456789abcdef", np.uint8)
SPACE_BYTE = np.uint8(0x20)

STRETCH = "STRUCT<anchor: BIGINT, start: INT, words: INT>"
OUTLINE = f"id BIGINT, n_words BIGINT, key BIGINT, stretches ARRAY<{STRETCH}>"
STRETCH_ARROW = pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("words", pa.int32())])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:])


def stretches(words: np.ndarray, first: np.ndarray, span: int, most: int = SHARD_WORDS // 100
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to ``most`` windows with one anchor: text, anchor, first word, words."""
    n = len(words) - span + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    starts = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = _sliding_min(span_hashes(words, starts, starts + ANCHOR_WORDS),
                           span - ANCHOR_WORDS + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    fits = np.flatnonzero(text[:n] == text[span - 1:])
    if not len(fits):
        return fits, anchors[fits], fits, fits
    anchors, text = anchors[fits], text[fits]
    new = np.flatnonzero(np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
        | ((fits - first[text]) % most == 0))
    lengths = np.diff(np.append(new, len(fits))) + span - 1
    return text[new], anchors[new], fits[new] - first[text[new]], lengths


def _outlines(span: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = Texts.of(part.column("text")).words()
                text, anchors, starts, lengths = stretches(words, first, span, most)
                cuts = np.searchsorted(text, np.arange(len(first))).astype(np.int32)
                items = pa.StructArray.from_arrays(
                    [pa.array(signed(anchors)), pa.array(starts.astype(np.int32)),
                     pa.array(lengths.astype(np.int32))], fields=list(STRETCH_ARROW))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(first).astype(np.int64)),
                     pa.array(signed(span_hashes(words, first[:-1], first[1:]))),
                     pa.ListArray.from_arrays(pa.array(cuts), items)],
                    ["id", "n_words", "key", "stretches"])
    return run


def _short_words(texts: Texts) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts with short words and one blank between them.

    Returns the bytes, where each word starts in them (and where the last one ends), and each
    text's first word. A word of over ``DIGITS`` bytes becomes the digits of its hash, so it
    doesn't travel in full with every stretch around it.
    """
    starts, ends, first = texts.runs(SPACE)
    data = np.append(texts.data, SPACE_BYTE)
    long = np.flatnonzero(ends - starts > DIGITS)
    if len(long):
        hashes = span_hashes(BYTE_VALUES[texts.data], starts[long], ends[long])
        shifts = np.arange(4 * DIGITS - 4, -1, -4, dtype=np.uint64)
        data[starts[long][:, None] + np.arange(DIGITS)] = HEXADECIMAL[
            (hashes[:, None] >> shifts & np.uint64(15)).astype(np.int64)]
        ends = np.minimum(ends, starts + DIGITS)
    parted = np.ones(len(starts), bool)  # no blank follows a text's last word
    parted[first[1:][first[1:] > first[:-1]] - 1] = False
    data[ends[parted]] = SPACE_BYTE
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends + parted] -= 1
    kept = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    return kept.tobytes(), np.append(0, np.cumsum(ends - starts + parted)), first


def _stretch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the chosen stretches, one row each."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, at, first = _short_words(Texts.of(part.column("text")))
            chosen = part.column("chosen")
            items = chosen.flatten()
            owner = np.repeat(np.arange(part.num_rows), np.diff(chosen.offsets.to_numpy()))
            start = items.field("start").to_numpy() + first[owner]
            end = start + items.field("words").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)),
                 items.field("start"), items.field("shard"), items.field("parts"),
                 pa.array([data[a:b].decode() for a, b in zip(at[start].tolist(), at[end].tolist())],
                          pa.string())],
                ["id", "start", "shard", "parts", "passage"])


def _search_shard(span: int):
    """Covered stretches of words (``window`` null), and first windows of divided anchors."""
    step = span // STEPS

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        words, first = Texts.of(table.column("passage").combine_chunks()).words()
        owners, begin = table.column("id").to_numpy(), table.column("start").to_numpy()
        divided = table.column("parts").to_numpy() > 1
        symbols, ends = windows(words, first, step)
        text = np.repeat(np.arange(len(owners)), np.diff(ends))
        index = FMIndex(symbols, ends[1:][text], owners[text], step, STEPS)
        whole = np.flatnonzero(np.arange(len(text)) + span - step < ends[1:][text])
        patterns = whole[:, None] + np.arange(0, span, step)
        earliest = index.first_owner(symbols[patterns])
        text = text[whole]
        at = whole - ends[text] + begin[text]
        covered = earliest < owners[text]
        # windows that start at neighbouring words and are covered make one stretch
        c_text, c_at = text[covered], at[covered]
        new = np.flatnonzero(np.concatenate(
            [[True], (c_at[1:] != c_at[:-1] + 1) | (c_text[1:] != c_text[:-1])])[:len(c_at)])
        sizes = np.diff(np.append(new, len(c_at))) + span - 1
        rest = np.flatnonzero(~covered & divided[text])
        starts = whole[rest] - ends[text[rest]] + first[text[rest]]
        none = pa.nulls(len(new), pa.int64())
        return pa.table({
            "id": np.concatenate([owners[c_text[new]], owners[text[rest]]]),
            "start": np.concatenate([c_at[new], at[rest]]).astype(np.int32),
            "words": np.concatenate([sizes, np.full(len(rest), span)]).astype(np.int32),
            "window": pa.chunked_array(
                [none, pa.array(signed(span_hashes(words, starts, starts + span)))])})
    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts, counts, removed = [], [], []
            for text, copy, covered in zip(part.column("text").to_pylist(),
                                           part.column("copy").to_pylist(),
                                           part.column("covered").to_pylist()):
                words = (text or "").encode().split()
                gone = np.full(len(words), bool(copy))
                for span in covered or ():
                    gone[span["start"]:span["start"] + span["words"]] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone)]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", span: int = 50,
                             shard_words: int = SHARD_WORDS) -> DataFrame:
    """``id_column, n_words, n_removed, kept``: what is left of each text, joined by blanks."""
    if span % STEPS or span < 2 * ANCHOR_WORDS:
        raise ValueError(f"span must be a multiple of {STEPS}, {2 * ANCHOR_WORDS} at least")
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text"))
    outlines = staged(texts.mapInArrow(_outlines(span, max(1, shard_words // 100)), OUTLINE),
                      "passage-outlines")
    long = outlines.where(F.col("n_words") >= span)
    originals = staged(long.groupBy("key", "n_words")
                       .agg(F.min("id").alias("original"), F.max("id").alias("last"))
                       .where("original < last").drop("last"), "passage-originals")
    copies = staged(long.select("id", "key", "n_words")
                    .join(dimension(originals), ["key", "n_words"])
                    .where("id != original").select("id"), "passage-copies")

    found = (long.join(dimension(copies), "id", "left_anti")
             .select("id", "key", F.inline("stretches")))
    anchors = (found.groupBy("anchor")
               .agg(F.min("key").alias("low"), F.max("key").alias("high"),
                    F.sum("words").alias("total"))
               .where("low < high")
               .select("anchor", "total",
                       F.expr(f"int(1 + 4 * total div {shard_words})").alias("parts")))
    anchors = staged(anchors, "passage-anchors")
    total = anchors.agg(F.sum("total")).first()[0] or 0
    shards = max(4 * slot_count(spark), total // shard_words)
    chosen = (found.join(anchors, "anchor")
              .withColumn("shard", F.expr(f"if(parts > 1, xxhash64(anchor, pmod(hash(id, start), parts)),"
                                          f" pmod(xxhash64(anchor), {shards}))"))
              .groupBy("id").agg(F.collect_list(F.struct("start", "words", "shard", "parts"))
                                 .alias("chosen")))
    searched = staged(
        texts.join(dimension(chosen), "id")
        .mapInArrow(_stretch_texts, "id BIGINT, start INT, shard BIGINT, parts INT,"
                                    " passage STRING")
        .groupBy("shard")
        .applyInArrow(_search_shard(span), "id BIGINT, start INT, words INT, window BIGINT"),
        "passage-matches")
    first = searched.where("window is not null")
    earlier = first.groupBy("window").agg(F.min("id").alias("smallest"),
                                          F.max("id").alias("largest")).where("smallest < largest")
    later = (first.join(earlier, "window").where("id > smallest").select("id", "start", "words"))
    covered = (searched.where("window is null").select("id", "start", "words").union(later)
               .groupBy("id").agg(F.collect_set(F.struct("start", "words")).alias("covered")))
    notes = (copies.select("id", F.lit(True).alias("copy"), F.lit(None).cast(
        "array<struct<start:int,words:int>>").alias("covered"))
        .union(covered.select("id", F.lit(False), "covered")))
    notes = staged(notes, "passage-notes")
    return (texts.join(dimension(notes), "id", "left")
            .select("id", "text", "copy", "covered")
            .mapInArrow(_kept, "id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING")
            .withColumnRenamed("id", id_column))
