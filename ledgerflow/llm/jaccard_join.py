"""Groups of documents whose word n-gram sets are similar, by a prefix-tree join.

Sets follow one global order, rarest n-gram first. Two sets of Jaccard similarity ``p`` or
more must meet within the first ``n - ceil(p * n) + 1`` n-grams of both, so:

1. Equal sets count as one from the start.
2. A document leaves as soon as too many of its n-grams occur nowhere else. This is read
   from a quarter of all n-grams, the same quarter everywhere, and drops most documents.
3. The rest are ordered by document frequency, and meeting prefixes put them into blocks.
4. Within a block the sets form a prefix tree (``prefix_tree``), which finds all links.
   Blocks too large for one task are cut into parts; members of other groups then visit
   the parts that their prefixes meet, a few per group first, until all groups have been
   compared. A part with many visitors receives them in several tasks.

No link is lost at any step, and no step lists the pairs of a group. Null and wordless texts
are linked with nothing. A text with fewer words than an n-gram has its whole word sequence
as its only n-gram. Columns other than the two named ones are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.prefix_tree import PrefixTree, connected, in_common_order
from ledgerflow.llm.text import (Texts, mix, signed, slices, slot_count, span_hashes, staged,
                                 windows)
from ledgerflow.operators.graph import bipartite_components
from ledgerflow.operators.joins import dimension

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Set elements that one task holds at a time.
PART_ELEMENTS = 1_000_000
#: Members that each group sends to the other parts of its block in the first exchange.
FIRST_VISITORS = 64

SUMMARY = "id BIGINT, n_shingles BIGINT, key_a BIGINT, key_b BIGINT, sample ARRAY<BIGINT>"


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Every text's sorted set of hashed ``words``-word n-grams, A-Z read as a-z."""
    hashes, first = Texts.of(column).lowered().words()
    grams, offsets = windows(hashes, first, words)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = dict(zip(short.tolist(), span_hashes(hashes, first[short], first[short + 1])))
    for i in range(len(counts)):
        yield (np.array([whole[i]], np.uint64) if i in whole
               else np.unique(grams[offsets[i]:offsets[i + 1]]))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        pa.array(ends), pa.array(signed(np.concatenate([*sets, np.zeros(0, np.uint64)]))))


def _summaries(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(ngram_sets(part.column("text"), words))
                keys = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets],
                                 np.uint64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(signed(k)) for k in keys),
                     _lists([s[:np.searchsorted(s, np.uint64(1 << 62))] for s in sets])],
                    ["id", "n_shingles", "key_a", "key_b", "sample"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _lists(list(ngram_sets(part.column("text"), words)))],
                    ["id", "grams"])
    return run


def _table_sets(table: pa.Table) -> list[np.ndarray]:
    grams = table.column("grams").combine_chunks()
    ends = grams.offsets.to_numpy()
    return np.split(grams.values.to_numpy()[:ends[-1]], ends[1:-1])


def _link_parts(percent: int):
    """Linked sets within every part of a block: ``id, leader``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("part", "ascending"), ("id", "ascending")])
        ids, sets = table.column("id").to_numpy(), _table_sets(table)
        keys = np.stack([table.column("block").to_numpy(), table.column("part").to_numpy()])
        cuts = [0, *(1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))), len(ids)]
        leaders = ids.copy()
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                tree = PrefixTree(in_common_order(sets[lo:hi]), [len(s) for s in sets[lo:hi]],
                                  percent)
                leaders[lo:hi] = ids[lo:hi][connected(tree)]
        return pa.table({"id": ids, "leader": leaders})
    return run


def _visit_parts(percent: int):
    """Links between visiting sets and the groups that live in a part: ``a, b``."""
    def run(table: pa.Table) -> pa.Table:
        paths, leaders = in_common_order(_table_sets(table)), table.column("leader").to_numpy()
        sizes = np.array([len(s) for s in _table_sets(table)])
        guest = table.column("visits").to_numpy(zero_copy_only=False).astype(bool)
        home = np.flatnonzero(~guest)
        links = set()
        if len(home):
            tree = PrefixTree([paths[i] for i in home], sizes[home], percent)
            for i in np.flatnonzero(guest):
                near = np.unique(leaders[home[tree.similar(paths[i], int(sizes[i]))]])
                links.update((int(leaders[i]), int(b)) for b in near if b != leaders[i])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the smallest leader that their leader is linked with."""
    both = links.select("a", F.col("b").alias("leader")).union(links.select("a", F.col("a")))
    merged, _ = bipartite_components(both, "a", "leader")
    return (members.join(merged.withColumnRenamed("label", "merged"), "leader", "left")
            .withColumn("leader", F.coalesce("merged", "leader")).drop("merged"))


def _join_parts(sets: DataFrame, prefix: DataFrame, members: DataFrame, percent: int,
                part_elements: int) -> DataFrame:
    """Merges the groups of blocks cut into parts; ``members``: id, n, block, part, leader.

    The largest group of a block stays at home. All others visit every part with a set that
    shares an n-gram of their ``prefix``, so all similar sets meet; sizes only decide how many
    members travel before the first merge.
    """
    holders = staged(prefix.join(members.select("id", "part"), "id").groupBy("gram")
                     .agg(F.sort_array(F.collect_set("part")).alias("parts"))
                     .where(F.size("parts") > 1), "similar-holders")
    reach = FIRST_VISITORS
    while True:
        members = staged(members, "similar-parts")
        groups = members.groupBy("block", "leader").agg(F.count(F.lit(1)).alias("size"))
        largest = groups.groupBy("block").agg(
            F.max_by("leader", F.struct("size", "leader")).alias("largest"))
        away = (members.join(largest, "block").where(F.col("leader") != F.col("largest"))
                .join(groups, ["block", "leader"]))
        order = Window.partitionBy("block", "leader").orderBy("id")
        away = away.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= reach)
        if away.isEmpty():
            return members
        complete = away.where(F.col("size") > reach).isEmpty()
        # n-grams of one passage have the same holders, which count once
        guests = (away.join(prefix, "id").join(holders, "gram")
                  .select("id", "n", "leader", "block", "part", "parts").distinct()
                  .withColumn("to", F.explode("parts")).where(F.col("to") != F.col("part"))
                  .select("id", "n", "leader", "block", F.col("to").alias("part")).distinct())
        guests = staged(guests, "similar-guests")
        tasks = guests.groupBy("block", "part").agg(
            F.expr(f"1 + sum(n) div {part_elements}").alias("tasks"))
        guests = guests.join(tasks, ["block", "part"]).select(
            "id", "leader", "block", "part", F.expr("pmod(xxhash64(id), tasks)").alias("task"),
            F.lit(True).alias("visits"))
        home = members.join(tasks, ["block", "part"]).select(
            "id", "leader", "block", "part", F.explode(F.expr("sequence(0L, tasks - 1)")).alias(
                "task"), F.lit(False).alias("visits"))
        links = (home.union(guests).join(sets, "id").groupBy("block", "part", "task")
                 .applyInArrow(_visit_parts(percent), "a BIGINT, b BIGINT").distinct())
        members = _relabelled(members, staged(links, "similar-links"))
        if complete:
            return members
        reach *= 16


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = 5, percent: int = 80,
                   part_elements: int = PART_ELEMENTS) -> DataFrame:
    """``id_column, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links of at least ``percent``
    similarity. Ids are whole numbers and don't repeat.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).alias("text"))
    found = staged(texts.mapInArrow(_summaries(words), SUMMARY), "similar-summaries")
    worded = found.where("n_shingles > 0")
    classes = worded.groupBy("key_a", "key_b").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))

    # An n-gram that only one set holds can't be shared, so it counts against the set.
    lonely = (worded.select("key_a", F.explode("sample").alias("gram"))
              .groupBy("gram").agg(F.min("key_a").alias("key_a"), F.max("key_a").alias("other"))
              .where(F.col("key_a") == F.col("other"))
              .groupBy("key_a").agg(F.count(F.lit(1)).alias("lonely")))
    hopeful = (classes.join(lonely, "key_a", "left")
               .where(100 * F.coalesce("lonely", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
               .select(F.col("first_id").alias("id")))
    hopeful = staged(hopeful, "similar-candidates")
    sets = staged(texts.join(dimension(hopeful), "id")
                  .mapInArrow(_full_sets(words), "id BIGINT, grams ARRAY<BIGINT>"), "similar-sets")

    grams = sets.select("id", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    spread = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    prefix = (grams.join(spread, "gram")
              .groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("shared"))
              # n-grams of this set alone come first in the order and take their places
              .withColumn("keep", F.size("shared") - F.expr(f"(n * {percent} + 99) div 100") + 1)
              .where("keep > 0")
              .select("id", F.explode(F.expr("slice(shared, 1, int(keep))")).alias("s"))
              .select("id", F.col("s.gram").alias("gram")))
    prefix = staged(prefix, "similar-prefixes")
    firsts = prefix.groupBy("gram").agg(F.min("id").alias("first_id"), F.max("id").alias("last"))
    meetings = (prefix.join(firsts.where("first_id < last"), "gram")
                .select("first_id", "id").distinct())
    blocks, _ = bipartite_components(meetings, "first_id", "id")

    members = sets.select("id", F.size("grams").alias("n")).join(
        blocks.withColumnRenamed("label", "block"), "id")
    weights = members.groupBy("block").agg(F.sum("n").alias("elements"))
    members = staged(members.join(weights, "block").select(
        "id", "block", "n", "elements",
        F.expr(f"pmod(xxhash64(id), 1 + elements div {part_elements})").alias("part")),
        "similar-members")
    elements = members.agg(F.sum("n")).first()[0] or 0
    bins = max(slot_count(spark) * 4, elements // part_elements)
    linked = (members.drop("n").join(sets, "id")
              .withColumn("bin", F.expr(f"if(elements > {part_elements}, xxhash64(block, part), "
                                        f"pmod(xxhash64(block), {bins}))"))
              .groupBy("bin").applyInArrow(_link_parts(percent), "id BIGINT, leader BIGINT"))
    linked = staged(linked, "similar-linked")
    cut = members.where(F.col("elements") > part_elements).select("id", "n", "block", "part")
    if not cut.isEmpty():
        merged = _join_parts(sets, prefix, cut.join(linked, "id"), percent,
                             part_elements).select("id", "leader")
        linked = linked.join(merged.withColumnRenamed("leader", "merged"), "id", "left").select(
            "id", F.coalesce("merged", "leader").alias("leader"))

    leaders = classes.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "key_a", "key_b", F.coalesce("leader", "first_id").alias("leader"))
    return (found.select("id", "n_shingles", "key_a", "key_b")
            .join(leaders, ["key_a", "key_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(F.col("id"))
                    .alias("component_id")))
