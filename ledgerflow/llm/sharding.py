"""Places documents on shards by descending a weighted hash tree: region, rack, shard.

Every shard draws a number for the document, an exponential one whose rate is its weight. A rack
draws the smallest number of its shards and a region that of its racks, so each branch draws as its
whole weight says, and at each level the smallest draw wins. A shard's draw depends on the document,
its number and its weight alone. So when weights change, documents only move into shards that
gained and out of those that lost; everything else stays where it is.

Placement needs the id alone and no state. All of it is built-in SQL functions, so it runs in
the scan. Equal ids always meet on one shard; null ids count as one more value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region -> rack -> {shard number: weight}.
Topology = dict[str, dict[str, dict[int, float]]]

#: Ranges that the rows of one shard are numbered in, side by side.
NUMBERING_RANGES = 64


def even_topology(shards: int, racks: int = 2, shards_per_rack: int = 4) -> Topology:
    """Shards of weight 1, ``shards_per_rack`` to a rack and ``racks`` to a region."""
    tree: Topology = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region-{rack // racks}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's draw, with its number."""
    hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard-{shard}")), 11)
    drawn = -F.log((hashed + F.lit(1)) / F.lit(float(1 << 53))) / F.lit(float(weight))
    return F.struct(drawn.alias("draw"), F.lit(shard).alias("shard"))


def _winner(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Column, topology: Topology) -> Column:
    """The shard of a key. Branches without weight get nothing."""
    regions = []
    for racks in topology.values():
        drawn = [[_draw(key, s, w) for s, w in shards.items() if w > 0]
                 for shards in racks.values()]
        if any(drawn):
            regions.append(_winner([_winner(leaves) for leaves in drawn if leaves]))
    if not regions:
        raise ValueError("no shard has any weight")
    return _winner(regions)["shard"]


def numbered(rows: DataFrame, group: str, order: str, name: str = "slot") -> DataFrame:
    """Rows numbered from 0 without gaps in each group, in no single task per group.

    Each group is cut into ranges by hash; the ranges are numbered apart and then moved up
    by the size of those before them.
    """
    ranged = rows.withColumn("_range", F.expr(
        f"pmod(xxhash64({order}), {NUMBERING_RANGES})").cast("int"))
    sizes = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.withColumn("_before", F.sum("_size").over(
        Window.partitionBy(group).orderBy("_range")) - F.col("_size")).drop("_size")
    inner = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order))
    return (ranged.withColumn("_nth", inner).join(before, [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_nth") - 1)
            .drop("_range", "_nth", "_before"))


def assign_shards(documents: DataFrame, topology: Topology, id_column: str = "doc_id",
                  grown: Topology | None = None) -> DataFrame:
    """All columns with ``shard`` and, if a grown topology is given, ``grown_shard``.

    Columns that already have these names are replaced.
    """
    placed = documents.withColumn("shard", shard_of(F.col(id_column), topology))
    return placed if grown is None else placed.withColumn(
        "grown_shard", shard_of(F.col(id_column), grown))
