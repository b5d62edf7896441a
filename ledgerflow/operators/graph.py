"""Connected components of a bipartite key graph, by iterative minimum-label propagation.

Nodes are the values of two key columns (for partners: codes and names); each
row holding both links them. Every right-side node (a code) starts labelled by
itself; each round a left node (a name) takes the smallest label of its right
neighbours and each right node the smallest label among its own and its left
neighbours'. Labels are codes of the same component, so each round also
lets a code take its label's own label (pointer jumping), which shortens long
chains geometrically. Labels only decrease, so the loop always ends, when a
round changes nothing. Each round is a few distributed aggregates and joins
over the distinct edges and labels, and the labels are checkpointed to the
shared checkpoint folder every round so the plan and lineage stay short and
a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def bipartite_components(edges: DataFrame, left: str, right: str,
                         max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Component labels: ``(right, label)`` and ``(left, label)``.

    ``label`` is the smallest right-side value (binary string order) in the
    node's component. ``edges`` holds one row per link; NULLs are ignored.
    """
    work_dir(edges.sparkSession)
    links = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(left, right).distinct().checkpoint())
    labels = links.select(right).distinct().withColumn("label", F.col(right)).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        left_labels = (links.join(labels, right)
                       .groupBy(left).agg(F.min("label").alias("label")))
        offered = (links.join(left_labels, left)
                   .groupBy(right).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offered, right, "left")
                   .select(right, F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = (stepped.alias("s")
                  .join(stepped.alias("p"), F.col("s.label") == F.col(f"p.{right}"), "left")
                  .select(F.col(f"s.{right}").alias(right),
                          F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label")))
                          .alias("label"))
                  .checkpoint())
        changed = (jumped.alias("u").join(labels.alias("l"), right)
                   .where(F.col("u.label") != F.col("l.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    left_labels = (links.join(labels, right).groupBy(left).agg(F.min("label").alias("label")))
    return labels, left_labels


def partner_identity_groups(partners: DataFrame) -> DataFrame:
    """Each partner code with the smallest code of its name-linked group and the group's sizes."""
    codes, names = bipartite_components(partners, "partner", "partner_code")
    code_counts = codes.groupBy("label").agg(F.count(F.lit(1)).alias("codes"))
    name_counts = names.groupBy("label").agg(F.count(F.lit(1)).alias("names"))
    all_codes = (partners.where(F.col("partner_code").isNotNull())
                 .select("partner_code").distinct())
    labelled = all_codes.join(codes, "partner_code", "left").select(
        "partner_code", F.coalesce("label", "partner_code").alias("group_code"))
    return (labelled
            .join(code_counts.withColumnRenamed("label", "group_code"), "group_code", "left")
            .join(name_counts.withColumnRenamed("label", "group_code"), "group_code", "left")
            .select("partner_code", "group_code",
                    F.coalesce("codes", F.lit(1)).cast("bigint").alias("codes"),
                    F.coalesce("names", F.lit(0)).cast("bigint").alias("names")))
