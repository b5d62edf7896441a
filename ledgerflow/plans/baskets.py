"""Which products are bought together.

Two products belong together once for every sales document that holds both. Counting that exactly
means looking at all pairs of a document, which grows with the square of its products. Ordinary
documents are settled where they lie. Large ones are cut into blocks of products first, and every
pair of blocks is a task's work of its own, so a document with tens of thousands of products keeps
the whole cluster busy. Pairs are dealt out evenly and counted there, since most of them are rare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import whole_number
from ledgerflow.operators.joins import dimension
from ledgerflow.operators.summaries import share_percent
from ledgerflow.plans.sql_rules import share_sql, whole_sql
from ledgerflow.session import dealt, staged

#: Products of a document that are paired in one place; larger documents are cut.
BLOCK = 500


def _pairs(lines: DataFrame, block: int) -> DataFrame:
    """Each pair ``a < b`` of product numbers once per document (``registr``) that holds both."""
    spark = lines.sparkSession
    count = F.count(F.lit(1)).over(Window.partitionBy("registr"))
    blocks = (dealt(lines, "registr").withColumn("n", count).where(F.col("n") > 1)
              .withColumn("blocks", F.ceil(F.col("n") / block))
              .groupBy("registr", "blocks", (F.col("number") % F.col("blocks")).alias("block"))
              .agg(F.collect_list("number").alias("products")))
    inside = (blocks.where(F.col("blocks") == 1)
              .select(F.explode("products").alias("a"), "products")
              .select("a", F.explode("products").alias("b")).where(F.col("a") < F.col("b")))
    # a given number of partitions stays: the blocks are small, the work with them is not
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    across = (blocks.where(F.col("blocks") > 1).select("registr", "block", "products", other)
              .select("registr", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "products")
              .repartition(tasks, "registr", "low", "high")
              .groupBy("registr", "low", "high").agg(F.collect_list("products").alias("sides"))
              .select(F.explode(F.col("sides")[0]).alias("x"), "low", "high", "sides")
              .select("x", "low", "high", F.explode(F.element_at("sides", -1)).alias("y"))
              .where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
              .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    return inside.union(across)


def products_bought_together(revenue: DataFrame, most: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product the ``most`` others that share most sales documents with it.

    A document holds a product when one of its lines sells at least one unit of it. Ties go to
    the smaller product id. ``share_pct`` is the share of the product's documents.
    """
    sold = revenue.where(F.col("registr").isNotNull() & F.col("id_guid").isNotNull()
                         & (whole_number("count") > 0)).select("registr", "id_guid")
    held = staged(dealt(sold, "registr", "id_guid").distinct(), "held_products")
    # numbers in the order of the ids stand for them from here on
    products = staged(held.groupBy("id_guid").agg(F.count(F.lit(1)).alias("holds"))
                      .orderBy("id_guid").withColumn("number", F.monotonically_increasing_id()),
                      "product_numbers")
    lines = held.join(dimension(products.select("id_guid", "number")), "id_guid").select(
        "registr", "number")
    shared = dealt(_pairs(lines, block), "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other")),
                              F.struct(F.col("b").alias("number"), F.col("a").alias("other"))))
    order = Window.partitionBy("number").orderBy(F.desc("documents"), "other")
    ranked = shared.select(sides.alias("pair"), "documents").select("pair.*", "documents")
    best = (dealt(ranked, "number")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))
    others = products.select(F.col("number").alias("other"), F.col("id_guid").alias("other_id_guid"))
    return (best.join(dimension(products), "number").join(dimension(others), "other")
            .select("id_guid", "rank", "other_id_guid", "documents",
                    share_percent("documents", "holds").alias("share_pct")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT registr, id_guid FROM revenue
              WHERE id_guid IS NOT NULL AND {whole_sql('count')} > 0),
pairs AS (SELECT a.id_guid, b.id_guid AS other_id_guid, COUNT(*) AS documents
          FROM held a JOIN held b ON a.registr = b.registr AND a.id_guid <> b.id_guid
          GROUP BY a.id_guid, b.id_guid),
holds AS (SELECT id_guid, COUNT(*) AS holds FROM held GROUP BY id_guid),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_guid
                                        ORDER BY documents DESC, other_id_guid) AS rank
           FROM pairs)
SELECT id_guid, CAST(rank AS INTEGER) AS rank, other_id_guid, documents,
       {share_sql('documents', 'holds')} AS share_pct
FROM ranked JOIN holds USING (id_guid) WHERE rank <= 5
"""
