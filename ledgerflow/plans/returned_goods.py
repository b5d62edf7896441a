"""Returned units matched to the sales they came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import dimension
from ledgerflow.plans.metrics import typed_sales
from ledgerflow.plans.sql_rules import time_sql, whole_sql
from ledgerflow.session import staged

KEY = ["partner_code", "id_guid"]
#: Units of one partner and product that one task lines up.
BLOCK_UNITS = 50_000


def _numbered_units(sales: DataFrame) -> DataFrame:
    """Per time: the numbers of the last unit sold and of the last one given back, and units lost.

    A returned unit is lost if nothing sold is left. Up to any time as many units are lost as
    returns ever exceeded sales by, so running sums and a running maximum settle it. Both are
    taken within each day and then moved up by the days before, so even a partner who buys one
    product all the time is spread over tasks.
    """
    moments = (sales.groupBy(*KEY, F.col("sale_time").alias("at"))
               .agg(F.sum(F.greatest("units", F.lit(0))).alias("sold"),
                    F.sum(F.greatest(-F.col("units"), F.lit(0))).alias("back"))
               .withColumn("day", F.to_date("at")))
    so_far = Window.partitionBy(*KEY, "day").orderBy("at")
    lines = (moments.withColumn("sold_to", F.sum("sold").over(so_far))
             .withColumn("back_to", F.sum("back").over(so_far))
             .withColumn("excess", F.max(F.col("back_to") - F.col("sold_to")).over(so_far)))
    before = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (lines.groupBy(*KEY, "day")
            .agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"),
                 F.max("excess").alias("excess"))
            .withColumn("sold_before", F.coalesce(F.sum("sold").over(before), F.lit(0)))
            .withColumn("back_before", F.coalesce(F.sum("back").over(before), F.lit(0)))
            .withColumn("lead", F.col("back_before") - F.col("sold_before"))
            .withColumn("lost_before", F.greatest(
                F.lit(0), F.max(F.col("lead") + F.col("excess")).over(before)))
            .select(*KEY, "day", "sold_before", "back_before", "lead", "lost_before"))
    return (lines.join(days, [*KEY, "day"])
            .withColumn("lost_to", F.greatest("lost_before", F.col("lead") + F.col("excess")))
            .withColumn("lost", F.col("lost_to") - F.coalesce(
                F.lag("lost_to").over(so_far), F.col("lost_before")))
            .select(*KEY, "at", "lost",
                    F.when(F.col("sold") > 0, F.col("sold_before") + F.col("sold_to"))
                    .alias("last_sold"),
                    F.when(F.col("back") > F.col("lost"),
                           F.col("back_before") + F.col("back_to") - F.col("lost_to"))
                    .alias("last_returned")))


def returns_matched_to_sales(revenue: DataFrame, block_units: int = BLOCK_UNITS) -> DataFrame:
    """Units returned per partner, product, return time and the time of the sale they came from.

    Every returned unit takes the oldest unit sold so far that is not back yet; at equal times
    sales come first. Returned units that find none have no sale time. Lines without a partner,
    product, readable time or quantity don't count.

    The n-th matched return is the n-th unit sold. So the ends of sales and returns cut the
    line of numbered units into pieces that each have one sale and one return. Long lines are
    cut into blocks; what follows a block is summed up per block.
    """
    sales = typed_sales(revenue).select(*KEY, "sale_time", "units").dropna()
    returned = sales.where("units < 0").select(*KEY).distinct()
    moments = staged(_numbered_units(sales.join(dimension(returned), KEY, "left_semi")),
                     "numbered_units")

    none = F.lit(None).cast("timestamp_ntz")
    ends = (moments.where("last_sold IS NOT NULL")
            .select(*KEY, F.col("last_sold").alias("unit"), F.col("at").alias("sale_time"),
                    none.alias("return_time"))
            .union(moments.where("last_returned IS NOT NULL")
                   .select(*KEY, "last_returned", none, "at"))
            .withColumn("block", F.floor(F.col("unit") / block_units)))
    downwards = Window.partitionBy(*KEY).orderBy(F.desc("block"))
    later = downwards.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (ends.groupBy(*KEY, "block")
              .agg(F.min("sale_time").alias("sale"), F.min("return_time").alias("return"),
                   F.max("unit").alias("last"))
              .select(*KEY, "block", F.min("sale").over(later).alias("next_sale"),
                      F.min("return").over(later).alias("next_return"),
                      F.lead("last", 1, 0).over(downwards).alias("unit_before")))
    # Greater numbers were sold and returned later, so the next end has the smallest time left.
    onwards = Window.partitionBy(*KEY, "block").orderBy(F.desc("unit"))
    pieces = (ends.join(blocks, [*KEY, "block"])
              .select(*KEY,
                      F.coalesce(F.min("return_time").over(onwards), "next_return")
                      .alias("return_time"),
                      F.coalesce(F.min("sale_time").over(onwards), "next_sale").alias("sale_time"),
                      (F.col("unit") - F.coalesce(F.lead("unit").over(onwards), "unit_before"))
                      .alias("units"))
              .where("return_time IS NOT NULL AND units > 0"))
    lost = moments.where("lost > 0").select(*KEY, "at", none, "lost")
    return pieces.union(lost).withColumn("days", F.datediff("return_time", "sale_time"))


_T, _W = time_sql("date_sale"), whole_sql("count")

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH moments AS (
  SELECT partner_code, id_guid, {_T} AS moment, SUM(GREATEST({_W}, 0)) AS sold,
         SUM(GREATEST(-{_W}, 0)) AS back
  FROM revenue
  WHERE partner_code IS NOT NULL AND id_guid IS NOT NULL AND {_T} IS NOT NULL
    AND {_W} IS NOT NULL
  GROUP BY ALL),
sums AS (
  SELECT *, SUM(sold) OVER w AS s, SUM(back) OVER w AS b FROM moments
  WINDOW w AS (PARTITION BY partner_code, id_guid ORDER BY moment)),
lost AS (
  SELECT *, GREATEST(0, MAX(b - s) OVER (PARTITION BY partner_code, id_guid ORDER BY moment)) AS l
  FROM sums),
steps AS (
  SELECT *, l - LAG(l, 1, 0) OVER (PARTITION BY partner_code, id_guid ORDER BY moment) AS missing
  FROM lost),
matched AS (
  SELECT r.partner_code, r.id_guid, r.moment AS return_time, f.moment AS sale_time,
         LEAST(r.b - r.l, f.s) - GREATEST(r.b - r.l - (r.back - r.missing), f.s - f.sold) AS units
  FROM steps r JOIN steps f ON f.partner_code = r.partner_code AND f.id_guid = r.id_guid
  WHERE r.back > 0 AND f.sold > 0
  UNION ALL
  SELECT partner_code, id_guid, moment, NULL, missing FROM steps)
SELECT partner_code, id_guid, return_time, sale_time, CAST(units AS BIGINT) AS units,
       CAST(date_diff('day', CAST(sale_time AS DATE), CAST(return_time AS DATE)) AS INTEGER) AS days
FROM matched WHERE units > 0
"""
