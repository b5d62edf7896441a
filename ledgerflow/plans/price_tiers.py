"""Exact price quartiles per product type, without sorting a type's sales in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_inner
from ledgerflow.plans.metrics import AMOUNT_TYPE, line_amount, typed_sales
from ledgerflow.plans.sql_rules import decimal_sql, whole_sql

#: Price ranges for each doubling of the price.
RANGES = 64


def _range(price: Column) -> Column:
    """The number of the price's range; dearer prices have no smaller number."""
    size = F.floor(F.log2(F.abs(price.cast("double")) + 1) * RANGES).cast("int")
    return F.when(price < 0, -size).otherwise(size)


def type_price_tiers(revenue: DataFrame, guid: DataFrame) -> DataFrame:
    """Each product type's sales split at its quartile prices: what every tier brings.

    Lines are summed per type and price first. How many lines are cheaper than a price then takes
    two steps: the sizes of all cheaper price ranges, of which a type has a few thousand at most,
    and the cheaper prices inside the range. So a type with a third of all sales is spread over
    as many tasks as it has price ranges. Equal prices share a tier.
    """
    types = (guid.where(F.col("vid_nom").isNotNull() & F.col("id_guid").isNotNull())
             .select("id_guid", "vid_nom").dropDuplicates(["id_guid"]))
    sales = typed_sales(revenue).where(F.col("price_deal").isNotNull()).select(
        "id_guid", "units", "price_deal")
    prices = (join_inner(sales, types, "id_guid")
              .groupBy("vid_nom", F.col("price_deal").alias("price"))
              .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                   F.sum(line_amount()).alias("amount"))
              .withColumn("range", _range(F.col("price"))))
    cheaper = (Window.partitionBy("vid_nom").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (prices.groupBy("vid_nom", "range").agg(F.sum("lines").alias("in_range"))
              .select("vid_nom", "range",
                      F.coalesce(F.sum("in_range").over(cheaper), F.lit(0)).alias("before_range"),
                      F.sum("in_range").over(Window.partitionBy("vid_nom")).alias("total")))
    in_range = (Window.partitionBy("vid_nom", "range").orderBy("price")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("before_range") + F.coalesce(F.sum("lines").over(in_range), F.lit(0))
    tiers = (prices.join(ranges, ["vid_nom", "range"])
             .withColumn("tier", (F.floor(4 * before / F.col("total")) + 1).cast("int"))
             .groupBy("vid_nom", "tier")
             .agg(F.min("price").alias("price_from"), F.max("price").alias("price_to"),
                  F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("amount")))
    # the second quartile is the dearest price of the lower two tiers
    median = F.max(F.when(F.col("tier") <= 2, F.col("price_to"))).over(Window.partitionBy("vid_nom"))
    return tiers.select("vid_nom", "tier", median.alias("median_price"), "price_from", "price_to",
                        "lines", "units", "amount")


TYPE_PRICE_TIERS_SQL = f"""
WITH types AS (SELECT DISTINCT id_guid, vid_nom FROM guid WHERE vid_nom IS NOT NULL),
sales AS (
  SELECT vid_nom, {decimal_sql('price_deal')} AS price, {whole_sql('count')} AS units
  FROM revenue JOIN types USING (id_guid) WHERE {decimal_sql('price_deal')} IS NOT NULL),
placed AS (
  SELECT *, COUNT(*) OVER (PARTITION BY vid_nom) AS total,
         COUNT(*) OVER (PARTITION BY vid_nom ORDER BY price
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
  FROM sales),
quartiles AS (
  SELECT vid_nom, k, MIN(price) AS quartile
  FROM placed, (SELECT UNNEST([1, 2, 3, 4]) AS k) WHERE 4 * so_far >= k * total
  GROUP BY vid_nom, k),
tiers AS (
  SELECT p.*, (SELECT MIN(k) FROM quartiles q
               WHERE q.vid_nom = p.vid_nom AND q.quartile >= p.price) AS tier
  FROM placed p)
SELECT vid_nom, tier, (SELECT quartile FROM quartiles q
                       WHERE q.vid_nom = tiers.vid_nom AND k = 2) AS median_price,
       MIN(price) AS price_from, MAX(price) AS price_to, COUNT(*) AS lines,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(units AS DECIMAL(19,0)) * price), 0) AS DECIMAL(38,2)) AS amount
FROM tiers GROUP BY vid_nom, tier
"""
