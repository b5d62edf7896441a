"""Small monthly summaries of sales that answer questions about any range of months.

A month's summary holds its number of lines, sketches of its partners and products, and a sketch
of its deal prices. Summaries merge, so a range needs only those of its months, and new sales need
only the summaries of the months that they fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_label
from ledgerflow.plans.metrics import typed_sales
from ledgerflow.session import path_exists, staged

#: Distinct counts within about 1.2 percent (2 ** 13 registers), exact for small numbers.
DISTINCT_SIZE = 13
#: Quantiles within about half a percent of the rows.
PRICE_SIZE = 600
SUMMARY_SCHEMA = ("lines BIGINT, priced BIGINT, partners BINARY, products BINARY, prices BINARY,"
                  " month STRING")


def summarise_months(revenue: DataFrame) -> DataFrame:
    """One summary per month of the given sales; lines without a readable date are left out."""
    sales = typed_sales(revenue).where(F.col("sale_time").isNotNull())
    return sales.groupBy(month_label("sale_time").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("price_deal").alias("priced"),
        F.hll_sketch_agg("partner_code", DISTINCT_SIZE).alias("partners"),
        F.hll_sketch_agg("id_guid", DISTINCT_SIZE).alias("products"),
        F.kll_sketch_agg_double(F.col("price_deal").cast("double"), PRICE_SIZE).alias("prices"),
    ).select("lines", "priced", "partners", "products", "prices", "month")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("priced").alias("priced"),
        F.hll_union_agg("partners").alias("partners"),
        F.hll_union_agg("products").alias("products"),
        F.kll_merge_agg_double("prices", PRICE_SIZE).alias("prices"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def add_sales(path: str, new_sales: DataFrame) -> None:
    """Adds sales to the stored summaries, one per month, without reading older sales.

    Only the months of the new sales are written again.
    """
    spark = new_sales.sparkSession
    new = staged(summarise_months(new_sales), "new_summaries")
    stored = read_summaries(spark, path).join(F.broadcast(new.select("month")), "month", "left_semi")
    merged = staged(_merged(new.unionByName(stored), "month"), "merged_summaries")
    (merged.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def range_figures(summaries: DataFrame) -> DataFrame:
    """Lines, buyers, products and typical prices for every range of months with sales."""
    months = sorted(r.month for r in summaries.select("month").distinct().collect())
    known = F.array(*map(F.lit, months)).cast("array<string>")
    ranges = (summaries
              .withColumn("from_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
              .withColumn("to_month", F.explode(F.filter(known, lambda m: m >= F.col("month")))))
    found = _merged(ranges, "from_month", "to_month")

    def price(quantile: float):
        return F.when(F.col("priced") > 0,
                      F.kll_sketch_get_quantile_double("prices", F.lit(quantile)))

    return found.select(
        "from_month", "to_month", "lines", F.hll_sketch_estimate("partners").alias("partners"),
        F.hll_sketch_estimate("products").alias("products"), price(0.5).alias("median_price"),
        price(0.9).alias("p90_price"))
