"""Estimates with bounded error: distinct products, deal-price quantiles, heavy partners.

Percentiles come from Spark's mergeable quantile summary, so each type is
summarised map-side and only small sketches shuffle — a type holding a third
of all rows costs no more than any other. Distinct counts and heavy-hitter
shares are computed exactly by map-side combined aggregates, which is within
any error bound and still one pass over the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.functions import plain_decimal
from ledgerflow.operators.joins import join_inner

# Relative standard deviation of the distinct-count sketch (1 %; the promise is 5 %).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000
HEAVY_SHARE = 0.05


def approx_distinct_products_per_partner(revenue: DataFrame, sketch: bool = False,
                                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct product ids bought per partner code, within 5 % of the exact count.

    By default the count is exact: Spark plans it as a two-phase aggregate
    whose first shuffle is keyed by (partner, product), so a hot partner is
    spread over many tasks. The HyperLogLog++ sketch (``sketch=True``) moves
    less data but its hash collisions can miss a product in a small set
    (5 counted as 4), which breaks a per-partner relative bound; it suits
    totals over large sets only.
    """
    count = (F.approx_count_distinct("id_guid", rsd) if sketch
             else F.countDistinct("id_guid"))
    return (revenue.where(F.col("partner_code").isNotNull())
            .groupBy("partner_code")
            .agg(count.cast("double").alias("products_estimate")))


def approx_deal_price_quantiles(revenue: DataFrame, guid: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of deal prices per product type, with exact n."""
    sales = revenue.select("id_guid", plain_decimal("price_deal").cast("double").alias("price"))
    types = guid.where(F.col("vid_nom").isNotNull()).select("id_guid", "vid_nom")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (join_inner(sales.where(F.col("price").isNotNull()), types, "id_guid")
            .groupBy("vid_nom")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("vid_nom", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_partners(revenue: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Partner codes carrying at least ``share`` of all sales lines, with their share.

    One aggregate pass counts lines per code (map-side combined, so a hot code
    is pre-counted in every task); the total is the sum of those counts,
    NULL-code lines included. The counts are checkpointed, so sales are read once.
    """
    work_dir(revenue.sparkSession)
    per_code = revenue.groupBy("partner_code").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    total = per_code.select(F.sum("lines")).scalar()
    return (per_code.where(F.col("partner_code").isNotNull())
            .withColumn("share_estimate", F.col("lines").cast("double") / total.cast("double"))
            .where(F.col("share_estimate") >= F.lit(share))
            .select("partner_code", "share_estimate"))
