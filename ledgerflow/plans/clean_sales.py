"""Loads sales into a clean typed copy and accounts for every row of the sales table.

Exact repeats count as one sale. A sale with an unreadable field or a partner code that the
partner table does not know goes to quarantine with the reason; the rest load. Sales are known by
a hash of all their fields, so loading the same sales again adds nothing, and a run that stopped
half-way is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import month_label, plain_decimal, sale_time, whole_number
from ledgerflow.operators.joins import dimension
from ledgerflow.operators.quality import failing_fields
from ledgerflow.plans.audits import ANY_FIELD_UNREADABLE, REVENUE_CHECKS
from ledgerflow.plans.metrics import AMOUNT_TYPE, line_amount
from ledgerflow.plans.sql_rules import decimal_sql, time_sql, whole_sql
from ledgerflow.plans.typed import REVENUE_COLUMNS, distinct_sales
from ledgerflow.session import fresh_work_dir, path_exists

#: Sales are mostly text and hashes, which take far less room this way than in Spark's default.
COMPRESSION = "zstd"


def judged_sales(revenue: DataFrame, partners: DataFrame) -> DataFrame:
    """Each distinct sale with its copies, and why it can't load (``reason``, NULL if it can)."""
    sales = distinct_sales(revenue, F.count(F.lit(1)).alias("copies"))
    codes = (partners.select("partner_code").where(F.col("partner_code").isNotNull()).distinct()
             .withColumn("known", F.lit(True)))
    unknown = F.col("partner_code").isNotNull() & F.col("known").isNull()
    failed = failing_fields(REVENUE_CHECKS)
    return (sales.join(dimension(codes), "partner_code", "left")
            .select(*REVENUE_COLUMNS, "copies", failed.alias("failed"),
                    F.when(F.size(failed) > 0, "unreadable")
                    .when(unknown, "unknown_partner").alias("reason")))


def _append_new(rows: DataFrame, path: str) -> None:
    """Appends the rows whose ``sale_id`` the dataset at ``path`` does not hold yet."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select("sale_id")
        rows = rows.join(held, "sale_id", "left_anti")
    rows.write.mode("append").parquet(path, compression=COMPRESSION)


def clean_sales_load(revenue: DataFrame, partners: DataFrame, sales_path: str,
                     quarantine_path: str) -> DataFrame:
    """Loads the sales and returns, per month, what became of every row."""
    folder = fresh_work_dir(revenue.sparkSession, "clean_sales_load")
    judged_sales(revenue, partners).write.parquet(folder, compression=COMPRESSION)
    judged = revenue.sparkSession.read.parquet(folder)
    # the hashes hardly compress, so they are made when they are needed instead of being kept
    sale_id = F.sha2(F.to_json(F.struct(*REVENUE_COLUMNS)), 256).alias("sale_id")
    loads = F.col("reason").isNull()
    units, price = whole_number("count"), plain_decimal("price_deal")
    _append_new(judged.where(loads).select(
        sale_id, "index", "id_guid", sale_time("date_sale").alias("sale_time"), "warehouse",
        "registr", "partner_code", units.alias("units"), price.alias("price_deal")), sales_path)
    _append_new(judged.where(~loads).select(sale_id, *REVENUE_COLUMNS, "reason", "failed"),
                quarantine_path)

    def sales(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(loads, value)), F.lit(0))

    return (judged.groupBy(month_label(sale_time("date_sale")).alias("month"))
            .agg(F.sum("copies").alias("rows"),
                 F.sum(F.col("copies") - 1).alias("repeats"),
                 sales(F.col("reason") == "unreadable").alias("unreadable"),
                 sales(F.col("reason") == "unknown_partner").alias("unknown_partner"),
                 sales(loads).alias("loaded"),
                 total(units).alias("units"),
                 total(line_amount(units, price)).cast(AMOUNT_TYPE).alias("amount")))


# ---------------------------------------------------------------- reference SQL

_T, _W, _P = time_sql("date_sale"), whole_sql("count"), decimal_sql("price_deal")

CLEAN_SALES_LOAD_SQL = f"""
WITH sales AS (SELECT *, COUNT(*) AS copies FROM revenue GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN {ANY_FIELD_UNREADABLE} THEN 'unreadable'
                 WHEN partner_code IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM partners p WHERE p.partner_code = sales.partner_code)
                 THEN 'unknown_partner' ELSE 'loaded' END AS verdict
  FROM sales)
SELECT strftime({_T}, '%Y-%m') AS month, CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(SUM(copies - 1) AS BIGINT) AS repeats,
       COUNT(*) FILTER (verdict = 'unreadable') AS unreadable,
       COUNT(*) FILTER (verdict = 'unknown_partner') AS unknown_partner,
       COUNT(*) FILTER (verdict = 'loaded') AS loaded,
       CAST(COALESCE(SUM({_W}) FILTER (verdict = 'loaded'), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST({_W} AS DECIMAL(19,0)) * {_P}) FILTER (verdict = 'loaded'), 0)
            AS DECIMAL(38,2)) AS amount
FROM judged GROUP BY 1
"""
