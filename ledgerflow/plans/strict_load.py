"""Loads sales documents whole or not at all.

One unreadable date, quantity or price refuses the whole document. Readable documents go to a typed
table, refused ones to quarantine with all their lines as they came. ``strict_sales`` is the form
for callers who want a run to fail instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import plain_decimal, whole_number
from ledgerflow.operators.cleaning import to_number, to_timestamp
from ledgerflow.operators.joins import dimension
from ledgerflow.operators.quality import unreadable
from ledgerflow.plans.audits import REVENUE_CHECKS
from ledgerflow.plans.metrics import AMOUNT_TYPE, line_amount
from ledgerflow.plans.sql_rules import blank_sql, decimal_sql, time_sql, whole_sql
from ledgerflow.plans.typed import distinct_sales
from ledgerflow.session import staged


def strict_sales(revenue: DataFrame) -> DataFrame:
    """The typed sales; the first unreadable date, quantity or price fails the run."""
    return revenue.select(
        "index", "id_guid", to_timestamp("date_sale").alias("sale_time"), "warehouse", "registr",
        "partner_code", to_number("count").alias("units"),
        to_number("price_deal", "decimal(18,2)").alias("price_deal"))


def strict_document_load(revenue: DataFrame, sales_path: str, quarantine_path: str) -> DataFrame:
    """Loads every document without unreadable fields and says what became of each.

    Equal rows are one line. Both paths must be new. Lines are summed per document in each task
    first, so a document with very many lines is no single task's burden.
    """
    lines = staged(distinct_sales(revenue), "strict_document_lines")
    bad = [F.coalesce(unreadable(c, kind), F.lit(False)).alias(f"bad_{c}")
           for c, kind in REVENUE_CHECKS]
    failed = F.array_compact(F.array(*[F.when(F.col(f"bad_{c}"), F.lit(c))
                                       for c, _ in REVENUE_CHECKS]))
    loaded = F.size("failed") == 0
    documents = staged(
        lines.select("registr", *bad, whole_number("count").alias("units"),
                     plain_decimal("price_deal").alias("price_deal"))
        .groupBy("registr")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
             F.coalesce(F.sum(line_amount()), F.lit(0)).cast(AMOUNT_TYPE).alias("amount"),
             *[F.max(f"bad_{c}").alias(f"bad_{c}") for c, _ in REVENUE_CHECKS])
        .withColumn("failed", failed)
        .select("registr", "lines", "failed", loaded.alias("loaded"),
                F.when(loaded, F.col("units")).alias("units"),
                F.when(loaded, F.col("amount")).alias("amount")), "strict_documents")
    # Mostly few: kept apart, so that measuring and joining them doesn't read all documents.
    refused = dimension(staged(documents.where(~F.col("loaded"))
                               .select(F.col("registr").alias("document"), "failed"),
                               "strict_refused_documents"))
    same = F.col("registr").eqNullSafe(F.col("document"))
    strict_sales(lines.join(refused, same, "left_anti")).write.parquet(sales_path)
    lines.join(refused, same).drop("document").write.parquet(quarantine_path)
    return documents


_BAD = {"date_sale": f"{time_sql('date_sale')} IS NULL",
        "count": "NOT regexp_full_match(trim(count), '[+-]?[0-9]+(\\.0+)?')",
        "price_deal": "NOT regexp_full_match(trim(price_deal), '[+-]?[0-9]+(\\.[0-9]+)?')"}
_FAILED = ", ".join(f"CASE WHEN BOOL_OR(NOT {blank_sql(c)} AND {test}) THEN '{c}' END"
                    for c, test in _BAD.items())

STRICT_DOCUMENT_LOAD_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM revenue),
documents AS (
  SELECT registr, COUNT(*) AS lines,
         list_filter([{_FAILED}], lambda x: x IS NOT NULL) AS failed,
         CAST(COALESCE(SUM({whole_sql('count')}), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(CAST({whole_sql('count')} AS DECIMAL(19,0))
                           * {decimal_sql('price_deal')}), 0) AS DECIMAL(38,2)) AS amount
  FROM lines GROUP BY registr)
SELECT registr, lines, failed, len(failed) = 0 AS loaded,
       CASE WHEN len(failed) = 0 THEN units END AS units,
       CASE WHEN len(failed) = 0 THEN amount END AS amount
FROM documents
"""
