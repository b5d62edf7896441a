"""Table maintenance: re-keying the sales table to the partner table.

The sales table is rewritten under a definition that records
``partner_code`` as a reference to ``partners.partner_code`` — but only after
a check that every non-NULL code is known. When orphans exist the table is
left exactly as it was and the orphan rows are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_label, sale_time
from ledgerflow.plans.audits import revenue_partner_key_orphans
from ledgerflow.session import fresh_work_dir
from ledgerflow.sinks.tables import REFERENCE_PROPERTY, table_rebuild, write_bucketed
from ledgerflow.sources.tables import read_table

# Tables joined on the product id, which co-locating by that id serves.
PRODUCT_KEYED_TABLES = ("revenue", "guid", "prices")


def rebuild_revenue_with_partner_key(spark: SparkSession, revenue: str = "revenue",
                                     partners: str = "partners") -> DataFrame:
    """Checks partner codes, then rebuilds the sales table through a checked staging table.

    Returns the orphan rows (empty when the rebuild ran). The orphan rows are
    written to the work folder first so the returned frame does not change
    when the table is rewritten.
    """
    staged = fresh_work_dir(spark, "revenue_partner_key_orphans")
    revenue_partner_key_orphans(spark.table(revenue), spark.table(partners)).write.parquet(staged)
    orphans = spark.read.parquet(staged)
    if orphans.isEmpty():
        table_rebuild(spark, revenue,
                      properties={REFERENCE_PROPERTY: f"partner_code->{partners}.partner_code"})
    return orphans


def bucket_by_product(spark: SparkSession, tables: str | None, buckets: int,
                      prefix: str = "") -> list[str]:
    """Saves the sales fact, products and prices as catalog tables bucketed by ``id_guid``.

    With equal bucket counts, the reports that join these tables on the
    product id (and the partial sums per product that precede such joins)
    read them co-partitioned instead of shuffling the fact. Returns the new
    table names; jobs read them when given ``tables=None`` and ``prefix`` is
    empty.
    """
    names = []
    for name in PRODUCT_KEYED_TABLES:
        target = f"{prefix}{name}"
        write_bucketed(read_table(spark, tables, name), target, "id_guid", buckets)
        names.append(target)
    return names


SALE_MONTH = "sale_month"


def partition_sales_by_month(spark: SparkSession, tables: str | None, name: str) -> str:
    """Saves the sales table as a catalog table partitioned by sale month (``yyyy-MM``).

    Rows whose date does not read go to the NULL partition. The quarter
    reports and the first-quarter selection add a filter on this column when
    it is present, so they read only the months they need.

    Rows are range-partitioned on (month, row hash) before the write: the
    sampled ranges give every task an even share, so a month holding a third
    of the rows is split over many tasks, and each task writes files for only
    one or two months.
    """
    revenue = read_table(spark, tables, "revenue")
    (revenue.withColumn(SALE_MONTH, month_label(sale_time("date_sale")))
     .repartitionByRange(SALE_MONTH, F.xxhash64(*revenue.columns))
     .write.format("parquet").partitionBy(SALE_MONTH).mode("errorifexists").saveAsTable(name))
    return name


# Jobs whose results are kept as tables for other teams: typed copies, the
# de-duplicated and quarantined sales rows, and the shared star join.
PUBLISHED_JOBS = ("revenue_typed", "prices_typed", "test_values_typed", "revenue_distinct_rows",
                  "revenue_parse_failures", "sales_star_join")


def publish_tables(spark: SparkSession, tables: str | None,
                   names: tuple[str, ...] = PUBLISHED_JOBS, prefix: str = "") -> list[str]:
    """Saves each named job's result as a new catalog table ``prefix + name``.

    Sources are read, never changed; an existing target table is an error.
    Returns the table names written.
    """
    from ledgerflow import jobs
    written = []
    for name in names:
        target = f"{prefix}{name}"
        (getattr(jobs, name)(spark, tables).write.format("parquet")
         .mode("errorifexists").saveAsTable(target))
        written.append(target)
    return written
