"""Reading the source tables.

A source is either a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``) or, when no folder is given, a table of the
session catalog. Reads are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan of whatever the query later selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw schemas of the sales-reporting tables: everything but the row positions is text.
REVENUE_SCHEMA = ("index BIGINT, id_guid STRING, date_sale STRING, warehouse STRING, "
                  "registr STRING, partner_code STRING, count STRING, price_deal STRING")
GUID_SCHEMA = "id_guid STRING, vid_nom STRING, name_nom STRING"
PRICES_SCHEMA = "id_guid STRING, price_start STRING, price_start2 STRING, price_test STRING"
PARTNERS_SCHEMA = "index BIGINT, partner STRING, partner_code STRING"
TEST_VALUES_SCHEMA = "date STRING, partner_code STRING, values STRING, project STRING"
LANDED_FILES_SCHEMA = ("path STRING, modification_time TIMESTAMP_NTZ, length BIGINT, "
                       "content BINARY")
CALL_DATA_SCHEMA = ("index BIGINT, link STRING, importance STRING, incoming STRING, "
                    "description STRING, topic STRING, comment STRING, number STRING, "
                    "product_amount STRING")

SCHEMAS = {
    "revenue": REVENUE_SCHEMA,
    "guid": GUID_SCHEMA,
    "prices": PRICES_SCHEMA,
    "partners": PARTNERS_SCHEMA,
    "test_values": TEST_VALUES_SCHEMA,
    "partner_workbooks": LANDED_FILES_SCHEMA,
    "call_exports": LANDED_FILES_SCHEMA,
    "call_data": CALL_DATA_SCHEMA,
}


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str | None, name: str) -> DataFrame:
    """All rows and columns of a table, as stored (a full table scan)."""
    if source is None:
        return spark.table(name)
    return spark.read.parquet(table_path(source, name))


def register_views(spark: SparkSession, source: str | None, *names: str) -> None:
    """Expose tables as temporary views for SQL written against their names."""
    for name in names:
        read_table(spark, source, name).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, source: str | None, sql: str, tables: list[str],
               args: dict | None = None) -> DataFrame:
    """A frame from SQL over named tables, with named parameters bound safely."""
    register_views(spark, source, *tables)
    return spark.sql(sql, args=args or None)
