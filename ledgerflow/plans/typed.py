"""Typed copies and row selections of the source tables.

These are projections and filters only: no shuffle, except the de-duplicated
copy. The sources are never modified; a typed copy is written as a new table
by ``ledgerflow.sinks.tables``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    calendar_day,
    list_price,
    plain_decimal,
    sale_time,
    whole_number,
)
from ledgerflow.operators.joins import join_star
from ledgerflow.plans.reports import (
    filter_calendar,
    filter_ranges,
    month_partition_filter,
    text_prefilter,
)
from ledgerflow.plans.sql_rules import decimal_sql, list_price_sql, time_sql, whole_sql
from ledgerflow.session import dealt

REVENUE_COLUMNS = ["index", "id_guid", "date_sale", "warehouse", "registr", "partner_code",
                   "count", "price_deal"]


def price_table_scan(prices: DataFrame) -> DataFrame:
    """Every row and column of the list-price table, as stored."""
    return prices.select("id_guid", "price_start", "price_start2", "price_test")


def prices_typed(prices: DataFrame) -> DataFrame:
    """List prices as decimals ('nan' and unreadable text NULL) and the fallback product price."""
    return prices.select(
        "id_guid",
        plain_decimal("price_start").alias("price_start"),
        plain_decimal("price_start2").alias("price_start2"),
        plain_decimal("price_test").alias("price_test"),
        list_price().alias("product_price"))


def revenue_typed(revenue: DataFrame) -> DataFrame:
    """Sales rows with sale time, units and deal price read from their text."""
    return revenue.select(
        "index", "id_guid", sale_time("date_sale").alias("sale_time"), "warehouse", "registr",
        "partner_code", whole_number("count").alias("units"),
        plain_decimal("price_deal").alias("price_deal"))


def test_values_typed(test_values: DataFrame) -> DataFrame:
    """Project values with the calendar day and the whole-number value read from text."""
    return test_values.select(calendar_day("date").alias("day"), "partner_code",
                              whole_number("values").alias("value"), "project")


def revenue_first_quarter_rows(revenue: DataFrame, years=(2020, 2021)) -> DataFrame:
    """Sales rows dated January to March of the given years (parsed dates)."""
    ts = sale_time("date_sale")
    pruned = revenue.where(month_partition_filter(revenue, years, 1)
                           & text_prefilter("date_sale", years, 1))
    return filter_calendar(pruned, ts, years, (1, 2, 3)).select(*REVENUE_COLUMNS)


def revenue_text_range_rows(revenue: DataFrame, years=(2020, 2021)) -> DataFrame:
    """Sales rows whose raw date text lies in inclusive first-quarter text ranges.

    The text is compared as is, so a bare ``yyyy-01-01`` sorts below the range and
    ``yyyy-04-01 00:00:00`` is inside it.
    """
    ranges = [(f"{y}-01-01 00:00:00", f"{y}-04-01 00:00:00") for y in years]
    return filter_ranges(revenue, "date_sale", ranges).select(*REVENUE_COLUMNS)


def distinct_sales(revenue: DataFrame, *sums: Column) -> DataFrame:
    """Each distinct sales row once (all columns, NULL equal to NULL), with sums over its copies.

    Lines of one document that stand close together in the table stay together, since they
    compress well; a document with very many lines is still dealt to many tasks.
    """
    near = F.shiftright("index", 10).alias("_near")
    rows = dealt(revenue.select(*REVENUE_COLUMNS, near), "registr", "_near")
    return (rows.groupBy(*REVENUE_COLUMNS, "_near").agg(*sums) if sums else rows.distinct()
            ).drop("_near")


def revenue_distinct_rows(revenue: DataFrame) -> DataFrame:
    """The sales table without exact repeated rows."""
    return distinct_sales(revenue)


def sales_star_join(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                    partners: DataFrame) -> DataFrame:
    """Sales lines joined to product, list price and partner, typed for the reports."""
    fact = revenue.select(
        "registr", "index", "id_guid", "partner_code", "warehouse",
        sale_time("date_sale").alias("sale_time"), whole_number("count").alias("units"),
        plain_decimal("price_deal").alias("price_deal"))
    return join_star(fact, [
        (guid.select("id_guid", "vid_nom", "name_nom"), "id_guid"),
        (prices.select("id_guid", list_price().alias("product_price")), "id_guid"),
        (partners.select("partner_code", "partner"), "partner_code"),
    ]).select("registr", "index", "id_guid", "partner_code", "partner", "warehouse", "vid_nom",
              "name_nom", "sale_time", "units", "price_deal", "product_price")


# ---------------------------------------------------------------- reference SQL

_T = time_sql("date_sale")

PRICE_TABLE_SCAN_SQL = "SELECT id_guid, price_start, price_start2, price_test FROM prices"

PRICES_TYPED_SQL = f"""
SELECT id_guid, {decimal_sql('price_start')} AS price_start,
       {decimal_sql('price_start2')} AS price_start2, {decimal_sql('price_test')} AS price_test,
       {list_price_sql()} AS product_price
FROM prices
"""

REVENUE_TYPED_SQL = f"""
SELECT "index", id_guid, {_T} AS sale_time, warehouse, registr, partner_code,
       {whole_sql('count')} AS units, {decimal_sql('price_deal')} AS price_deal
FROM revenue
"""

TEST_VALUES_TYPED_SQL = f"""
SELECT CAST({time_sql('date')} AS DATE) AS day, partner_code, {whole_sql('"values"')} AS value,
       project
FROM test_values
"""

REVENUE_FIRST_QUARTER_ROWS_SQL = f"""
SELECT * FROM revenue
WHERE year({_T}) IN (2020, 2021) AND month({_T}) IN (1, 2, 3)
"""

REVENUE_TEXT_RANGE_ROWS_SQL = """
SELECT * FROM revenue
WHERE date_sale BETWEEN '2020-01-01 00:00:00' AND '2020-04-01 00:00:00'
   OR date_sale BETWEEN '2021-01-01 00:00:00' AND '2021-04-01 00:00:00'
"""

REVENUE_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM revenue"

SALES_STAR_JOIN_SQL = f"""
SELECT r.registr, r."index", r.id_guid, r.partner_code, pa.partner, r.warehouse, g.vid_nom,
       g.name_nom, {time_sql('r.date_sale')} AS sale_time, {whole_sql('r.count')} AS units,
       {decimal_sql('r.price_deal')} AS price_deal, {list_price_sql('p')} AS product_price
FROM revenue r
JOIN guid g ON g.id_guid = r.id_guid
JOIN prices p ON p.id_guid = r.id_guid
JOIN partners pa ON pa.partner_code = r.partner_code
"""

__all__ = ["REVENUE_COLUMNS", "price_table_scan", "prices_typed", "revenue_typed",
           "test_values_typed", "revenue_first_quarter_rows", "revenue_text_range_rows",
           "revenue_distinct_rows", "sales_star_join"]
