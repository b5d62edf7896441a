"""Audits of the source tables: orphans, duplicates, unreadable values, coverage, profiles.

Each audit returns the offending keys or rows with enough context to act on
them. Distinct counts and groupings run as distributed aggregates; no list of
keys is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import list_price, plain_decimal, whole_number
from ledgerflow.operators.quality import (
    any_unreadable,
    duplicate_keys,
    exact_duplicates,
    failing_fields,
    foreign_key_check,
    unreadable,
)
from ledgerflow.plans.sql_rules import blank_sql, decimal_sql, list_price_sql, time_sql, whole_sql
from ledgerflow.plans.typed import REVENUE_COLUMNS

REVENUE_CHECKS = [("date_sale", "time"), ("count", "whole"), ("price_deal", "decimal")]


def _lines_units(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(whole_number("count")), F.lit(0)).alias("units"))


def revenue_orphan_partners(revenue: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner codes used in sales that the partner table does not know, with lines and units."""
    return _lines_units(foreign_key_check(revenue, partners, "partner_code"), "partner_code")


def revenue_orphan_products(revenue: DataFrame, guid: DataFrame) -> DataFrame:
    """Product ids used in sales that the product table does not know, with lines and units."""
    return _lines_units(foreign_key_check(revenue, guid, "id_guid"), "id_guid")


def test_values_orphan_partners(test_values: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner codes in project values unknown to the partner table, with rows and value total."""
    return (foreign_key_check(test_values, partners, "partner_code")
            .groupBy("partner_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(whole_number("values")), F.lit(0)).alias("values_total")))


def revenue_partner_key_orphans(revenue: DataFrame, partners: DataFrame) -> DataFrame:
    """Sales rows whose partner code is unknown: the rows that block the keyed rebuild."""
    return foreign_key_check(revenue, partners, "partner_code").select(*REVENUE_COLUMNS)


def partner_name_code_counts(partners: DataFrame) -> DataFrame:
    """Rows with a code under each non-NULL partner name: the count the load's gate tests."""
    return (partners.where(F.col("partner").isNotNull())
            .groupBy("partner").agg(F.count("partner_code").alias("code_rows")))


def partner_duplicate_names(partners: DataFrame) -> DataFrame:
    """Partner names holding more than one code row, with their sorted distinct codes."""
    dups = duplicate_keys(partners, "partner", "partner_code", "code_rows")
    codes = (partners.where(F.col("partner").isNotNull() & F.col("partner_code").isNotNull())
             .select("partner", "partner_code").distinct()
             .groupBy("partner").agg(F.array_sort(F.collect_list("partner_code")).alias("codes")))
    return dups.join(codes, "partner", "inner")


def guid_duplicate_names(guid: DataFrame) -> DataFrame:
    """Product names shared by several distinct product ids, with the sorted ids."""
    pairs = guid.where(F.col("name_nom").isNotNull()).select("name_nom", "id_guid").distinct()
    return (pairs.groupBy("name_nom")
            .agg(F.count("id_guid").alias("ids"),
                 F.array_sort(F.collect_list("id_guid")).alias("id_guids"))
            .where(F.col("ids") > 1))


def prices_duplicate_products(prices: DataFrame) -> DataFrame:
    """Products with several list-price rows, and how many distinct price triples they hold."""
    triple = F.struct("price_start", "price_start2", "price_test")
    return (prices.groupBy("id_guid")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(triple).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def revenue_exact_duplicates(revenue: DataFrame) -> DataFrame:
    """Sales rows stored more than once with identical values, and their number of copies."""
    return exact_duplicates(revenue.select(*REVENUE_COLUMNS), "copies")


def revenue_parse_failures(revenue: DataFrame) -> DataFrame:
    """Sales rows whose date, count or price text is present but unreadable, naming the fields."""
    return (revenue.where(any_unreadable(REVENUE_CHECKS))
            .select(*REVENUE_COLUMNS, failing_fields(REVENUE_CHECKS).alias("failed")))


def product_price_coverage(guid: DataFrame, prices: DataFrame) -> DataFrame:
    """For every product: its list-price rows, how many yield a price, and a status."""
    per_id = (prices.select("id_guid", list_price().alias("p"))
              .groupBy("id_guid")
              .agg(F.count(F.lit(1)).alias("price_rows"), F.count("p").alias("priced_rows")))
    ids = guid.select("id_guid").distinct()
    out = ids.join(per_id, "id_guid", "left").select(
        "id_guid", F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
        F.coalesce("priced_rows", F.lit(0)).alias("priced_rows"))
    status = (F.when(F.col("price_rows") == 0, "none")
              .when(F.col("priced_rows") == 0, "unpriced")
              .when(F.col("price_rows") > 1, "several")
              .otherwise("single"))
    return out.withColumn("status", status)


def price_fallback_sources(prices: DataFrame) -> DataFrame:
    """How often each list-price column supplies the product price ('none' when none does)."""
    src = F.lit("none")
    for c in ("price_test", "price_start2", "price_start"):
        src = F.when(plain_decimal(c).isNotNull(), F.lit(c)).otherwise(src)
    return (prices.select("id_guid", src.alias("source"))
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id_guid").alias("products")))


def warehouse_name_variants(revenue: DataFrame) -> DataFrame:
    """Warehouse spellings that differ only by case or surrounding white space.

    The form is the name trimmed of white space and lower-cased; a form is
    reported with every spelling when it has more than one.
    """
    form = F.lower(F.regexp_replace("warehouse", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
    spellings = (revenue.where(F.col("warehouse").isNotNull())
                 .groupBy(form.alias("form"), F.col("warehouse").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("lines")))
    return (spellings.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("form")))
            .where(F.col("_n") > 1).drop("_n"))


def revenue_column_profile(revenue: DataFrame) -> DataFrame:
    """Per column of the sales table: rows, NULLs, empty texts, unreadable and distinct values.

    The table is unpivoted to (column, value) once and profiled by one
    aggregate; distinct values are counted by a distributed distinct on
    (column, value), so no column's values meet in one task.
    """
    checks = dict(REVENUE_CHECKS)
    entries = []
    for c in REVENUE_COLUMNS:
        text = F.col(c).cast("string")
        empty = F.lit(False) if c == "index" else (F.trim(text) == F.lit(""))
        bad = unreadable(c, checks[c]) if c in checks else F.lit(None).cast("boolean")
        entries.append(F.struct(F.lit(c).alias("column_name"), text.alias("value"),
                                empty.alias("empty"), bad.alias("bad")))
    cells = revenue.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    found = (cells.groupBy("column_name")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
                  F.count(F.when(F.col("empty"), 1)).alias("empties"),
                  F.sum(F.col("bad").cast("bigint")).alias("unreadable"),
                  F.countDistinct("value").alias("distinct")))
    # every column has its row, also when the table is empty
    names = revenue.sparkSession.createDataFrame(
        [(c, 0 if c in checks else None) for c in REVENUE_COLUMNS],
        "column_name string, none_unreadable bigint")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("nulls", zero).alias("nulls"), F.coalesce("empties", zero).alias("empties"),
        F.coalesce("unreadable", "none_unreadable").alias("unreadable"),
        F.coalesce("distinct", zero).alias("distinct"))


# ---------------------------------------------------------------- reference SQL

_W = whole_sql("count")

REVENUE_ORPHAN_PARTNERS_SQL = f"""
SELECT partner_code, COUNT(*) AS lines, CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units
FROM revenue r
WHERE partner_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_code = r.partner_code)
GROUP BY partner_code
"""

REVENUE_ORPHAN_PRODUCTS_SQL = f"""
SELECT id_guid, COUNT(*) AS lines, CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units
FROM revenue r
WHERE id_guid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guid g WHERE g.id_guid = r.id_guid)
GROUP BY id_guid
"""

TEST_VALUES_ORPHAN_PARTNERS_SQL = f"""
SELECT partner_code, COUNT(*) AS rows,
       CAST(COALESCE(SUM({whole_sql('"values"')}), 0) AS BIGINT) AS values_total
FROM test_values t
WHERE partner_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_code = t.partner_code)
GROUP BY partner_code
"""

REVENUE_PARTNER_KEY_REBUILD_SQL = """
SELECT * FROM revenue r
WHERE partner_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM partners p WHERE p.partner_code = r.partner_code)
"""

PARTNER_NAME_CODE_COUNTS_SQL = """
SELECT partner, COUNT(partner_code) AS code_rows FROM partners
WHERE partner IS NOT NULL GROUP BY partner
"""

PARTNER_DUPLICATE_NAMES_SQL = """
SELECT partner, COUNT(*) AS code_rows, list_sort(list(DISTINCT partner_code)) AS codes
FROM partners WHERE partner IS NOT NULL AND partner_code IS NOT NULL
GROUP BY partner HAVING COUNT(*) > 1
"""

GUID_DUPLICATE_NAMES_SQL = """
SELECT name_nom, COUNT(DISTINCT id_guid) AS ids, list_sort(list(DISTINCT id_guid)) AS id_guids
FROM guid WHERE name_nom IS NOT NULL
GROUP BY name_nom HAVING COUNT(DISTINCT id_guid) > 1
"""

PRICES_DUPLICATE_PRODUCTS_SQL = """
SELECT id_guid, COUNT(*) AS rows,
       COUNT(DISTINCT struct_pack(a := price_start, b := price_start2, c := price_test))
         AS distinct_rows
FROM prices GROUP BY id_guid HAVING COUNT(*) > 1
"""

REVENUE_EXACT_DUPLICATES_SQL = """
SELECT *, COUNT(*) AS copies FROM revenue GROUP BY ALL HAVING COUNT(*) > 1
"""

_FAIL_DATE = f"(NOT {blank_sql('date_sale')} AND {time_sql('date_sale')} IS NULL)"
_FAIL_COUNT = (f"(NOT {blank_sql('count')} AND NOT regexp_full_match(trim(count), "
               f"'[+-]?[0-9]+(\\.0+)?'))")
_FAIL_PRICE = (f"(NOT {blank_sql('price_deal')} AND NOT regexp_full_match(trim(price_deal), "
               f"'[+-]?[0-9]+(\\.[0-9]+)?'))")
ANY_FIELD_UNREADABLE = f"({_FAIL_DATE} OR {_FAIL_COUNT} OR {_FAIL_PRICE})"

REVENUE_PARSE_FAILURES_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([CASE WHEN {_FAIL_DATE} THEN 'date_sale' END,
                         CASE WHEN {_FAIL_COUNT} THEN 'count' END,
                         CASE WHEN {_FAIL_PRICE} THEN 'price_deal' END], lambda x: x IS NOT NULL)
            AS failed
  FROM revenue
) WHERE len(failed) > 0
"""

PRODUCT_PRICE_COVERAGE_SQL = f"""
WITH ids AS (SELECT DISTINCT id_guid FROM guid),
p AS (SELECT id_guid, COUNT(*) AS price_rows, COUNT({list_price_sql()}) AS priced_rows
      FROM prices GROUP BY id_guid)
SELECT ids.id_guid, COALESCE(price_rows, 0) AS price_rows, COALESCE(priced_rows, 0) AS priced_rows,
       CASE WHEN COALESCE(price_rows, 0) = 0 THEN 'none'
            WHEN COALESCE(priced_rows, 0) = 0 THEN 'unpriced'
            WHEN price_rows > 1 THEN 'several' ELSE 'single' END AS status
FROM ids LEFT JOIN p ON p.id_guid = ids.id_guid
"""

PRICE_FALLBACK_SOURCES_SQL = f"""
SELECT source, COUNT(*) AS rows, COUNT(DISTINCT id_guid) AS products FROM (
  SELECT id_guid,
         CASE WHEN {decimal_sql('price_start')} IS NOT NULL THEN 'price_start'
              WHEN {decimal_sql('price_start2')} IS NOT NULL THEN 'price_start2'
              WHEN {decimal_sql('price_test')} IS NOT NULL THEN 'price_test'
              ELSE 'none' END AS source
  FROM prices
) GROUP BY source
"""

WAREHOUSE_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(regexp_replace(warehouse, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS form,
         warehouse AS spelling,
         COUNT(*) AS lines
  FROM revenue WHERE warehouse IS NOT NULL GROUP BY 1, 2
)
SELECT form, spelling, lines FROM s
WHERE form IN (SELECT form FROM s GROUP BY form HAVING COUNT(*) > 1)
"""

_PROFILE_PARTS = []
for _c in REVENUE_COLUMNS:
    _q = f'"{_c}"'
    _empty = "0" if _c == "index" else f"COUNT(CASE WHEN trim({_q}) = '' THEN 1 END)"
    _bad = {"date_sale": _FAIL_DATE, "count": _FAIL_COUNT, "price_deal": _FAIL_PRICE}.get(_c)
    _bad_expr = f"CAST(COUNT(CASE WHEN {_bad} THEN 1 END) AS BIGINT)" if _bad else "CAST(NULL AS BIGINT)"
    _PROFILE_PARTS.append(
        f"SELECT '{_c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({_q}) AS nulls, "
        f"CAST({_empty} AS BIGINT) AS empties, {_bad_expr} AS unreadable, "
        f"COUNT(DISTINCT {_q}) AS \"distinct\" FROM revenue")
REVENUE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

