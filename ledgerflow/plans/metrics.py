"""Sales and project metrics per partner, warehouse, document and period.

All of these are single-pass aggregates over the fact with built-in
expressions; hot keys (one partner code or warehouse can carry a large share
of the rows) are absorbed by map-side partial aggregation before the shuffle.
Windows only run over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import list_price, month_label, plain_decimal, sale_time, whole_number
from ledgerflow.operators.joins import dimension
from ledgerflow.operators.summaries import exact_mean
from ledgerflow.plans.sql_rules import decimal_sql, list_price_sql, month_sql, time_sql, whole_sql

AMOUNT_TYPE = "decimal(38,2)"


def _zero_sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def line_amount(units: str | Column = "units", price: str | Column = "price_deal") -> Column:
    """Exact units × price of one line, NULL unless both are present."""
    u = F.col(units) if isinstance(units, str) else units
    p = F.col(price) if isinstance(price, str) else price
    return u.cast("decimal(19,0)") * p


def _amount_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE)


TYPED_SALES_COLUMNS = ["id_guid", "warehouse", "registr", "partner_code", "sale_time", "units",
                       "price_deal"]


def typed_sales(revenue: DataFrame) -> DataFrame:
    """Sales lines with their text read, from the raw table or an already typed copy.

    Given the published ``revenue_typed`` table (which carries ``sale_time``
    and ``units``), the columns are taken as they are, so a deployment can
    read the text once and run every metric on the typed copy.
    """
    if {"sale_time", "units"} <= set(revenue.columns):
        return revenue.select(*TYPED_SALES_COLUMNS)
    return revenue.select(
        "id_guid", "warehouse", "registr", "partner_code",
        sale_time("date_sale").alias("sale_time"),
        whole_number("count").alias("units"),
        plain_decimal("price_deal").alias("price_deal"))


def project_month_totals(test_values: DataFrame) -> DataFrame:
    """Rows, summed values and distinct partners per project and month, before any join."""
    return (test_values
            .where(F.col("project").isNotNull())
            .select("project", "partner_code", month_label(sale_time("date")).alias("month"),
                    whole_number("values").alias("v"))
            .where(F.col("month").isNotNull())
            .groupBy("project", "month")
            .agg(F.count(F.lit(1)).alias("rows"), _zero_sum("v").alias("values"),
                 F.countDistinct("partner_code").alias("partners")))


def partner_month_units(revenue: DataFrame) -> DataFrame:
    """Lines, units and exact sales amount per partner code and calendar month."""
    return (typed_sales(revenue)
            .where(F.col("partner_code").isNotNull() & F.col("sale_time").isNotNull())
            .groupBy("partner_code", month_label("sale_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), _zero_sum("units").alias("units"),
                 _amount_sum(line_amount()).alias("amount")))


def warehouse_month_volume(revenue: DataFrame) -> DataFrame:
    """Lines, units and distinct documents per warehouse (NULL included) and month."""
    return (typed_sales(revenue)
            .where(F.col("sale_time").isNotNull())
            .groupBy("warehouse", month_label("sale_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), _zero_sum("units").alias("units"),
                 F.countDistinct("registr").alias("documents")))


def document_totals(revenue: DataFrame) -> DataFrame:
    """Lines, units, exact amount and distinct partners per registering document."""
    return (typed_sales(revenue)
            .groupBy("registr")
            .agg(F.count(F.lit(1)).alias("lines"), _zero_sum("units").alias("units"),
                 _amount_sum(line_amount()).alias("amount"),
                 F.countDistinct("partner_code").alias("partners")))


def partner_return_rate(revenue: DataFrame) -> DataFrame:
    """Units sold, units returned (negative counts) and their ratio per partner code."""
    units = F.col("units")
    return (typed_sales(revenue)
            .where(F.col("partner_code").isNotNull())
            .groupBy("partner_code")
            .agg(_zero_sum(F.when(units > 0, units)).alias("sold"),
                 _zero_sum(F.when(units < 0, -units)).alias("returned"))
            .withColumn("return_rate",
                        F.when(F.col("sold") != 0,
                               F.col("returned").cast("double") / F.col("sold").cast("double"))))


def partner_yearly_change(revenue: DataFrame) -> DataFrame:
    """Units per partner code and year, with the previous calendar year's units and the change."""
    yearly = (typed_sales(revenue)
              .where(F.col("partner_code").isNotNull() & F.col("sale_time").isNotNull())
              .groupBy("partner_code", F.year("sale_time").alias("year"))
              .agg(_zero_sum("units").alias("units")))
    w = Window.partitionBy("partner_code").orderBy("year")
    prev_year, prev_units = F.lag("year").over(w), F.lag("units").over(w)
    return (yearly
            .withColumn("previous_units", F.when(prev_year == F.col("year") - 1, prev_units))
            .withColumn("change", F.col("units") - F.col("previous_units"))
            .select("partner_code", "year", "units", "previous_units", "change"))


def top_partners_by_warehouse(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partner codes with most units in each warehouse; ties at the boundary kept.

    ``rank`` is 1 plus the number of codes of the warehouse with strictly more
    units. The rank window runs over one row per (warehouse, partner code).
    """
    grouped = (typed_sales(revenue)
               .where(F.col("warehouse").isNotNull() & F.col("partner_code").isNotNull())
               .groupBy("warehouse", "partner_code")
               .agg(_zero_sum("units").alias("units")))
    w = Window.partitionBy("warehouse").orderBy(F.col("units").desc())
    return (grouped.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def deal_vs_list_price(revenue: DataFrame, prices: DataFrame) -> DataFrame:
    """Per product: mean deal price, mean list price and their ratio (NULL for a zero list mean)."""
    deal = (revenue.select("id_guid", plain_decimal("price_deal").alias("p"))
            .groupBy("id_guid").agg(exact_mean("p").alias("deal_mean")))
    listed = (prices.select("id_guid", list_price().alias("p"))
              .groupBy("id_guid").agg(exact_mean("p").alias("list_mean")))
    return (deal.join(listed, "id_guid", "inner")
            .where(F.col("deal_mean").isNotNull() & F.col("list_mean").isNotNull())
            .withColumn("ratio", F.when(F.col("list_mean") != 0,
                                        F.col("deal_mean") / F.col("list_mean"))))


def partner_product_breadth(revenue: DataFrame, guid: DataFrame) -> DataFrame:
    """Lines, distinct products and distinct product types bought per partner code.

    Types come from distinct (partner, product) pairs joined to the product
    table, so repeated product rows or sales lines never multiply a count.
    """
    sales = revenue.where(F.col("partner_code").isNotNull()).select("partner_code", "id_guid")
    counts = sales.groupBy("partner_code").agg(F.count(F.lit(1)).alias("lines"),
                                               F.countDistinct("id_guid").alias("products"))
    pairs = sales.where(F.col("id_guid").isNotNull()).distinct()
    types_of = guid.where(F.col("vid_nom").isNotNull()).select("id_guid", "vid_nom").distinct()
    types = (pairs.join(dimension(types_of), "id_guid", "inner")
             .groupBy("partner_code").agg(F.countDistinct("vid_nom").alias("types")))
    return (counts.join(types, "partner_code", "left")
            .select("partner_code", "lines", "products",
                    F.coalesce(F.col("types"), F.lit(0)).alias("types")))


# A registering document's text: its kind, its number, then "от" and its own time stamp.
DOCUMENT_TEXT_PATTERN = r"^(.*) (\S+) от ([0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def document_kind(registr: str | Column = "registr") -> Column:
    """The kind of a registering document (the text before its number), NULL if unreadable."""
    r = F.col(registr) if isinstance(registr, str) else registr
    return F.when(r.rlike(DOCUMENT_TEXT_PATTERN), F.regexp_extract(r, DOCUMENT_TEXT_PATTERN, 1))


def document_kind_month_totals(revenue: DataFrame) -> DataFrame:
    """Documents, lines, units and exact amount per document kind and sale month.

    Sales, customer returns and corrections arrive as different document
    kinds; this splits each month's volume by kind. Rows with an unreadable
    sale date are dropped; an unreadable document text is its own (NULL) kind.
    """
    return (typed_sales(revenue)
            .where(F.col("sale_time").isNotNull())
            .groupBy(document_kind("registr").alias("kind"), month_label("sale_time").alias("month"))
            .agg(F.countDistinct("registr").alias("documents"),
                 F.count(F.lit(1)).alias("lines"), _zero_sum("units").alias("units"),
                 _amount_sum(line_amount()).alias("amount")))


def product_abc_classes(revenue: DataFrame, guid: DataFrame) -> DataFrame:
    """Products by what they bring: class A up to 80 percent of sales amount, B up to 95, else C.

    A product's class follows from the share of products with a greater amount. The running
    sum is taken in bands of similar amounts and then moved up by the bands above, so no task
    orders all products.
    """
    sales = typed_sales(revenue).where(F.col("id_guid").isNotNull())
    amounts = sales.groupBy("id_guid").agg(_amount_sum(line_amount()).alias("amount"))
    levels = (amounts.where("amount > 0").groupBy("amount")
              .agg(F.sum("amount").alias("sold"))
              .withColumn("band", F.floor(8 * F.log2(F.col("amount").cast("double")))))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (levels.groupBy("band").agg(F.sum("sold").alias("of_band"))
             .select("band", F.coalesce(F.sum("of_band").over(above), F.lit(0))
                     .alias("bands_above")))
    within = Window.partitionBy("band").orderBy(F.desc("amount")).rowsBetween(
        Window.unboundedPreceding, -1)
    greater = (levels.withColumn("in_band", F.coalesce(F.sum("sold").over(within), F.lit(0)))
               .join(bands, "band")
               .select("amount", (F.col("bands_above") + F.col("in_band")).cast("double")
                       .alias("greater")))
    total = levels.select(F.sum("sold").cast("double")).scalar()
    share = F.coalesce(F.col("greater"), total) / total * 100
    names = guid.groupBy("id_guid").agg(F.max("name_nom").alias("name_nom"))
    return (amounts.join(greater, "amount", "left").join(names, "id_guid", "left")
            .withColumn("share_before", share)
            .select("id_guid", "name_nom", "amount", "share_before",
                    F.when((F.col("amount") > 0) & (F.col("share_before") < 80), "A")
                    .when((F.col("amount") > 0) & (F.col("share_before") < 95), "B")
                    .otherwise("C").alias("abc_class")))


def partner_cohort_retention(revenue: DataFrame) -> DataFrame:
    """Of the partners that first bought in a month, how many buy again in each later month.

    Lines are reduced to one row per partner and month before anything else.
    """
    month = F.year("sale_time") * 12 + F.month("sale_time") - 1
    active = (typed_sales(revenue)
              .where(F.col("partner_code").isNotNull() & F.col("sale_time").isNotNull()
                     & (F.col("units") > 0))
              .select("partner_code", month.alias("month")).distinct())
    first = active.groupBy("partner_code").agg(F.min("month").alias("first"))
    counts = (active.join(first, "partner_code").groupBy("first", "month")
              .agg(F.count(F.lit(1)).alias("partners")))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("partners"))).over(
        Window.partitionBy("first"))
    return (counts.withColumn("cohort_size", size)
            .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12),
                                    F.col("first") % 12 + 1).alias("cohort"),
                    (F.col("month") - F.col("first")).cast("int").alias("months_later"),
                    "partners", "cohort_size",
                    (F.col("partners").cast("double") / F.col("cohort_size") * 100)
                    .alias("retention_pct")))


# ---------------------------------------------------------------- reference SQL

_W = whole_sql("count")
_P = decimal_sql("price_deal")
_T = time_sql("date_sale")

PROJECT_MONTH_TOTALS_SQL = f"""
SELECT project, {month_sql('date')} AS month, COUNT(*) AS rows,
       CAST(COALESCE(SUM({whole_sql('"values"')}), 0) AS BIGINT) AS "values",
       COUNT(DISTINCT partner_code) AS partners
FROM test_values
WHERE project IS NOT NULL AND {time_sql('date')} IS NOT NULL
GROUP BY 1, 2
"""

PARTNER_MONTH_UNITS_SQL = f"""
SELECT partner_code, strftime({_T}, '%Y-%m') AS month, COUNT(*) AS lines,
       CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST({_W} AS DECIMAL(19,0)) * {_P}), 0) AS DECIMAL(38,2)) AS amount
FROM revenue WHERE partner_code IS NOT NULL AND {_T} IS NOT NULL
GROUP BY 1, 2
"""

WAREHOUSE_MONTH_VOLUME_SQL = f"""
SELECT warehouse, strftime({_T}, '%Y-%m') AS month, COUNT(*) AS lines,
       CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units, COUNT(DISTINCT registr) AS documents
FROM revenue WHERE {_T} IS NOT NULL
GROUP BY 1, 2
"""

DOCUMENT_TOTALS_SQL = f"""
SELECT registr, COUNT(*) AS lines, CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST({_W} AS DECIMAL(19,0)) * {_P}), 0) AS DECIMAL(38,2)) AS amount,
       COUNT(DISTINCT partner_code) AS partners
FROM revenue GROUP BY registr
"""

PARTNER_RETURN_RATE_SQL = f"""
WITH g AS (
  SELECT partner_code,
         CAST(COALESCE(SUM(CASE WHEN {_W} > 0 THEN {_W} END), 0) AS BIGINT) AS sold,
         CAST(COALESCE(SUM(CASE WHEN {_W} < 0 THEN -{_W} END), 0) AS BIGINT) AS returned
  FROM revenue WHERE partner_code IS NOT NULL GROUP BY partner_code
)
SELECT partner_code, sold, returned,
       CASE WHEN sold <> 0 THEN CAST(returned AS DOUBLE) / CAST(sold AS DOUBLE) END AS return_rate
FROM g
"""

PARTNER_YEARLY_CHANGE_SQL = f"""
WITH y AS (
  SELECT partner_code, CAST(year({_T}) AS INTEGER) AS year,
         CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units
  FROM revenue WHERE partner_code IS NOT NULL AND {_T} IS NOT NULL GROUP BY 1, 2
)
SELECT a.partner_code, a.year, a.units, b.units AS previous_units, a.units - b.units AS change
FROM y a LEFT JOIN y b ON b.partner_code = a.partner_code AND b.year = a.year - 1
"""

TOP_PARTNERS_BY_WAREHOUSE_SQL = f"""
WITH g AS (
  SELECT warehouse, partner_code, CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units
  FROM revenue WHERE warehouse IS NOT NULL AND partner_code IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY warehouse ORDER BY units DESC) AS INTEGER) AS rank FROM g
)
SELECT * FROM r WHERE rank <= 10
"""

DEAL_VS_LIST_PRICE_SQL = f"""
WITH d AS (
  SELECT id_guid, CAST(SUM({_P}) AS DOUBLE) / NULLIF(COUNT({_P}), 0) AS deal_mean
  FROM revenue GROUP BY id_guid
), l AS (
  SELECT id_guid, CAST(SUM({list_price_sql()}) AS DOUBLE) / NULLIF(COUNT({list_price_sql()}), 0)
         AS list_mean
  FROM prices GROUP BY id_guid
)
SELECT d.id_guid, deal_mean, list_mean,
       CASE WHEN list_mean <> 0 THEN deal_mean / list_mean END AS ratio
FROM d JOIN l ON l.id_guid = d.id_guid
WHERE deal_mean IS NOT NULL AND list_mean IS NOT NULL
"""

PARTNER_PRODUCT_BREADTH_SQL = """
WITH c AS (
  SELECT partner_code, COUNT(*) AS lines, COUNT(DISTINCT id_guid) AS products
  FROM revenue WHERE partner_code IS NOT NULL GROUP BY partner_code
), t AS (
  SELECT r.partner_code, COUNT(DISTINCT g.vid_nom) AS types
  FROM (SELECT DISTINCT partner_code, id_guid FROM revenue
        WHERE partner_code IS NOT NULL AND id_guid IS NOT NULL) r
  JOIN guid g ON g.id_guid = r.id_guid
  GROUP BY r.partner_code
)
SELECT c.partner_code, c.lines, c.products, COALESCE(t.types, 0) AS types
FROM c LEFT JOIN t ON t.partner_code = c.partner_code
"""

_KIND = ("CASE WHEN regexp_full_match(registr, '(.*) (\\S+) от ([0-9]{2}\\.[0-9]{2}\\.[0-9]{4} "
         "[0-9]{2}:[0-9]{2}:[0-9]{2})') THEN regexp_extract(registr, '^(.*) (\\S+) от "
         "([0-9]{2}\\.[0-9]{2}\\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})$', 1) END")

DOCUMENT_KIND_MONTH_TOTALS_SQL = f"""
SELECT {_KIND} AS kind, strftime({_T}, '%Y-%m') AS month, COUNT(DISTINCT registr) AS documents,
       COUNT(*) AS lines, CAST(COALESCE(SUM({_W}), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST({_W} AS DECIMAL(19,0)) * {_P}), 0) AS DECIMAL(38,2)) AS amount
FROM revenue WHERE {_T} IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH amounts AS (
  SELECT id_guid, CAST(COALESCE(SUM({whole_sql("count")} * {decimal_sql("price_deal")}), 0)
                       AS DECIMAL(38,2)) AS amount
  FROM revenue WHERE id_guid IS NOT NULL GROUP BY id_guid),
levels AS (SELECT amount, SUM(amount) AS sold FROM amounts WHERE amount > 0 GROUP BY amount),
running AS (
  SELECT amount, COALESCE(SUM(sold) OVER (ORDER BY amount DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM levels),
shares AS (
  SELECT a.id_guid, a.amount,
         CAST(COALESCE(r.above, t.total) AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 AS share_before
  FROM amounts a LEFT JOIN running r ON a.amount = r.amount
  CROSS JOIN (SELECT SUM(sold) AS total FROM levels) t),
names AS (SELECT id_guid, MAX(name_nom) AS name_nom FROM guid GROUP BY id_guid)
SELECT s.id_guid, n.name_nom, s.amount, s.share_before,
       CASE WHEN s.amount > 0 AND s.share_before < 80 THEN 'A'
            WHEN s.amount > 0 AND s.share_before < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares s LEFT JOIN names n ON s.id_guid = n.id_guid
"""

PARTNER_COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT partner_code, year({time_sql("date_sale")}) * 12
                                + month({time_sql("date_sale")}) - 1 AS m
  FROM revenue
  WHERE partner_code IS NOT NULL AND {time_sql("date_sale")} IS NOT NULL
    AND {whole_sql("count")} > 0),
firsts AS (SELECT partner_code, MIN(m) AS f FROM active GROUP BY partner_code),
sizes AS (SELECT f, COUNT(*) AS n FROM firsts GROUP BY f)
SELECT printf('%04d-%02d', f.f // 12, f.f % 12 + 1) AS cohort,
       CAST(a.m - f.f AS INTEGER) AS months_later, COUNT(*) AS partners, s.n AS cohort_size,
       CAST(COUNT(*) AS DOUBLE) / s.n * 100 AS retention_pct
FROM active a JOIN firsts f ON a.partner_code = f.partner_code JOIN sizes s ON s.f = f.f
GROUP BY f.f, a.m, s.n
"""
