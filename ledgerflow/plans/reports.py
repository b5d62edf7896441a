"""Sales reports: volumes, quarter prices, day matrices, project shares, cross-tabs.

Every report is a function from source DataFrames to a result DataFrame; the
plan is declared with built-in expressions so Catalyst prunes columns, pushes
date ranges into the Parquet scan and keeps the arithmetic in generated code.
Aggregation happens before anything is windowed or joined back, so windows
and share totals only ever see aggregated rows.

Each report has a reference statement in DuckDB SQL (``*_SQL``) over the raw
tables, used by the tests to check the Spark plan against another engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import (
    day_label,
    list_price,
    month_label,
    sale_time,
    whole_number,
)
from ledgerflow.operators.joins import (
    BROADCAST_MAX_ROWS,
    aggregate_through,
    fit_broadcast_all,
    join_inner,
    join_star,
)
from ledgerflow.operators.summaries import (
    percent_of_group,
    pivot_grand_total,
    pivot_margins,
    pivot_row_subtotal,
    share_percent,
)
from ledgerflow.plans.metrics import typed_sales
from ledgerflow.plans.sql_rules import (
    decimal_sql,
    list_price_sql,
    month_sql,
    share_sql,
    time_sql,
    whole_sql,
)
from ledgerflow.session import dealt

DAY_LABELS = [f"{d:02d}" for d in range(1, 32)]
REPORT_YEARS = (2020, 2021)
#: Over which rows the quarter price report takes its means.
PRICE_LINE = ["partner", "warehouse", "name_nom"]


# ---------------------------------------------------------------- periods

def quarter_bounds(year: int, quarter: int) -> tuple[str, str]:
    """Half-open ``[start, end)`` text bounds of a calendar quarter."""
    start_month = 3 * (quarter - 1) + 1
    end_year, end_month = (year + 1, 1) if quarter == 4 else (year, start_month + 3)
    return f"{year:04d}-{start_month:02d}-01", f"{end_year:04d}-{end_month:02d}-01"


def text_prefilter(col: str, years, quarter: int) -> Column:
    """A range test on the raw date text that Parquet can evaluate on row-group statistics.

    It admits every row whose parsed time lies in the quarters (the bare date of
    the first day sorts inside the range, text past the last day does not), so
    the exact test on the parsed time can follow without losing rows.
    """
    cond = F.lit(False)
    for y in years:
        lo, hi = quarter_bounds(y, quarter)
        cond = cond | ((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))
    return cond


def quarter_months(years, quarter: int) -> list[str]:
    """``yyyy-MM`` labels of the chosen quarters."""
    first = 3 * (quarter - 1) + 1
    return [f"{y:04d}-{m:02d}" for y in years for m in range(first, first + 3)]


def month_partition_filter(df: DataFrame, years, quarter: int) -> Column:
    """A filter on the ``sale_month`` partition column when the table has one, else TRUE.

    On a sales table partitioned by month this prunes whole partitions before
    any file is opened.
    """
    if "sale_month" in df.columns:
        return F.col("sale_month").isin(quarter_months(years, quarter))
    return F.lit(True)


def in_quarters(ts: Column, years, quarter: int) -> Column:
    cond = F.lit(False)
    for y in years:
        lo, hi = quarter_bounds(y, quarter)
        cond = cond | ((ts >= F.lit(lo).cast("timestamp_ntz")) &
                       (ts < F.lit(hi).cast("timestamp_ntz")))
    return cond


def filter_ranges(df: DataFrame, col: str, ranges: list[tuple[str, str]]) -> DataFrame:
    """Rows whose value lies inside any of several inclusive ``(low, high)`` ranges."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(col).between(F.lit(lo), F.lit(hi))
    return df.where(cond)


def filter_calendar(df: DataFrame, ts: str | Column, years, months) -> DataFrame:
    """Rows of the chosen months of the chosen years."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return df.where(F.year(t).isin(list(years)) & F.month(t).isin(list(months)))


# ---------------------------------------------------------------- volume reports

def _volume_groups(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``count_sum`` per (partner code, product type, warehouse) over the joined sales.

    With both dimensions small enough to broadcast, the fact streams through
    two broadcast joins into one aggregate. Otherwise each side is first
    collapsed to its join key — sales to (product, partner, warehouse) sums,
    product types and price rows to multiplicities — so the shuffle join moves
    partial sums instead of sales lines and a hot product is pre-summed in
    every task. Sum × multiplicities equals the sum over the multiplied rows,
    NULL sums included.
    """
    fact = typed_sales(revenue).select("id_guid", "partner_code", "warehouse", "units")
    types = guid.select("id_guid", "vid_nom")
    listed = prices.select("id_guid")
    keys = ["partner_code", "vid_nom", "warehouse"]
    if all(fit_broadcast_all([types, listed], max_rows)):
        rows = fact.join(F.broadcast(types), "id_guid").join(F.broadcast(listed), "id_guid")
        return rows.groupBy(*keys).agg(F.sum("units").alias("count_sum"))
    sales = (fact.where(F.col("id_guid").isNotNull())
             .groupBy("id_guid", "partner_code", "warehouse")
             .agg(F.sum("units").alias("units")))
    type_rows = (types.where(F.col("id_guid").isNotNull())
                 .groupBy("id_guid", "vid_nom").agg(F.count(F.lit(1)).alias("type_rows")))
    price_rows = (listed.where(F.col("id_guid").isNotNull())
                  .groupBy("id_guid").agg(F.count(F.lit(1)).alias("price_rows")))
    joined = sales.join(type_rows, "id_guid").join(price_rows, "id_guid")
    weighted = F.col("units") * F.col("type_rows") * F.col("price_rows")
    return joined.groupBy(*keys).agg(F.sum(weighted).alias("count_sum"))


def volume_grouped_report(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                          max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Units per partner code, product type and warehouse, over the joined sales.

    SQL grouping: NULL keys are groups, a group without a readable count is
    NULL. The prices join selects nothing but still filters and multiplies.
    """
    return _volume_groups(revenue, guid, prices, max_rows)


def volume_window_report(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The same groups, each carrying its partner code and type's total over all warehouses.

    Equivalent to ``DISTINCT`` over a window sum on the joined rows, but groups
    first: the window then runs over one row per warehouse of each pair.
    """
    w = Window.partitionBy("partner_code", "vid_nom")
    return (_volume_groups(revenue, guid, prices, max_rows)
            .withColumn("count_sum", F.sum("count_sum").over(w)))


_VOLUME_JOIN = f"""
  FROM revenue r
  JOIN guid g ON g.id_guid = r.id_guid
  JOIN prices p ON p.id_guid = r.id_guid"""

VOLUME_GROUPED_REPORT_SQL = f"""
SELECT r.partner_code, g.vid_nom, r.warehouse, SUM({whole_sql('r.count')}) AS count_sum
{_VOLUME_JOIN}
GROUP BY r.partner_code, g.vid_nom, r.warehouse
"""

VOLUME_WINDOW_REPORT_SQL = f"""
SELECT DISTINCT r.partner_code, g.vid_nom, r.warehouse,
       SUM({whole_sql('r.count')}) OVER (PARTITION BY r.partner_code, g.vid_nom) AS count_sum
{_VOLUME_JOIN}
"""


# ---------------------------------------------------------------- quarter reports

def quarter_sales(revenue: DataFrame, guid: DataFrame, prices: DataFrame, partners: DataFrame,
                  years=REPORT_YEARS, quarter: int = 1) -> DataFrame:
    """Joined, typed sales of the chosen quarters with every report key present.

    Columns: partner, warehouse, name_nom, sale_time, units, price_deal,
    product_price. From the raw sales table, the month partition filter (when
    the table is partitioned by month) and a range on the raw date text reach
    the scan before the exact half-open test on the parsed time; from the
    typed copy, the time range itself is pushed down.
    """
    if "date_sale" in revenue.columns:
        revenue = revenue.where(month_partition_filter(revenue, years, quarter)
                                & text_prefilter("date_sale", years, quarter))
    fact = (typed_sales(revenue)
            .where(F.col("warehouse").isNotNull() & in_quarters(F.col("sale_time"), years, quarter))
            .select("id_guid", "partner_code", "warehouse", "sale_time", "units", "price_deal"))
    products = guid.where(F.col("name_nom").isNotNull()).select("id_guid", "name_nom")
    price_rows = prices.select("id_guid", list_price().alias("product_price"))
    names = partners.where(F.col("partner").isNotNull()).select("partner_code", "partner")
    joined = join_star(fact, [(products, "id_guid"), (price_rows, "id_guid"),
                              (names, "partner_code")])
    return joined.select("partner", "warehouse", "name_nom", "sale_time", "units",
                         "price_deal", "product_price")


def _month_day_cells(sales: DataFrame) -> DataFrame:
    return (sales.withColumn("date_sale", month_label("sale_time"))
            .withColumn("day", day_label("sale_time")))


def quarter_rows_from_star(star: DataFrame, years=REPORT_YEARS, quarter: int = 1) -> DataFrame:
    """The quarter reports' rows taken from a materialized ``sales_star_join`` table.

    The star table holds every joined line; this keeps the chosen quarters and
    the lines with all report keys, like ``quarter_sales`` does from the raw
    tables, so several reports can share one join.
    """
    return (star
            .where(F.col("partner").isNotNull() & F.col("warehouse").isNotNull()
                   & F.col("name_nom").isNotNull()
                   & in_quarters(F.col("sale_time"), years, quarter))
            .select("partner", "warehouse", "name_nom", "sale_time", "units", "price_deal",
                    "product_price"))


def quarter_month_sums(sales: DataFrame) -> DataFrame:
    """Sums per product line and month from joined quarter rows; they add up over any split."""
    keys = ["partner", "warehouse", "name_nom", "date_sale"]
    # the sums are many times wider than the rows, so the rows are dealt out
    cells = _month_day_cells(dealt(sales, *PRICE_LINE))
    day_cells = [F.coalesce(F.sum(F.when(F.col("day") == F.lit(d), F.col("units"))), F.lit(0))
                 .alias(d) for d in DAY_LABELS]
    return cells.groupBy(*keys).agg(
        *day_cells,
        F.coalesce(F.sum("units"), F.lit(0)).alias("All"), F.count(F.lit(1)).alias("_rows"),
        F.sum("price_deal").alias("_deal_sum"), F.count("price_deal").alias("_deal_n"),
        F.sum("product_price").alias("_list_sum"), F.count("product_price").alias("_list_n"))


def quarter_prices_of(monthly: DataFrame) -> DataFrame:
    """The quarter price report from its sums per month."""
    line = Window.partitionBy(*PRICE_LINE)

    def pooled(total: str, n: str) -> Column:
        return F.try_divide(F.sum(total).over(line).cast("double"),
                            F.sum(n).over(line).cast("double"))

    return (monthly
            .withColumn("price_deal", pooled("_deal_sum", "_deal_n"))
            .withColumn("product_price", pooled("_list_sum", "_list_n"))
            .where(F.col("price_deal").isNotNull() | F.col("product_price").isNotNull())
            .select("partner", "warehouse", "name_nom", "price_deal", "product_price",
                    "date_sale", *DAY_LABELS, "All"))


def quarter_price_cells(sales: DataFrame) -> DataFrame:
    """The quarter price report from joined quarter rows (see ``quarter_price_report``)."""
    return quarter_prices_of(quarter_month_sums(sales))


def daily_units_cells(sales: DataFrame) -> DataFrame:
    """The day matrix with margins from joined quarter rows (see ``quarter_daily_units_matrix``)."""
    keys = ["partner", "warehouse", "name_nom", "date_sale"]
    return pivot_margins(_month_day_cells(sales), keys, "day", "units", DAY_LABELS,
                         total_label="All")


def quarter_price_report(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                         partners: DataFrame, years=REPORT_YEARS, quarter: int = 1) -> DataFrame:
    """Flagship report: period mean prices beside units per day of each month.

    One row per (partner, warehouse, product name, month). The two means pool
    every kept row of (partner, warehouse, product name) over all chosen years,
    unweighted by quantity; every month row repeats them. Day cells and the
    month total ``All`` are 0 where nothing sold.

    Plan: one aggregate on the four keys carries the day sums and each price's
    exact sum and count; a window over the (at most a few) month rows of each
    product line turns those into the pooled means. The fact is read once.
    """
    return quarter_price_cells(quarter_sales(revenue, guid, prices, partners, years, quarter))


def quarter_daily_units_matrix(revenue: DataFrame, guid: DataFrame, prices: DataFrame,
                               partners: DataFrame, years=REPORT_YEARS,
                               quarter: int = 1) -> DataFrame:
    """Units per day of month for each product line and month, with margins.

    Day cells and ``All`` are 0 where nothing sold. One more row, flagged
    ``is_total`` with NULL keys, holds the column sums of all others.
    """
    return daily_units_cells(quarter_sales(revenue, guid, prices, partners, years, quarter))


def _quarter_sql_rows() -> str:
    t = time_sql("r.date_sale")
    return f"""
  SELECT pa.partner, r.warehouse, g.name_nom, {t} AS ts, {whole_sql('r.count')} AS units,
         {decimal_sql('r.price_deal')} AS price_deal, {list_price_sql('p')} AS product_price
  FROM revenue r
  JOIN guid g ON g.id_guid = r.id_guid
  JOIN prices p ON p.id_guid = r.id_guid
  JOIN partners pa ON pa.partner_code = r.partner_code
  WHERE pa.partner IS NOT NULL AND r.warehouse IS NOT NULL AND g.name_nom IS NOT NULL
    AND (({t} >= TIMESTAMP '2020-01-01' AND {t} < TIMESTAMP '2020-04-01')
      OR ({t} >= TIMESTAMP '2021-01-01' AND {t} < TIMESTAMP '2021-04-01'))"""


_DAY_SUMS_SQL = ",\n".join(
    f"  CAST(COALESCE(SUM(CASE WHEN strftime(ts, '%d') = '{d}' THEN units END), 0) AS BIGINT)"
    f" AS \"{d}\"" for d in DAY_LABELS)

QUARTER_PRICE_REPORT_SQL = f"""
WITH s AS ({_quarter_sql_rows()}
), means AS (
  SELECT partner, warehouse, name_nom,
         CAST(SUM(price_deal) AS DOUBLE) / NULLIF(COUNT(price_deal), 0) AS price_deal,
         CAST(SUM(product_price) AS DOUBLE) / NULLIF(COUNT(product_price), 0) AS product_price
  FROM s GROUP BY partner, warehouse, name_nom
), days AS (
  SELECT partner, warehouse, name_nom, strftime(ts, '%Y-%m') AS date_sale,
{_DAY_SUMS_SQL},
  CAST(COALESCE(SUM(units), 0) AS BIGINT) AS "All"
  FROM s GROUP BY partner, warehouse, name_nom, strftime(ts, '%Y-%m')
)
SELECT m.partner, m.warehouse, m.name_nom, m.price_deal, m.product_price, d.* EXCLUDE
       (partner, warehouse, name_nom)
FROM means m JOIN days d USING (partner, warehouse, name_nom)
WHERE m.price_deal IS NOT NULL OR m.product_price IS NOT NULL
"""

QUARTER_DAILY_UNITS_MATRIX_SQL = f"""
WITH s AS ({_quarter_sql_rows()}
), days AS (
  SELECT partner, warehouse, name_nom, strftime(ts, '%Y-%m') AS date_sale,
         GROUPING(partner, warehouse, name_nom, strftime(ts, '%Y-%m')) > 0 AS is_total,
{_DAY_SUMS_SQL},
  CAST(COALESCE(SUM(units), 0) AS BIGINT) AS "All"
  FROM s GROUP BY GROUPING SETS ((partner, warehouse, name_nom, strftime(ts, '%Y-%m')), ())
)
SELECT * FROM days
"""


# ---------------------------------------------------------------- project shares

def project_share_rows(test_values: DataFrame, partners: DataFrame) -> DataFrame:
    """Project values joined to partner names, with month label and whole value."""
    values = (test_values
              .where(F.col("project").isNotNull())
              .select("project", "partner_code",
                      month_label(sale_time("date")).alias("date"),
                      whole_number("values").alias("values"))
              .where(F.col("date").isNotNull()))
    names = partners.where(F.col("partner").isNotNull()).select("partner_code", "partner")
    return join_inner(values, names, "partner_code")


def project_share_report(test_values: DataFrame, partners: DataFrame) -> DataFrame:
    """Sum of values per project, month and partner, with its share of the project's total.

    ``pct_of_values`` divides by the project's total over all months and
    partners, then multiplies by 100; NULL when the total is 0. The total is
    an aggregate of the grouped rows joined back on the project.
    """
    grouped = (project_share_rows(test_values, partners)
               .groupBy("project", "date", "partner")
               .agg(F.coalesce(F.sum("values"), F.lit(0)).alias("values")))
    return percent_of_group(grouped, ["project"], "values", "pct_of_values")


def project_running_share(test_values: DataFrame, partners: DataFrame) -> DataFrame:
    """Per project and month: values, running total and its share of the project total."""
    monthly = (project_share_rows(test_values, partners)
               .groupBy("project", "date")
               .agg(F.coalesce(F.sum("values"), F.lit(0)).alias("values")))
    running = Window.partitionBy("project").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("project")
    return (monthly
            .withColumn("running_values", F.sum("values").over(running))
            .withColumn("running_percentage",
                        share_percent("running_values", F.sum("values").over(total)))
            .select("project", "date", "values", "running_values", "running_percentage"))


_SHARE_ROWS_SQL = f"""
  SELECT tv.project, {month_sql('tv.date')} AS date, p.partner, {whole_sql('tv."values"')} AS v
  FROM test_values tv JOIN partners p ON p.partner_code = tv.partner_code
  WHERE tv.project IS NOT NULL AND p.partner IS NOT NULL AND {time_sql('tv.date')} IS NOT NULL"""

PROJECT_SHARE_REPORT_SQL = f"""
WITH j AS ({_SHARE_ROWS_SQL}
), g AS (
  SELECT project, date, partner, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS "values"
  FROM j GROUP BY project, date, partner
), t AS (SELECT project, SUM("values") AS total FROM g GROUP BY project)
SELECT g.project, g.date, g.partner, g."values", {share_sql('g."values"', 't.total')} AS pct_of_values
FROM g JOIN t USING (project)
"""

PROJECT_RUNNING_SHARE_SQL = f"""
WITH j AS ({_SHARE_ROWS_SQL}
), g AS (
  SELECT project, date, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS "values"
  FROM j GROUP BY project, date
), r AS (
  SELECT project, date, "values",
         CAST(SUM("values") OVER (PARTITION BY project ORDER BY date) AS BIGINT) AS running_values,
         SUM("values") OVER (PARTITION BY project) AS total
  FROM g
)
SELECT project, date, "values", running_values, {share_sql('running_values', 'total')} AS running_percentage
FROM r
"""


# ---------------------------------------------------------------- cross-tabs and shares

def _type_sales(revenue: DataFrame) -> DataFrame:
    return typed_sales(revenue).select("id_guid", "warehouse", "sale_time", "units")


def _product_types(guid: DataFrame) -> DataFrame:
    return guid.where(F.col("vid_nom").isNotNull()).select("id_guid", "vid_nom")


def _labelled_cells(grouped: DataFrame, keys: list[str], column: str, labels: list,
                    names: list[str]) -> DataFrame:
    """Cross-tab of pre-aggregated ``units``/``rows``: NULL where a label has no rows."""
    cells = []
    for lab, name in zip(labels, names):
        hit = F.col(column) == F.lit(lab)
        cells.append(F.when(F.sum(F.when(hit, F.col("rows"))) > 0,
                            F.coalesce(F.sum(F.when(hit, F.col("units"))), F.lit(0)))
                     .alias(name))
    return grouped.groupBy(*keys).agg(*cells)


def type_year_totals(revenue: DataFrame, guid: DataFrame,
                     years=(2020, 2021, 2022)) -> DataFrame:
    """Units by product type and sale year, a subtotal column and a grand total row.

    A cell is NULL when the type sold nothing that year and 0 when it had rows
    without a readable count.
    """
    labels = [str(y) for y in years]
    sales = (_type_sales(revenue).withColumn("year", F.year("sale_time"))
             .where(F.col("year").isin(list(years))))
    grouped = aggregate_through(sales, _product_types(guid), "id_guid", ["vid_nom", "year"],
                                ["units"])
    cross = _labelled_cells(grouped, ["vid_nom"], "year", list(years), labels)
    with_sub = pivot_row_subtotal(cross, labels, "Subtotal")
    return pivot_grand_total(with_sub, ["vid_nom"], labels + ["Subtotal"])


def quarterly_units_by_type(revenue: DataFrame, guid: DataFrame,
                            years=(2020, 2021, 2022)) -> DataFrame:
    """Units by product type across the calendar quarters of the given years.

    Column ``YYYY_qN``; NULL when the type has no row in the quarter, 0 when it
    has rows but no readable count.
    """
    labels = [f"{y}_q{q}" for y in years for q in (1, 2, 3, 4)]
    sales = (_type_sales(revenue).where(F.col("sale_time").isNotNull())
             .withColumn("quarter", F.concat_ws("_q", F.year("sale_time").cast("string"),
                                                F.quarter("sale_time").cast("string"))))
    grouped = aggregate_through(sales, _product_types(guid), "id_guid", ["vid_nom", "quarter"],
                                ["units"])
    return _labelled_cells(grouped, ["vid_nom"], "quarter", labels, labels)


def type_share_of_warehouse(revenue: DataFrame, guid: DataFrame) -> DataFrame:
    """Units per warehouse and product type with each type's share of its warehouse."""
    sales = _type_sales(revenue).where(F.col("warehouse").isNotNull())
    grouped = (aggregate_through(sales, _product_types(guid), "id_guid",
                                 ["warehouse", "vid_nom"], ["units"])
               .select("warehouse", "vid_nom",
                       F.coalesce(F.col("units"), F.lit(0)).alias("units")))
    return percent_of_group(grouped, ["warehouse"], "units", "percentage")


def partner_share_of_warehouse(revenue: DataFrame, partners: DataFrame) -> DataFrame:
    """Units per warehouse and partner name with each partner's share of its warehouse."""
    sales = (typed_sales(revenue).where(F.col("warehouse").isNotNull())
             .select("partner_code", "warehouse", "units"))
    names = partners.where(F.col("partner").isNotNull()).select("partner_code", "partner")
    grouped = (aggregate_through(sales, names, "partner_code", ["warehouse", "partner"],
                                 ["units"])
               .select("warehouse", "partner",
                       F.coalesce(F.col("units"), F.lit(0)).alias("units")))
    return percent_of_group(grouped, ["warehouse"], "units", "percentage")


_TYPE_ROWS_SQL = f"""
  SELECT g.vid_nom, r.warehouse, {time_sql('r.date_sale')} AS ts, {whole_sql('r.count')} AS units
  FROM revenue r JOIN guid g ON g.id_guid = r.id_guid
  WHERE g.vid_nom IS NOT NULL"""

def _present_cell_sql(test: str, name: str) -> str:
    """A cross-tab cell: NULL without rows for the label, else the sum of units (0 if none)."""
    return (f"CASE WHEN bool_or({test}) THEN CAST(COALESCE(SUM(CASE WHEN {test} THEN units END),"
            f" 0) AS BIGINT) END AS \"{name}\"")


_YEAR_CELLS_SQL = ",\n    ".join(_present_cell_sql(f"year(ts) = {y}", str(y))
                                 for y in (2020, 2021, 2022))
_QUARTER_CELLS_SQL = ",\n  ".join(
    _present_cell_sql(f"year(ts) = {y} AND quarter(ts) = {q}", f"{y}_q{q}")
    for y in (2020, 2021, 2022) for q in (1, 2, 3, 4))

TYPE_YEAR_TOTALS_SQL = f"""
WITH s AS ({_TYPE_ROWS_SQL}
), c AS (
  SELECT vid_nom,
    {_YEAR_CELLS_SQL}
  FROM s WHERE year(ts) IN (2020, 2021, 2022) GROUP BY vid_nom
), t AS (
  SELECT vid_nom, false AS is_total, "2020", "2021", "2022",
         CASE WHEN "2020" IS NOT NULL OR "2021" IS NOT NULL OR "2022" IS NOT NULL
              THEN COALESCE("2020", 0) + COALESCE("2021", 0) + COALESCE("2022", 0) END AS "Subtotal"
  FROM c
)
SELECT * FROM t
UNION ALL
SELECT NULL, true, CAST(SUM("2020") AS BIGINT), CAST(SUM("2021") AS BIGINT),
       CAST(SUM("2022") AS BIGINT), CAST(SUM("Subtotal") AS BIGINT) FROM t
"""

QUARTERLY_UNITS_BY_TYPE_SQL = f"""
WITH s AS ({_TYPE_ROWS_SQL} AND {time_sql('r.date_sale')} IS NOT NULL
)
SELECT vid_nom,
  {_QUARTER_CELLS_SQL}
FROM s GROUP BY vid_nom
"""

TYPE_SHARE_OF_WAREHOUSE_SQL = f"""
WITH g AS (
  SELECT warehouse, vid_nom, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units
  FROM ({_TYPE_ROWS_SQL}) s WHERE warehouse IS NOT NULL GROUP BY warehouse, vid_nom
)
SELECT warehouse, vid_nom, units,
       {share_sql('units', 'SUM(units) OVER (PARTITION BY warehouse)')} AS percentage
FROM g
"""

PARTNER_SHARE_OF_WAREHOUSE_SQL = f"""
WITH g AS (
  SELECT r.warehouse, p.partner, CAST(COALESCE(SUM({whole_sql('r.count')}), 0) AS BIGINT) AS units
  FROM revenue r JOIN partners p ON p.partner_code = r.partner_code
  WHERE r.warehouse IS NOT NULL AND p.partner IS NOT NULL
  GROUP BY r.warehouse, p.partner
)
SELECT warehouse, partner, units,
       {share_sql('units', 'SUM(units) OVER (PARTITION BY warehouse)')} AS percentage
FROM g
"""
