"""Entry points: one function per job, taking a Spark session and a tables folder.

``tables`` is a folder holding one Parquet dataset per source table
(``revenue.parquet``, ``guid.parquet`` …), or ``None`` to read the tables
of the session catalog. Each function returns the job's result DataFrame
lazily, except where the job itself is a load or a stream that must run
before its result exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import graph
from ledgerflow.plans import (
    approx,
    audits,
    baskets,
    call_hours,
    clean_sales,
    level_shifts,
    loads,
    metrics,
    models,
    month_summaries,
    names,
    price_tiers,
    refresh,
    reports,
    returned_goods,
    strict_load,
    typed,
)
from ledgerflow.session import fresh_work_dir, work_dir
from ledgerflow.sources import workbooks
from ledgerflow.streaming import landing, silence
from ledgerflow.streaming import sales as stream_sales
from ledgerflow.sources.tables import read_table, sql_source


def _t(spark: SparkSession, tables: str | None, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, n) for n in names]


# ---------------------------------------------------------------- reports

def volume_window_report(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.volume_window_report(*_t(spark, tables, "revenue", "guid", "prices"))


def volume_grouped_report(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.volume_grouped_report(*_t(spark, tables, "revenue", "guid", "prices"))


def quarter_price_report(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.quarter_price_report(
        *_t(spark, tables, "revenue", "guid", "prices", "partners"))


def quarter_daily_units_matrix(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.quarter_daily_units_matrix(
        *_t(spark, tables, "revenue", "guid", "prices", "partners"))


def project_share_report(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.project_share_report(*_t(spark, tables, "test_values", "partners"))


def project_running_share(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.project_running_share(*_t(spark, tables, "test_values", "partners"))


def type_year_totals(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.type_year_totals(*_t(spark, tables, "revenue", "guid"))


def quarterly_units_by_type(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.quarterly_units_by_type(*_t(spark, tables, "revenue", "guid"))


def type_share_of_warehouse(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.type_share_of_warehouse(*_t(spark, tables, "revenue", "guid"))


def partner_share_of_warehouse(spark: SparkSession, tables: str | None) -> DataFrame:
    return reports.partner_share_of_warehouse(*_t(spark, tables, "revenue", "partners"))


# ---------------------------------------------------------------- metrics


def project_month_totals(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.project_month_totals(*_t(spark, tables, "test_values"))


def partner_month_units(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.partner_month_units(*_t(spark, tables, "revenue"))


def warehouse_month_volume(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.warehouse_month_volume(*_t(spark, tables, "revenue"))


def document_totals(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.document_totals(*_t(spark, tables, "revenue"))


def partner_return_rate(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.partner_return_rate(*_t(spark, tables, "revenue"))


def partner_yearly_change(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.partner_yearly_change(*_t(spark, tables, "revenue"))


def top_partners_by_warehouse(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.top_partners_by_warehouse(*_t(spark, tables, "revenue"))


def deal_vs_list_price(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.deal_vs_list_price(*_t(spark, tables, "revenue", "prices"))


def partner_product_breadth(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.partner_product_breadth(*_t(spark, tables, "revenue", "guid"))


def document_kind_month_totals(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.document_kind_month_totals(*_t(spark, tables, "revenue"))


# ---------------------------------------------------------------- typed copies and row selections


def price_table_scan(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.price_table_scan(*_t(spark, tables, "prices"))


def prices_typed(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.prices_typed(*_t(spark, tables, "prices"))


def revenue_typed(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.revenue_typed(*_t(spark, tables, "revenue"))


def test_values_typed(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.test_values_typed(*_t(spark, tables, "test_values"))


def revenue_first_quarter_rows(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.revenue_first_quarter_rows(*_t(spark, tables, "revenue"))


def revenue_text_range_rows(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.revenue_text_range_rows(*_t(spark, tables, "revenue"))


def revenue_distinct_rows(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.revenue_distinct_rows(*_t(spark, tables, "revenue"))


def sales_star_join(spark: SparkSession, tables: str | None) -> DataFrame:
    return typed.sales_star_join(*_t(spark, tables, "revenue", "guid", "prices", "partners"))


# ---------------------------------------------------------------- audits


def revenue_orphan_partners(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_orphan_partners(*_t(spark, tables, "revenue", "partners"))


def revenue_orphan_products(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_orphan_products(*_t(spark, tables, "revenue", "guid"))


def test_values_orphan_partners(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.test_values_orphan_partners(*_t(spark, tables, "test_values", "partners"))


def partner_name_code_counts(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.partner_name_code_counts(*_t(spark, tables, "partners"))


def partner_duplicate_names(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.partner_duplicate_names(*_t(spark, tables, "partners"))


def guid_duplicate_names(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.guid_duplicate_names(*_t(spark, tables, "guid"))


def prices_duplicate_products(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.prices_duplicate_products(*_t(spark, tables, "prices"))


def revenue_exact_duplicates(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_exact_duplicates(*_t(spark, tables, "revenue"))


def revenue_parse_failures(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_parse_failures(*_t(spark, tables, "revenue"))


def product_price_coverage(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.product_price_coverage(*_t(spark, tables, "guid", "prices"))


def price_fallback_sources(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.price_fallback_sources(*_t(spark, tables, "prices"))


def warehouse_name_variants(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.warehouse_name_variants(*_t(spark, tables, "revenue"))


def revenue_column_profile(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_column_profile(*_t(spark, tables, "revenue"))


# ---------------------------------------------------------------- landed workbooks


def workbook_manifest(spark: SparkSession, tables: str | None) -> DataFrame:
    return workbooks.workbook_manifest(*_t(spark, tables, "call_exports", "partner_workbooks"))


def workbook_repair(spark: SparkSession, tables: str | None) -> DataFrame:
    return workbooks.workbook_repair(*_t(spark, tables, "call_exports"))


def workbook_sheet_cells(spark: SparkSession, tables: str | None) -> DataFrame:
    calls, partners = _t(spark, tables, "call_exports", "partner_workbooks")
    return workbooks.workbook_sheet_cells(calls.unionByName(partners))


def call_export_load(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_export_load(*_t(spark, tables, "call_exports"))


def call_export_quarantine(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_export_quarantine(*_t(spark, tables, "call_exports"))


def call_data_typed(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_data_typed(call_export_load(spark, tables))


def call_repeated_calls(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_repeated_calls(call_export_load(spark, tables))


def call_topic_summary(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_topic_summary(call_export_load(spark, tables))


def call_export_period_summary(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_export_period_summary(*_t(spark, tables, "call_exports"))


def partner_dimension_load(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.partner_dimension_load(*_t(spark, tables, "partner_workbooks"))


def partner_batch_verdicts(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.partner_batch_verdicts(*_t(spark, tables, "partner_workbooks"))


def revenue_partner_key_rebuild(spark: SparkSession, tables: str | None) -> DataFrame:
    return audits.revenue_partner_key_orphans(*_t(spark, tables, "revenue", "partners"))


# ---------------------------------------------------------------- estimates and groups


def approx_distinct_products_per_partner(spark: SparkSession, tables: str | None) -> DataFrame:
    return approx.approx_distinct_products_per_partner(*_t(spark, tables, "revenue"))


def approx_deal_price_quantiles(spark: SparkSession, tables: str | None) -> DataFrame:
    return approx.approx_deal_price_quantiles(*_t(spark, tables, "revenue", "guid"))


def approx_heavy_partners(spark: SparkSession, tables: str | None) -> DataFrame:
    return approx.approx_heavy_partners(*_t(spark, tables, "revenue"))


def partner_identity_groups(spark: SparkSession, tables: str | None) -> DataFrame:
    return graph.partner_identity_groups(*_t(spark, tables, "partners"))


# ---------------------------------------------------------------- models


def monthly_units_forecast(spark: SparkSession, tables: str | None) -> DataFrame:
    return models.monthly_units_forecast(*_t(spark, tables, "revenue"))


def monthly_units_forecast_backtest(spark: SparkSession, tables: str | None) -> DataFrame:
    return models.monthly_units_forecast_backtest(*_t(spark, tables, "revenue"))


def call_importance_model(spark: SparkSession, tables: str | None) -> DataFrame:
    return models.call_importance_model(call_export_load(spark, tables))


def call_importance_model_evaluation(spark: SparkSession, tables: str | None) -> DataFrame:
    history, = _t(spark, tables, "call_history")
    return models.call_importance_model_evaluation(
        {"call_history": history, "call_exports": call_export_load(spark, tables)})


# ---------------------------------------------------------------- streams


def revenue_stream_monthly_units(spark: SparkSession, tables: str) -> DataFrame:
    return stream_sales.revenue_stream_monthly_units(spark, tables)


def revenue_stream_typed_load(spark: SparkSession, tables: str) -> DataFrame:
    return stream_sales.revenue_stream_typed_load(spark, tables)


def project_share_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_sales.project_share_stream(spark, tables)


def call_export_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    return landing.call_export_stream_load(spark, tables)


def partner_batch_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    return landing.partner_batch_stream_load(spark, tables)


def revenue_stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return stream_sales.revenue_stream_quarantine(spark, tables)


def call_export_stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return landing.call_export_stream_quarantine(spark, tables)


def partner_batch_stream_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return landing.partner_batch_stream_verdicts(spark, tables)


def partner_batch_late_files(spark: SparkSession, tables: str) -> DataFrame:
    return landing.partner_batch_late_files(spark, tables)


def partner_batch_silence_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return silence.partner_batch_silence_verdicts(spark, tables)


def product_abc_classes(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.product_abc_classes(*_t(spark, tables, "revenue", "guid"))


def partner_cohort_retention(spark: SparkSession, tables: str | None) -> DataFrame:
    return metrics.partner_cohort_retention(*_t(spark, tables, "revenue"))


def partner_load_sales_check(spark: SparkSession, tables: str | None) -> DataFrame:
    # several branches read the decoded rows, so the workbooks are opened once
    folder = fresh_work_dir(spark, "partner_load_sales_check")
    workbooks.decode_partner_workbooks(*_t(spark, tables, "partner_workbooks")).write.parquet(folder)
    return loads.partner_load_sales_check(spark.read.parquet(folder), *_t(spark, tables, "partners", "revenue"))


def current_calls(spark: SparkSession, tables: str | None) -> DataFrame:
    exports, = _t(spark, tables, "call_exports")
    return loads.current_calls(loads.call_export_load(exports), exports)


def clean_sales_load(spark: SparkSession, tables: str | None) -> DataFrame:
    """Loads into ``clean-sales`` in the shared work folder, which later runs add to."""
    return clean_sales.clean_sales_load(
        *_t(spark, tables, "revenue", "partners"),
        work_dir(spark, "clean-sales", "sales"), work_dir(spark, "clean-sales", "quarantine"))


# ---------------------------------------------------------------- products, names and prices


def returns_matched_to_sales(spark: SparkSession, tables: str | None) -> DataFrame:
    return returned_goods.returns_matched_to_sales(*_t(spark, tables, "revenue"))


def call_hour_load(spark: SparkSession, tables: str | None) -> DataFrame:
    return call_hours.call_hour_load(*_t(spark, tables, "call_times", "call_history"),
                                     call_export_load(spark, tables))


def products_bought_together(spark: SparkSession, tables: str | None) -> DataFrame:
    return baskets.products_bought_together(*_t(spark, tables, "revenue"))


def sales_by_name_at_sale(spark: SparkSession, tables: str | None) -> DataFrame:
    return names.sales_by_name_at_sale(*_t(spark, tables, "revenue", "partner_names"))


def similar_names(spark: SparkSession, tables: str | None) -> DataFrame:
    partners, guid = _t(spark, tables, "partners", "guid")
    return names.similar_names(
        partners.select(F.lit("partner").alias("kind"), F.col("partner").alias("name")).union(
            guid.select(F.lit("product"), F.col("name_nom"))))


def type_price_tiers(spark: SparkSession, tables: str | None) -> DataFrame:
    return price_tiers.type_price_tiers(*_t(spark, tables, "revenue", "guid"))


def monthly_units_change_points(spark: SparkSession, tables: str | None) -> DataFrame:
    return level_shifts.monthly_units_change_points(*_t(spark, tables, "revenue"))


def period_range_figures(spark: SparkSession, tables: str | None) -> DataFrame:
    """Summarises all sales into a new table and answers from there; see ``add_sales``."""
    path = fresh_work_dir(spark, "month_summaries")
    month_summaries.add_sales(path, *_t(spark, tables, "revenue"))
    return month_summaries.range_figures(month_summaries.read_summaries(spark, path))


def strict_document_load(spark: SparkSession, tables: str | None) -> DataFrame:
    """Loads into a new folder of the shared work folder; returns every document's verdict."""
    folder = fresh_work_dir(spark, "strict_document_load")
    return strict_load.strict_document_load(
        *_t(spark, tables, "revenue"), f"{folder}/sales", f"{folder}/quarantine")


def call_table_upload(spark: SparkSession, tables: str | None) -> DataFrame:
    return loads.call_table_upload(*_t(spark, tables, "call_exports", "call_history"))


#: The tables that SQL texts may name.
SQL_TABLES = ["revenue", "guid", "prices", "partners", "test_values"]
#: A product's sales beside its list price, as analysts ask for it.
PRODUCT_SALES_SQL = """
SELECT g.vid_nom, g.name_nom, COUNT(*) AS lines,
       SUM(TRY_CAST(r.count AS INT)) AS units,
       AVG(TRY_CAST(r.price_deal AS DOUBLE)) AS mean_deal_price,
       AVG(TRY_CAST(NULLIF(p.price_start, 'nan') AS DOUBLE)) AS mean_list_price
FROM revenue r JOIN guid g USING (id_guid) JOIN prices p USING (id_guid)
GROUP BY g.vid_nom, g.name_nom
HAVING COUNT(DISTINCT r.partner_code) > 1
"""


def sql_over_tables(spark: SparkSession, tables: str | None, sql: str = PRODUCT_SALES_SQL,
                    args: dict | None = None) -> DataFrame:
    """The answer to any SQL text over the sales tables by their names."""
    return sql_source(spark, tables, sql, SQL_TABLES, args)


# ---------------------------------------------------------------- reports kept up to date


def _refreshed(spark: SparkSession, tables: str | None, name: str, shown: dict[str, str]
               ) -> DataFrame:
    """Stores a report of the uncorrected tables, applies all changes and returns what differs."""
    store = fresh_work_dir(spark, f"stored_{name}")
    refresh.refresh(name, store, refresh.Sources(*_t(
        spark, tables, "revenue", "guid", "prices", "partners", "sales_changes",
        "product_changes")))
    return refresh.changed_rows(spark, name, store, shown)


def volume_report_refresh(spark: SparkSession, tables: str | None) -> DataFrame:
    return _refreshed(spark, tables, "volumes", {"count_sum": "count_sum", "total": "total"})


def quarter_price_report_refresh(spark: SparkSession, tables: str | None) -> DataFrame:
    return _refreshed(spark, tables, "quarter_prices", {
        "price_deal": "price_deal", "product_price": "product_price", "All": "units"})
