"""Physical plans of the table jobs: no Python, no pair-producing joins, pruned scans."""

import re

import pytest

from ledgerflow import jobs
from ledgerflow.__main__ import job_names

# Jobs whose work is decoding workbooks, training a model or running a stream.
NOT_TABLE_JOBS = {
    "workbook_repair", "workbook_sheet_cells", "call_export_load", "call_export_quarantine",
    "call_data_typed", "call_repeated_calls", "call_topic_summary", "call_export_period_summary",
    "partner_dimension_load", "partner_batch_verdicts", "call_importance_model",
    "partner_load_sales_check", "current_calls",
    "revenue_stream_monthly_units",
    "revenue_stream_typed_load", "revenue_stream_quarantine", "project_share_stream",
    "call_export_stream_load", "call_export_stream_quarantine", "partner_batch_stream_load",
    "partner_batch_stream_verdicts", "partner_batch_late_files", "partner_identity_groups",
    "partner_batch_silence_verdicts", "call_table_upload", "monthly_units_change_points",
}
TABLE_JOBS = [n for n in job_names() if n not in NOT_TABLE_JOBS]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_plan(spark, sf0001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("Python", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name,columns", [
    ("partner_month_units", {"date_sale", "partner_code", "count", "price_deal"}),
    ("volume_grouped_report", {"id_guid", "warehouse", "partner_code", "count"}),
    ("partner_return_rate", {"partner_code", "count"}),
    ("quarter_price_report", {"id_guid", "date_sale", "warehouse", "partner_code", "count",
                              "price_deal"}),
])
def test_sales_scan_reads_only_needed_columns(spark, sf0001, name, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = executed_plan(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    revenue = [s for s in schemas if "count:" in s]
    assert revenue
    for schema in revenue:
        assert {f.split(":")[0] for f in schema.split(",")} == columns
