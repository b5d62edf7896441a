"""Output columns and types of the jobs that have no reference statement."""

import pytest

from ledgerflow import jobs

CALL_TEXT = ("source_path:string,index:bigint,link:string,importance:string,incoming:string,"
             "description:string,topic:string,comment:string,number:string,"
             "product_amount:string")

EXPECTED = {
    "workbook_manifest": "source:string,path:string,folder:string,name:string,length:bigint,"
                         "modification_time:timestamp_ntz",
    "workbook_repair": "path:string,repaired:boolean,error:string,content:binary",
    "workbook_sheet_cells": "path:string,sheet:string,row:bigint,col:bigint,value:string",
    "call_export_load": CALL_TEXT,
    "call_export_quarantine": "path:string,reason:string,named_columns:bigint",
    "call_data_typed": "source_path:string,index:bigint,link:string,importance:string,"
                       "incoming:boolean,description:string,topic:string,comment:string,"
                       "number:string,product_amount:bigint",
    "call_repeated_calls": "link:string,rows:bigint,files:bigint,identical:boolean",
    "call_export_period_summary": "period:string,files:bigint,accepted_files:bigint,"
                                  "rejected_files:bigint,rows:bigint,calls:bigint",
    "call_topic_summary": "topic:string,importance:string,incoming:string,rows:bigint,"
                          "calls:bigint,product_amount:bigint",
    "partner_dimension_load": "batch:string,source_path:string,index:bigint,partner:string,"
                              "partner_code:string",
    "partner_batch_verdicts": "batch:string,files:bigint,rows:bigint,accepted:boolean,"
                              "duplicate_names:array<string>",
    "approx_distinct_products_per_partner": "partner_code:string,products_estimate:double",
    "approx_deal_price_quantiles": "vid_nom:string,n:bigint,p50:double,p90:double,p99:double",
    "approx_heavy_partners": "partner_code:string,share_estimate:double",
    "monthly_units_forecast": "partner_code:string,warehouse:string,month:string,"
                              "units_forecast:double,months_fitted:bigint",
    "monthly_units_forecast_backtest": "partner_code:string,warehouse:string,"
                                       "months_fitted:bigint,mae:double,naive_mae:double,"
                                       "trend_mae:double",
    "partner_identity_groups": "partner_code:string,group_code:string,codes:bigint,names:bigint",
    "revenue_stream_monthly_units": "partner_code:string,month:string,lines:bigint,units:bigint",
    "revenue_stream_typed_load": "index:bigint,id_guid:string,sale_time:timestamp_ntz,"
                                 "warehouse:string,registr:string,partner_code:string,"
                                 "units:bigint,price_deal:decimal(18,2)",
    "project_share_stream": "project:string,date:string,partner:string,values:bigint,"
                            "pct_of_values:double",
    "call_export_stream_load": CALL_TEXT,
    "partner_batch_stream_load": "batch:string,source_path:string,index:bigint,partner:string,"
                                 "partner_code:string",
    "partner_batch_stream_verdicts": "batch:string,files:bigint,rows:bigint,accepted:boolean,"
                                     "duplicate_names:array<string>",
    "call_export_stream_quarantine": "path:string,reason:string,named_columns:bigint",
    "partner_batch_late_files": "batch:string,path:string,readable:boolean,reason:string",
    "revenue_stream_quarantine": "index:bigint,id_guid:string,date_sale:string,warehouse:string,"
                                 "registr:string,partner_code:string,count:string,"
                                 "price_deal:string,failed:array<string>",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df.schema.simpleString() == f"struct<{EXPECTED[name]}>"
