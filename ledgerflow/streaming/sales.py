"""Streaming sales jobs: running monthly totals, typed loading with quarantine, project shares.

Running totals keep their state in the stream's state store (updated in
place per key, checkpointed) and emit only changed keys each micro-batch
(``update`` mode). Micro-batches write only those. Once the input is drained,
one new version of the totals table takes in all changes of the run, so
readers see whole, current totals and reading never replays history. No watermark is
set: a row for a month long past still updates that month, as late
documents must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_label, sale_time, whole_number
from ledgerflow.operators.joins import dimension
from ledgerflow.operators.summaries import percent_of_group
from ledgerflow.plans.audits import revenue_parse_failures
from ledgerflow.plans.typed import revenue_typed
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.common import (
    merge_changes,
    read_batches,
    read_snapshot,
    run_available,
    stream_dir,
    stream_table,
    write_batch,
)

MONTHLY_SCHEMA = "partner_code string, month string, lines bigint, units bigint"
TYPED_SCHEMA = ("index bigint, id_guid string, sale_time timestamp_ntz, warehouse string, "
                "registr string, partner_code string, units bigint, price_deal decimal(18,2)")
QUARANTINE_SCHEMA = ("index bigint, id_guid string, date_sale string, warehouse string, "
                     "registr string, partner_code string, count string, price_deal string, "
                     "failed array<string>")
SHARE_SUMS_SCHEMA = "project string, date string, partner string, values bigint"


def monthly_units_updates(sales: DataFrame) -> DataFrame:
    """Streaming aggregate of lines and units per partner code and month.

    Rows without a month go into groups that count no line, and those are dropped. Testing each
    row for its month instead would read every date twice.
    """
    return (sales
            .select("partner_code", month_label(sale_time("date_sale")).alias("month"),
                    whole_number("count").alias("units"))
            .where(F.col("partner_code").isNotNull())
            .groupBy("partner_code", "month")
            .agg(F.count("month").alias("lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
            .where(F.col("lines") > 0))


MONTHLY_KEYS = ["partner_code", "month"]


def run_monthly_units(sales: DataFrame, folder: str) -> None:
    """Runs the running-totals stream until its input is drained (resumable)."""
    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{folder}/changes", batch_id)
    writer = (monthly_units_updates(sales).writeStream.outputMode("update")
              .foreachBatch(write))
    run_available(writer, f"{folder}/checkpoint")
    merge_changes(sales.sparkSession, f"{folder}/changes", f"{folder}/totals", MONTHLY_SCHEMA,
                  MONTHLY_KEYS)


def monthly_units_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current running totals: the latest version of the totals table."""
    return read_snapshot(spark, f"{folder}/totals", MONTHLY_SCHEMA)


def revenue_stream_monthly_units(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the sales table into running monthly totals and returns the totals."""
    folder = stream_dir(spark, "revenue_stream_monthly_units", tables)
    run_monthly_units(stream_table(spark, tables, "revenue"), folder)
    return monthly_units_table(spark, folder)


def _typed_batch(folder: str):
    """Writes a micro-batch's typed rows and its unreadable ones.

    Each write reads the batch's files anew, which costs less than keeping all rows in a cache.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(revenue_typed(df), f"{folder}/typed", batch_id)
        write_batch(revenue_parse_failures(df), f"{folder}/quarantine", batch_id)
    return write


def run_typed_load(sales: DataFrame, folder: str) -> None:
    """Types arriving sales rows into the typed table and quarantines unreadable ones."""
    writer = sales.writeStream.foreachBatch(_typed_batch(folder))
    run_available(writer, f"{folder}/checkpoint")


def revenue_stream_typed_load(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the sales table into its typed copy and returns the typed rows."""
    folder = stream_dir(spark, "revenue_stream_typed_load", tables)
    run_typed_load(stream_table(spark, tables, "revenue"), folder)
    return read_batches(spark, f"{folder}/typed", TYPED_SCHEMA).drop("batch_id")


def typed_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def revenue_stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Streams the sales table through the typed load; returns the quarantined rows."""
    folder = stream_dir(spark, "revenue_stream_typed_load", tables)
    run_typed_load(stream_table(spark, tables, "revenue"), folder)
    return typed_load_quarantine(spark, folder)


def share_sums_updates(values: DataFrame, partners: DataFrame) -> DataFrame:
    """Streaming sums per project, month and partner of arriving values (static partners)."""
    names = partners.where(F.col("partner").isNotNull()).select("partner_code", "partner")
    rows = (values.where(F.col("project").isNotNull())
            .select("project", "partner_code", month_label(sale_time("date")).alias("date"),
                    whole_number("values").alias("values"))
            .where(F.col("date").isNotNull())
            .join(dimension(names), "partner_code", "inner"))
    return (rows.groupBy("project", "date", "partner")
            .agg(F.coalesce(F.sum("values"), F.lit(0)).alias("values")))


SHARE_KEYS = ["project", "date", "partner"]


def run_project_shares(values: DataFrame, partners: DataFrame, folder: str) -> None:
    """Keeps sums per project, month and partner until the input is drained (resumable)."""
    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{folder}/changes", batch_id)
    writer = (share_sums_updates(values, partners).writeStream.outputMode("update")
              .foreachBatch(write))
    run_available(writer, f"{folder}/checkpoint")
    merge_changes(values.sparkSession, f"{folder}/changes", f"{folder}/sums", SHARE_SUMS_SCHEMA,
                  SHARE_KEYS)


def project_shares_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current project shares, from the latest version of the sums."""
    return percent_of_group(read_snapshot(spark, f"{folder}/sums", SHARE_SUMS_SCHEMA),
                            ["project"], "values", "pct_of_values")


def project_share_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintains the project share report as project values arrive; returns the current report."""
    folder = stream_dir(spark, "project_share_stream", tables)
    run_project_shares(stream_table(spark, tables, "test_values"),
                       read_table(spark, tables, "partners"), folder)
    return project_shares_table(spark, folder)
