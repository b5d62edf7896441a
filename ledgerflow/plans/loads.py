"""Loads of landed workbooks: call-log exports and partner-list batches.

Call-log exports: the misspelt shared-strings member is read under its right
name, sheet ``TDSheet`` has its header on row 8 under a metadata preamble,
blank-header spacer columns are dropped, and the eight named columns bind by
position. A file that is not a workbook, lacks the sheet or has another width
is rejected whole and quarantined with the reason.

Partner lists: each folder is a batch. A batch is refused whole when one
partner name appears in more than one of its rows with a code; otherwise its
rows are appended to the partner table.

The ``run_*`` functions perform the writes. They decode once into a table
under the shared work folder, so the gate, the quarantine and the append see
the same rows, and a lost executor recomputes from that table rather than by
re-decoding every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import whole_number
from ledgerflow.operators.cleaning import conform_to_table
from ledgerflow.operators.quality import foreign_key_check
from ledgerflow.session import staged
from ledgerflow.sinks.tables import table_append, table_create
from ledgerflow.sources.workbooks import (
    CALL_COLUMNS,
    PARTNER_COLUMNS,
    bind_columns,
    decode_call_exports,
    decode_partner_workbooks,
    file_verdicts,
    folder_of,
)

# The call table: a leading row index, the eight call columns, and the file each row came from.
CALL_TABLE_SCHEMA = ("index BIGINT, link STRING, importance STRING, incoming STRING, "
                     "description STRING, topic STRING, comment STRING, number STRING, "
                     "product_amount STRING, source_path STRING")
QUARANTINE_SCHEMA = "path STRING, reason STRING, named_columns BIGINT"


# ---------------------------------------------------------------- call-log exports

def call_rows(decoded: DataFrame) -> DataFrame:
    """Loaded call rows from a call-export decode."""
    return bind_columns(decoded, CALL_COLUMNS)


def call_quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected call exports from a decode, with the reason and named header cells."""
    return (file_verdicts(decoded).where(~F.col("accepted"))
            .select("path", "reason",
                    F.when(F.col("reason") == "wrong_width", F.col("named_columns"))
                    .cast("bigint").alias("named_columns")))


def call_export_load(call_exports: DataFrame) -> DataFrame:
    """Every row of every accepted call-log export, with source path and row index."""
    return call_rows(decode_call_exports(call_exports))


def call_export_quarantine(call_exports: DataFrame) -> DataFrame:
    """Call-log exports the load rejects, with the reason."""
    return call_quarantine(decode_call_exports(call_exports))


def call_data_typed(calls: DataFrame) -> DataFrame:
    """Loaded calls with the direction as a boolean, amounts as integers, importance cleaned."""
    incoming = F.lower(F.trim("incoming"))
    importance = F.lower(F.trim("importance"))
    amount = F.trim("product_amount")
    return calls.select(
        "source_path", "index", "link",
        F.when(importance != F.lit(""), importance).alias("importance"),
        F.when(incoming == F.lit("да"), True).when(incoming == F.lit("нет"), False)
        .alias("incoming"),
        "description", "topic", "comment", "number",
        F.when(amount.rlike(r"^[+-]?[0-9]+\z"), amount.try_cast("bigint")).alias("product_amount"))


def call_repeated_calls(calls: DataFrame) -> DataFrame:
    """Calls (by link) loaded more than once, with rows, files and whether all copies agree."""
    fields = F.struct(*[c for c in CALL_COLUMNS if c != "link"])
    return (calls.where(F.col("link").isNotNull())
            .groupBy("link")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("source_path").alias("files"),
                 (F.countDistinct(fields) == 1).alias("identical"))
            .where(F.col("rows") > 1))


def call_topic_summary(calls: DataFrame) -> DataFrame:
    """Rows, distinct calls and products mentioned per topic, importance and direction."""
    amount = F.trim("product_amount")
    whole = F.when(amount.rlike(r"^[+-]?[0-9]+\z"), amount.try_cast("bigint"))
    return (calls.groupBy("topic", "importance", "incoming")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("link").alias("calls"),
                 F.coalesce(F.sum(whole), F.lit(0)).alias("product_amount")))


def call_export_period_summary(call_exports: DataFrame) -> DataFrame:
    """Per export period (the landing folder): files, accepted and rejected files, rows, calls.

    One pass over one decode: verdict rows and data rows are counted by the
    same aggregate, so each workbook is read once.
    """
    decoded = decode_call_exports(call_exports).withColumn("period", folder_of("path"))
    verdict = F.col("index").isNull()
    return (decoded.groupBy("period")
            .agg(F.count(F.when(verdict, 1)).alias("files"),
                 F.count(F.when(verdict & F.col("accepted"), 1)).alias("accepted_files"),
                 F.count(F.when(verdict & ~F.col("accepted"), 1)).alias("rejected_files"),
                 F.count(F.when(~verdict, 1)).alias("rows"),
                 F.countDistinct(F.when(~verdict, F.col("cells")[0])).alias("calls")))


def run_call_export_load(spark: SparkSession, call_exports: DataFrame,
                         table: str = "call_data",
                         quarantine_table: str = "call_data_quarantine") -> DataFrame:
    """Loads every landed call-log export into the call table; returns the quarantine.

    The decode is written once to the work folder; accepted rows are appended
    to ``table`` (created if missing) and rejected files to
    ``quarantine_table``. Nothing from a rejected file is written.
    """
    decoded = staged(decode_call_exports(call_exports), "call_export_load")
    table_create(spark, table, CALL_TABLE_SCHEMA)
    table_create(spark, quarantine_table, QUARANTINE_SCHEMA)
    rejected = call_quarantine(decoded)
    table_append(rejected, quarantine_table)
    table_append(call_rows(decoded), table)
    return rejected


def bound_call_rows(decoded: DataFrame, target: DataFrame) -> DataFrame:
    """Decoded rows with the target table's column names, less its first, bound by position."""
    return bind_columns(decoded, target.columns[1:]).select(
        "source_path", F.col("index").alias(target.columns[0]), *target.columns[1:])


def call_table_upload(call_exports: DataFrame, target: DataFrame) -> DataFrame:
    """The call table after all landed exports are added to it.

    The target says what to expect: its columns after the first, a row number. A file must have as
    many columns with a header; they are bound in order, whatever the headers say.
    """
    decoded = decode_call_exports(call_exports, width=len(target.columns) - 1)
    held = target.select(F.lit(None).cast("string").alias("source_path"), *target.columns)
    return held.union(bound_call_rows(decoded, target))


def run_call_table_upload(spark: SparkSession, call_exports: DataFrame, table: str,
                          quarantine_table: str = "call_data_quarantine") -> DataFrame:
    """Appends landed exports to an existing call table; returns the rejected files.

    Rows take the table's own column names and types. Rejected files go to ``quarantine_table``.
    """
    target = spark.table(table)
    width = len(target.columns) - 1
    decoded = staged(decode_call_exports(call_exports, width=width), "call_table_upload")
    table_create(spark, quarantine_table, QUARANTINE_SCHEMA)
    rejected = call_quarantine(decoded)
    table_append(rejected, quarantine_table)
    cells = decoded.where(F.col("index").isNotNull())
    values = conform_to_table(spark, cells.select(*[F.col("cells")[i] for i in range(width)],
                                                  "index"), table, skip=1, keep=("index",))
    table_append(values.withColumnRenamed("index", target.columns[0]), table)
    return rejected


# ---------------------------------------------------------------- partner-list batches

def partner_batch_rows(decoded: DataFrame) -> DataFrame:
    """Decoded partner rows with their batch (the file's folder)."""
    return (bind_columns(decoded, PARTNER_COLUMNS)
            .withColumn("batch", folder_of("source_path"))
            .select("batch", "source_path", "index", "partner", "partner_code"))


def batch_verdicts(decoded: DataFrame) -> DataFrame:
    """Per batch: files read, data rows, whether the gate accepts it and the refusing names.

    A name refuses its batch when it occurs in more than one row with a
    non-NULL code (exact text). Whether the batch's files can be read is not part
    of this verdict; the load asks for that too (``loadable_batches``).
    """
    rows = partner_batch_rows(decoded)
    files = (file_verdicts(decoded).withColumn("batch", folder_of("path"))
             .groupBy("batch")
             .agg(F.count(F.when(F.col("accepted"), 1)).alias("files")))
    counts = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    dups = (rows.where(F.col("partner").isNotNull() & F.col("partner_code").isNotNull())
            .groupBy("batch", "partner").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .groupBy("batch").agg(F.array_sort(F.collect_list("partner")).alias("names")))
    empty = F.array().cast("array<string>")
    return (files.join(counts, "batch", "left").join(dups, "batch", "left")
            .select("batch", "files", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("names").isNull().alias("accepted"),
                    F.coalesce("names", empty).alias("duplicate_names")))


def partner_batch_verdicts(partner_workbooks: DataFrame) -> DataFrame:
    """Whether the duplicate gate accepts each landed partner batch, and which names refuse it."""
    return batch_verdicts(decode_partner_workbooks(partner_workbooks))


def loadable_batches(decoded: DataFrame) -> DataFrame:
    """Batches that the gate accepts and whose files can all be read, so none loads in part."""
    unreadable = file_verdicts(decoded).where(~F.col("accepted")).select(
        folder_of("path").alias("batch")).distinct()
    return (batch_verdicts(decoded).where(F.col("accepted")).select("batch")
            .join(unreadable, "batch", "left_anti"))


def accepted_partner_rows(decoded: DataFrame) -> DataFrame:
    return partner_batch_rows(decoded).join(loadable_batches(decoded), "batch", "left_semi")


def partner_load_sales_check(decoded: DataFrame, partners: DataFrame, revenue: DataFrame
                             ) -> DataFrame:
    """Per partner code used in sales: known, refused or unknown once the batches are loaded.

    ``refused`` codes stand only in a batch that did not load, so mending it would help. Sales
    are summed per code first, so a hot code is one row in the joins.
    """
    rows = partner_batch_rows(decoded).where(F.col("partner_code").isNotNull())
    known = (partners.select("partner_code").where(F.col("partner_code").isNotNull())
             .union(accepted_partner_rows(decoded).select("partner_code")).distinct()
             .withColumn("known", F.lit(True)))
    landed = rows.select("partner_code").distinct().withColumn("landed", F.lit(True))
    sales = (revenue.where(F.col("partner_code").isNotNull()).groupBy("partner_code")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.coalesce(F.sum(whole_number("count")), F.lit(0)).alias("units")))
    return (sales.join(known, "partner_code", "left").join(landed, "partner_code", "left")
            .select("partner_code",
                    F.when(F.col("known"), "known").when(F.col("landed"), "refused")
                    .otherwise("unknown").alias("status"), "lines", "units"))


def current_calls(calls: DataFrame, call_exports: DataFrame) -> DataFrame:
    """Every call once, from its newest export, with how many versions were loaded.

    Newest is the file's time, then the path, then the row; calls without a link all stay.
    """
    times = call_exports.select(F.col("path").alias("source_path"),
                                F.col("modification_time").alias("_time"))
    rows = calls.join(times, "source_path")
    columns = calls.columns
    newest = F.max_by(F.struct(*columns), F.struct("_time", "source_path", "index"))
    linked = (rows.where(F.col("link").isNotNull()).groupBy("link")
              .agg(newest.alias("row"), F.count(F.lit(1)).alias("versions"))
              .select("row.*", "versions"))
    return linked.union(calls.where(F.col("link").isNull())
                        .withColumn("versions", F.lit(1).cast("bigint")))


def partner_dimension_load(partner_workbooks: DataFrame) -> DataFrame:
    """Rows of every accepted partner batch: batch, source path, row index, name and code.

    The workbooks are decoded once; the gate and the rows read what that gave.
    """
    return accepted_partner_rows(
        staged(decode_partner_workbooks(partner_workbooks), "partner_dimension_load"))


def run_partner_dimension_load(spark: SparkSession, partner_workbooks: DataFrame,
                               table: str = "partners", revenue: DataFrame | None = None
                               ) -> tuple[DataFrame, DataFrame | None]:
    """Appends accepted batches to the partner table, then checks sales against it.

    Returns every batch's verdict and, if sales are given, the sales whose partner code
    the loaded table does not know.
    """
    decoded = staged(decode_partner_workbooks(partner_workbooks), "partner_dimension_load")
    table_create(spark, table, "index BIGINT, partner STRING, partner_code STRING")
    table_append(accepted_partner_rows(decoded).select("index", "partner", "partner_code"), table)
    orphans = None if revenue is None else foreign_key_check(
        revenue, spark.table(table), "partner_code")
    return batch_verdicts(decoded), orphans


__all__ = ["CALL_TABLE_SCHEMA", "call_rows", "call_quarantine", "call_export_load",
           "call_export_quarantine", "call_data_typed", "call_repeated_calls",
           "call_topic_summary", "run_call_export_load", "call_table_upload",
           "run_call_table_upload", "partner_batch_rows", "batch_verdicts",
           "partner_batch_verdicts", "accepted_partner_rows", "partner_dimension_load",
           "run_partner_dimension_load"]
