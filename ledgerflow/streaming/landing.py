"""Streaming loads of landed workbooks.

Landed files arrive as rows of ``path, modification_time, length, content``.
A file that lands again under a path already seen is dropped by streaming
de-duplication on the path (its state is one key per file, checkpointed),
so it is never loaded twice across restarts.

Call-log exports are judged and loaded per file, as they land. Partner
batches must be judged whole, so micro-batches only stage decoded rows. Once
the landing is drained, every batch folder with new files is judged with all
files it has by then; a later judgement of the same folder replaces the
earlier one. A judgement's rows are written before its verdict, and only rows
under a batch's newest verdict count, so a stop in between loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.loads import accepted_partner_rows, batch_verdicts, call_quarantine, call_rows
from ledgerflow.sources.workbooks import (
    DECODED_SCHEMA,
    decode_call_exports,
    decode_partner_workbooks,
    folder_of,
    is_loadable,
    is_lock_file,
)
from ledgerflow.streaming.common import (
    read_batches,
    run_available,
    stream_dir,
    stream_table,
    write_batch,
)

CALL_ROWS_SCHEMA = ("source_path string, index bigint, link string, importance string, "
                    "incoming string, description string, topic string, comment string, "
                    "number string, product_amount string")
QUARANTINE_SCHEMA = "path string, reason string, named_columns bigint"
PARTNER_ROWS_SCHEMA = ("batch string, source_path string, index bigint, partner string, "
                       "partner_code string")
VERDICT_SCHEMA = ("batch string, files bigint, rows bigint, accepted boolean, "
                  "duplicate_names array<string>")


def new_files(landed: DataFrame, keep: Column) -> DataFrame:
    """Landed files passing ``keep``, each path once over the whole life of the stream."""
    return landed.where(keep).dropDuplicates(["path"])


# ---------------------------------------------------------------- call-log exports

def _call_batch(folder: str):
    def write(files: DataFrame, batch_id: int) -> None:
        decoded = decode_call_exports(files).persist()
        write_batch(call_rows(decoded), f"{folder}/calls", batch_id)
        write_batch(call_quarantine(decoded), f"{folder}/quarantine", batch_id)
        decoded.unpersist()
    return write


def run_call_export_stream(landed: DataFrame, folder: str) -> None:
    """Loads call-log exports as they land until the landing is drained (resumable)."""
    writer = new_files(landed, is_loadable("path")).writeStream.foreachBatch(_call_batch(folder))
    run_available(writer, f"{folder}/checkpoint")


def call_export_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed call-log exports into the call table; returns the loaded rows."""
    folder = stream_dir(spark, "call_export_stream_load", tables)
    run_call_export_stream(stream_table(spark, tables, "call_exports"),
                           folder)
    return read_batches(spark, f"{folder}/calls", CALL_ROWS_SCHEMA).drop("batch_id")


def call_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files the streaming call-log load rejected, with the reason."""
    return read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def call_export_stream_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed call-log exports through the load; returns the quarantined files."""
    folder = stream_dir(spark, "call_export_stream_load", tables)
    run_call_export_stream(stream_table(spark, tables, "call_exports"),
                           folder)
    return call_stream_quarantine(spark, folder)


# ---------------------------------------------------------------- partner batches

LANDED_SCHEMA = "batch string, path string"


def judge_landed_batches(spark: SparkSession, folder: str) -> None:
    """Judges the batches with files staged since the last judgement.

    A small log of (batch, file) per micro-batch says which batches those are and which
    micro-batches staged their files. A judgement is named by the last micro-batch it knows.
    """
    landed = read_batches(spark, f"{folder}/landed", LANDED_SCHEMA)
    verdicts = read_batches(spark, f"{folder}/verdicts", VERDICT_SCHEMA)
    done = verdicts.agg(F.max("batch_id")).first()[0]
    fresh = landed if done is None else landed.where(F.col("batch_id") > done)
    last = fresh.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    parts = landed.join(fresh.select("batch").distinct(), "batch", "left_semi").select(
        "batch_id", "path").distinct()
    todo = (read_batches(spark, f"{folder}/staged", DECODED_SCHEMA)
            .join(parts, ["batch_id", "path"], "left_semi").drop("batch_id").persist())
    write_batch(accepted_partner_rows(todo), f"{folder}/loaded", last)
    write_batch(batch_verdicts(todo), f"{folder}/verdicts", last)
    todo.unpersist()


def _partner_batch(folder: str):
    def write(files: DataFrame, batch_id: int) -> None:
        decoded = decode_partner_workbooks(files).persist()
        write_batch(decoded, f"{folder}/staged", batch_id)
        write_batch(decoded.where(F.col("index").isNull())
                    .select(folder_of("path").alias("batch"), "path"),
                    f"{folder}/landed", batch_id)
        decoded.unpersist()
    return write


def run_partner_batch_stream(landed: DataFrame, folder: str) -> None:
    """Stages landed partner workbooks, then judges their batches (resumable)."""
    writer = (new_files(landed, ~is_lock_file("path"))
              .writeStream.foreachBatch(_partner_batch(folder)))
    run_available(writer, f"{folder}/checkpoint")
    judge_landed_batches(landed.sparkSession, folder)


def partner_stream_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch's newest verdict with the judgement it belongs to."""
    verdicts = read_batches(spark, f"{folder}/verdicts", VERDICT_SCHEMA)
    newest = verdicts.groupBy("batch").agg(F.max("batch_id").alias("batch_id"))
    return verdicts.join(newest, ["batch", "batch_id"], "left_semi")


def partner_batch_stream_load(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed partner batches through the gate; returns the loaded rows."""
    folder = stream_dir(spark, "partner_batch_stream_load", tables)
    run_partner_batch_stream(stream_table(spark, tables, "partner_workbooks"), folder)
    current = partner_stream_verdicts(spark, folder).select("batch", "batch_id")
    return (read_batches(spark, f"{folder}/loaded", PARTNER_ROWS_SCHEMA)
            .join(current, ["batch", "batch_id"], "left_semi").drop("batch_id"))


def partner_batch_stream_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed partner batches through the gate; returns every batch's verdict."""
    partner_batch_stream_load(spark, tables)
    folder = stream_dir(spark, "partner_batch_stream_load", tables)
    return partner_stream_verdicts(spark, folder).drop("batch_id")


def late_partner_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after their batch was first judged, so it was judged again."""
    first = (read_batches(spark, f"{folder}/verdicts", VERDICT_SCHEMA)
             .groupBy("batch").agg(F.min("batch_id").alias("first_judged")))
    return (read_batches(spark, f"{folder}/staged", DECODED_SCHEMA)
            .where(F.col("index").isNull()).withColumn("batch", folder_of("path"))
            .join(first, "batch").where(F.col("batch_id") > F.col("first_judged"))
            .select("batch", "path", F.col("accepted").alias("readable"), "reason"))


def partner_batch_late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed partner batches; returns files that made a judged batch be judged again."""
    partner_batch_stream_load(spark, tables)
    return late_partner_files(spark, stream_dir(spark, "partner_batch_stream_load", tables))
