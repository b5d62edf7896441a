"""Judges partner batches once their folder has been silent for a while.

Nobody says when a batch is complete. So each run stages the workbooks that landed since the last
one, decoded and with their landing time, and then judges every folder that no file has reached
for ``QUIET``, as of now. What is staged is all that is remembered: a run that stopped is made up
for by the next one, and files that are read late or out of order count at their landing time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.loads import partner_batch_rows
from ledgerflow.sources.workbooks import (
    DECODED_SCHEMA,
    decode_partner_workbooks,
    folder_of,
    is_lock_file,
)
from ledgerflow.streaming.common import (
    read_batches,
    run_available,
    stream_dir,
    stream_table,
    write_batch,
)
from ledgerflow.streaming.landing import new_files

QUIET = "60 minutes"
FILES_SCHEMA = "path STRING, landed TIMESTAMP_NTZ"


def silent_batches(decoded: DataFrame, files: DataFrame, as_of: datetime | None = None,
                   quiet: str = QUIET) -> DataFrame:
    """One row per batch and silence: the files up to then and whether they could be loaded.

    ``files`` holds the landing time of each decoded ``path``. A silence counts once ``quiet``
    has passed, by ``as_of`` (now, if not given).
    """
    now = (F.lit(as_of).cast("timestamp_ntz") if as_of
           else F.current_timestamp().cast("timestamp_ntz"))
    pause = F.expr(f"INTERVAL {quiet}")
    arrivals = (decoded.where(F.col("index").isNull()).join(files, "path")
                .groupBy(folder_of("path").alias("batch"), "landed")
                .agg(F.count(F.lit(1)).alias("files"), F.min("accepted").alias("readable")))
    in_time = Window.partitionBy("batch").orderBy("landed")
    until = F.coalesce(F.lead("landed").over(in_time), now + F.expr("INTERVAL 1 microsecond"))
    silences = (arrivals.select("batch", F.col("landed").alias("silent_since"),
                                F.sum("files").over(in_time).alias("files"),
                                F.min("readable").over(in_time).alias("readable"),
                                until.alias("until"))
                .where(F.col("until") > F.col("silent_since") + pause).drop("until"))
    # a name refuses its batch from its second row with a code on
    order = Window.partitionBy("batch", "partner").orderBy("landed")
    doubled = (partner_batch_rows(decoded)
               .where(F.col("partner").isNotNull() & F.col("partner_code").isNotNull())
               .join(files.withColumnRenamed("path", "source_path"), "source_path")
               .withColumn("nth", F.row_number().over(order)).where(F.col("nth") == 2)
               .select("batch", "partner", F.col("landed").alias("doubled")))
    refusing = F.when(F.col("doubled") <= F.col("silent_since"), F.col("partner"))
    return (silences.join(doubled, "batch", "left")
            .groupBy("batch", "silent_since", "files", "readable")
            .agg(F.array_sort(F.collect_list(refusing)).alias("duplicate_names"))
            .select("batch", "silent_since", "files",
                    (F.col("readable") & (F.size("duplicate_names") == 0)).alias("accepted"),
                    "duplicate_names"))


def _stage(folder: str):
    def write(files: DataFrame, batch_id: int) -> None:
        write_batch(decode_partner_workbooks(files), f"{folder}/staged", batch_id)
        write_batch(files.select("path", F.col("modification_time").alias("landed")),
                    f"{folder}/files", batch_id)
    return write


def run_silence_stream(landed: DataFrame, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Stages what has landed and returns the verdict of every silence so far (resumable)."""
    writer = new_files(landed, ~is_lock_file("path")).writeStream.foreachBatch(_stage(folder))
    run_available(writer, f"{folder}/checkpoint")
    spark = landed.sparkSession
    return silent_batches(read_batches(spark, f"{folder}/staged", DECODED_SCHEMA).drop("batch_id"),
                          read_batches(spark, f"{folder}/files", FILES_SCHEMA).drop("batch_id"),
                          as_of)


def partner_batch_silence_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Streams landed partner workbooks; returns each silent batch's verdicts."""
    folder = stream_dir(spark, "partner_batch_silence_verdicts", tables)
    return run_silence_stream(stream_table(spark, tables, "partner_workbooks"), folder)
