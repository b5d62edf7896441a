"""Shared pieces of the streaming jobs: sources, idempotent sinks, runs to completion.

Exactly-once results come from two things together: the stream's checkpoint
records which input files each micro-batch read and the aggregation state,
and every sink write goes to a folder named by the micro-batch id with
overwrite, so a batch replayed after a failure replaces its own earlier
partial output instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import SCHEMAS, table_path
from ledgerflow.session import is_directory, path_exists, work_dir

BATCH_COLUMN = "batch_id"
# Session setting: landed files read per micro-batch by the streaming jobs.
FILES_PER_TRIGGER_CONF = "ledgerflow.stream.maxFilesPerTrigger"
DEFAULT_FILES_PER_TRIGGER = 8
# Version of the layout of a stream's state and outputs; a new layout starts fresh state.
STATE_VERSION = "8"
# Spark skips files older than this against the newest one seen; landed files never expire.
MAX_FILE_AGE = "36500d"


def files_per_trigger(spark: SparkSession) -> int:
    """Files per micro-batch: the session's setting, else a default that amortises each
    micro-batch's table rewrite over several landed files."""
    return int(spark.conf.get(FILES_PER_TRIGGER_CONF, str(DEFAULT_FILES_PER_TRIGGER)))


def stream_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of its Parquet files, in landing order."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger or files_per_trigger(spark)).option(
        "maxFileAge", MAX_FILE_AGE)
    path = table_path(tables, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name. Recursive lookup
    # turns off partition inference, so other tables stored as folders beside it do not matter.
    return (reader.option("pathGlobFilter", path.rsplit("/", 1)[1])
            .option("recursiveFileLookup", "true").parquet(tables))


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The job's durable folder under the shared work folder, stable for one source.

    Runs over the same source resume from this folder's checkpoint.
    """
    digest = hashlib.sha1(f"{STATE_VERSION}:{source}".encode("utf-8")).hexdigest()[:16]
    return work_dir(spark, "streams", job, digest)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to ``folder/batch_id=N``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` (with their batch id), or none yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} int").parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; resumes from the checkpoint next time."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


VERSION_PREFIX = "version="


def snapshot_versions(spark: SparkSession, folder: str) -> list[int]:
    """Committed snapshot versions under ``folder`` (those whose write finished)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def read_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The latest committed snapshot, or no rows."""
    versions = snapshot_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{VERSION_PREFIX}{versions[-1]}")


def merge_changes(spark: SparkSession, changes: str, folder: str, schema: str,
                  keys: list[str]) -> None:
    """Folds the changes written since the latest snapshot into one new snapshot.

    ``changes`` holds what each micro-batch wrote with ``write_batch``: the new value of every
    key it touched. A key's newest change counts. The new version is named by the last
    micro-batch in it, so a run stopped before this step is made up for by the next one.
    """
    versions = snapshot_versions(spark, folder)
    done = versions[-1] if versions else -1
    fresh = read_batches(spark, changes, schema).where(F.col(BATCH_COLUMN) > done)
    last = fresh.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return
    previous = read_snapshot(spark, folder, schema)
    values = [c for c in previous.columns if c not in keys]
    updates = (fresh.groupBy(*keys)
               .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("newest"))
               .select(*keys, "newest.*"))
    merged = (previous.join(updates.select(*keys), keys, "left_anti")
              .unionByName(updates.select(*previous.columns)))
    merged.write.mode("overwrite").parquet(f"{folder}/{VERSION_PREFIX}{last}")
