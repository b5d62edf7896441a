"""Spark session settings and the shared work folder.

Jobs run on whatever session the caller built. ``build_session`` is a
convenience for scripts and tests: adaptive execution (runtime coalescing,
skew-join splitting, broadcast conversion from measured sizes), UTC session
time and no web UI.

Stateful jobs (streams, iterative graph work, staged table rebuilds) need a
folder every executor can reach. That is the folder the cluster names in
``spark.checkpoint.dir``; ``work_dir`` reads it from the session and never
invents a machine-local one on a cluster.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Spark's default for spark.shuffle.sort.bypassMergeThreshold.
MOST_SHARES = 200


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return re.match(r"local(\[|$)", spark.sparkContext.master) is not None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then also
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; stateful jobs need a shared folder")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex)


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to a new folder of the shared work folder, and read from there."""
    path = fresh_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def dealt(frame: DataFrame, *keys: str) -> DataFrame:
    """The frame dealt out anew, rows that agree in all ``keys`` to one task.

    Meant for groups of hardly more than one row, and for wide sums that compress well. Summing
    such groups where they lie keeps nearly all rows of a task in memory, and partitions merged by
    their compressed size can be many times larger there. Shares stay as they are dealt. Up to 200
    of them are written straight to disk, more would be sorted in memory first.
    """
    shares = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(min(shares, MOST_SHARES), *keys)


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, asked through Hadoop so any cluster filesystem works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, old: str, new: str) -> None:
    """Renames a file or folder through Hadoop; the new name must be free."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(old)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"{old} could not be renamed to {new}")


def is_directory(spark: SparkSession, uri: str) -> bool:
    """Whether a path is a directory, asked through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


__all__ = ["build_session", "work_dir", "fresh_work_dir", "staged", "dealt", "path_exists",
           "rename_path", "is_directory",
           "CHECKPOINT_DIR_CONF"]
