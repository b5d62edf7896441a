"""Writing results: catalog tables, appends, staged rebuilds and CSV reports.

Tables are Parquet tables of the session catalog (their location follows the
cluster's warehouse setting). Appends bind by column name. A rebuild writes
and checks a staging table before the old table is set aside, so a failed
rebuild never loses rows. Nothing here deletes data it was pointed at: a
replaced table is kept under a new name, and only a staging table this
module created in the same call is ever dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import path_exists, rename_path

# Table property recording a column's reference to a parent table's key.
REFERENCE_PROPERTY = "ledgerflow.references"


def _schema(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_create(spark: SparkSession, name: str, schema: str | StructType,
                 if_missing: bool = True) -> None:
    """Creates an empty Parquet table of the declared schema.

    With ``if_missing`` an existing table is kept; otherwise an existing table
    is an error.
    """
    if table_exists(spark, name):
        if if_missing:
            return
        raise ValueError(f"table {name} already exists")
    spark.catalog.createTable(name, source="parquet", schema=_schema(spark, schema))


def table_append(df: DataFrame, name: str) -> None:
    """Appends rows by column name; a missing table is created from the frame's schema."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.write.format("parquet").saveAsTable(name)
        return
    target = spark.table(name).columns
    missing = [c for c in target if c not in df.columns]
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise ValueError(f"columns {extra} are not in table {name}")
    aligned = df.select(*[F.col(c) if c not in missing else F.lit(None).alias(c) for c in target])
    aligned.write.insertInto(name)


def table_rebuild(spark: SparkSession, name: str, select_sql: str | None = None,
                  properties: dict[str, str] | None = None) -> str:
    """Rewrites a table under a new definition, keeping every row and value.

    The rows (all of them, or ``select_sql`` over the table) are written to a
    staging table; its row count is checked against the source; then the old
    table is renamed aside (``<name>__replaced_<id>``, returned) and the staging
    table takes its name. Properties record what the new definition declares
    (for example a column reference). Dropping the replaced table is left to
    the caller.
    """
    staging = f"{name}__rebuild"
    if table_exists(spark, staging):
        raise ValueError(f"staging table {staging} exists; a previous rebuild did not finish")
    rows = spark.sql(select_sql) if select_sql else spark.table(name)
    rows.write.format("parquet").saveAsTable(staging)
    expected = spark.table(name).count()
    got = spark.table(staging).count()
    if got != expected:
        spark.sql(f"DROP TABLE {staging}")
        raise RuntimeError(f"staging table holds {got} rows, {name} holds {expected}")
    for key, value in (properties or {}).items():
        spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{key}' = '{value}')")
    replaced = f"{name}__replaced_{uuid.uuid4().hex[:12]}"
    spark.sql(f"ALTER TABLE {name} RENAME TO {replaced}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return replaced


def csv_export(df: DataFrame, path: str, order_by: list[str], single_file: bool = False) -> None:
    """Writes a report as CSV with a header, rows sorted by the keys.

    Earlier output at ``path`` is replaced once the new report is complete, so a failed
    export leaves it in place. The replaced folder is kept under ``<path>__replaced_<id>``
    for the caller to delete. Sorting uses the binary
    (code-point) order of strings. Quotes escape as doubled quotes and
    surrounding blanks are kept. With ``single_file`` the
    sorted rows go through one task; leave it off for large reports, whose
    part files are then in key order one after another.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    run = uuid.uuid4().hex[:12]
    target, fresh = path.rstrip("/"), f"{path.rstrip('/')}__new_{run}"
    (out.write.mode("errorifexists")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(fresh))
    if path_exists(df.sparkSession, target):
        rename_path(df.sparkSession, target, f"{target}__replaced_{run}")
    rename_path(df.sparkSession, fresh, target)


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Saves a new catalog table hash-bucketed and sorted by ``key``.

    Tables bucketed the same way on their join key are read already
    partitioned by it, so joins and aggregates on that key need no shuffle.
    """
    (df.write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .mode("errorifexists").saveAsTable(name))
