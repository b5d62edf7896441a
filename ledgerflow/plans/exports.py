"""CSV exports of the reports, with their sort keys and display headers.

A report is sorted by its keys in code-point order and written with a header
row; display headers replace column names where the report shows them
differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.session import work_dir
from ledgerflow.sinks.tables import csv_export

# Report name -> (sort keys, {column: display header}).
REPORT_EXPORTS = {
    "quarter_price_report": (["partner", "warehouse", "name_nom", "date_sale"], {}),
    "quarter_daily_units_matrix": (["is_total", "partner", "warehouse", "name_nom", "date_sale"],
                                   {}),
    "project_share_report": (["project", "date", "partner"], {"pct_of_values": "% of values"}),
    "type_year_totals": (["is_total", "vid_nom"], {}),
}


def export_report(spark: SparkSession, name: str, tables: str | None, path: str,
                  single_file: bool = False) -> str:
    """Writes one report as sorted CSV with its display headers into a new folder ``path``."""
    keys, headers = REPORT_EXPORTS[name]
    report = getattr(jobs, name)(spark, tables)
    ordered = report.orderBy(*keys)
    for column, header in headers.items():
        ordered = ordered.withColumnRenamed(column, header)
    csv_export(ordered, path, [], single_file=single_file)
    return path


# Reports that are published together -> the column whose total vouches for an export.
PUBLISHED_REPORTS = {"quarter_price_report": "All", "project_share_report": "values"}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An exported report as text columns, with line breaks, quotes and blanks as they were."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(path))


def report_export_refresh(spark: SparkSession, tables: str | None, folder: str | None = None
                          ) -> DataFrame:
    """Publishes the reports over their earlier exports and says what each export now holds.

    The exports lie in ``folder``, by default ``report-exports`` in the shared work folder. Each
    is replaced only once its new rows are written; what is returned is read from the files.
    """
    folder = folder or work_dir(spark, "report-exports")
    held = []
    for name, total in PUBLISHED_REPORTS.items():
        rows = read_export(spark, export_report(spark, name, tables, f"{folder}/{name}"))
        held.append(rows.agg(F.count(F.lit(1)).alias("rows"),
                             F.coalesce(F.sum(F.col(total).cast("bigint")), F.lit(0)).alias("total"))
                    .select(F.lit(name).alias("report"),
                            F.array(*map(F.lit, rows.columns)).alias("columns"), "rows", "total"))
    return reduce(DataFrame.union, held)
