"""Brings stored sales reports up to date after corrections to sales and products.

A stored report is kept as sums that add up: units, rows and price sums per report row. A
correction then only needs the sales lines that it touches, once as they were with the old
products and once as they are with the new ones; the difference is added to the stored sums.

A store is a folder of versions. The numbers of the applied changes are written last and make a
version count, so a run that stopped half-way is repeated whole and no change is applied twice.
The source tables stay as they are: changes never leave their own tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import dimension, join_star
from ledgerflow.plans.metrics import typed_sales
from ledgerflow.plans.reports import PRICE_LINE, quarter_month_sums, quarter_prices_of, quarter_sales
from ledgerflow.plans.typed import REVENUE_COLUMNS
from ledgerflow.session import dealt, staged
from ledgerflow.streaming.common import VERSION_PREFIX, snapshot_versions

#: What makes two sales lines the same.
LINE = [c for c in REVENUE_COLUMNS if c != "index"]
APPLIED_SCHEMA = "source STRING, change BIGINT"


@dataclass
class Sources:
    """The tables that reports read, and the corrections to them."""

    revenue: DataFrame
    guid: DataFrame
    prices: DataFrame
    partners: DataFrame
    sales_changes: DataFrame
    product_changes: DataFrame


# ---------------------------------------------------------------- corrections

def corrected_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales lines after the changes: as often as stored and added, less the withdrawn ones."""
    sign = F.when(F.col("action") == "add", 1).when(F.col("action") == "withdraw", -1)
    signed = changes.select(*LINE, sign.alias("copies")).where(F.col("copies").isNotNull())
    copies = (sales.select(*LINE, F.lit(1).alias("copies")).union(signed)
              .groupBy(*LINE).agg(F.sum("copies").alias("copies")).where(F.col("copies") > 0))
    return copies.select(*LINE, F.explode(F.sequence(F.lit(1), "copies"))).select(*LINE)


def corrected_products(guid: DataFrame, changes: DataFrame) -> DataFrame:
    """The products after the changes; the change with the greatest number counts."""
    newest = changes.groupBy("id_guid").agg(
        F.max_by(F.struct("vid_nom", "name_nom"), "change").alias("new"))
    stays = F.col("new").isNull()
    known = guid.join(dimension(newest), "id_guid", "left").select(
        "id_guid", *[F.when(stays, F.col(c)).otherwise(F.col(f"new.{c}")).alias(c)
                     for c in ("vid_nom", "name_nom")])
    added = newest.join(guid.select("id_guid").distinct(), "id_guid", "left_anti")
    return known.union(added.select("id_guid", "new.*"))


def touched(lines: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that a sales change names or whose product changed; lines without one drop."""
    named = changes.select(*[F.col(c).alias(f"_{c}") for c in LINE]).distinct().withColumn(
        "_named", F.lit(True))
    ids = products.select("id_guid").distinct().withColumn("_renamed", F.lit(True))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE])
    return (lines.where(F.col("id_guid").isNotNull()).join(dimension(ids), "id_guid", "left")
            .join(dimension(named), same, "left").where(F.col("_renamed") | F.col("_named"))
            .select(*lines.columns))


# ---------------------------------------------------------------- reports as sums

def volume_sums(sales: DataFrame, guid: DataFrame, prices: DataFrame, partners: DataFrame
                ) -> DataFrame:
    lines = typed_sales(sales).select("id_guid", "partner_code", "warehouse", "units")
    joined = join_star(lines, [(guid.select("id_guid", "vid_nom"), "id_guid"),
                               (prices.select("id_guid"), "id_guid")])
    return joined.groupBy("partner_code", "vid_nom", "warehouse").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("units").alias("_counted"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("_units"))


def volumes_of(sums: DataFrame) -> DataFrame:
    """Both volume reports side by side: the warehouse's own units, and those of all warehouses."""
    pair = Window.partitionBy("partner_code", "vid_nom")
    return sums.select(
        "partner_code", "vid_nom", "warehouse",
        F.when(F.col("_counted") > 0, F.col("_units")).alias("count_sum"),
        F.when(F.sum("_counted").over(pair) > 0, F.sum("_units").over(pair)).alias("total"))


def price_sums(sales: DataFrame, guid: DataFrame, prices: DataFrame, partners: DataFrame
               ) -> DataFrame:
    return quarter_month_sums(quarter_sales(sales, guid, prices, partners)).fillna(
        0, ["_deal_sum", "_list_sum"])


@dataclass
class Report:
    """A report's keys, its sums from the sales, and how its values follow from the sums."""

    keys: list[str]
    sums: Callable[..., DataFrame]
    values: Callable[[DataFrame], DataFrame]


REPORTS = {
    "volumes": Report(["partner_code", "vid_nom", "warehouse"], volume_sums, volumes_of),
    "quarter_prices": Report([*PRICE_LINE, "date_sale"], price_sums,
                             lambda sums: quarter_prices_of(dealt(sums, *PRICE_LINE))),
}


# ---------------------------------------------------------------- the store

def _version(spark: SparkSession, store: str, kind: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/{kind}/{VERSION_PREFIX}{version}")


def _write_version(store: str, version: int, sums: DataFrame, applied: DataFrame) -> None:
    for kind, rows in (("sums", sums), ("applied", applied)):
        rows.write.mode("overwrite").parquet(f"{store}/{kind}/{VERSION_PREFIX}{version}")


def stored_report(spark: SparkSession, name: str, store: str, version: int | None = None
                  ) -> DataFrame:
    """A stored report's rows, of the newest version or an earlier one."""
    newest = snapshot_versions(spark, f"{store}/applied")[-1]
    return REPORTS[name].values(
        _version(spark, store, "sums", newest if version is None else version))


def refresh(name: str, store: str, sources: Sources) -> None:
    """Applies all changes that the stored report doesn't know yet; builds it if it is missing."""
    spark, report = sources.revenue.sparkSession, REPORTS[name]
    dimensions = sources.prices, sources.partners
    versions = snapshot_versions(spark, f"{store}/applied")
    if not versions:
        _write_version(store, 0, report.sums(sources.revenue, sources.guid, *dimensions),
                       spark.createDataFrame([], APPLIED_SCHEMA))
        versions = [0]
    applied = _version(spark, store, "applied", versions[-1])

    def split(source: str, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        known = dimension(applied.where(F.col("source") == source).select("change"))
        return (changes.join(known, "change", "left_semi"),
                changes.join(known, "change", "left_anti"))

    old_sales, new_sales = split("sales", sources.sales_changes)
    old_products, new_products = split("products", sources.product_changes)
    if new_sales.isEmpty() and new_products.isEmpty():
        return
    lines = staged(touched(sources.revenue, new_sales, new_products), "touched_sales")
    # what earlier changes did to the touched lines belongs to both sides
    known = touched(old_sales, new_sales, new_products)
    old = report.sums(corrected_sales(lines, known),
                      corrected_products(sources.guid, old_products), *dimensions)
    new = report.sums(corrected_sales(lines, known.unionByName(new_sales)),
                      corrected_products(sources.guid, sources.product_changes), *dimensions)
    values = [c for c in new.columns if c not in report.keys]
    less = old.select(*report.keys, *[(-F.col(c)).alias(c) for c in values])
    stored = _version(spark, store, "sums", versions[-1])
    sums = (dealt(stored.unionByName(new).unionByName(less), *report.keys).groupBy(*report.keys)
            .agg(*[F.sum(c).alias(c) for c in values]).where(F.col("_rows") > 0))
    numbers = applied.union(new_sales.select(F.lit("sales"), "change")).union(
        new_products.select(F.lit("products"), "change"))
    _write_version(store, versions[-1] + 1, sums, numbers)


def _differs(before: Column, after: Column, kind: str) -> Column:
    """Whether a value changed; means may differ by rounding."""
    if kind != "double":
        return ~before.eqNullSafe(after)
    least = 1e-9 * F.greatest(F.abs(before), F.abs(after))
    return F.when(before.isNull() | after.isNull(), ~before.eqNullSafe(after)).otherwise(
        F.abs(before - after) > least)


def changed_rows(spark: SparkSession, name: str, store: str, shown: dict[str, str],
                 since: int = 0) -> DataFrame:
    """Rows of a stored report that came, went or differ in any value since an earlier version.

    ``shown`` maps the values to return, as they were and as they are, to their names.
    """
    keys = REPORTS[name].keys
    before, after = (stored_report(spark, name, store, v) for v in (since, None))
    values = [f for f in after.schema.fields if f.name not in keys]
    sides = [rows.select(*keys, F.struct(*[f.name for f in values]).alias(side))
             for rows, side in ((before, "old"), (after, "new"))]
    both = (dealt(sides[0].unionByName(sides[1], allowMissingColumns=True), *keys).groupBy(*keys)
            .agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")]))
    old, new = F.col("old"), F.col("new")
    differs = reduce(lambda a, b: a | b, [
        _differs(old[f.name], new[f.name], f.dataType.typeName()) for f in values])
    status = (F.when(new.isNull(), "gone").when(old.isNull(), "new").when(differs, "changed"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *keys, "status", *[side[value].alias(f"{prefix}_{shown_as}")
                           for value, shown_as in shown.items()
                           for side, prefix in ((old, "old"), (new, "new"))])
