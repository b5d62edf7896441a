"""Reports refreshed by changes equal reports of the corrected tables."""

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans import refresh, reports

from conftest import data_root
from helpers import bag


def sources(spark, folder, share=None):
    """The tables; with ``share``, only about that percentage of the changes."""
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in (
        "revenue", "guid", "prices", "partners", "sales_changes", "product_changes")]
    if share is not None:
        tables[4:] = [t.where(F.pmod(F.xxhash64("change"), F.lit(100)) < share) for t in tables[4:]]
    return refresh.Sources(*tables)


def full_reports(tables):
    """Both reports computed anew from the corrected tables."""
    sales = refresh.corrected_sales(tables.revenue, tables.sales_changes)
    guid = refresh.corrected_products(tables.guid, tables.product_changes)
    keys = ["partner_code", "vid_nom", "warehouse"]
    grouped = reports.volume_grouped_report(sales, guid, tables.prices)
    total = reports.volume_window_report(sales, guid, tables.prices).withColumnRenamed(
        "count_sum", "total")
    same = [grouped[k].eqNullSafe(total[k]) for k in keys]
    return {"volumes": grouped.join(total, same).select(*[grouped[k] for k in keys], "count_sum",
                                                        "total"),
            "quarter_prices": reports.quarter_price_report(sales, guid, tables.prices,
                                                           tables.partners)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["volumes", "quarter_prices"])
def test_any_series_of_changes_equals_a_full_run(spark, tmp_path, folder, name):
    folder, store = f"{data_root()}/{folder}", str(tmp_path / "store")
    for share in (0, 30, 30, 100):
        tables = sources(spark, folder, share)
        refresh.refresh(name, store, tables)
        found = refresh.stored_report(spark, name, store)
        expected = full_reports(tables)[name].select(*found.columns)
        assert bag(found.collect()) == bag(expected.collect())
    # the second run with the same changes and a run that stopped early added no version
    assert len(list((tmp_path / "store" / "applied").iterdir())) == 3


@pytest.mark.parametrize("name,job,shown", [
    ("volumes", jobs.volume_report_refresh, ["count_sum", "total"]),
    ("quarter_prices", jobs.quarter_price_report_refresh, ["price_deal", "product_price", "All"])])
def test_changed_rows_are_those_that_differ(spark, sf001, name, job, shown):
    keys = refresh.REPORTS[name].keys
    before, after = ({tuple(r[k] for k in keys): r for r in full_reports(
        sources(spark, sf001, share))[name].collect()} for share in (0, 100))
    expected = []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            status = "new" if old is None else "gone" if new is None else "changed"
            expected.append((*key, status, *[side and side[c] for c in shown for side in (old, new)]))
    assert bag(job(spark, sf001).collect()) == bag(expected)
    assert {r[len(keys)] for r in expected} == {"new", "gone", "changed"}
