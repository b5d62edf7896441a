"""Streams across restarts, identity groups, estimates and the forecast, against brute force."""

import shutil
import tempfile
from pathlib import Path

import numpy as np
import pytest
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from ledgerflow.functions import plain_decimal
from ledgerflow.operators.graph import partner_identity_groups
from ledgerflow.plans import approx, metrics, models
from ledgerflow.streaming import sales

from helpers import bag


def test_running_totals_survive_restart(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="stream-tables-")
    landing = Path(tables, "revenue.parquet")
    landing.mkdir()
    table = pq.read_table(f"{sf0001}/revenue.parquet")
    third = table.num_rows // 3 + 1
    parts = [table.slice(i * third, third) for i in range(3)]
    pq.write_table(parts[0], landing / "part-0.parquet")
    pq.write_table(parts[1], landing / "part-1.parquet")
    first = bag(sales.revenue_stream_monthly_units(spark, tables).collect())
    pq.write_table(parts[2], landing / "part-2.parquet")
    final = sales.revenue_stream_monthly_units(spark, tables).collect()
    again = sales.revenue_stream_monthly_units(spark, tables).collect()
    batch = metrics.partner_month_units(spark.read.parquet(str(landing))).drop("amount").collect()
    assert bag(final) == bag(batch) == bag(again)
    assert first != bag(final)
    shutil.rmtree(tables)


def test_identity_groups_match_union_find(spark, sf0001):
    partners = spark.read.parquet(f"{sf0001}/partners.parquet")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for name, code in partners.select("partner", "partner_code").collect():
        if code is not None:
            find(("c", code))
            if name is not None:
                a, b = find(("n", name)), find(("c", code))
                if a != b:
                    parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        codes = [v for k, v in members if k == "c"]
        names = [v for k, v in members if k == "n"]
        for c in codes:
            expected[c] = (min(codes), len(codes), len(names))
    got = {r.partner_code: (r.group_code, r.codes, r.names)
           for r in partner_identity_groups(partners).collect()}
    assert got == expected


def test_chain_of_names_links_codes(spark):
    # Made-up rows: a-1, b-1, b-2, c-2, c-3 link codes 1, 2, 3 through names a, b, c.
    rows = [(0, "a", "C1"), (1, "b", "C1"), (2, "b", "C2"), (3, "c", "C2"), (4, "c", "C3"),
            (5, "d", "C4"), (6, None, "C5"), (7, "e", None)]
    df = spark.createDataFrame(rows, "index bigint, partner string, partner_code string")
    got = {r.partner_code: (r.group_code, r.codes, r.names)
           for r in partner_identity_groups(df).collect()}
    assert got == {"C1": ("C1", 3, 3), "C2": ("C1", 3, 3), "C3": ("C1", 3, 3),
                   "C4": ("C4", 1, 1), "C5": ("C5", 1, 0)}


def test_quantiles_within_two_percent(spark, sf001):
    revenue = spark.read.parquet(f"{sf001}/revenue.parquet")
    guid = spark.read.parquet(f"{sf001}/guid.parquet")
    got = approx.approx_deal_price_quantiles(revenue, guid).collect()
    prices = (revenue.select("id_guid", plain_decimal("price_deal").cast("double").alias("p"))
              .where(F.col("p").isNotNull())
              .join(guid.where(F.col("vid_nom").isNotNull()), "id_guid")
              .groupBy("vid_nom").agg(F.sort_array(F.collect_list("p")).alias("ps")).collect())
    exact = {r.vid_nom: r.ps for r in prices}
    for r in got:
        ps = exact[r.vid_nom]
        assert r.n == len(ps)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            true = ps[int(np.ceil(q * len(ps))) - 1]
            assert abs(est - true) <= 0.02 * abs(true)


def test_heavy_partners_exact_share(spark, sf001):
    revenue = spark.read.parquet(f"{sf001}/revenue.parquet")
    total = revenue.count()
    counts = {r.partner_code: r["count"] for r in revenue.groupBy("partner_code").count().collect()}
    got = {r.partner_code: r.share_estimate for r in approx.approx_heavy_partners(revenue).collect()}
    heavy = {c for c, n in counts.items() if c is not None and n >= 0.05 * total}
    assert heavy <= set(got)
    for c, share in got.items():
        assert counts[c] >= 0.04 * total and abs(share - counts[c] / total) <= 0.01 * share


def test_forecast_matches_least_squares(spark):
    rev = spark.createDataFrame(
        [(i, "g", f"2021-{m:02d}-10 10:00:00", "W", "d", "P", str(u), "1.00")
         for i, (m, u) in enumerate([(1, 10), (2, 12), (4, 20), (4, 1)])],
        "index bigint, id_guid string, date_sale string, warehouse string, registr string, "
        "partner_code string, count string, price_deal string")
    got = {r.month: r.units_forecast
           for r in models.monthly_units_forecast(rev, 2, method="trend").collect()}
    t = np.array([0, 1, 2, 3.0])
    u = np.array([10, 12, 0, 21.0])
    slope, intercept = np.polyfit(t, u, 1)
    assert abs(got["2021-05"] - (intercept + slope * 4)) < 1e-9
    assert abs(got["2021-06"] - (intercept + slope * 5)) < 1e-9


def test_project_shares_rewritten_across_restart(spark, sf0001):
    from ledgerflow.plans import reports
    tables = tempfile.mkdtemp(prefix="stream-tables-")
    landing = Path(tables, "test_values.parquet")
    landing.mkdir()
    shutil.copy(f"{sf0001}/partners.parquet", Path(tables, "partners.parquet"))
    table = pq.read_table(f"{sf0001}/test_values.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "part-0.parquet")
    early = sales.project_share_stream(spark, tables).collect()
    pq.write_table(table.slice(half), landing / "part-1.parquet")
    final = sales.project_share_stream(spark, tables).collect()
    batch = reports.project_share_report(spark.read.parquet(str(landing)),
                                         spark.read.parquet(f"{sf0001}/partners.parquet"))
    assert bag(final) == bag(batch.collect())
    assert bag(early) != bag(final)
    shutil.rmtree(tables)


STREAM_VS_BATCH = [
    ("revenue_stream_monthly_units", "partner_month_units", ["partner_code", "month", "lines",
                                                             "units"]),
    ("revenue_stream_typed_load", "revenue_typed", None),
    ("revenue_stream_quarantine", "revenue_parse_failures", None),
    ("project_share_stream", "project_share_report", None),
    ("call_export_stream_load", "call_export_load", None),
    ("call_export_stream_quarantine", "call_export_quarantine", None),
    ("partner_batch_stream_load", "partner_dimension_load", None),
    ("partner_batch_stream_verdicts", "partner_batch_verdicts", None),
]


@pytest.mark.parametrize("stream,batch,columns", STREAM_VS_BATCH, ids=[s[0] for s in STREAM_VS_BATCH])
def test_streams_equal_batch_jobs_on_odd_rows(spark, stream, batch, columns):
    from conftest import data_root
    from ledgerflow import jobs
    odd = f"{data_root()}/odd"
    got = getattr(jobs, stream)(spark, odd)
    expected = getattr(jobs, batch)(spark, odd)
    if columns:
        expected = expected.select(*columns)
    assert bag(got.collect()) == bag(expected.collect())


def test_importance_model_held_out_and_fills_gaps(spark, sf001):
    from ledgerflow import jobs
    calls = jobs.call_export_load(spark, sf001)
    labelled = calls.where(F.trim("importance") != "")
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_importance_model(train)
    scored = model.transform(models._features(test))
    accuracy = scored.where(F.col("_label") == F.col("prediction")).count() / scored.count()
    majority = (test.groupBy(F.lower(F.trim("importance"))).count()
                .agg(F.max("count")).first()[0] / test.count())
    assert accuracy >= majority - 0.03
    out = models.call_importance_model(calls)
    assert out.count() == calls.count()
    assert out.where(F.col("importance").isNull()).count() == 0
    stated = out.where(~F.col("predicted")).join(
        calls.select("source_path", "index", F.lower(F.trim("importance")).alias("given")),
        ["source_path", "index"])
    assert stated.where(F.col("importance") != F.col("given")).count() == 0


def test_forecast_backtest_against_brute_force(spark):
    rev = spark.createDataFrame(
        [(i, "g", f"2021-{m:02d}-10 10:00:00", "W", "d", "P", str(u), "1.00")
         for i, (m, u) in enumerate([(1, 10), (2, 12), (3, 14), (4, 16), (5, 30), (6, 1)])],
        "index bigint, id_guid string, date_sale string, warehouse string, registr string, "
        "partner_code string, count string, price_deal string")
    row = models.monthly_units_forecast_backtest(rev, 2, window=3).collect()[0]
    slope, intercept = np.polyfit(np.arange(4.0), np.array([10, 12, 14, 16.0]), 1)
    predicted = [intercept + slope * 4, intercept + slope * 5]
    assert row.months_fitted == 4
    assert abs(row.trend_mae - (abs(predicted[0] - 30) + abs(predicted[1] - 1)) / 2) < 1e-9
    assert abs(row.naive_mae - (abs(16 - 30) + abs(16 - 1)) / 2) < 1e-9
    level = (12 + 14 + 16) / 3
    assert abs(row.mae - (abs(level - 30) + abs(level - 1)) / 2) < 1e-9


def test_level_forecast_is_the_trailing_mean(spark):
    # Made-up sales of one partner and warehouse, with a month without sales (March).
    rev = spark.createDataFrame(
        [(i, "g", f"2021-{m:02d}-10 10:00:00", "W", "d", "P", str(u), "1.00")
         for i, (m, u) in enumerate([(1, 9), (2, 3), (4, 6)])],
        "index bigint, id_guid string, date_sale string, warehouse string, registr string, "
        "partner_code string, count string, price_deal string")
    got = {r.month: r.units_forecast for r in
           models.monthly_units_forecast(rev, 1, window=3).collect()}
    assert got == {"2021-05": (3 + 0 + 6) / 3}


def test_single_file_table_streams_beside_folder_tables(spark, sf0001):
    from ledgerflow.plans import metrics
    tables = tempfile.mkdtemp(prefix="stream-mixed-")
    shutil.copy(f"{sf0001}/revenue.parquet", Path(tables, "revenue.parquet"))
    other = Path(tables, "guid.parquet")
    other.mkdir()
    shutil.copy(f"{sf0001}/guid.parquet", other / "part-0.parquet")
    got = sales.revenue_stream_monthly_units(spark, tables).collect()
    expected = metrics.partner_month_units(
        spark.read.parquet(f"{sf0001}/revenue.parquet")).drop("amount").collect()
    assert bag(got) == bag(expected)
    shutil.rmtree(tables)


def test_long_name_code_chain_converges(spark):
    # Made-up partner rows forming one chain: name i links code i and code i+1.
    n = 300
    rows = [(2 * i, f"name{i:04d}", f"C{i:04d}") for i in range(n)]
    rows += [(2 * i + 1, f"name{i:04d}", f"C{i + 1:04d}") for i in range(n)]
    df = spark.createDataFrame(rows, "index bigint, partner string, partner_code string")
    got = {r.group_code for r in partner_identity_groups(df).collect()}
    counts = {(r.codes, r.names) for r in partner_identity_groups(df).collect()}
    assert got == {"C0000"} and counts == {(n + 1, n)}
