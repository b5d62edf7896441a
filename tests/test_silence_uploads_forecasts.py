"""Silent batches, uploads into an existing call table, strict reading and long pauses in sales."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from ledgerflow import jobs
from ledgerflow.plans import loads, models, strict_load
from ledgerflow.session import staged
from ledgerflow.sources.workbooks import DECODED_SCHEMA, decode_partner_workbooks
from ledgerflow.streaming.silence import FILES_SCHEMA, run_silence_stream, silent_batches

from helpers import bag

SALES = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
         "partner_code string, count string, price_deal string")


def test_a_batch_is_judged_at_every_silence(spark):
    day = datetime(2022, 3, 1, 9)
    # Made-up landings: minutes after nine, whether the file can be read, and its names with codes.
    landings = {"b": [(0, True, ["A", "B"]), (60, True, ["C"]), (121, True, ["A"]), (121, True, [])],
                "c": [(0, False, []), (30, True, ["D", "D"])], "d": [(170, True, ["E"])]}
    decoded, files, expected = [], [], []
    for batch, arrivals in landings.items():
        for i, (minute, readable, names) in enumerate(arrivals):
            path = f"/in/{batch}/{i}.xlsx"
            files.append((path, day + timedelta(minutes=minute)))
            decoded.append((path, readable, None, 2, None, None))
            decoded += [(path, True, None, 2, n, [name, f"code{n}"]) for n, name in enumerate(names)]
    expected = [("/in/b", day + timedelta(minutes=60), 2, True, ()),
                ("/in/b", day + timedelta(minutes=121), 4, False, ("A",)),
                ("/in/c", day + timedelta(minutes=30), 2, False, ("D",))]
    found = silent_batches(spark.createDataFrame(decoded, DECODED_SCHEMA),
                           spark.createDataFrame(files, FILES_SCHEMA), day + timedelta(minutes=181))
    assert bag(found.collect()) == bag(expected)


def test_silences_survive_restarts_and_any_order(spark, sf001, tmp_path):
    landed = spark.read.parquet(f"{sf001}/partner_workbooks.parquet")
    paths = [r.path for r in landed.select("path").collect()]
    source = str(tmp_path / "landed")
    for path in reversed(paths):  # one file a run, the newest first
        landed.where(landed.path == path).write.mode("append").parquet(source)
        stream = spark.readStream.schema(landed.schema).parquet(source)
        found = run_silence_stream(stream, str(tmp_path / "state"))
    decoded = staged(decode_partner_workbooks(landed.where("path not like '%~$%'")), "decoded")
    whole = silent_batches(decoded, landed.selectExpr("path", "modification_time landed"))
    assert bag(found.collect()) == bag(whole.collect())
    verdicts = {r.batch: r for r in jobs.partner_batch_verdicts(spark, sf001).collect()}
    newest = {}
    for r in sorted(found.collect(), key=lambda r: r.silent_since):
        newest[r.batch] = r
    assert {b: r.duplicate_names for b, r in newest.items()} == {
        b: r.duplicate_names for b, r in verdicts.items()}


def test_upload_follows_the_target_table(spark, sf0001):
    exports = spark.read.parquet(f"{sf0001}/call_exports.parquet")
    history = spark.read.parquet(f"{sf0001}/call_history.parquet")
    plain = jobs.call_table_upload(spark, sf0001)
    renamed = loads.call_table_upload(exports, history.withColumnRenamed("topic", "subject"))
    assert renamed.columns == [c if c != "topic" else "subject" for c in plain.columns]
    assert bag(renamed.collect()) == bag(plain.collect())
    assert bag(plain.where("source_path is not null").collect()) == bag(
        jobs.call_export_load(spark, sf0001).collect())
    wider = loads.call_table_upload(exports, history.selectExpr("*", "topic as more"))
    eight = {r.source_path for r in plain.collect()} - {None}
    nine = {r.source_path for r in wider.collect()} - {None}
    assert not nine & eight
    history.write.saveAsTable("calls_to_fill")
    rejected = loads.run_call_table_upload(spark, exports, "calls_to_fill", "calls_refused")
    assert spark.table("calls_to_fill").count() == plain.count()
    assert bag(rejected.collect()) == bag(jobs.call_export_quarantine(spark, sf0001).collect())


def test_strict_loads_refuse_whole_documents(spark, tmp_path):
    rows = [(0, "g", "2021-01-10", "W", "good", "P", "2", "1.50"), (1, "g", " ", "W", "good", "P", None, ""),
            (2, "g", "2021-01-10", "W", "bad", "P", "1,5", "1.50"), (3, "g", "2021-02-30", "W", "bad", "P", "1", "1")]
    revenue = spark.createDataFrame(rows + rows[:1], SALES)
    found = strict_load.strict_document_load(revenue, str(tmp_path / "sales"), str(tmp_path / "bad"))
    assert {r.registr: (r.lines, r.failed, r.units) for r in found.collect()} == {
        "good": (2, [], 2), "bad": (2, ["date_sale", "count"], None)}
    assert {r["index"] for r in spark.read.parquet(str(tmp_path / "sales")).collect()} == {0, 1}
    assert {r["index"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {2, 3}
    assert strict_load.strict_sales(revenue.where("registr = 'good'")).count() == 3
    for column in ("2", "3"):  # an unreadable number, an unreadable time
        with pytest.raises(PySparkException, match="unreadable"):
            strict_load.strict_sales(revenue.where(f"index = {column}")).collect()


def test_sales_after_a_long_pause_count(spark):
    # Made-up sales: ten lines a month in 2019 and, after 14 months without any, twenty units each.
    old = [(0, "g", f"2019-{m:02d}-{d:02d}", "W", "d", "P", "1", None) for m in range(1, 13) for d in range(1, 11)]
    new = [(0, "g", f"2021-{m:02d}-{d:02d}", "W", "d", "P", "2", None) for m in (3, 4) for d in range(1, 11)]
    stray = [(0, "g", "2201-04-03", "W", "d", "P", "5", None)]
    found = models.monthly_units_forecast(spark.createDataFrame(old + new + stray, SALES), 1, window=2)
    assert bag(found.collect()) == [("P", "W", "2021-05", 20.0, 28)]
