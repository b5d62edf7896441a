"""Clean sales load, published exports, classifier evaluation and forecasts with stray dates."""

from ledgerflow import jobs
from ledgerflow.plans import exports, models
from ledgerflow.plans.clean_sales import clean_sales_load

from helpers import bag

SALES = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
         "partner_code string, count string, price_deal string")


def test_loading_the_same_sales_again_adds_nothing(spark, sf0001, tmp_path):
    revenue = spark.read.parquet(f"{sf0001}/revenue.parquet")
    partners = spark.read.parquet(f"{sf0001}/partners.parquet")
    paths = [str(tmp_path / "sales"), str(tmp_path / "quarantine")]
    first = clean_sales_load(revenue, partners, *paths).collect()
    held = [bag(spark.read.parquet(p).collect()) for p in paths]
    again = clean_sales_load(revenue, partners, *paths).collect()
    assert bag(first) == bag(again)
    assert held == [bag(spark.read.parquet(p).collect()) for p in paths]
    assert len(held[0]) == sum(r.loaded for r in first)
    assert len(held[1]) == sum(r.unreadable + r.unknown_partner for r in first)
    assert all(r.rows == r.repeats + r.unreadable + r.unknown_partner + r.loaded for r in first)


def test_published_exports_hold_what_the_reports_say(spark, sf0001, tmp_path):
    for _ in range(2):
        found = {r.report: r for r in
                 exports.report_export_refresh(spark, sf0001, str(tmp_path)).collect()}
        for name, total in exports.PUBLISHED_REPORTS.items():
            rows = getattr(jobs, name)(spark, sf0001).collect()
            assert (found[name].rows, found[name].total) == (len(rows), sum(r[total] for r in rows))
    assert found["project_share_report"].columns == ["project", "date", "partner", "values",
                                                     "% of values"]


def test_exported_text_reads_back_and_empty_reports_keep_their_header(spark, tmp_path):
    texts = ['a,b', 'say "hi"', "two\nlines", "two\r\nlines", "  blanks  ", "back\\slash"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "name string, n int")
    for name, frame in (("some", rows), ("none", rows.where("n < 0"))):
        exports.csv_export(frame, str(tmp_path / name), ["n"])
        read = exports.read_export(spark, str(tmp_path / name))
        assert read.columns == ["name", "n"]
        assert sorted(r.name for r in read.collect()) == (sorted(texts) if name == "some" else [])


def test_classifier_beats_the_majority_where_calls_tell_their_importance(spark, sf001):
    found = jobs.call_importance_model_evaluation(spark, sf001).collect()
    assert {r.trusted for r in found if r.source == "call_history"} == {True}
    for source in ("call_history", "call_exports"):
        rows = [r for r in found if r.source == source]
        assert abs(rows[0].accuracy - sum(r.correct for r in rows) / sum(r.rows for r in rows)) < 1e-9


def test_a_mistyped_year_moves_no_forecast(spark):
    # Made-up sales: ten units a month, and then one line each with a year mistyped.
    steady = [(m, "g", f"2021-{m:02d}-10", "W", "d", "P", "10", "1.00") for m in range(1, 7)]
    stray = [(7, "g", "9021-03-10", "W", "d", "Q", "5", "1.00"),
             (8, "g", "1021-03-10", "W", "d", "P", "5", "1.00")]
    plain, mistyped = (bag(models.monthly_units_forecast(spark.createDataFrame(rows, SALES)).collect())
                       for rows in (steady, steady + stray))
    assert plain == mistyped == [("P", "W", f"2021-{m:02d}", 10.0, 6) for m in (7, 8, 9)]
    early = models.monthly_units_forecast(spark.createDataFrame(steady, SALES), 1, as_of="2021-03")
    assert bag(early.collect()) == [("P", "W", "2021-04", 10.0, 3)]
    assert models.monthly_units_forecast(spark.createDataFrame([], SALES)).count() == 0
