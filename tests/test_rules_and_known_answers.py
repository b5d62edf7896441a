"""Reading rules, known answers and edge cases on small rows built here."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import list_price, plain_decimal, sale_time, whole_number
from ledgerflow.plans import metrics, reports

REVENUE = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
           "partner_code string, count string, price_deal string")


def test_whole_numbers(spark):
    texts = ["7", " -2 ", "5.0", "+3", "007", "", None, "12abc", "1,5", "2.5", "5\n", "nan"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(whole_number("t")).collect()]
    assert got == [7, -2, 5, 3, 7, None, None, None, None, None, None, None]


def test_plain_decimals_and_fallback_price(spark):
    rows = [("nan", "7", "9"), ("0", "7", "9"), ("nan", "nan", "nan"), (" 12.50 ", None, "1"),
            ("1 250,00", "", "3.333")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [(r[0], r[1]) for r in df.select(plain_decimal("a"), list_price("a", "b", "c")).collect()]
    assert [None if g[0] is None else str(g[0]) for g in got] == [None, "0.00", None, "12.50", None]
    assert [None if g[1] is None else str(g[1]) for g in got] == ["7.00", "0.00", None, "12.50", "3.33"]


def test_sale_times(spark):
    texts = ["2020-02-29 10:00:00", "2021-02-29 10:00:00", "2020-01-01", " 2020-01-01",
             "2020-01-01T10:00:00", "2020-01-01 24:00:00", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(sale_time("t").cast("string")).collect()]
    assert got == ["2020-02-29 10:00:00", None, "2020-01-01 00:00:00", None, None, None, None]


def _tables(spark, revenue_rows, guid_rows, prices_rows, partner_rows):
    return (spark.createDataFrame(revenue_rows, REVENUE),
            spark.createDataFrame(guid_rows, "id_guid string, vid_nom string, name_nom string"),
            spark.createDataFrame(prices_rows, "id_guid string, price_start string, "
                                               "price_start2 string, price_test string"),
            spark.createDataFrame(partner_rows, "index bigint, partner string, "
                                                "partner_code string"))


def test_window_form_against_grouped_form(spark):
    rev, guid, prices, _ = _tables(
        spark,
        [(0, "g", "2020-01-05 10:00:00", "W1", "d1", "P", "2", "1.00"),
         (1, "g", "2020-01-05 10:00:00", "W2", "d1", "P", "3", "1.00"),
         (2, "g", "2020-01-05 10:00:00", None, "d1", "P", "bad", "1.00")],
        [("g", "T", "name")], [("g", "1", "1", "1")], [])
    grouped = {r.warehouse: r.count_sum for r in
               reports.volume_grouped_report(rev, guid, prices).collect()}
    window = {r.warehouse: r.count_sum for r in
              reports.volume_window_report(rev, guid, prices).collect()}
    assert grouped == {"W1": 2, "W2": 3, None: None}
    assert window == {"W1": 5, "W2": 5, None: 5}


def test_price_rows_multiply_or_drop_sales(spark):
    rev, guid, prices, _ = _tables(
        spark,
        [(0, g, "2020-01-05 10:00:00", "W", "d", "P", "4", "1.00") for g in ("g0", "g1", "g2")],
        [("g0", "T0", "n"), ("g1", "T1", "n"), ("g2", "T2", "n")],
        [("g1", "1", "1", "1"), ("g2", "1", "1", "1"), ("g2", "2", "2", "2")], [])
    got = {r.vid_nom: r.count_sum for r in
           reports.volume_grouped_report(rev, guid, prices).collect()}
    assert got == {"T1": 4, "T2": 8}


def test_quarter_report_edges_and_pooled_means(spark):
    # Made-up partner, including one literally named like the total label.
    rev, guid, prices, partners = _tables(
        spark,
        [(0, "g", "2020-01-03 00:00:00", "W", "d", "P", "1", "10.00"),
         (1, "g", "2021-01-15 08:00:00", "W", "d", "P", "99", "20.00"),
         (2, "g", "2020-02-29", "W", "d", "P", "5", None),
         (3, "g", "2020-04-01 00:00:00", "W", "d", "P", "7", "99.00"),
         (4, "g", "2021-03-31 23:59:59", "W", "d", "Q", "2", "nan"),
         (5, "g", "2021-03-31 23:59:59", None, "d", "P", "2", "5.00")],
        [("g", "T", "prod")], [("g", "nan", "7", "9")],
        [(0, "Alpha", "P"), (1, "All", "Q")])
    rows = reports.quarter_price_report(rev, guid, prices, partners).collect()
    by = {(r.partner, r.date_sale): r for r in rows}
    assert set(by) == {("Alpha", "2020-01"), ("Alpha", "2020-02"), ("Alpha", "2021-01"),
                       ("All", "2021-03")}
    assert by[("All", "2021-03")].price_deal is None
    assert by[("Alpha", "2020-01")].price_deal == 15.0
    assert by[("Alpha", "2021-01")].price_deal == 15.0
    assert by[("Alpha", "2020-01")]["03"] == 1 and by[("Alpha", "2020-01")]["All"] == 1
    assert by[("Alpha", "2020-02")]["29"] == 5
    assert by[("Alpha", "2020-01")].product_price == 7.0
    matrix = reports.quarter_daily_units_matrix(rev, guid, prices, partners).collect()
    total = [r for r in matrix if r.is_total]
    assert len(total) == 1 and total[0]["All"] == 1 + 99 + 5 + 2
    assert any(r.partner == "All" and not r.is_total for r in matrix)


def test_amounts_are_exact(spark):
    rev = spark.createDataFrame(
        [(0, "g", "2020-01-01 00:00:00", "W", "d", "P", "3", "0.10"),
         (1, "g", "2020-01-01 00:00:00", "W", "d", "P", "5.0", "1,5"),
         (2, "g", "2020-01-01 00:00:00", "W", "d", "P", " 2 ", "0.20")], REVENUE)
    row = metrics.document_totals(rev).collect()[0]
    assert (row.lines, row.units, str(row.amount)) == (3, 10, "0.70")


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from ledgerflow import jobs
    a = jobs.project_share_report(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = jobs.project_share_report(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)


def test_reports_plan_no_python_and_no_cartesian_product(spark, sf0001):
    from ledgerflow import jobs
    for job in (jobs.quarter_price_report, jobs.project_share_report, jobs.volume_window_report):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_date_range_reaches_the_scan(spark, sf0001):
    from ledgerflow import jobs
    plan = jobs.quarter_price_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "date_sale" in plan.split("PushedFilters: [")[1]


def test_calendar_filter_drops_april_first(spark):
    rev = spark.createDataFrame(
        [(0, "g", t, "W", "d", "P", "1", "1.00") for t in
         ["2020-01-01 00:00:00", "2020-02-29 12:00:00", "2020-03-31 23:59:59",
          "2020-04-01 00:00:00", "2020-01-01"]], REVENUE)
    from ledgerflow.plans import typed
    text = {r.date_sale for r in typed.revenue_text_range_rows(rev).collect()}
    parsed = {r.date_sale for r in typed.revenue_first_quarter_rows(rev).collect()}
    assert "2020-04-01 00:00:00" in text and "2020-01-01" not in text
    assert "2020-04-01 00:00:00" not in parsed and "2020-01-01" in parsed


def test_cleaning_operators(spark):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import SparkRuntimeException

    from ledgerflow.operators.cleaning import (
        conform_to_table,
        drop_columns_matching,
        fill_missing,
        rename_positional,
        to_number,
        union_all,
    )
    from ledgerflow.sinks.tables import table_create

    raw = spark.createDataFrame([("a", "1", "x", "7")],
                                "`Ссылка` string, `Unnamed: 1` string, `Тема` string, n string")
    kept = drop_columns_matching(raw)
    assert kept.columns == ["Ссылка", "Тема", "n"]
    assert rename_positional(kept, ["link", "topic", "amount"]).columns == ["link", "topic",
                                                                              "amount"]
    table_create(spark, "conform_probe", "index BIGINT, link STRING, topic STRING, amount BIGINT")
    typed = conform_to_table(spark, kept, "conform_probe")
    assert typed.schema.simpleString() == "struct<link:string,topic:string,amount:bigint>"
    assert typed.collect()[0].amount == 7
    bad = spark.createDataFrame([("12abc",), ("",), ("3",)], "t string")
    assert [r[0] for r in bad.select(to_number("t", strict=False)).collect()] == [None, None, 3]
    try:
        bad.select(to_number("t")).collect()
        raised = False
    except (SparkRuntimeException, PySparkException):
        raised = True
    assert raised
    stacked = union_all([spark.createDataFrame([(1,)], "a int"),
                         spark.createDataFrame([(2, "x")], "a int, b string")])
    assert sorted(tuple(r) for r in fill_missing(stacked, "", ["b"]).collect()) == [(1, ""), (2, "x")]


def test_volume_reports_equal_on_both_join_paths(spark, sf001):
    rev, guid, prices = (spark.read.parquet(f"{sf001}/{t}.parquet")
                         for t in ("revenue", "guid", "prices"))
    for report in (reports.volume_grouped_report, reports.volume_window_report):
        small = report(rev, guid, prices).collect()
        large = report(rev, guid, prices, max_rows=0).collect()
        assert sorted(small, key=repr) == sorted(large, key=repr)


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from ledgerflow.operators.joins import fits_broadcast
    dim = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, name string")
    assert fits_broadcast(dim)
    assert not fits_broadcast(dim, max_rows=49)
    assert not fits_broadcast(dim, max_bytes=50 * 100)


def test_sql_source_binds_parameters(spark, sf0001):
    from ledgerflow.sources.tables import read_table, sql_source
    code = read_table(spark, sf0001, "revenue").where("partner_code is not null").first()
    found = sql_source(spark, sf0001, "select count(*) n from revenue where partner_code = :code",
                       ["revenue"], args={"code": code["partner_code"]}).first()
    assert found["n"] == read_table(spark, sf0001, "revenue").where(
        F.col("partner_code") == code["partner_code"]).count()


def test_aggregate_through_equal_on_both_paths(spark, sf001):
    from ledgerflow.operators.joins import aggregate_through
    from ledgerflow.functions import whole_number as whole
    rev = spark.read.parquet(f"{sf001}/revenue.parquet").select(
        "id_guid", "warehouse", whole("count").alias("units"))
    guid = spark.read.parquet(f"{sf001}/guid.parquet")
    small = aggregate_through(rev, guid, "id_guid", ["warehouse", "vid_nom"], ["units"])
    large = aggregate_through(rev, guid, "id_guid", ["warehouse", "vid_nom"], ["units"],
                              max_rows=0)
    assert sorted(small.collect(), key=repr) == sorted(large.collect(), key=repr)


def test_warehouse_forms_trim_unicode_white_space(spark):
    from ledgerflow.plans.audits import warehouse_name_variants
    # Made-up spellings padded with a no-break space, a next-line character and a tab.
    df = spark.createDataFrame([("Склад A",), ("склад a ",), ("\u0085Склад A\t",), ("B",)],
                               "warehouse string")
    got = sorted((r.form, r.spelling) for r in warehouse_name_variants(df).collect())
    assert [f for f, _ in got] == ["склад a"] * 3


def test_quarter_reports_from_materialized_star_join(spark, sf001, tmp_path):
    from ledgerflow import jobs
    star_path = str(tmp_path / "star")
    jobs.sales_star_join(spark, sf001).write.parquet(star_path)
    rows = reports.quarter_rows_from_star(spark.read.parquet(star_path))
    assert bag_of(reports.quarter_price_cells(rows)) == bag_of(
        jobs.quarter_price_report(spark, sf001))
    assert bag_of(reports.daily_units_cells(rows)) == bag_of(
        jobs.quarter_daily_units_matrix(spark, sf001))


def bag_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bucketed_tables_remove_the_fact_shuffle(spark, sf001):
    from ledgerflow.plans.maintenance import bucket_by_product
    names = bucket_by_product(spark, sf001, 8, prefix="bucketed_")
    rev, guid, prices = (spark.table(n) for n in names)
    df = reports.volume_grouped_report(rev, guid, prices, max_rows=0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Only the final regrouping by (partner code, type, warehouse) shuffles.
    assert plan.count("Exchange hashpartitioning") == 1
    expected = reports.volume_grouped_report(
        *(spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("revenue", "guid", "prices")))
    assert sorted(df.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_report_laws(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerflow import jobs
    from ledgerflow.plans.reports import DAY_LABELS
    report = jobs.quarter_price_report(spark, sf001)
    day_total = sum((F.col(f"`{d}`") for d in DAY_LABELS), F.lit(0))
    assert report.where(day_total != F.col("All")).count() == 0
    matrix = jobs.quarter_daily_units_matrix(spark, sf001)
    rows_total = matrix.where(~F.col("is_total")).agg(F.sum("All")).first()[0]
    assert matrix.where(F.col("is_total")).first()["All"] == rows_total
    shares = (jobs.project_share_report(spark, sf001).groupBy("project")
              .agg(F.sum("pct_of_values").alias("s")).where(F.col("s").isNotNull()).collect())
    assert shares and all(abs(r.s - 100.0) < 1e-9 for r in shares)
    running = jobs.project_running_share(spark, sf001)
    last = running.groupBy("project").agg(F.max_by("running_percentage", "date").alias("p"))
    assert all(abs(r.p - 100.0) < 1e-9 for r in last.collect() if r.p is not None)
    window = {(r.partner_code, r.vid_nom): r.count_sum
              for r in jobs.volume_window_report(spark, sf001).collect()}
    grouped = (jobs.volume_grouped_report(spark, sf001).groupBy("partner_code", "vid_nom")
               .agg(F.sum("count_sum").alias("s")).collect())
    assert all(window[(r.partner_code, r.vid_nom)] == r.s for r in grouped)


def test_month_partitioned_sales_prune_quarter_reads(spark, sf001):
    from ledgerflow.plans.maintenance import partition_sales_by_month
    from ledgerflow.plans.typed import revenue_first_quarter_rows
    name = partition_sales_by_month(spark, sf001, "revenue_by_month")
    rev = spark.table(name)
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("guid", "prices", "partners")]
    report = reports.quarter_price_report(rev, *tables)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "sale_month" in plan.split("PartitionFilters: [")[1]
    from ledgerflow import jobs
    assert bag_of(report) == bag_of(jobs.quarter_price_report(spark, sf001))
    assert bag_of(revenue_first_quarter_rows(rev)) == bag_of(
        jobs.revenue_first_quarter_rows(spark, sf001))


def test_star_dimensions_checked_together(spark):
    from ledgerflow.operators.joins import fit_broadcast_all
    small = spark.createDataFrame([(1, "a")], "k int, v string")
    wide = spark.createDataFrame([(i, "x" * 200) for i in range(20)], "k int, v string")
    assert fit_broadcast_all([small, wide], max_rows=10) == [True, False]
    assert fit_broadcast_all([small, wide], max_bytes=1000) == [True, False]
    assert fit_broadcast_all([]) == []


def test_metrics_run_on_the_typed_sales_copy(spark, sf001):
    from ledgerflow import jobs
    from ledgerflow.plans import metrics
    raw = spark.read.parquet(f"{sf001}/revenue.parquet")
    typed = jobs.revenue_typed(spark, sf001)
    for metric in (metrics.partner_month_units, metrics.warehouse_month_volume,
                   metrics.document_totals, metrics.partner_return_rate,
                   metrics.partner_yearly_change, metrics.top_partners_by_warehouse,
                   metrics.document_kind_month_totals):
        assert bag_of(metric(typed)) == bag_of(metric(raw)), metric.__name__


def test_reports_run_on_the_typed_sales_copy(spark, sf001):
    from ledgerflow import jobs
    raw = spark.read.parquet(f"{sf001}/revenue.parquet")
    typed = jobs.revenue_typed(spark, sf001)
    guid, prices, partners = (spark.read.parquet(f"{sf001}/{t}.parquet")
                              for t in ("guid", "prices", "partners"))
    cases = [
        (reports.volume_window_report, (guid, prices)),
        (reports.volume_grouped_report, (guid, prices)),
        (reports.quarter_price_report, (guid, prices, partners)),
        (reports.quarter_daily_units_matrix, (guid, prices, partners)),
        (reports.type_year_totals, (guid,)),
        (reports.quarterly_units_by_type, (guid,)),
        (reports.type_share_of_warehouse, (guid,)),
        (reports.partner_share_of_warehouse, (partners,)),
    ]
    for report, dims in cases:
        assert bag_of(report(typed, *dims)) == bag_of(report(raw, *dims)), report.__name__
