"""What keeps jobs small on large tables: where rows are summed, and what is written or done twice."""

import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerflow import jobs
from ledgerflow.plans import baskets, clean_sales, models, names, refresh, strict_load, typed
from ledgerflow.streaming import sales as stream_sales

from test_plans import executed_plan

SALES = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
         "partner_code string, count string, price_deal string")


def sums_before_dealing(plan: str) -> bool:
    """Whether rows are summed between the scan of the sales and the first exchange above it."""
    lines = plan.split("== Initial Plan ==")[-1].splitlines()
    scan = next(i for i, line in enumerate(lines) if "price_deal" in line and "Scan" in line)
    first = next(i for i in range(scan, 0, -1) if re.search(r"\bExchange\b", lines[i]))
    return any("Aggregate" in line for line in lines[first:scan])


@pytest.fixture
def kept(monkeypatch):
    """Plans of the frames that jobs keep for later steps."""
    plans = {}
    for module in (strict_load, baskets):
        monkeypatch.setattr(module, "staged", lambda frame, name, keep=module.staged: (
            plans.update({name: executed_plan(frame)}), keep(frame, name))[1])
    return plans


def test_distinct_sales_are_found_after_dealing(spark, sf0001):
    assert not sums_before_dealing(executed_plan(jobs.revenue_distinct_rows(spark, sf0001)))


def test_strict_load_finds_distinct_lines_after_dealing(spark, sf0001, kept):
    jobs.strict_document_load(spark, sf0001)
    assert not sums_before_dealing(kept["strict_document_lines"])


def test_product_pairs_are_counted_after_dealing(spark, sf0001):
    plan = executed_plan(jobs.products_bought_together(spark, sf0001)).splitlines()
    dealt = next(i for i, line in enumerate(plan) if re.search(r"hashpartitioning\(a#\d+L?, b#", line))
    assert "Aggregate" not in plan[dealt + 1]


def test_quarter_sums_are_made_after_dealing(spark, sf0001):
    tables = [spark.read.parquet(f"{sf0001}/{t}.parquet")
              for t in ("revenue", "guid", "prices", "partners")]
    assert not sums_before_dealing(executed_plan(refresh.price_sums(*tables)))


def test_clean_sales_are_written_compactly(spark, tmp_path):
    revenue = spark.createDataFrame([(i, "g", "2021-01-10", "W", "d", "P", "2", "1.50")
                                     for i in (1, 1, 2)], SALES)
    partners = spark.createDataFrame([("P",)], "partner_code string")
    assert "sale_id" not in clean_sales.judged_sales(revenue, partners).columns
    found = clean_sales.clean_sales_load(revenue, partners, str(tmp_path / "s"), str(tmp_path / "q"))
    assert [(r.rows, r.repeats, r.loaded) for r in found.collect()] == [(3, 1, 2)]
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(0)
               for f in (tmp_path / "s").glob("*.parquet") if pq.ParquetFile(f).metadata.num_rows]
    assert {c.compression for c in columns} == {"ZSTD"}


def test_equal_rows_are_one_whatever_is_null(spark):
    rows = [(1, None, None, None, "d", None, None, None), (1025, "g", "", " ", "d", None, "1", None)]
    found = typed.distinct_sales(spark.createDataFrame(rows * 3, SALES)).collect()
    assert sorted(map(tuple, found)) == rows


def test_name_keys_are_those_of_the_remaining_characters():
    def keys(text: str) -> dict[str, int]:
        found = names._remainders(np.array([[ord(c) for c in text]], dtype="<u4").reshape(1, -1))[0]
        gone = [g for n in range(3) for g in combinations(range(len(text)), n)]
        left = ["".join(c for i, c in enumerate(text) if i not in g) for g in gone]
        assert len(found) == len(left)
        return dict(zip(left, found.tolist()))

    all_keys = [keys(t) for t in ("", "a", "ab", "abcab", "bacab", "\u0436\U0001f600abc")]
    known = {}
    for some in all_keys:
        for left, key in some.items():
            assert known.setdefault(left, key) == key
    assert len(set(known.values())) == len(known)


def test_calls_are_cut_into_terms_once_for_all_folds(spark, monkeypatch):
    # Made-up calls whose topic tells their importance.
    calls = spark.createDataFrame([(f"l{i}", "high" if i % 2 else "low", "no", "text",
                                    "claim" if i % 2 else "order") for i in range(40)],
                                  "link string, importance string, incoming string, "
                                  "description string, topic string")
    made = []
    tokenizer = models.RegexTokenizer
    monkeypatch.setattr(models, "RegexTokenizer", lambda **k: made.append(k) or tokenizer(**k))
    found = models.call_importance_model_evaluation({"calls": calls}, folds=2).collect()
    assert {(r.importance, r.rows, r.correct) for r in found} == {("high", 20, 20), ("low", 20, 20)}
    assert len(made) == 1


def test_arriving_sales_are_typed_without_a_cache(spark, tmp_path, monkeypatch):
    good, null = (1, "g", "2021-01-10", "W", "d", "P", "2", "1.50"), (2, None, None, None, "d", None, None, " ")
    bad = (3, "g", "2021-02-30", "W", "d", None, "1,5", "")
    rows = spark.createDataFrame([good, good, null, bad, bad], SALES)
    cached = []
    monkeypatch.setattr(type(rows), "persist", lambda frame, *level: cached.append(frame) or frame)
    stream_sales._typed_batch(str(tmp_path))(rows, 0)
    assert not cached
    typed_rows = spark.read.parquet(f"{tmp_path}/typed").select("index", "units").collect()
    assert sorted(map(tuple, typed_rows)) == [(1, 2), (1, 2), (2, None), (3, None), (3, None)]
    refused = stream_sales.typed_load_quarantine(spark, str(tmp_path)).collect()
    assert list(map(tuple, refused)) == [(*bad, ["date_sale", "count"])] * 2


def test_unreadable_sales_are_found_by_a_compiled_filter(spark, sf0001):
    plan = executed_plan(jobs.revenue_parse_failures(spark, sf0001)).splitlines()
    filters = [line for line in plan if re.search(r"\bFilter\b", line)]
    assert filters and not any("lambda" in line for line in filters)


def test_running_totals_read_each_date_once(spark):
    rows = [(1, "g", "2021-01-10", "W", "d", "P", "2", None), (2, "g", "2021-01-31 10:00:00", "W", "d", "P", "x", None),
            (3, "g", "2021-02-30", "W", "d", "P", "2", None), (4, "g", None, "W", "d", "Q", "2", None),
            (5, "g", "2021-01-10", "W", "d", None, "2", None), (6, "g", "2021-03-01", "W", "d", "", None, None)]
    found = stream_sales.monthly_units_updates(spark.createDataFrame(rows, SALES))
    assert sorted(map(tuple, found.collect())) == [("", "2021-03", 1, 0), ("P", "2021-01", 2, 2)]
    plan = executed_plan(found).split("== Initial Plan ==")[-1]
    assert plan.count("date_format") == 1


def test_strict_load_joins_lines_to_a_table_of_refused_documents(spark, tmp_path, monkeypatch):
    rows = [(i, "g", "2021-01-10", "W", f"d{i}", "P", "1,5" if i == 7 else "2", "1.50") for i in range(9)]
    joined = []
    monkeypatch.setattr(strict_load, "dimension", lambda frame, keep=strict_load.dimension: (
        joined.append(frame), keep(frame))[1])
    strict_load.strict_document_load(spark.createDataFrame(rows, SALES), f"{tmp_path}/s", f"{tmp_path}/q")
    stored = [pq.ParquetFile(f.removeprefix("file://")) for f in joined[0].inputFiles()]
    assert sum(f.metadata.num_rows for f in stored) == 1


def test_strict_reading_keeps_values_and_parses_times_once(spark):
    # Made-up sales with blank, missing, padded and overlong fields, all of which load.
    rows = [(1, "g", "2021-01-10", "W", "d", "P", " 5.0 ", "1.50"), (2, "g", " ", "W", "d", "P", "", " "),
            (3, None, None, None, "d", None, None, None), (4, "g", "2021-01-10", "W", "d", "P", "9" * 30, "9" * 30)]
    sales = spark.createDataFrame(rows, SALES)
    found = strict_load.strict_sales(sales)
    assert found.schema.simpleString() == typed.revenue_typed(sales).schema.simpleString()
    assert found.collect() == typed.revenue_typed(sales).collect()
    assert len(re.findall(r"cast\(date_sale#\d+ as timestamp_ntz\)", executed_plan(found).lower())) == 1
