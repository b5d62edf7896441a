"""Level runs equal an exhaustive search; stored month summaries answer any range."""

import math
import random
from fractions import Fraction
from itertools import combinations

from ledgerflow.plans.level_shifts import _log, level_runs, monthly_units_change_points
from ledgerflow.plans.month_summaries import add_sales, range_figures, read_summaries
from ledgerflow.functions import sale_time

SALES = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
         "partner_code string, count string, price_deal string")


def best_cut(series, log):
    n = len(series)
    penalty = Fraction(log, 10 ** 40) * Fraction(
        sum((a - b) ** 2 for a, b in zip(series, series[1:])), n - 1)
    options = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            runs = list(zip((0, *cuts), (*cuts, n)))
            cost = penalty * k
            for a, b in runs:
                mean = Fraction(sum(series[a:b]), b - a)
                cost += sum((x - mean) ** 2 for x in series[a:b])
            options.append((cost, k, cuts, runs))
    return min(options)[3]


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(2, 9)
        series = [rng.choice([0, 0, 1, 5, 5, -3, 40]) for _ in range(n)]
        assert level_runs(series, _log(n)) == best_cut(series, _log(n)), series
        assert level_runs([2 * x for x in series], _log(n)) == level_runs(series, _log(n))


def test_a_shift_is_found_in_sales(spark):
    # Made-up sales: ten units a month, from July 2021 on fifty.
    rows = [(0, "g", f"{y}-{m:02d}-03", "W", "d", "P", "50" if (y, m) >= (2021, 7) else "10", None)
            for y in (2020, 2021, 2022) for m in range(1, 13)]
    rows += [(0, "g", "2020-02-03", "V", "d", "P", "bad", None), (0, "g", "2019-02-03", "U", "d", "P", "5", None)]
    found = monthly_units_change_points(spark.createDataFrame(rows, SALES)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("P", "V", "2020-01", "2022-12", 0.0),
        ("P", "W", "2020-01", "2021-06", 10.0), ("P", "W", "2021-07", "2022-12", 50.0)]


def test_ranges_from_summaries_added_in_parts(spark, sf001, tmp_path):
    revenue = spark.read.parquet(f"{sf001}/revenue.parquet")
    path = str(tmp_path / "summaries")
    early = sale_time("date_sale") < "2021-05-15"
    add_sales(path, revenue.where(early))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").rglob("*.parquet")}
    add_sales(path, revenue.where(~early))
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "summaries").rglob("*.parquet")}
    assert len(before.keys() & after.keys()) == 16  # months before the new sales stay as they were
    found = {(r.from_month, r.to_month): r for r in range_figures(read_summaries(spark, path)).collect()}
    assert len(found) == 36 * 37 // 2
    sales = revenue.selectExpr("substr(date_sale, 1, 7) m", "partner_code p", "id_guid g",
                               "try_cast(price_deal as double) d", "date_sale").where(
        sale_time("date_sale").isNotNull()).collect()
    for months in [("2020-01", "2022-12"), ("2021-05", "2021-05"), ("2020-12", "2021-06")]:
        rows = [r for r in sales if months[0] <= r.m <= months[1]]
        figures = found[months]
        assert figures.lines == len(rows)
        for estimate, exact in ((figures.partners, len({r.p for r in rows} - {None})),
                                (figures.products, len({r.g for r in rows} - {None}))):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
        prices = [r.d for r in rows if r.d is not None]
        for value, q in ((figures.median_price, 0.5), (figures.p90_price, 0.9)):
            assert sum(p <= value for p in prices) >= (q - 0.02) * len(prices)
            assert sum(p < value for p in prices) <= (q + 0.02) * len(prices)


def test_months_without_prices_or_partners(spark, tmp_path):
    rows = [(0, None, "2020-01-05", None, "d", None, None, "n/a"), (0, "g", "never", "W", "d", "P", "1", "2.00")]
    add_sales(str(tmp_path / "s"), spark.createDataFrame(rows, SALES))
    assert [tuple(r) for r in range_figures(read_summaries(spark, str(tmp_path / "s"))).collect()] == [
        ("2020-01", "2020-01", 1, 0, 0, None, None)]
    assert range_figures(read_summaries(spark, str(tmp_path / "none"))).count() == 0
    assert math.isclose(_log(36) / 10 ** 40, math.log(36))
