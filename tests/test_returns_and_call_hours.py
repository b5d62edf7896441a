"""Returned goods against a queue of units, and calls at once against a count per second."""

import random
from collections import Counter, deque
from datetime import datetime, timedelta

from ledgerflow import jobs
from ledgerflow.plans.call_hours import call_hour_load
from ledgerflow.plans.returned_goods import returns_matched_to_sales


def test_returns_take_the_oldest_unit_left(spark):
    rng = random.Random(5)
    start, rows = datetime(2021, 1, 1), []
    for partner, product, lines in [("P", "hot", 500), ("P", "a", 40), ("Q", "a", 40), ("Q", "b", 3)]:
        for _ in range(lines):
            at = start + timedelta(days=rng.randint(0, 9), hours=rng.randint(0, 5))
            rows.append((product, str(at), partner, str(rng.choice([-9, -4, -2, -1, 0, 1, 2, 3, 8]))))
    ignored = [(None, "2021-01-01", "P", "-1"), ("hot", "2021-01-01", None, "-1"),
               ("hot", "soon", "P", "-1"), ("hot", "2021-01-01", "P", "1,5")]
    expected: Counter = Counter()
    stock: dict = {}
    for product, at, partner, count in sorted(rows, key=lambda r: (r[1], int(r[3]) < 0)):
        left = stock.setdefault((partner, product), deque())
        left.extend([at] * int(count))
        for _ in range(-int(count)):
            expected[partner, product, at, left.popleft() if left else None] += 1
    revenue = spark.createDataFrame(
        [(p, at, c, n, "W", "D", "1.00") for p, at, c, n in rows + ignored],
        "id_guid string, date_sale string, partner_code string, count string, warehouse string,"
        " registr string, price_deal string")
    for block_units in (10, 50_000):
        found = returns_matched_to_sales(revenue, block_units).collect()
        assert len(found) == len(expected)
        assert {(r[0], r[1], str(r[2]), r[3] and str(r[3])): r.units for r in found} == expected
        assert all(r.days == (r.sale_time and (r.return_time.date() - r.sale_time.date()).days)
                   for r in found)
    assert returns_matched_to_sales(revenue.where("false")).count() == 0


def test_call_hours_equal_a_count_per_second(spark):
    rng = random.Random(6)
    start = datetime(2020, 12, 31, 21)
    calls = [(f"c{rng.randint(0, 60)}", str(start + timedelta(seconds=rng.randint(0, 4 * 3600))),
              str(rng.choice([0, 1, 60, 900, 5_000]))) for _ in range(150)]
    calls += [("c1", "2021-01-01 02:00:00", "90000"), ("c2", "2021-01-03 05:00:00", " 7 "),
              (None, "2021-01-02 02:59:59", None), ("c3", "2021-01-02 03:00:00", "0"),
              ("c4", "1969-12-31 23:59:59", "2")]
    unread = [("c1", None, "5"), ("c1", "2021-01-01", "5"), ("c1", "2021-02-30 10:00:00", "5")]
    important = {"c1", "c2", "c3"}
    under_way: Counter = Counter()
    for _, at, seconds in calls:
        for second in range(int(seconds or 0)):
            under_way[str(datetime.fromisoformat(at) + timedelta(seconds=second))] += 1
    peaks: Counter = Counter()
    for at, n in under_way.items():
        peaks[at[:13]] = max(peaks[at[:13]], n)
    expected = {}
    for hour in {at[:13] for _, at, _ in calls}:
        own = [c for c in calls if c[1][:13] == hour]
        expected[hour] = (len(own), sum(c[2] == "0" for c in own),
                          sum(c[0] in important for c in own), peaks[hour])
    loaded = "link string, importance string"
    found = call_hour_load(
        spark.createDataFrame(calls + unread, "link string, started string, seconds string"),
        spark.createDataFrame([("c1", " Высокая"), ("c1", "низкая"), (None, "высокая")], loaded),
        spark.createDataFrame([("c2", "высокая"), ("c3", "ВЫСОКАЯ "), ("c4", None)], loaded))
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_every_real_start_is_counted(spark, sf0001):
    hours = jobs.call_hour_load(spark, sf0001)
    assert hours.schema.simpleString() == (
        "struct<hour:string,calls:bigint,unanswered:bigint,important:bigint,peak:bigint>")
    real = spark.read.parquet(f"{sf0001}/call_times.parquet").where(
        r"started RLIKE '^\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$'").count()
    assert hours.groupBy().sum("calls").first()[0] == real > 0
