"""Months in which a partner's buying from a warehouse moved to another level.

A series is cut where that lowers the squared distance of its months from their run's mean by
more than a penalty. The penalty follows the series' own month-to-month noise, so its scale does
not matter. The best cuts are found exactly, from the last month backwards; a start that is more
than a penalty worse than a single cut can never win and is left out of later steps.

Costs are whole numbers, multiplied so that all means of up to ``months`` months stay whole, which
makes ties exact. Spark sums the months; tasks then handle a batch of short series at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.metrics import typed_sales

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Decimal places of the penalty's irrational factor.
PLACES = 40


def _log(n: int) -> int:
    """``ln(n)`` as a whole number of ``10 ** -PLACES``."""
    from decimal import Decimal, localcontext
    with localcontext() as context:
        context.prec = PLACES + 10
        return int(Decimal(n).ln().scaleb(PLACES))


def level_runs(series: list[int], log: int) -> list[tuple[int, int]]:
    """The runs ``[start, end)`` of the best cut; ties go to fewer, then to earlier cuts."""
    n = len(series)
    steps = sum((a - b) ** 2 for a, b in zip(series, series[1:]))
    if not steps:
        return [(0, n)]
    whole = math.lcm(*range(1, n + 1))
    # everything is multiplied by whole * (n - 1) * 10 ** PLACES
    penalty = steps * log * whole
    unit = (n - 1) * 10 ** PLACES
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def cost(start: int, end: int) -> int:
        total, length = sums[end] - sums[start], end - start
        return unit * (whole * (squares[end] - squares[start]) - whole // length * total * total)

    best: list[tuple[int, int, int]] = [(0, 0, n)] * (n + 1)  # cost, cuts, end of the first run
    ends: list[int] = []
    for start in reversed(range(n)):
        if start + 1 < n:
            ends.append(start + 1)
        options = [(cost(start, end) + penalty + best[end][0], best[end][1] + 1, end)
                   for end in ends]
        found = best[start] = min([(cost(start, n), 0, n), *options])
        # cutting here as well would beat such an end for every earlier start
        ends = [end for total, _, end in options if total - penalty <= found[0]]
    runs, start = [], 0
    while start < n:
        runs.append((start, best[start][2]))
        start = best[start][2]
    return runs


def _find(log: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, means = [], [], [], []
            for i, series in enumerate(batch.column("units").to_pylist()):
                for start, end in level_runs(series, log):
                    rows.append(i)
                    starts.append(start)
                    ends.append(end - 1)
                    means.append(sum(series[start:end]) / (end - start))
            keys = [batch.column(c).take(pa.array(rows, pa.int64()))
                    for c in ("partner_code", "warehouse")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(means, pa.float64())],
                ["partner_code", "warehouse", "start", "last", "mean_units"])
    return run


def monthly_units_change_points(revenue: DataFrame, first_year: int = 2020, last_year: int = 2022
                                ) -> DataFrame:
    """The level runs of each (partner code, warehouse) with sales in the years, and their means."""
    months = [f"{y:04d}-{m:02d}" for y in range(first_year, last_year + 1) for m in range(1, 13)]
    month = (F.year("sale_time") - first_year) * 12 + F.month("sale_time") - 1
    sums = [F.coalesce(F.sum(F.when(F.col("month") == i, F.col("units"))), F.lit(0))
            for i in range(len(months))]
    series = (typed_sales(revenue)
              .where(F.col("partner_code").isNotNull() & F.col("warehouse").isNotNull()
                     & F.year("sale_time").between(first_year, last_year))
              .select("partner_code", "warehouse", month.alias("month"), "units")
              .groupBy("partner_code", "warehouse").agg(F.array(*sums).alias("units")))
    named = F.array(*map(F.lit, months))
    return (series.mapInArrow(_find(_log(len(months))), "partner_code STRING, warehouse STRING,"
                              " start INT, last INT, mean_units DOUBLE")
            .select("partner_code", "warehouse", named[F.col("start")].alias("from_month"),
                    named[F.col("last")].alias("to_month"), "mean_units"))
